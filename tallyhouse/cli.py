"""Run a Tallyhouse job or query.

A job reads and writes the given directories and is safe to rerun after any failure. A query
computes a single result from a directory of input tables and prints or saves it.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.attention import jobs as attention
from tallyhouse.plans.attention import queries as attention_queries
from tallyhouse.plans.cities import jobs as cities
from tallyhouse.plans.cities import queries as city_queries
from tallyhouse.plans.federal import jobs as federal
from tallyhouse.plans.federal import queries as federal_queries
from tallyhouse.plans.parliament import jobs as parliament
from tallyhouse.plans.parliament import queries as parliament_queries
from tallyhouse.plans.shares import jobs as shares
from tallyhouse.plans.shares import queries as share_queries
from tallyhouse.plans.sheets import jobs as sheets
from tallyhouse.plans.sheets import queries as sheet_queries
from tallyhouse.plans.turnout import jobs as turnout
from tallyhouse.plans.turnout import queries as turnout_queries
from tallyhouse.plans.video import jobs as video
from tallyhouse.plans.video import queries as video_queries
from tallyhouse.session import build_session, default_settings, compute_shuffle_settings
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.jdbc import JdbcStore
from tallyhouse.sources.lake import Lake
from tallyhouse.streaming import parliament as parliament_streams
from tallyhouse.streaming import video as video_streams

# Each job becomes a subcommand, with its parameters as options and its docstring as help text.
JOBS = (
    video.ingest_video_batches,
    video.publish_channel_summary,
    video.refresh_channels,
    video.merge_video_batches,
    video.publish_video_tables,
    video.publish_like_estimates,
    video_streams.follow_video_batches,
    video_streams.follow_daily_totals,
    video_streams.follow_video_register,
    video_streams.follow_poll_windows,
    parliament.ingest_activity_pages,
    parliament.file_activities_by_month,
    parliament.reload_activity_month,
    parliament.publish_parliament_tables,
    parliament.run_parliament_chain,
    parliament_streams.follow_activity_pages,
    sheets.publish_sheet_results,
    sheets.publish_party_results,
    sheets.export_vote_shares,
    cities.extract_city_sheets,
    cities.publish_city_results,
    cities.publish_city_turnout,
    cities.run_city_chain,
    turnout.repair_turnout,
    turnout.publish_turnout,
    turnout.publish_state_summary,
    federal.publish_federal_results,
    federal.publish_federal_summary,
    shares.load_share_export,
    shares.serve_election_view,
    shares.publish_district_types,
    shares.publish_share_forecast,
    attention.export_activity_series,
    attention.load_series_export,
)

QUERIES = {
    name: query
    for module in (
        video_queries,
        parliament_queries,
        sheet_queries,
        city_queries,
        turnout_queries,
        federal_queries,
        share_queries,
        attention_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Options that specify a command's input paths.
_INPUT_OPTIONS = ("raw", "landing", "source", "cleaned", "history", "published", "data")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``. Arguments are validated before Spark starts."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    command = options.pop("command")
    spark = build_session(f"tallyhouse {command.__name__}")
    store_param = inspect.signature(command).parameters.get("store")
    if store_param and (
        store_param.default is store_param.empty or JdbcStore.is_configured(spark)
    ):
        options["store"] = JdbcStore.from_settings(spark)
    inputs = [
        Location(spark, options[name]) for name in _INPUT_OPTIONS if options.get(name)
    ]
    with default_settings(
        spark, compute_shuffle_settings(sum(path.size() for path in inputs))
    ):
        command(spark, **options)


def run_query(
    spark: SparkSession,
    name: str,
    data: str,
    where: str,
    output: str | None,
    **options: object,
) -> None:
    """Run a query and write the result to a new Parquet directory, or print its first rows."""
    result_df = QUERIES[name](spark, data, **options).filter(where)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def show_reports(spark: SparkSession, lake: str) -> None:
    """Print the row count and first rows of each data quality report in a lake directory."""
    data_lake = Lake(spark, lake)
    for subject, name in data_lake.report_names():
        report_df = data_lake.read_report(subject, name)
        print(f"{subject}/{name}: {report_df.count()} rows")
        report_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, with one subcommand per job and queries nested under ``query``."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*JOBS, show_reports):
        _add_command(subparsers, job).set_defaults(command=job)

    query_parser = subparsers.add_parser(
        "query", help="Compute one result from a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        command = _add_command(query_subparsers, query)
        command.set_defaults(command=run_query, name=name)
        command.add_argument(
            "--data", type=_filled, required=True, help="folder of input tables"
        )
        command.add_argument(
            "--where", default="true", help="SQL condition, for spot checks"
        )
        command.add_argument("--output", type=_filled, help="new folder for the result")
    return parser


def _add_command(
    subparsers, func: Callable[..., DataFrame | None]
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(func).replace("``", "")
    command = subparsers.add_parser(
        func.__name__, help=doc.splitlines()[0], description=doc
    )
    for parameter in inspect.signature(func, eval_str=True).parameters.values():
        if parameter.name not in ("spark", "store", "data_dir"):
            _add_option(command, parameter)
    return command


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is bool:
        command.add_argument(flag, action="store_true")
        return
    arg_type = int if parameter.annotation in (int, int | None) else _filled
    default = parameter.default
    if default is parameter.empty:
        command.add_argument(flag, type=arg_type, required=True)
    else:
        command.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )


def _filled(text: str) -> str:
    """Reject blank arguments, such as those produced by an unset scheduler variable."""
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text
