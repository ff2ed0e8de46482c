"""Jobs that process raw state election sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tallyhouse.operators.partitioning import repartition_by_row_count
from tallyhouse.operators.quality import duplicate_counts, null_profile
from tallyhouse.plans.sheets import results
from tallyhouse.plans.sheets.layout import SHEET_KEY, locate_headers
from tallyhouse.sources.exports import write_export
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.raw import read_state_sheets, unlisted_files
from tallyhouse.workspace import cached


def publish_sheet_results(
    spark: SparkSession,
    raw: str,
    output: str,
    state: str | None = None,
    year: int | None = None,
    parties: str | None = None,
) -> DataFrame:
    """Publish long-format results partitioned by state and year, with data quality reports.

    If ``state``, ``year`` and ``parties`` (e.g. ``A;B;C``) are given, ``raw`` needs no manifest.
    """
    lake = Lake(spark, output)
    with cached(
        locate_headers(read_state_sheets(spark, raw, state, year, parties))
    ) as located:
        # Size partitions by output rows: unpivoting expands each small cell into a full row, and
        # each write task sorts its rows by the partition columns.
        sheets = repartition_by_row_count(
            located, results.count_long_results(located), "sheet_id"
        )
        unpivoted = results.long_results(sheets)
        stored = lake.overwrite("state_results", unpivoted, ["bundesland", "wahljahr"])
        lake.report(
            "state_results",
            sheets_without_header=located.filter(isnull("header_line")).select(
                *SHEET_KEY
            ),
            unlisted_files=unlisted_files(spark, raw),
            nulls=null_profile(stored),
            duplicates=duplicate_counts(stored),
            vote_kinds=results.summarize_vote_type_coverage(stored),
        )
    return stored


def publish_party_results(
    spark: SparkSession,
    raw: str,
    output: str,
    state: str | None = None,
    year: int | None = None,
    parties: str | None = None,
) -> DataFrame:
    """Publish party votes and shares per state, election and vote type, partitioned by state.

    If ``state``, ``year`` and ``parties`` (e.g. ``A;B;C``) are given, ``raw`` needs no manifest.
    """
    lake = Lake(spark, output)
    located = locate_headers(read_state_sheets(spark, raw, state, year, parties))
    lake.report("party_results", unlisted_files=unlisted_files(spark, raw))
    return lake.overwrite(
        "party_results", results.compute_state_totals(located), ["bundesland"]
    )


def export_vote_shares(
    spark: SparkSession,
    raw: str,
    exports: str,
    state: str | None = None,
    year: int | None = None,
    parties: str | None = None,
) -> DataFrame:
    """Export second-vote share and turnout per district and party as ``vote_shares.csv``.

    If ``state``, ``year`` and ``parties`` (e.g. ``A;B;C``) are given, ``raw`` needs no manifest.
    """
    located = locate_headers(read_state_sheets(spark, raw, state, year, parties))
    Lake(spark, exports).report(
        "vote_shares", unlisted_files=unlisted_files(spark, raw)
    )
    return write_export(results.vote_shares(located), exports, "vote_shares")
