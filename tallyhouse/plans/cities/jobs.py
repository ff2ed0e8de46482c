"""Jobs that extract city archives and publish city results and turnout."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.quality import duplicate_counts, null_profile, repeated_keys
from tallyhouse.plans.cities import archives, areas, results
from tallyhouse.plans.cities.areas import CITY_TURNOUT
from tallyhouse.plans.cities.results import CITY_RESULTS
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.raw import read_city_archives, unlisted_files
from tallyhouse.sources.resume import ResumableRun
from tallyhouse.sources.tables import TURNOUT_SOURCES
from tallyhouse.workspace import cached


def extract_city_sheets(
    spark: SparkSession,
    raw: str,
    output: str,
    city: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Extract the result sheets of all complete archives as text, and report rejected archives.

    If ``city`` and ``year`` are set, ``raw`` is a single archive without a manifest.
    """
    lake = Lake(spark, output)
    delivered = read_city_archives(spark, raw, city, year)
    folder = _sheets_path(lake)
    run_concurrently(
        spark,
        partial(archives.write_sheet_lines, archives.unpack_sheets(delivered), folder),
        partial(_audit_archives, lake, raw, delivered),
    )
    return archives.read_sheet_lines(spark, folder)


def publish_city_results(
    spark: SparkSession,
    raw: str,
    output: str,
    city: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Publish typed long-format results directly from the archives, with data quality reports.

    If ``city`` and ``year`` are set, ``raw`` is a single archive without a manifest.
    """
    lake = Lake(spark, output)
    delivered = read_city_archives(spark, raw, city, year)

    def publish_results() -> DataFrame:
        city_results = results.build_from_sheets(archives.unpack_sheets(delivered))
        stored_results = lake.overwrite(CITY_RESULTS.name, city_results)
        _audit_results(lake, stored_results)
        return stored_results

    return run_concurrently(
        spark, publish_results, partial(_audit_archives, lake, raw, delivered)
    )[0]


def publish_city_turnout(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Publish city turnout from the cleaned turnout sources."""
    city_results = areas.extract_city_rows(read_table(spark, cleaned, TURNOUT_SOURCES))
    return _publish_turnout(Lake(spark, output), city_results)


def run_city_chain(
    spark: SparkSession,
    raw: str,
    output: str,
    audit: bool = False,
    city: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Run the city pipeline: extract sheets, build long-format results and compute turnout.

    A restart skips steps already completed for the same raw files. Rejected archives are always
    reported; ``audit`` adds null and duplicate reports for the long-format results. If ``city``
    and ``year`` are set, ``raw`` is a single archive without a manifest.
    """
    lake = Lake(spark, output)

    def publish_results_from_lines() -> None:
        lines = archives.read_sheet_lines(spark, _sheets_path(lake))
        city_results = results.build_from_lines(
            lines, read_city_archives(spark, raw, city, year)
        )
        stored_results = lake.overwrite(CITY_RESULTS.name, city_results)
        if audit:
            _audit_results(lake, stored_results)

    run = ResumableRun(spark, raw, city=city, year=year)
    run.step(
        [_sheets_path(lake)],
        lambda: extract_city_sheets(spark, raw, output, city, year),
    )
    run.step([lake.path(CITY_RESULTS.name)], publish_results_from_lines, audit=audit)
    run.step(
        [lake.path(CITY_TURNOUT.name)],
        lambda: _publish_turnout(lake, lake.read(CITY_RESULTS)),
    )
    return lake.read(CITY_TURNOUT)


def _sheets_path(lake: Lake) -> str:
    return f"{lake.root}/city_sheets.txt"


def _audit_archives(lake: Lake, raw: str, delivered: DataFrame) -> None:
    with cached(archives.inspect_sheets(delivered)) as inspected:
        lake.report(
            "city_archives",
            refused_archives=archives.refused_archives(inspected),
            unequal_groups=results.unequal_groups(inspected),
            unlisted_files=unlisted_files(lake.spark, raw),
        )


def _audit_results(lake: Lake, stored_results: DataFrame) -> None:
    lake.report(
        CITY_RESULTS.name,
        nulls=null_profile(stored_results),
        duplicates=duplicate_counts(stored_results),
        repeated_keys=repeated_keys(stored_results, results.RESULT_KEY),
    )


def _publish_turnout(lake: Lake, city_results: DataFrame) -> DataFrame:
    return lake.overwrite(CITY_TURNOUT.name, areas.turnout_totals(city_results))
