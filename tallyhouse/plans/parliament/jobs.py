"""Parliament jobs: ingest raw pages into month partitions, then consolidate and publish them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.conform import union_with_label
from tallyhouse.operators.quality import duplicate_counts, null_profile, repeated_keys
from tallyhouse.plans.parliament import checks, consolidate, pages
from tallyhouse.plans.parliament.consolidate import (
    ACTIVITY_MONTH,
    ACTIVITY_SUMMARY,
    current_activities,
)
from tallyhouse.plans.parliament.pages import (
    CLEANED_ACTIVITIES,
    CLEANED_DESCRIPTORS,
    CLEANED_PROCEDURES,
    CLEANED_TABLES,
    LINEAGE_COLUMNS,
)
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.raw import read_activity_pages, read_activity_pages_for_month
from tallyhouse.sources.resume import ResumableRun
from tallyhouse.sources.tables import (
    ACTIVITIES,
    ACTIVITY_DESCRIPTORS,
    ACTIVITY_PROCEDURES,
    MONTH_PARTITION_COLUMNS,
    Table,
)
from tallyhouse.workspace import cached

_CHILD_TABLES = (ACTIVITY_DESCRIPTORS, ACTIVITY_PROCEDURES)
_PUBLISHED_TABLES = (ACTIVITIES, *_CHILD_TABLES, ACTIVITY_SUMMARY)


def ingest_activity_pages(spark: SparkSession, raw: str, cleaned: str) -> DataFrame:
    """Load raw pages into the three cleaned tables, overwriting the partitions present in the input.

    Reports unreadable pages and a null profile of the loaded rows. Returns the cleaned activities.
    """
    lake = Lake(spark, cleaned)
    with cached(pages.parse_pages(read_activity_pages(spark, raw))) as parsed:
        _overwrite_month_partitions(lake, parsed, CLEANED_TABLES)
        loaded_activities = pages.extract_activity_rows(pages.documents(parsed))
        lake.report(
            "activity_pages",
            nulls=null_profile(loaded_activities.drop(*LINEAGE_COLUMNS)),
        )
    return lake.read(CLEANED_ACTIVITIES)


def extract_descriptors(spark: SparkSession, raw: str, cleaned: str) -> DataFrame:
    """Load only descriptors from raw pages, overwriting the partitions present in the input."""
    return _extract_child_table(Lake(spark, cleaned), raw, CLEANED_DESCRIPTORS)


def extract_procedures(spark: SparkSession, raw: str, cleaned: str) -> DataFrame:
    """Load only procedure links from raw pages, overwriting the partitions present in the input."""
    return _extract_child_table(Lake(spark, cleaned), raw, CLEANED_PROCEDURES)


def reload_activity_month(
    spark: SparkSession,
    raw: str,
    cleaned: str,
    year: int,
    month: int,
    single_file: bool = False,
) -> None:
    """Overwrite one month partition of the three cleaned tables from its raw pages.

    The partition is emptied if the pages yield no rows. Other months are neither read nor written.
    """
    with cached(
        pages.parse_pages(read_activity_pages_for_month(spark, raw, year, month))
    ) as parsed:
        _overwrite_month_partitions(
            Lake(spark, cleaned), parsed, CLEANED_TABLES, [(year, month)], single_file
        )


def file_activities_by_month(spark: SparkSession, source: str, cleaned: str) -> None:
    """Copy the three unpartitioned cleaned tables into month partitions to support reloads."""
    source_lake, cleaned_lake = _open_separate_lakes(spark, source, cleaned)
    _overwrite_cleaned(
        cleaned_lake, [source_lake.read(table) for table in CLEANED_TABLES]
    )


def publish_activities(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Publish the latest row per activity by year and month, and report duplicates and versions."""
    lakes = _open_separate_lakes(spark, cleaned, output)
    stored, _ = run_concurrently(
        spark, partial(_write_activities, *lakes), partial(_audit_activities, *lakes)
    )
    return stored


def publish_descriptors(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Publish deduplicated descriptors partitioned by activity month, with quality reports."""
    return _publish_child_table(
        *_open_separate_lakes(spark, cleaned, output), ACTIVITY_DESCRIPTORS
    )


def publish_procedures(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Publish deduplicated procedure links partitioned by activity month, with quality reports."""
    return _publish_child_table(
        *_open_separate_lakes(spark, cleaned, output), ACTIVITY_PROCEDURES
    )


def publish_activity_summary(
    spark: SparkSession, cleaned: str, output: str
) -> DataFrame:
    """Publish activity counts by month, activity type and document type, partitioned by year."""
    activity_versions = Lake(spark, cleaned).read(CLEANED_ACTIVITIES)
    activities = current_activities(
        activity_versions, "datum", "aktivitaetsart", "dokumentart"
    )
    return _write_summary(Lake(spark, output), activities)


def publish_parliament_tables(
    spark: SparkSession, cleaned: str, output: str
) -> DataFrame:
    """Publish activities, descriptors, procedure links and the summary, with quality reports.

    Returns the number of rows, undated rows and distinct months in each published table.
    """
    lakes = _open_separate_lakes(spark, cleaned, output)
    stored = _write_published_tables(*lakes)
    run_concurrently(
        spark,
        partial(_audit_activities, *lakes),
        *[
            partial(_audit_child_table, *lakes, table, stored[table.name])
            for table in _CHILD_TABLES
        ],
    )
    return union_with_label(
        {name: checks.summarize_month_coverage(df) for name, df in stored.items()}
    )


def run_parliament_chain(
    spark: SparkSession, raw: str, output: str, audit: bool = False
) -> DataFrame:
    """Build the ``cleaned`` and ``published`` layers from raw pages and return the summary.

    A restart skips the layers that are already complete for the same raw files. Unreadable pages
    are always reported; ``audit`` adds the reports on duplicates, which rescan every table.
    """
    cleaned, published = _open_separate_lakes(
        spark, f"{output}/cleaned", f"{output}/published"
    )

    def clean() -> None:
        with cached(pages.parse_pages(read_activity_pages(spark, raw))) as parsed:
            cleaned.report(
                "activity_pages", unreadable_pages=pages.unreadable_pages(parsed)
            )
            _overwrite_cleaned(
                cleaned,
                [pages.extract_table_rows(parsed, table) for table in CLEANED_TABLES],
            )

    def publish() -> None:
        if audit:
            publish_parliament_tables(spark, cleaned.root, published.root)
        else:
            _write_published_tables(cleaned, published)

    run = ResumableRun(spark, raw)
    run.step([cleaned.path(table.name) for table in CLEANED_TABLES], clean)
    run.step(
        [published.path(table.name) for table in _PUBLISHED_TABLES],
        publish,
        audit=audit,
    )
    return published.read(ACTIVITY_SUMMARY)


def _extract_child_table(lake: Lake, raw: str, table: Table) -> DataFrame:
    raw_pages = read_activity_pages(lake.spark, raw)
    with cached(pages.parse_pages(raw_pages, pages.get_child_fields(table))) as parsed:
        _overwrite_month_partitions(lake, parsed, [table])
    return lake.read(table)


def _overwrite_month_partitions(
    lake: Lake,
    parsed: DataFrame,
    tables: Sequence[Table],
    months: Sequence[tuple[int, int]] = (),
    single_file: bool = False,
) -> None:
    """Overwrite the ``months`` partitions of each table, defaulting to the months in ``parsed``."""
    lake.report("activity_pages", unreadable_pages=pages.unreadable_pages(parsed))
    months = months or list(
        map(tuple, parsed.select(*MONTH_PARTITION_COLUMNS).distinct().collect())
    )
    write = partial(lake.replace_partitions, partitions=months, single_file=single_file)
    write_tasks = [
        partial(write, table, pages.extract_table_rows(parsed, table))
        for table in tables
    ]
    run_concurrently(lake.spark, *write_tasks)


def _overwrite_cleaned(lake: Lake, dataframes: Sequence[DataFrame]) -> None:
    write_tasks = [
        partial(lake.overwrite_gathered, table.name, df, MONTH_PARTITION_COLUMNS)
        for table, df in zip(CLEANED_TABLES, dataframes, strict=True)
    ]
    run_concurrently(lake.spark, *write_tasks)


def _publish_child_table(cleaned: Lake, published: Lake, table: Table) -> DataFrame:
    activity_dates = current_activities(cleaned.read(CLEANED_ACTIVITIES), "datum")
    stored = _write_child_table(cleaned, published, table, activity_dates)
    _audit_child_table(cleaned, published, table, stored)
    return stored


def _write_published_tables(cleaned: Lake, published: Lake) -> dict[str, DataFrame]:
    """Write all four tables, deduplicating activities only once, and return them keyed by name."""
    activities = _write_activities(cleaned, published)
    dependent_tables = run_concurrently(
        cleaned.spark,
        partial(
            _write_child_table, cleaned, published, ACTIVITY_DESCRIPTORS, activities
        ),
        partial(
            _write_child_table, cleaned, published, ACTIVITY_PROCEDURES, activities
        ),
        partial(_write_summary, published, activities),
    )
    table_names = [table.name for table in _PUBLISHED_TABLES]
    return dict(zip(table_names, [activities, *dependent_tables], strict=True))


def _write_activities(cleaned: Lake, published: Lake) -> DataFrame:
    activities = consolidate.with_activity_month(
        current_activities(cleaned.read(CLEANED_ACTIVITIES))
    )
    return published.overwrite_gathered(ACTIVITIES.name, activities, ACTIVITY_MONTH)


def _write_child_table(
    cleaned: Lake, published: Lake, table: Table, parents: DataFrame
) -> DataFrame:
    child_rows = consolidate.join_activity_month(cleaned.read(table), parents)
    return published.overwrite_gathered(table.name, child_rows, ACTIVITY_MONTH)


def _write_summary(published: Lake, activities: DataFrame) -> DataFrame:
    summary = consolidate.summarize_by_month(activities)
    return published.overwrite(
        ACTIVITY_SUMMARY.name, summary, ACTIVITY_SUMMARY.split_by
    )


def _audit_activities(cleaned: Lake, published: Lake) -> None:
    activity_versions = cleaned.read(ACTIVITIES)
    published.report(ACTIVITIES.name, versions=checks.check_versions(activity_versions))
    version_counts = published.read_report(ACTIVITIES.name, "versions")
    published.report(
        ACTIVITIES.name, duplicates=checks.summarize_duplicates(version_counts)
    )


def _audit_child_table(
    cleaned: Lake, published: Lake, table: Table, stored: DataFrame
) -> None:
    stages = {"before": cleaned.read(table), "after": stored}
    duplicates = {stage: duplicate_counts(df) for stage, df in stages.items()}
    published.report(
        table.name,
        undated_rows=checks.summarize_month_coverage(stored),
        duplicates=union_with_label(duplicates, "stage"),
        repeated_keys=repeated_keys(stored, checks.NATURAL_KEYS[table.name]),
    )


def _open_separate_lakes(
    spark: SparkSession, source: str, target: str
) -> tuple[Lake, Lake]:
    """Open the source and target lakes. Their paths must differ because they share table names."""
    if Location(spark, source).same_as(Location(spark, target)):
        raise ValueError(f"writing to {target} would overwrite the input")
    return Lake(spark, source), Lake(spark, target)
