"""Deduplicate activities to their latest version and assign month partitions by activity date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tallyhouse.operators.dedup import distinct_by_key, latest_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitioning import detect_skewed_keys
from tallyhouse.plans.parliament.pages import LINEAGE_COLUMNS
from tallyhouse.sources.tables import MONTH_PARTITION_COLUMNS, Table, columns_of_type

ACTIVITY_MONTH = ("year", "month")

ACTIVITY_SUMMARY = Table(
    "activity_summary",
    {
        **columns_of_type("int", *ACTIVITY_MONTH),
        **columns_of_type("string", "aktivitaetsart", "dokumentart"),
        "anzahl_aktivitaeten": "bigint",
    },
    ("year",),
)

# Keep the latest update; break ties by the latest partition, page and position within the page.
VERSION_ORDER = ("aktualisiert", *MONTH_PARTITION_COLUMNS, *LINEAGE_COLUMNS)

# Child rows in this partition were loaded incorrectly and are excluded regardless of their date.
CORRUPT_PARTITION = (2019, 5)


def current_activities(activity_versions: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version per ``activity_id``, with ``columns`` (default: all data columns)."""
    order_by = [name for name in VERSION_ORDER if name in activity_versions.columns]
    if not columns:
        columns = activity_versions.drop(
            "id", *MONTH_PARTITION_COLUMNS, *LINEAGE_COLUMNS
        ).columns
    required_columns = dict.fromkeys(["id", *order_by, *columns])
    latest = latest_per_key(
        activity_versions.filter(isnotnull("id")).select(*required_columns),
        ["id"],
        order_by,
    )
    return latest.select(col("id").alias("activity_id"), *columns)


def with_activity_month(activities: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` from the activity date, regardless of the source partition."""
    return activities.withColumns({"year": F.year("datum"), "month": F.month("datum")})


def exclude_corrupt_partition(child_rows: DataFrame) -> DataFrame:
    """Filter out child rows from the incorrectly loaded partition."""
    year, month = CORRUPT_PARTITION
    return child_rows.filter(
        (col("folder_year") != year) | (col("folder_month") != month)
    )


def join_activity_month(child_rows: DataFrame, activities: DataFrame) -> DataFrame:
    """Deduplicate child rows and add their current activity's year and month (null if unmatched).

    Rows with a null activity id are dropped, as in :func:`current_activities`. Deduplication runs
    before the join, which cannot reintroduce duplicates because each activity has a single row.
    Both steps share one shuffle on ``activity_id``. Only skewed keys use one shuffle per step, so
    that partial aggregation removes their duplicates early and Spark can split the skewed join.
    """
    join_key = ["activity_id"]
    valid_rows = exclude_corrupt_partition(child_rows).filter(isnotnull("activity_id"))
    df = valid_rows.drop(*MONTH_PARTITION_COLUMNS, *LINEAGE_COLUMNS)
    months = with_activity_month(activities).select(*join_key, *ACTIVITY_MONTH)
    is_skewed = detect_skewed_keys(df, join_key)
    non_skewed = lookup_join(
        distinct_by_key(df.filter(~is_skewed), join_key),
        months,
        join_key,
        null_safe=False,
    )
    return non_skewed.unionByName(
        lookup_join(df.filter(is_skewed).distinct(), months.filter(is_skewed), join_key)
    )


def summarize_by_month(activities: DataFrame) -> DataFrame:
    """Count current activities by month, activity type and document type."""
    grouped = with_activity_month(activities).groupBy(
        *ACTIVITY_MONTH, "aktivitaetsart", "dokumentart"
    )
    return grouped.agg(count("*").alias("anzahl_aktivitaeten"))
