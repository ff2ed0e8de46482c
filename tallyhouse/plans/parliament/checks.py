"""Data quality checks for the cleaned parliament tables: duplicates, versions and orphan rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    posexplode,
    sort_array,
    struct,
    trunc,
    when,
    year,
)

from tallyhouse.functions.numbers import percent, sum_or_zero
from tallyhouse.operators.conform import union_with_label
from tallyhouse.operators.partitioning import detect_skewed_keys
from tallyhouse.operators.quality import fingerprint_rows, repetition_counts, row_counts
from tallyhouse.plans.parliament.consolidate import ACTIVITY_MONTH, current_activities
from tallyhouse.sources.tables import (
    ACTIVITIES,
    ACTIVITY_DESCRIPTORS,
    ACTIVITY_PROCEDURES,
    MONTH_PARTITION_COLUMNS,
)

# Columns expected to uniquely identify a row in each table.
NATURAL_KEYS = {
    ACTIVITIES.name: ("id",),
    ACTIVITY_DESCRIPTORS.name: ("activity_id", "descriptor_name", "descriptor_type"),
    ACTIVITY_PROCEDURES.name: ("activity_id", "procedure_id", "procedure_position"),
}


def count_duplicates_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count exact duplicates, cross-partition duplicates and duplicate keys in each table."""
    return union_with_label(
        {
            name: repetition_counts(df, NATURAL_KEYS[name], MONTH_PARTITION_COLUMNS)
            for name, df in tables.items()
        }
    )


def check_versions(activity_versions: DataFrame) -> DataFrame:
    """Count exact duplicates and distinct versions for each id with multiple rows.

    Rows that differ only in ``folder_month`` are the same version. The shuffle that finds duplicate
    ids is reused for all their counts. Only skewed ids are aggregated in stages, with one shuffle
    per stage.
    """
    fingerprints = fingerprint_rows(
        activity_versions, keep=["id", "aktualisiert", *MONTH_PARTITION_COLUMNS]
    )
    is_skewed = detect_skewed_keys(fingerprints, ["id"])
    non_skewed = fingerprints.filter(~is_skewed).withColumn(
        "_rows", count("*").over(Window.partitionBy("id"))
    )
    duplicates = non_skewed.filter(col("_rows") > 1).drop("_rows")
    return _count_versions(duplicates).unionByName(
        _count_versions(fingerprints.filter(is_skewed))
    )


def summarize_duplicates(version_counts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`check_versions` to avoid comparing all rows again."""
    return version_counts.agg(
        sum_or_zero("exact_duplicates").alias("exact_duplicates"),
        count("*").alias("repeated_ids"),
        count_if(col("different_versions") > 1).alias("ids_with_versions"),
    )


def count_orphans(
    activity_versions: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows whose parent activity is missing or has no date, per child table and partition."""
    references = union_with_label(
        {
            name: row_counts(df, [*MONTH_PARTITION_COLUMNS, "activity_id"])
            for name, df in child_tables.items()
        }
    )
    parents = current_activities(activity_versions, "datum").select(
        "activity_id", isnull("datum").alias("undated")
    )
    is_orphan = isnull("undated")
    row_count = col("row_count")
    return (
        references.join(parents, "activity_id", "left")
        .groupBy("table_name", *MONTH_PARTITION_COLUMNS)
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
            sum_or_zero(when(col("undated"), row_count)).alias("undated_rows"),
        )
    )


def misfiled_rows(activity_versions: DataFrame) -> DataFrame:
    """Count each partition's rows dated outside its month, and report their most common month.

    Many rows from a single other month indicate that the partition was loaded from the wrong pages.
    """
    monthly_counts = row_counts(
        activity_versions,
        [*MONTH_PARTITION_COLUMNS, trunc("datum", "month").alias("month")],
    )
    row_count = col("row_count")
    month = col("month")
    is_misfiled = (year(month) != col("folder_year")) | (
        F.month(month) != col("folder_month")
    )
    misfiled_count = sum_or_zero(when(is_misfiled, row_count))
    return monthly_counts.groupBy(*MONTH_PARTITION_COLUMNS).agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(when(month.isNull(), row_count)).alias("undated_rows"),
        misfiled_count.alias("misfiled_rows"),
        percent(misfiled_count, F.sum(row_count)).alias("misfiled_pct"),
        F.min(when(is_misfiled, struct(-row_count, month)))["month"].alias(
            "main_foreign_month"
        ),
    )


def summarize_month_coverage(published: DataFrame) -> DataFrame:
    """Count total rows, undated rows and distinct months in a published table."""
    monthly_counts = row_counts(published, ACTIVITY_MONTH)
    return monthly_counts.agg(
        sum_or_zero("row_count").alias("row_count"),
        sum_or_zero(when(isnull("year"), col("row_count"))).alias("undated_rows"),
        count("year").alias("month_count"),
    )


def count_rows_by_partition(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct activities per month partition of each table."""
    return union_with_label(
        {
            name: df.groupBy(*MONTH_PARTITION_COLUMNS).agg(
                count("*").alias("row_count"),
                count_distinct(NATURAL_KEYS[name][0]).alias("activity_count"),
            )
            for name, df in tables.items()
        }
    )


def _count_versions(fingerprints: DataFrame) -> DataFrame:
    versions = fingerprints.groupBy(*fingerprints.drop("folder_month").columns).agg(
        count("*").alias("copies"), collect_set("folder_month").alias("months")
    )
    # One row per version and month; count each version at its first month to avoid double counting.
    version_months = versions.select(
        "*", posexplode("months").alias("place", "folder_month")
    )
    is_first_month = col("place") == 0
    row_count = F.sum(when(is_first_month, col("copies")))
    counts_by_id = version_months.groupBy("id").agg(
        row_count.alias("row_count"),
        (row_count - count("*")).alias("exact_duplicates"),
        count_if(is_first_month).alias("different_versions"),
        count_distinct("aktualisiert").alias("update_count"),
        sort_array(collect_set("folder_year")).alias("years"),
        sort_array(collect_set("folder_month")).alias("months"),
    )
    return counts_by_id.filter(col("row_count") > 1)
