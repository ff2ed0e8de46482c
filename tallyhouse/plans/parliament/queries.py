"""Parliament queries over a directory of input tables. Any output is written to a scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.parliament import analysis, checks, jobs, pages
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.raw import read_activity_pages
from tallyhouse.sources.tables import (
    ACTIVITIES,
    ACTIVITY_DESCRIPTORS,
    ACTIVITY_PAGES,
    ACTIVITY_PROCEDURES,
)
from tallyhouse.workspace import create_scratch_folder


def activity_descriptors_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the descriptors nested in the raw pages into a child table."""
    raw_path = Lake(spark, data_dir).path(ACTIVITY_PAGES.name)
    return jobs.extract_descriptors(
        spark, raw_path, create_scratch_folder(spark, "parliament")
    )


def activity_procedures_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the procedure links nested in the raw pages into a child table."""
    raw_path = Lake(spark, data_dir).path(ACTIVITY_PAGES.name)
    return jobs.extract_procedures(
        spark, raw_path, create_scratch_folder(spark, "parliament")
    )


def activity_month_reload(
    spark: SparkSession, data_dir: str, year: int = 2020, month: int = 11
) -> DataFrame:
    """Reload one month and return row and activity counts per partition of the cleaned layer."""
    cleaned_path = create_scratch_folder(spark, "parliament")
    jobs.file_activities_by_month(spark, data_dir, cleaned_path)
    raw_path = Lake(spark, data_dir).path(ACTIVITY_PAGES.name)
    jobs.reload_activity_month(spark, raw_path, cleaned_path, year, month)
    return checks.count_rows_by_partition(_read_cleaned_tables(spark, cleaned_path))


def activity_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values for each raw document field, per month partition."""
    raw_path = Lake(spark, data_dir).path(ACTIVITY_PAGES.name)
    return pages.profile_fields(read_activity_pages(spark, raw_path))


def activities_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest version of each activity, partitioned by activity month."""
    return jobs.publish_activities(
        spark, data_dir, create_scratch_folder(spark, "parliament")
    )


def descriptors_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated descriptors, partitioned by activity month."""
    return jobs.publish_descriptors(
        spark, data_dir, create_scratch_folder(spark, "parliament")
    )


def procedures_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated procedure links, partitioned by activity month."""
    return jobs.publish_procedures(
        spark, data_dir, create_scratch_folder(spark, "parliament")
    )


def monthly_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities by month, activity type and document type."""
    return jobs.publish_activity_summary(
        spark, data_dir, create_scratch_folder(spark, "parliament")
    )


def activity_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, cross-partition duplicates and duplicate keys per cleaned table."""
    return checks.count_duplicates_by_table(_read_cleaned_tables(spark, data_dir))


def activity_version_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct versions for each activity that appears more than once."""
    return checks.check_versions(read_table(spark, data_dir, ACTIVITIES)).drop(
        "exact_duplicates"
    )


def activity_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count child rows whose parent activity is missing or has no date, per partition."""
    tables = _read_cleaned_tables(spark, data_dir)
    return checks.count_orphans(tables.pop(ACTIVITIES.name), tables)


def activity_folder_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partition's rows dated outside its month, and report their most common month."""
    return checks.misfiled_rows(read_table(spark, data_dir, ACTIVITIES))


def top_topics_per_month(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` topics per month, ranked by activity count."""
    lake = Lake(spark, data_dir)
    return analysis.rank_top_topics(
        lake.read(ACTIVITY_DESCRIPTORS), lake.read(ACTIVITIES), places
    )


def approx_frequent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent topics per partition year, with approximate row counts."""
    return analysis.estimate_frequent_topics(
        read_table(spark, data_dir, ACTIVITY_DESCRIPTORS)
    )


def member_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank members by activity count within each legislative term."""
    return analysis.rank_members(read_table(spark, data_dir, ACTIVITIES))


def originator_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities per month and document originator, such as a parliamentary group."""
    return analysis.summarize_originators_by_month(
        read_table(spark, data_dir, ACTIVITIES)
    )


def procedure_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure's timeline, including its duration and participant count."""
    lake = Lake(spark, data_dir)
    return analysis.build_procedure_timelines(
        lake.read(ACTIVITY_PROCEDURES), lake.read(ACTIVITIES)
    )


def procedure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster procedures into connected components linked by shared activities."""
    return analysis.cluster_procedures(read_table(spark, data_dir, ACTIVITY_PROCEDURES))


def _read_cleaned_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    tables = (ACTIVITIES, ACTIVITY_DESCRIPTORS, ACTIVITY_PROCEDURES)
    return {table.name: read_table(spark, folder, table) for table in tables}
