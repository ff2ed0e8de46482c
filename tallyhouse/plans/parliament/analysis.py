"""Analysis of topics, members, originators and procedures in the cleaned parliament tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    size,
    sort_array,
    transform,
    trunc,
)

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import rank_by_count, top_per_group
from tallyhouse.plans.parliament.consolidate import (
    current_activities,
    exclude_corrupt_partition,
)

# This sketch size keeps the estimation error below 0.1% of the row count.
_SKETCH_COUNTERS = 4096
# Midpoint between 0.5% (must be excluded) and 1% (must be reported).
_MIN_FREQUENT_SHARE = 0.0075


def count_monthly_topics(
    topics: DataFrame, topic_column: str, activity_versions: DataFrame
) -> DataFrame:
    """Count distinct activities by ``month_start`` and ``topic_column``."""
    activity_months = (
        current_activities(activity_versions, "datum")
        .filter(isnotnull("datum"))
        .select("activity_id", trunc("datum", "month").alias("month_start"))
    )
    activity_topics = topics.select("activity_id", topic_column).distinct()
    dated_topics = lookup_join(
        activity_topics, activity_months, ["activity_id"], "inner"
    )
    return dated_topics.groupBy("month_start", topic_column).agg(
        count("*").alias("activity_count")
    )


def rank_top_topics(
    descriptors: DataFrame, activity_versions: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` topics per month, ranked by activity count."""
    valid_descriptors = exclude_corrupt_partition(descriptors).filter(
        isnotnull("descriptor_name")
    )
    counts = count_monthly_topics(
        valid_descriptors, "descriptor_name", activity_versions
    )
    order_by = [desc("activity_count"), "descriptor_name"]
    top_topics = top_per_group(counts, ["month_start"], order_by, top_n, "rang")
    return top_topics.select("month_start", "rang", "descriptor_name", "activity_count")


def estimate_frequent_topics(descriptors: DataFrame) -> DataFrame:
    """Estimate which topics reach 1% of a year's descriptor rows, using one top-k sketch per year."""
    max_topics = int(1 / _MIN_FREQUENT_SHARE) + 1
    top_k = expr(f"approx_top_k(descriptor_name, {max_topics}, {_SKETCH_COUNTERS})")
    yearly_top_k = (
        descriptors.filter(isnotnull("descriptor_name"))
        .groupBy("folder_year")
        .agg(top_k.alias("leaders"), count("*").alias("year_rows"))
    )
    estimates = yearly_top_k.select(
        "folder_year",
        inline("leaders").alias("descriptor_name", "approx_rows"),
        "year_rows",
    )
    return estimates.filter(
        col("approx_rows") >= _MIN_FREQUENT_SHARE * col("year_rows")
    )


def rank_members(activity_versions: DataFrame) -> DataFrame:
    """Rank members by activity count within each legislative term."""
    activities = current_activities(
        activity_versions, "wahlperiode", "person_id", "aktivitaetsart", "datum"
    )
    member_stats = (
        activities.dropna(subset=["wahlperiode", "person_id"])
        .groupBy("wahlperiode", "person_id")
        .agg(
            count("*").alias("activity_count"),
            count_distinct("aktivitaetsart").alias("kind_count"),
            count_distinct(trunc("datum", "month")).alias("active_months"),
            F.min("datum").alias("first_date"),
            F.max("datum").alias("last_date"),
        )
    )
    return rank_by_count(member_stats, ["wahlperiode"], "activity_count", "rang")


def summarize_originators_by_month(activity_versions: DataFrame) -> DataFrame:
    """Count activities, joint activities and distinct people per month and originator.

    An activity is joint if its document has multiple originators. It counts once for each of them.
    """
    activities = current_activities(activity_versions, "datum", "person_id", "urheber")
    activity_originators = activities.filter(isnotnull("datum")).select(
        trunc("datum", "month").alias("month_start"),
        "person_id",
        array_distinct(array_compact("urheber")).alias("originators"),
    )
    return (
        activity_originators.withColumn("joint", size("originators") > 1)
        .withColumn("urheber", explode("originators"))
        .groupBy("month_start", "urheber")
        .agg(
            count("*").alias("activity_count"),
            count_if("joint").alias("joint_count"),
            count_distinct("person_id").alias("person_count"),
        )
    )


def build_procedure_timelines(
    procedures: DataFrame, activity_versions: DataFrame
) -> DataFrame:
    """Compute each procedure's activity count, participant count, duration and longest gap."""
    activities = current_activities(activity_versions, "person_id", "datum")
    procedure_activities = lookup_join(
        _procedure_links(procedures).distinct(), activities, ["activity_id"]
    )
    # The collected set is bounded by the number of calendar days, regardless of activity count.
    timelines = procedure_activities.groupBy("procedure_id").agg(
        count("*").alias("activity_count"),
        count_distinct("person_id").alias("person_count"),
        sort_array(collect_set("datum")).alias("days"),
    )
    first_date = array_min("days")
    last_date = array_max("days")
    return timelines.withColumns(
        {
            "first_date": first_date,
            "last_date": last_date,
            "duration_days": datediff(last_date, first_date),
            "longest_pause_days": _max_gap_days(col("days")),
        }
    ).drop("days")


def cluster_procedures(procedures: DataFrame) -> DataFrame:
    """Cluster procedures into connected components linked by shared activities."""
    components = connected_components(
        _procedure_links(procedures), "procedure_id", "activity_id"
    )
    return components.toDF("procedure_id", "cluster_id", "cluster_size")


def _procedure_links(procedures: DataFrame) -> DataFrame:
    valid_links = exclude_corrupt_partition(procedures).filter(
        isnotnull("procedure_id")
    )
    return valid_links.select("procedure_id", "activity_id")


def _max_gap_days(dates: Column) -> Column:
    """Return the largest gap in days between consecutive sorted dates, or 0 for a single date."""
    gaps = transform(
        dates, lambda day, i: datediff(day, coalesce(get(dates, i - 1), day))
    )
    return array_max(gaps)
