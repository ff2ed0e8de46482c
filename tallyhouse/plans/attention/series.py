"""Monthly time series of parliamentary and video activity, with trend metrics.

The series has one row per calendar month, so unpartitioned windows are safe at any scale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lag,
    log1p,
    trunc,
)

from tallyhouse.functions.numbers import percent, rounded
from tallyhouse.functions.times import utc_month
from tallyhouse.plans.parliament.consolidate import current_activities
from tallyhouse.plans.video.metrics import (
    TOTAL_ALIASES,
    current_videos,
    compute_period_metrics,
)
from tallyhouse.sources.tables import Table, columns_of_type

_COUNT_COLUMNS = (
    "activity_count",
    "active_person_count",
    "activity_type_count",
    "video_count",
)

# Maps each source's column prefix to the count column its index is computed from.
_INDEX_SOURCE_COLUMNS = {"bundestag": "activity_count", "youtube": "video_count"}

ACTIVITY_SERIES = Table(
    "political_activity_series",
    {
        "month_start": "date",
        **columns_of_type("bigint", *_COUNT_COLUMNS, *TOTAL_ALIASES.values()),
        "avg_engagement_rate": "double",
        **columns_of_type(
            "double",
            "bundestag_activity_index",
            "youtube_activity_index",
            "log_video_count",
        ),
    },
)


def monthly_series(activities: DataFrame, video_fetches: DataFrame) -> DataFrame:
    """Aggregate and join current activities and videos by month. Index 100 is the monthly mean."""
    monthly_activities = (
        current_activities(activities, "datum", "person_id", "aktivitaetsart")
        .filter(isnotnull("datum"))
        .groupBy(trunc("datum", "month").alias("month_start"))
        .agg(
            count("*").alias("activity_count"),
            count_distinct("person_id").alias("active_person_count"),
            count_distinct("aktivitaetsart").alias("activity_type_count"),
        )
    )
    videos = current_videos(video_fetches, "published_at", *TOTAL_ALIASES).filter(
        isnotnull("published_at")
    )
    monthly_videos = compute_period_metrics(
        videos, utc_month("published_at").alias("month_start")
    )
    joined = monthly_activities.join(monthly_videos, "month_start", "full").fillna(
        0, list(_COUNT_COLUMNS)
    )
    indices = {
        f"{source}_activity_index": percent(
            count_column, avg(count_column).over(Window.partitionBy())
        )
        for source, count_column in _INDEX_SOURCE_COLUMNS.items()
    }
    indexed = joined.withColumns({**indices, "log_video_count": log1p("video_count")})
    return indexed.select(*ACTIVITY_SERIES.columns)


def monthly_change(series: DataFrame) -> DataFrame:
    """Return both indices and their change from the previous month present in the series."""
    month_window = Window.orderBy("month_start")
    return _select_indices_with_metric(
        series, "change", lambda index: index - lag(index).over(month_window)
    )


def moving_average(series: DataFrame, months: int = 3) -> DataFrame:
    """Return both indices and their trailing average over up to ``months`` rows."""
    trailing_window = Window.orderBy("month_start").rowsBetween(
        1 - months, Window.currentRow
    )
    return _select_indices_with_metric(
        series, f"{months}m_avg", lambda index: avg(index).over(trailing_window)
    )


def top_months_by_activities(series: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top months by activity count."""
    return _top_months(series, "bundestag", limit, "active_person_count")


def top_months_by_videos(series: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top months by video count, with their view, like and comment totals."""
    return _top_months(series, "youtube", limit, *TOTAL_ALIASES.values())


def _select_indices_with_metric(
    series: DataFrame, suffix: str, metric_fn: Callable[[Column], Column]
) -> DataFrame:
    columns = []
    for source in _INDEX_SOURCE_COLUMNS:
        index = col(f"{source}_activity_index")
        columns.append(rounded(index).alias(f"{source}_index"))
        columns.append(rounded(metric_fn(index)).alias(f"{source}_{suffix}"))
    return series.select("month_start", *columns).orderBy("month_start")


def _top_months(
    series: DataFrame, source: str, limit: int, *extra_columns: str
) -> DataFrame:
    index_column = f"{source}_activity_index"
    count_column = _INDEX_SOURCE_COLUMNS[source]
    months = series.select(
        "month_start",
        rounded(index_column).alias(index_column),
        count_column,
        *extra_columns,
    )
    return months.orderBy(desc(count_column), "month_start").limit(limit)
