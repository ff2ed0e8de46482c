"""Current video metrics and their aggregates by channel, day and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, when

from tallyhouse.functions.numbers import percent, sum_or_zero
from tallyhouse.functions.times import utc_date, utc_month
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.ranking import top_per_group

CHANNEL_KEY = ("channel_id", "channel_title")

# Maps each count column to the alias of its sum.
TOTAL_ALIASES = {
    "view_count": "total_views",
    "like_count": "total_likes",
    "comment_count": "total_comments",
}

# Ties on fetched_at are broken by the highest batch_id, then the highest item_no.
FETCH_ORDER = ("fetched_at", "batch_id", "item_no")


def current_videos(fetches: DataFrame, *columns: str) -> DataFrame:
    """Return each video's latest fetch. Pass ``columns`` to prune the rest before the shuffle."""
    order_by = [name for name in FETCH_ORDER if name in fetches.columns]
    if not columns:
        return latest_per_key(fetches, ["video_id"], order_by)
    projected_df = fetches.select("video_id", *order_by, *columns)
    return latest_per_key(projected_df, ["video_id"], order_by).drop(*order_by)


def engagement_rate() -> Column:
    """Return (likes + comments) / views, or null without views. Hidden counts are treated as 0."""
    likes, comments = (
        coalesce(name, lit(0.0)) for name in ("like_count", "comment_count")
    )
    return when(col("view_count") > 0, (likes + comments) / col("view_count"))


def sum_counts(hidden_as_zero: bool = False) -> list[Column]:
    """Sum views, likes and comments. All-null groups yield null, or 0 with ``hidden_as_zero``."""
    sum_fn = sum_or_zero if hidden_as_zero else F.sum
    return [sum_fn(column).alias(alias) for column, alias in TOTAL_ALIASES.items()]


def compute_video_metrics(fetches: DataFrame) -> DataFrame:
    """Return each video's current metrics, including engagement rate and publication date."""
    videos = current_videos(
        fetches, "title", *CHANNEL_KEY, "published_at", *TOTAL_ALIASES
    )
    return videos.withColumns(
        {
            "engagement_rate": engagement_rate(),
            "published_date": utc_date("published_at"),
        }
    )


def summarize_by_channel(videos: DataFrame) -> DataFrame:
    """Aggregate video counts and totals by channel ID and title for the serving store."""
    return videos.groupBy(*CHANNEL_KEY).agg(
        count("*").alias("video_count"), *sum_counts(hidden_as_zero=True)
    )


def compute_channel_metrics(videos: DataFrame) -> DataFrame:
    """Compute totals, mean views and unweighted mean engagement by channel ID and title."""
    return videos.groupBy(*CHANNEL_KEY).agg(
        count("*").alias("video_count"),
        *sum_counts(),
        avg("view_count").alias("avg_views"),
        avg(engagement_rate()).alias("avg_engagement_rate"),
    )


def compute_period_metrics(videos: DataFrame, period: Column) -> DataFrame:
    """Compute totals and unweighted mean engagement of the current videos by ``period``."""
    return videos.groupBy(period).agg(
        count("*").alias("video_count"),
        *sum_counts(),
        avg(engagement_rate()).alias("avg_engagement_rate"),
    )


def compute_daily_metrics(videos: DataFrame) -> DataFrame:
    """Compute metrics by UTC publication date. Null dates form their own group."""
    return compute_period_metrics(
        videos, utc_date("published_at").alias("published_date")
    )


def rank_monthly_top_channels(fetches: DataFrame, top_n: int) -> DataFrame:
    """Rank each month's ``top_n`` channels by views and compute their share of monthly views."""
    videos = current_videos(fetches, "channel_id", "published_at", "view_count")
    channels = (
        videos.dropna(subset=["channel_id", "published_at"])
        .groupBy(utc_month("published_at").alias("month_start"), "channel_id")
        .agg(
            count("*").alias("video_count"),
            sum_or_zero("view_count").alias("total_views"),
        )
    )
    monthly_totals = channels.groupBy("month_start").agg(
        F.sum("total_views").alias("month_views")
    )
    order_by = [desc("total_views"), "channel_id"]
    top_channels = top_per_group(channels, ["month_start"], order_by, top_n, "rang")
    return top_channels.join(monthly_totals, "month_start").select(
        "month_start",
        "rang",
        "channel_id",
        "video_count",
        "total_views",
        percent("total_views", "month_views").alias("view_share_pct"),
    )
