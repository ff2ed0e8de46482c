"""Video queries over a directory of input tables. Published output goes to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.video import batches, history, jobs, metrics, reach
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.raw import read_video_batches
from tallyhouse.sources.serving import get_default_store
from tallyhouse.sources.tables import VIDEO_BATCHES, VIDEO_SNAPSHOTS
from tallyhouse.workspace import create_scratch_folder


def video_batch_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw batch's validation result: accepted or the first failed rule."""
    raw = Lake(spark, data_dir).path(VIDEO_BATCHES.name)
    return batches.build_validation_report(
        batches.validate_batches(read_video_batches(spark, raw))
    )


def video_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication time ranges that each feed's polls never covered."""
    raw = Lake(spark, data_dir).path(VIDEO_BATCHES.name)
    return batches.find_feed_gaps(read_video_batches(spark, raw))


def video_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of polls, rejections, full pages and fetched videos per feed."""
    raw = Lake(spark, data_dir).path(VIDEO_BATCHES.name)
    return batches.summarize_feed_health(
        batches.validate_batches(read_video_batches(spark, raw))
    )


def video_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw batches and return the current videos with their merge actions."""
    raw = Lake(spark, data_dir).path(VIDEO_BATCHES.name)
    merged_df = jobs.merge_video_batches(
        spark, raw, data_dir, create_scratch_folder(spark, "video")
    )
    return merged_df.select(*VIDEO_SNAPSHOTS.columns, "action")


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish video, view, like and comment totals per channel to the lake and serving store."""
    output = create_scratch_folder(spark, "video")
    return jobs.publish_channel_summary(
        spark, data_dir, output, get_default_store(spark)
    )


def video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's current metrics, including engagement rate and publication date."""
    return jobs.publish_video_metrics(
        spark, data_dir, create_scratch_folder(spark, "video")
    )


def channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, mean views and mean engagement per channel."""
    return jobs.publish_channel_metrics(
        spark, data_dir, create_scratch_folder(spark, "video")
    )


def daily_video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and mean engagement per publication date, sorted by date."""
    daily_df = jobs.publish_daily_metrics(
        spark, data_dir, create_scratch_folder(spark, "video")
    )
    return daily_df.orderBy("published_date")


def video_metrics_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the video, channel and daily tables and return their grand totals."""
    return jobs.publish_video_tables(
        spark, data_dir, create_scratch_folder(spark, "video")
    )


def top_channels_per_month(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each month's most viewed channels and their share of monthly views."""
    return metrics.rank_monthly_top_channels(
        read_table(spark, data_dir, VIDEO_SNAPSHOTS), places
    )


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view growth between consecutive fetches."""
    return history.compute_view_growth(read_table(spark, data_dir, VIDEO_SNAPSHOTS))


def channel_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's titles with their validity periods."""
    return history.build_title_history(read_table(spark, data_dir, VIDEO_SNAPSHOTS))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct videos and channels per month, per year and overall."""
    return reach.estimate_distinct_reach(read_table(spark, data_dir, VIDEO_SNAPSHOTS))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of views per month."""
    return reach.estimate_view_quantiles(read_table(spark, data_dir, VIDEO_SNAPSHOTS))


def hidden_likes_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict like counts for videos with hidden likes and for the holdout set."""
    predictions = jobs.publish_like_estimates(
        spark, data_dir, create_scratch_folder(spark, "video")
    )
    return predictions.drop("baseline_likes")
