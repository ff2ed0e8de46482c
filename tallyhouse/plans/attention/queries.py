"""Attention queries over a directory of input tables. Any output is written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.attention import jobs, mentions, series
from tallyhouse.sources.exports import export_path
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.serving import get_default_store
from tallyhouse.sources.tables import (
    ACTIVITIES,
    ACTIVITY_DESCRIPTORS,
    FEDERAL_RESULTS,
    VIDEO_SNAPSHOTS,
)
from tallyhouse.workspace import create_scratch_folder


def political_activity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return monthly parliamentary and video activity with comparable indices."""
    return jobs.export_activity_series(
        spark, data_dir, create_scratch_folder(spark, "attention")
    )


def activity_series_serving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly series to CSV, load it into the serving store and return the table."""
    export_dir = create_scratch_folder(spark, "attention")
    jobs.export_activity_series(spark, data_dir, export_dir)
    csv_path = export_path(export_dir, series.ACTIVITY_SERIES.name)
    return jobs.load_series_export(spark, csv_path, get_default_store(spark))


def activity_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in both activity indices."""
    return series.monthly_change(_load_monthly_series(spark, data_dir))


def activity_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-month moving average of both activity indices."""
    return series.moving_average(_load_monthly_series(spark, data_dir))


def top_parliament_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five months with the most parliamentary activities."""
    return series.top_months_by_activities(_load_monthly_series(spark, data_dir))


def top_video_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five months with the most videos, and their reach."""
    return series.top_months_by_videos(_load_monthly_series(spark, data_dir))


def topic_video_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parliamentary activities and video title mentions per topic and month."""
    lake = Lake(spark, data_dir)
    return mentions.topic_attention(
        lake.read(ACTIVITY_DESCRIPTORS),
        lake.read(ACTIVITIES),
        lake.read(VIDEO_SNAPSHOTS),
    )


def party_video_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's votes and its video mentions in the 90 days before a federal election."""
    lake = Lake(spark, data_dir)
    return mentions.party_attention(
        lake.read(FEDERAL_RESULTS), lake.read(VIDEO_SNAPSHOTS)
    )


def _load_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return series.monthly_series(lake.read(ACTIVITIES), lake.read(VIDEO_SNAPSHOTS))
