"""The current videos table and the rules for upserting new fetches into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tallyhouse.functions.evaluation import first_match
from tallyhouse.plans.video.batches import CLEANED_VIDEOS
from tallyhouse.plans.video.metrics import current_videos
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.tables import Table

CURRENT_VIDEOS = Table("current_videos", CLEANED_VIDEOS.columns)

STALE = "stale"


def open_current_video_table(spark: SparkSession, root: str) -> MergeTable:
    """Open the table that holds each video's latest fetch."""
    return MergeTable(spark, root, CURRENT_VIDEOS, ["video_id"], current_videos)


def classify_merge_actions(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Classify each source row as ``inserted``, ``updated`` or ``stale``.

    Only a strictly newer fetch triggers an update, so a replayed or late batch is a no-op. The
    target is filtered to the source's video IDs before any shuffle.
    """
    stored_timestamps = (
        target_df.join(source_df, "video_id", "left_semi")
        .groupBy("video_id")
        .agg(F.max("fetched_at").alias("stored_at"))
    )
    rules = {
        "inserted": isnull("stored_at"),
        "updated": col("fetched_at") > col("stored_at"),
    }
    joined_df = source_df.join(stored_timestamps, "video_id", "left")
    return joined_df.withColumn("action", first_match(rules, STALE)).drop("stored_at")


def with_merge_actions(videos: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Add the merge ``action`` to each current video, defaulting to ``untouched``."""
    actions = classified_df.select("video_id", "action")
    return videos.join(actions, "video_id", "left").fillna({"action": "untouched"})
