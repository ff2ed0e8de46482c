"""Video pipeline jobs. Each is idempotent and safe to rerun at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.conform import union_with_label
from tallyhouse.operators.quality import row_counts
from tallyhouse.plans.video import batches, current, ledger, likes, metrics
from tallyhouse.plans.video.batches import CLEANED_VIDEOS
from tallyhouse.plans.video.metrics import CHANNEL_KEY, TOTAL_ALIASES, current_videos
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.lake import Lake, read_table
from tallyhouse.sources.raw import read_video_batches
from tallyhouse.sources.serving import ServingStore
from tallyhouse.workspace import cached, materialize

CHANNEL_SUMMARY = "channel_summary"


class RejectedBatchError(RuntimeError):
    """Raised when a raw batch fails validation in strict mode."""


def ingest_video_batches(
    spark: SparkSession, raw: str, cleaned: str, strict: bool = False
) -> DataFrame:
    """Append valid raw batches to the cleaned layer and report rejected ones.

    Returns the full cleaned layer. Previously processed files are skipped, and no item is appended
    twice. With ``strict``, any batch rejected in this run fails the job before anything is
    appended.
    """
    lake = Lake(spark, cleaned)
    pending_df = ledger.filter_pending_batches(lake, read_video_batches(spark, raw))
    with cached(batches.validate_batches(pending_df)) as validated_df:
        results_df = ledger.get_latest_validation_results(lake, validated_df)
        lake.report(
            CLEANED_VIDEOS.name, rejected_batches=batches.rejected_batches(results_df)
        )
        if strict and (rejected := batches.rejected_batches(validated_df).first()):
            path = rejected.file or raw
            raise RejectedBatchError(
                f"batch {rejected.batch_id} was rejected: {rejected.verdict} ({path})"
            )
        lake.append_missing(
            CLEANED_VIDEOS,
            batches.extract_accepted_videos(validated_df),
            batches.APPEND_KEY,
        )
        ledger.record_batches(lake, validated_df)
    return lake.read(CLEANED_VIDEOS)


def publish_channel_summary(
    spark: SparkSession,
    cleaned: str,
    output: str,
    store: ServingStore,
    history: str | None = None,
) -> DataFrame:
    """Rebuild the channel summary in the lake and in the serving store.

    ``history`` is an optional path to older cleaned-layer data, which is read in place.
    """
    fetches = read_table(spark, cleaned, CLEANED_VIDEOS)
    if history:
        fetches = fetches.unionByName(read_table(spark, history, CLEANED_VIDEOS))
    summary = metrics.summarize_by_channel(
        current_videos(fetches, *CHANNEL_KEY, *TOTAL_ALIASES)
    )
    published_df = Lake(spark, output).overwrite(CHANNEL_SUMMARY, summary)
    store.overwrite(CHANNEL_SUMMARY, published_df)
    return published_df


def refresh_channels(
    spark: SparkSession,
    raw: str,
    cleaned: str,
    output: str,
    store: ServingStore,
    history: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the scheduled video job: validate and append new batches, then republish the summary.

    ``raw`` is a single new file or a directory. With ``strict``, a rejected batch fails the job.
    """
    ingest_video_batches(spark, raw, cleaned, strict)
    return publish_channel_summary(spark, cleaned, output, store, history)


def merge_video_batches(
    spark: SparkSession, raw: str, cleaned: str, output: str
) -> DataFrame:
    """Upsert raw batches into the current videos table, writing only new or updated rows.

    The first run initializes the table from the cleaned layer. Returns every current video with
    its merge ``action`` for this run.
    """
    table = current.open_current_video_table(spark, output)

    def validate_and_stage() -> DataFrame:
        with cached(
            batches.validate_batches(read_video_batches(spark, raw))
        ) as validated_df:
            rejected_df = batches.rejected_batches(validated_df)
            Lake(spark, output).report(table.table.name, rejected_batches=rejected_df)
            return materialize(
                current_videos(batches.extract_accepted_videos(validated_df)),
                "candidates",
            )

    def initialize_table() -> None:
        if table.last_version() is None:
            lake = Lake(spark, cleaned)
            size = Location(spark, lake.path(CLEANED_VIDEOS.name)).size()
            table.replace(
                current_videos(lake.read(CLEANED_VIDEOS)),
                version=0,
                expected_bytes=size,
            )

    source_df, _ = run_concurrently(spark, validate_and_stage, initialize_table)
    version = table.last_version() + 1
    target_df = table.unmerged(before=version, near=source_df)
    classified_df = materialize(
        current.classify_merge_actions(source_df, target_df), "actions"
    )
    table.upsert(classified_df.filter(col("action") != current.STALE), version)
    return current.with_merge_actions(table.read(), classified_df)


def publish_video_metrics(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Publish each video's current metrics and report the input and output row counts."""
    lake = Lake(spark, output)
    fetches = read_table(spark, cleaned, CLEANED_VIDEOS)
    published_df = lake.overwrite(
        "video_metrics", metrics.compute_video_metrics(fetches)
    )
    counts = {"read": row_counts(fetches), "written": row_counts(published_df)}
    lake.report("video_metrics", rows=union_with_label(counts, "side"))
    return published_df


def publish_channel_metrics(
    spark: SparkSession, cleaned: str, output: str
) -> DataFrame:
    """Publish totals, mean views and mean engagement per channel."""
    videos = current_videos(
        read_table(spark, cleaned, CLEANED_VIDEOS), *CHANNEL_KEY, *TOTAL_ALIASES
    )
    return Lake(spark, output).overwrite(
        "channel_metrics", metrics.compute_channel_metrics(videos)
    )


def publish_daily_metrics(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Publish totals and mean engagement per publication date."""
    videos = current_videos(
        read_table(spark, cleaned, CLEANED_VIDEOS), "published_at", *TOTAL_ALIASES
    )
    return Lake(spark, output).overwrite(
        "daily_video_metrics", metrics.compute_daily_metrics(videos)
    )


def publish_video_tables(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Publish the video, channel and daily metrics from a single deduplication pass.

    Returns the row count and grand totals of each published table. The totals must reconcile.
    """
    lake = Lake(spark, output)
    videos = publish_video_metrics(spark, cleaned, output)
    channel_metrics, daily_metrics = run_concurrently(
        spark,
        lambda: lake.overwrite(
            "channel_metrics", metrics.compute_channel_metrics(videos)
        ),
        lambda: lake.overwrite(
            "daily_video_metrics", metrics.compute_daily_metrics(videos)
        ),
    )
    tables = {
        "video_metrics": videos.withColumnsRenamed(TOTAL_ALIASES).withColumn(
            "video_count", lit(1)
        ),
        "channel_metrics": channel_metrics,
        "daily_video_metrics": daily_metrics,
    }
    totals = [
        sum_or_zero(name).alias(name)
        for name in ("video_count", *TOTAL_ALIASES.values())
    ]
    return union_with_label(
        {
            name: df.agg(count("*").alias("row_count"), *totals)
            for name, df in tables.items()
        }
    )


def publish_like_estimates(spark: SparkSession, cleaned: str, output: str) -> DataFrame:
    """Publish estimates of hidden like counts and report the model and baseline holdout errors."""
    lake = Lake(spark, output)
    predictions = likes.predict_likes(read_table(spark, cleaned, CLEANED_VIDEOS))
    published_df = lake.overwrite("like_estimates", predictions)
    lake.report("like_estimates", held_out_error=likes.held_out_error(published_df))
    return published_df
