"""Streaming jobs over raw video batches and the fetches in the cleaned layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.times import MICROS_PER_MINUTE, micros_between, utc_date
from tallyhouse.plans.video import batches
from tallyhouse.plans.video.batches import (
    APPEND_KEY,
    CLEANED_VIDEOS,
    ITEM_KEY,
    LOOKBACK_MINUTES,
    PAGE_SIZE,
    POLL_MINUTES,
)
from tallyhouse.plans.video.jobs import CHANNEL_SUMMARY
from tallyhouse.plans.video.metrics import (
    CHANNEL_KEY,
    FETCH_ORDER,
    TOTAL_ALIASES,
    current_videos,
)
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.raw import read_empty_video_batches, stream_video_batches
from tallyhouse.sources.serving import ServingStore
from tallyhouse.sources.tables import Table, columns_of_type
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    StreamReport,
    get_checkpoint_path,
    process_available_batches,
    merge_available_batches,
    aggregate_stream_by_key,
)
from tallyhouse.streaming.totals import read_totals, revise_totals, open_totals_table
from tallyhouse.workspace import cached, materialize

# Columns stored from each video's latest fetch; the first two break ties on fetch time.
_LATEST_FETCH_COLUMNS = (*ITEM_KEY, "channel_id", "view_count")

VIDEO_REGISTER = Table(
    "video_register",
    {
        "video_id": "string",
        **columns_of_type("timestamp", "first_fetched_at", "last_fetched_at"),
        "fetch_count": "bigint",
        **{name: CLEANED_VIDEOS.columns[name] for name in _LATEST_FETCH_COLUMNS},
    },
)

POLL_WINDOWS = Table(
    "poll_windows",
    {
        **columns_of_type("timestamp", "window_start", "window_end"),
        **columns_of_type("bigint", "video_count", "overlap_count"),
    },
)


def follow_video_batches(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    store: ServingStore | None = None,
) -> DataFrame:
    """Validate new raw batches, append them to the cleaned layer and republish the channel summary.

    Rejected batches, including empty files, are reported per micro-batch and do not fail the
    stream. If ``store`` is given, the summary is written to it at the end of the run.
    """
    lake = Lake(spark, output)
    videos = _open_latest_fetches_table(spark, output, "channel_videos", *CHANNEL_KEY)
    totals = open_totals_table(
        spark, output, "channel_totals", columns_of_type("string", *CHANNEL_KEY)
    )
    rejection_report = StreamReport(lake, "video_stream", "rejected_batches")

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with cached(batches.validate_batches(batch_df)) as validated_df:
            rejection_report.add(batches.rejected_batches(validated_df), micro_batch_id)
            accepted_df = batches.extract_accepted_videos(validated_df)
            if accepted_df.isEmpty():
                return
            run_concurrently(
                spark,
                partial(lake.append_missing, CLEANED_VIDEOS, accepted_df, APPEND_KEY),
                partial(
                    revise_totals,
                    videos,
                    totals,
                    CHANNEL_KEY,
                    accepted_df,
                    micro_batch_id,
                ),
            )
        lake.overwrite(CHANNEL_SUMMARY, read_totals(totals, hidden_as_zero=True))

    process_available_batches(
        stream_video_batches(spark, landing, files_per_batch),
        get_checkpoint_path(totals),
        process_batch,
    )
    empty_batches_df = batches.validate_batches(
        read_empty_video_batches(spark, landing)
    )
    rejection_report.add_empty_files(batches.rejected_batches(empty_batches_df))
    summary_df = read_totals(totals, hidden_as_zero=True)
    if store:
        store.overwrite(CHANNEL_SUMMARY, materialize(summary_df, CHANNEL_SUMMARY))
    return summary_df


def follow_daily_totals(
    spark: SparkSession,
    cleaned: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update totals per publication date from new fetches in the cleaned layer."""
    videos = _open_latest_fetches_table(spark, output, "daily_videos", "published_at")
    totals = open_totals_table(
        spark, output, "daily_totals", {"published_date": "date"}
    )
    published_date = utc_date("published_at").alias("published_date")
    fetches_df = Lake(spark, cleaned).stream(CLEANED_VIDEOS, files_per_batch)
    update_totals = partial(revise_totals, videos, totals, [published_date])
    process_available_batches(
        fetches_df.select(*videos.table.columns),
        get_checkpoint_path(totals),
        update_totals,
    )
    return read_totals(totals)


def follow_video_register(
    spark: SparkSession,
    cleaned: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each video's first and last fetch times, distinct fetch count and latest metrics.

    Only the count needs deduplication, so only fetch keys are shuffled to the state store.
    Timestamps and metrics are aggregated per video on the map side.
    """
    register = MergeTable(spark, output, VIDEO_REGISTER, ["video_id"], _merge_entries)
    fetches_df = Lake(spark, cleaned).stream(CLEANED_VIDEOS, files_per_batch)
    new_fetches_df = aggregate_stream_by_key(
        fetches_df, ["video_id", "fetched_at"]
    ).filter("is_new")
    counts_df = new_fetches_df.select("video_id", lit(1).alias("fetch_count"))
    metrics_df = fetches_df.select(
        "video_id",
        col("fetched_at").alias("first_fetched_at"),
        col("fetched_at").alias("last_fetched_at"),
        lit(0).alias("fetch_count"),
        *_LATEST_FETCH_COLUMNS,
    )
    merge_available_batches(
        metrics_df.unionByName(counts_df, allowMissingColumns=True), register
    )
    return register.read().drop(*ITEM_KEY)


def follow_poll_windows(
    spark: SparkSession,
    cleaned: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count videos published in each poll's lookback window and its overlap with the previous one.

    A window is flagged ``over_limit`` if its video count exceeds the search page size.
    """
    windows = MergeTable(spark, output, POLL_WINDOWS, ["window_end"], _merge_windows)
    overlap_minutes = LOOKBACK_MINUTES - POLL_MINUTES
    window = F.window(
        "published_at",
        windowDuration=f"{LOOKBACK_MINUTES} minutes",
        slideDuration=f"{POLL_MINUTES} minutes",
        startTime=f"{POLL_MINUTES - overlap_minutes} minutes",
    )
    in_overlap = (
        micros_between("window.start", "published_at")
        < overlap_minutes * MICROS_PER_MINUTE
    )
    # Count a video once per window and once per overlap, even if its publication time changes.
    window_parts = when(in_overlap, lit(["window", "overlap"])).otherwise(
        lit(["window"])
    )
    memberships_df = (
        Lake(spark, cleaned)
        .stream(CLEANED_VIDEOS, files_per_batch)
        .select("video_id", "published_at", window)
        .select(
            "video_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            explode(window_parts).alias("part"),
        )
    )
    new_memberships_df = aggregate_stream_by_key(
        memberships_df, memberships_df.columns
    ).filter("is_new")
    counts_df = new_memberships_df.withColumns(
        {
            "video_count": (col("part") == "window").cast("int"),
            "overlap_count": (col("part") == "overlap").cast("int"),
        }
    )
    merge_available_batches(counts_df, windows)
    return windows.read().withColumn("over_limit", col("video_count") > PAGE_SIZE)


def _open_latest_fetches_table(
    spark: SparkSession, root: str, name: str, *extra_columns: str
) -> MergeTable:
    """Open a table of each video's latest fetch, which is its current contribution to the totals."""
    columns = ("video_id", *FETCH_ORDER, *TOTAL_ALIASES, *extra_columns)
    table = Table(name, {column: CLEANED_VIDEOS.columns[column] for column in columns})
    return MergeTable(spark, root, table, ["video_id"], current_videos)


def _merge_entries(entries: DataFrame) -> DataFrame:
    merged_df = entries.groupBy("video_id").agg(
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.sum("fetch_count").alias("fetch_count"),
        F.max(struct("last_fetched_at", *_LATEST_FETCH_COLUMNS)).alias("latest"),
    )
    return merged_df.select("*", "latest.*").drop("latest")


def _merge_windows(entries: DataFrame) -> DataFrame:
    return entries.groupBy("window_start", "window_end").agg(
        F.sum("video_count").alias("video_count"),
        F.sum("overlap_count").alias("overlap_count"),
    )
