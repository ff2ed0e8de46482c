"""Validate raw video search batches, extract typed rows and monitor feed health."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.functions.evaluation import first_match
from tallyhouse.functions.numbers import parse_integer
from tallyhouse.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    parse_instant,
    utc_date,
)
from tallyhouse.operators.documents import list_length, parse_documents
from tallyhouse.operators.sequences import with_previous
from tallyhouse.sources.tables import VIDEO_SNAPSHOTS, Table, columns_of_type

# Each feed is polled every 30 minutes for up to 50 videos from the last 35 minutes.
POLL_MINUTES = 30
LOOKBACK_MINUTES = 35
PAGE_SIZE = 50

ACCEPTED = "accepted"

# The cleaned layer. Rows that predate batch numbering have no batch_id or item_no.
CLEANED_VIDEOS = Table(
    VIDEO_SNAPSHOTS.name,
    {**VIDEO_SNAPSHOTS.columns, "batch_id": "bigint", "item_no": "int"},
)
ITEM_KEY = ("batch_id", "item_no")
# The timestamp comes first so an append only checks files in its own time range for duplicates.
APPEND_KEY = ("fetched_at", *ITEM_KEY)

VALIDATION_COLUMNS = {
    **columns_of_type("bigint", "batch_id", "item_count", "null_ids", "negative_views"),
    "verdict": "string",
}

BATCH_SCHEMA = """struct<items: array<struct<
    id: string,
    snippet: struct<title: string, channelId: string, channelTitle: string, publishedAt: string>,
    statistics: struct<viewCount: string, likeCount: string, commentCount: string>
>>>"""


def validate_batches(batches: DataFrame) -> DataFrame:
    """Parse each batch and set ``verdict`` to ``accepted`` or the first failed validation rule.

    All rules are row-level checks, so validation needs no shuffle.
    """
    items = col("document.items")
    parsed_df = parse_documents(batches, BATCH_SCHEMA).withColumns(
        {
            "item_count": list_length(items).cast("bigint"),
            "null_ids": _count(items, lambda item: item["id"].isNull()),
            "negative_views": _count(
                items, lambda item: _parse_statistic(item, "viewCount") < 0
            ),
        }
    )
    rules = {
        "unreadable": isnull("document"),
        "empty": col("item_count") == 0,
        "null_id": col("null_ids") > 0,
        "negative_views": col("negative_views") > 0,
    }
    return parsed_df.withColumn("verdict", first_match(rules, ACCEPTED))


def build_validation_report(validated_df: DataFrame) -> DataFrame:
    """Return each batch's validation result and supporting counts."""
    return validated_df.select(*VALIDATION_COLUMNS)


def rejected_batches(validated_df: DataFrame) -> DataFrame:
    """Return the batches that failed validation, with the rejection reason and source file."""
    return validated_df.select(*VALIDATION_COLUMNS, "file").filter(
        col("verdict") != ACCEPTED
    )


def extract_accepted_videos(validated_df: DataFrame) -> DataFrame:
    """Explode accepted batches into typed rows for the cleaned layer, without deduplicating."""
    items = when(col("verdict") == ACCEPTED, col("document.items"))
    item = col("item")
    return validated_df.select("*", posexplode(items).alias("item_no", "item")).select(
        item["id"].alias("video_id"),
        item["snippet"]["title"].alias("title"),
        item["snippet"]["channelId"].alias("channel_id"),
        item["snippet"]["channelTitle"].alias("channel_title"),
        parse_instant(item["snippet"]["publishedAt"]).alias("published_at"),
        _parse_statistic(item, "viewCount").alias("view_count"),
        _parse_statistic(item, "likeCount").alias("like_count"),
        _parse_statistic(item, "commentCount").alias("comment_count"),
        "fetched_at",
        "batch_id",
        "item_no",
    )


def find_feed_gaps(batches: DataFrame) -> DataFrame:
    """Find gaps between a feed's successful polls that the lookback window does not cover."""
    successful_polls = parse_documents(
        batches, "struct<items: array<struct<id: string>>>"
    ).filter(col("document.items").isNotNull())
    polls = successful_polls.select("feed_id", "fetched_at").distinct()
    lookback_start = unix_micros("fetched_at") - LOOKBACK_MINUTES * MICROS_PER_MINUTE
    gaps = with_previous(polls, ["feed_id"], "fetched_at").select(
        "feed_id",
        col("previous.fetched_at").alias("gap_start"),
        timestamp_micros(lookback_start).alias("gap_end"),
    )
    duration = micros_between("gap_start", "gap_end")
    return gaps.filter(duration > 0).withColumn(
        "gap_seconds", floor(duration / MICROS_PER_SECOND)
    )


def summarize_feed_health(validated_df: DataFrame) -> DataFrame:
    """Count polls, rejections, full pages, accepted items and distinct videos per feed and UTC day.

    A full page may be truncated. Items in excess of the distinct video count are redundant fetches.
    """
    is_accepted = col("verdict") == ACCEPTED
    video_ids = posexplode_outer(when(is_accepted, col("document.items.id")))
    # Count each poll once, using its first item or, if it was rejected, its only row.
    is_first_row = coalesce("item_no", lit(0)) == 0
    return (
        validated_df.select("*", video_ids.alias("item_no", "video_id"))
        .groupBy("feed_id", utc_date("fetched_at").alias("poll_date"))
        .agg(
            count_if(is_first_row).alias("poll_count"),
            count_if(~is_accepted).alias("rejected_polls"),
            count_if(is_first_row & (col("item_count") >= PAGE_SIZE)).alias(
                "full_pages"
            ),
            count("video_id").alias("accepted_items"),
            count_distinct("video_id").alias("video_count"),
        )
    )


def _parse_statistic(item: Column, name: str) -> Column:
    return parse_integer(item["statistics"][name])


def _count(items: Column, condition: Callable[[Column], Column]) -> Column:
    return list_length(F.filter(items, condition)).cast("bigint")
