"""Topic and party mentions in video titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    isnotnull,
    sequence,
)

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.functions.times import parse_dotted_day, utc_date, utc_month
from tallyhouse.operators.phrases import normalise_phrase, find_phrases
from tallyhouse.plans.federal.results import NATION, PARTY, SECOND_VOTE
from tallyhouse.plans.parliament.analysis import count_monthly_topics
from tallyhouse.plans.parliament.consolidate import exclude_corrupt_partition
from tallyhouse.plans.video.metrics import current_videos
from tallyhouse.workspace import materialize


def topic_attention(
    descriptors: DataFrame, activities: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count parliamentary activities and videos with a title mention, per topic and month."""
    valid_descriptors = exclude_corrupt_partition(descriptors)
    topics = valid_descriptors.select(
        "activity_id", evaluate_once(normalise_phrase("descriptor_name")).alias("topic")
    )
    phrases = (
        valid_descriptors.select("descriptor_name")
        .distinct()
        .select(normalise_phrase("descriptor_name"))
    )
    dictionary = materialize(phrases.toDF("topic"), "topics").filter(col("topic") != "")

    titles = (
        current_videos(snapshots, "title", "published_at")
        .filter(isnotnull("published_at"))
        .select("video_id", utc_month("published_at").alias("month_start"), "title")
    )
    video_counts = (
        find_phrases(titles, "title", dictionary, "topic")
        .groupBy("month_start", "topic")
        .agg(count("*").alias("video_count"))
    )
    activity_counts = count_monthly_topics(
        topics.filter(col("topic") != ""), "topic", activities
    )
    joined = activity_counts.join(
        video_counts, ["month_start", "topic"], "full"
    ).fillna(0)
    return joined.select("topic", "month_start", "activity_count", "video_count")


def party_attention(
    results: DataFrame, snapshots: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Join each party's national second votes to metrics of pre-election videos that mention it."""
    party_key = ["wahljahr", "partei"]
    parties = materialize(_national_parties(results), "parties")
    campaign_days = sequence(
        date_sub("polling_day", lookback_days), date_sub("polling_day", 1)
    )
    party_days = parties.select(
        *party_key, "phrase", explode(campaign_days).alias("day")
    )

    videos = (
        current_videos(snapshots, "title", "channel_id", "published_at", "view_count")
        .withColumn("day", utc_date("published_at"))
        .drop("published_at")
        .join(party_days, "day", "left_semi")
    )
    video_metrics = (
        find_phrases(videos, "title", parties, "phrase")
        .join(party_days, ["phrase", "day"])
        .groupBy(*party_key)
        .agg(
            count("*").alias("video_count"),
            count_distinct("channel_id").alias("channel_count"),
            F.sum("view_count").alias("total_views"),
        )
    )
    joined = parties.select(*party_key, "zweitstimmen").join(
        video_metrics, party_key, "left"
    )
    return joined.fillna(0, ["video_count", "channel_count", "total_views"])


def _national_parties(results: DataFrame) -> DataFrame:
    national_second_votes = results.filter(
        (col("gebietsart") == NATION)
        & (col("gruppenart") == PARTY)
        & (col("stimme") == SECOND_VOTE)
        & isnotnull("gruppenname")
    ).withColumnsRenamed({"election_year": "wahljahr", "gruppenname": "partei"})
    parties = national_second_votes.groupBy("wahljahr", "partei").agg(
        F.max("anzahl").alias("zweitstimmen"),
        F.max(parse_dotted_day(col("wahltag"))).alias("polling_day"),
    )
    return parties.withColumn("phrase", normalise_phrase("partei"))
