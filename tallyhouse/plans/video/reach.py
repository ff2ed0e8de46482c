"""Estimate reach and view quantiles using small mergeable sketches to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from tallyhouse.functions.times import utc_month
from tallyhouse.plans.video.metrics import current_videos

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14
# Limits the relative rank error of each quantile to 1/2000.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_reach(fetches: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall rollups.
    """
    monthly_sketches = (
        fetches.filter(isnotnull("published_at"))
        .groupBy(utc_month("published_at").alias("month_start"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("video_id", _LOG2_REGISTERS).alias("videos"),
            hll_sketch_agg("channel_id", _LOG2_REGISTERS).alias("channels"),
        )
    )
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("videos")).alias("approx_videos"),
            hll_sketch_estimate(hll_union_agg("channels")).alias("approx_channels"),
        )
    )


def estimate_view_quantiles(fetches: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of current view counts per publication month."""
    videos = current_videos(fetches, "published_at", "view_count").dropna()
    quantiles = percentile_approx(
        "view_count", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return videos.groupBy(utc_month("published_at").alias("month_start")).agg(
        count("*").alias("video_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )
