"""Predict hidden like counts from a video's views, comments and channel.

The model is a linear regression on ``ln(1 + likes)``. Videos published on every fifth day of the
month are held out for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from tallyhouse.functions.times import utc_date
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.regression import fit_linear
from tallyhouse.plans.video.metrics import TOTAL_ALIASES, current_videos
from tallyhouse.workspace import materialize

_HOLDOUT_INTERVAL_DAYS = 5
# ln(2^63), the upper bound for a bigint count. Clipping to it keeps predictions finite.
_MAX_LOG_COUNT = 43.7


def predict_likes(fetches: DataFrame) -> DataFrame:
    """Return model and baseline predictions for holdout videos and videos with hidden likes.

    Videos without views are excluded. The baseline is the view count multiplied by the overall
    like rate of the training set.
    """
    videos = materialize(_split_train_holdout(fetches), "viewed-videos")
    train_df = videos.filter("trains")
    like_rate = (
        train_df.select(F.sum("like_count") / F.sum("view_count")).first()[0] or 0.0
    )
    videos = videos.withColumn("baseline_likes", col("view_count") * like_rate)
    videos = _with_channel_effect(videos)

    log_likes = fit_linear(
        videos.filter("trains"), _feature_columns(), log1p("like_count")
    )
    clipped = least(greatest(log_likes, lit(0.0)), lit(_MAX_LOG_COUNT))
    return videos.filter(col("held_out") | isnull("like_count")).select(
        "video_id",
        "like_count",
        expm1(clipped).alias("predicted_likes"),
        "baseline_likes",
    )


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Compute the holdout RMSE of ``ln(1 + likes)`` (RMSLE) for the model and the baseline."""

    def rmsle(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(log1p(prediction_col) - log1p("like_count"), 2)))

    return predictions.filter(col("like_count") >= 0).agg(
        count("*").alias("held_out_videos"),
        rmsle("predicted_likes").alias("model_error"),
        rmsle("baseline_likes").alias("baseline_error"),
    )


def _split_train_holdout(fetches: DataFrame) -> DataFrame:
    videos = current_videos(fetches, "channel_id", "published_at", *TOTAL_ALIASES)
    is_holdout = (
        dayofmonth(utc_date("published_at")) % _HOLDOUT_INTERVAL_DAYS
    ).eqNullSafe(0)
    is_train = ~is_holdout & coalesce(col("like_count") >= 0, lit(False))
    viewed_df = videos.filter(col("view_count") > 0)
    return viewed_df.withColumns({"held_out": is_holdout, "trains": is_train}).drop(
        "published_at"
    )


def _with_channel_effect(videos: DataFrame) -> DataFrame:
    """Add the channel's smoothed mean residual (``habit``) and shrinkage weight (``novelty``).

    Residuals are measured against the baseline in log space, on training videos only. The encoding
    is leave-one-out to avoid target leakage, so it behaves the same in training and inference.
    """
    residual = when(col("trains"), log1p("like_count") - log1p("baseline_likes"))
    channels = (
        videos.filter(col("trains") & isnotnull("channel_id"))
        .groupBy("channel_id")
        .agg(F.sum(residual).alias("surplus"), count("*").alias("peers"))
    )
    peer_count = col("peers") - col("trains").cast("int")
    channel_effect = (col("surplus") - coalesce(residual, lit(0.0))) / (peer_count + 1)
    return lookup_join(
        videos, materialize(channels, "channel-habits"), ["channel_id"]
    ).withColumns(
        {
            "habit": coalesce(channel_effect, lit(0.0)),
            "novelty": coalesce(1 / (peer_count + 1), lit(1.0)),
        }
    )


def _feature_columns() -> list[Column]:
    log_views = log1p("view_count")
    has_comment_count = col("comment_count") >= 0
    comment_indicator = when(has_comment_count, 1.0).otherwise(0.0)
    log_comment_rate = when(
        has_comment_count, log1p("comment_count") - log_views
    ).otherwise(0.0)
    shrinkage_weight = col("novelty")
    return [
        log_views,
        log1p("baseline_likes"),
        col("habit"),
        shrinkage_weight,
        comment_indicator,
        log_comment_rate,
        # Interaction terms: comments are more informative for channels with little training data.
        comment_indicator * shrinkage_weight,
        log_comment_rate * shrinkage_weight,
    ]
