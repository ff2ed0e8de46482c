"""Election-night forecast of vote shares in uncounted districts from the swing in counted ones.

Each party's swing is modelled by ridge regression on two features: its base-year share, and the
difference between its historical mean and that share. With two features the solution has a closed
form, so all parties are fitted in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    regr_sxy,
    try_divide,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.shares.profiles import known_shares
from tallyhouse.plans.shares.trends import EARLIER_ELECTION, LATER_ELECTION

# In squared percentage points. Coefficients stay near zero until a feature's sum of squared
# deviations over the counted districts exceeds this value.
_RIDGE_PENALTY = 20.0


def is_holdout_district() -> Column:
    """Return a predicate for the 20% of districts held out to evaluate the forecast."""
    return col("wahlkreis_id").endswith("0") | col("wahlkreis_id").endswith("5")


def predict_shares(
    shares: DataFrame,
    is_uncounted: Column,
    base_year: int = EARLIER_ELECTION,
    year: int = LATER_ELECTION,
) -> DataFrame:
    """Return ``base_share`` and ``predicted_share`` per party for the uncounted districts.

    Their ``actual_share`` in ``year`` is included if available, but is never used for training.
    """
    election_year = col("wahljahr")
    share = col("vote_share")
    features = (
        known_shares(shares.filter(election_year <= year))
        .groupBy("wahlkreis_id", "partei")
        .agg(
            F.max(when(election_year == base_year, share)).alias("base_share"),
            F.max(when(election_year == year, share)).alias("actual_share"),
            avg(when(~election_year.isin(base_year, year), share)).alias("usual_share"),
        )
        .filter(isnotnull("base_share"))
        .withColumn(
            "rebound", coalesce(col("usual_share") - col("base_share"), lit(0.0))
        )
    )
    coefficients = _fit_swings(
        features.filter(~is_uncounted & isnotnull("actual_share"))
    )
    swing = (
        col("intercept")
        + col("per_share") * col("base_share")
        + col("per_rebound") * col("rebound")
    )
    predicted = col("base_share") + coalesce(swing, lit(0.0))
    return lookup_join(features.filter(is_uncounted), coefficients, ["partei"]).select(
        "wahlkreis_id",
        "partei",
        "base_share",
        least(greatest(predicted, lit(0.0)), lit(100.0)).alias("predicted_share"),
        "actual_share",
    )


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Return the mean absolute error of the forecast and of a no-change baseline."""
    actual = col("actual_share")
    return predictions.filter(actual.isNotNull()).agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(col("predicted_share") - actual)).alias("model_error"),
        avg(F.abs(col("base_share") - actual)).alias("baseline_error"),
    )


def _fit_swings(training_data: DataFrame) -> DataFrame:
    base = col("base_share")
    rebound = col("rebound")
    swing = col("actual_share") - base
    gram_base = regr_sxy(base, base) + _RIDGE_PENALTY
    gram_rebound = regr_sxy(rebound, rebound) + _RIDGE_PENALTY
    gram_cross = regr_sxy(base, rebound)
    sxy_base = regr_sxy(swing, base)
    sxy_rebound = regr_sxy(swing, rebound)

    determinant = gram_base * gram_rebound - gram_cross * gram_cross
    base_coef = try_divide(
        sxy_base * gram_rebound - sxy_rebound * gram_cross, determinant
    )
    rebound_coef = try_divide(
        sxy_rebound * gram_base - sxy_base * gram_cross, determinant
    )
    mean_swing = F.sum(swing) / (count("*") + 1)
    intercept = mean_swing - base_coef * avg(base) - rebound_coef * avg(rebound)
    return training_data.groupBy("partei").agg(
        intercept.alias("intercept"),
        base_coef.alias("per_share"),
        rebound_coef.alias("per_rebound"),
    )
