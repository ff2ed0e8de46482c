"""Rankings and trends of party shares across districts. Values are compared before rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    covar_pop,
    desc,
    desc_nulls_last,
    isnotnull,
    lag,
    rank,
    spark_partition_id,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.functions.evaluation import first_match
from tallyhouse.functions.numbers import rounded
from tallyhouse.operators.joins import many_to_many_join
from tallyhouse.operators.ranking import top_per_group

EARLIER_ELECTION, LATER_ELECTION = 2017, 2022

# Minimum absolute change, in percentage points, for a swing to be classified as strong.
_STRONG_SWING_THRESHOLD = 5


def compute_mean_shares(shares: DataFrame) -> DataFrame:
    """Return each party's unweighted mean share per election, highest first."""
    means = _aggregate_party_means(shares, avg("vote_share"))
    ordered = means.orderBy("wahljahr", desc("mean"))
    return ordered.select("wahljahr", "partei", rounded("mean").alias("avg_vote_share"))


def compute_share_change(shares: DataFrame, year: int = LATER_ELECTION) -> DataFrame:
    """Compare each party's mean share in ``year`` with the previous election it contested."""
    means = _aggregate_party_means(
        shares.filter(col("wahljahr") <= year), avg("vote_share")
    )
    previous_mean = lag("mean").over(Window.partitionBy("partei").orderBy("wahljahr"))
    comparison = means.withColumn("previous", previous_mean).filter(
        col("wahljahr") == year
    )
    return comparison.select(
        "partei",
        "wahljahr",
        rounded("mean").alias("avg_vote_share"),
        rounded("previous").alias("previous_vote_share"),
        rounded(col("mean") - col("previous")).alias("change_pp"),
    ).orderBy(desc("change_pp"))


def rank_change(
    shares: DataFrame, earlier: int = EARLIER_ELECTION, later: int = LATER_ELECTION
) -> DataFrame:
    """Return the ranks gained, by mean share, for each party in the later election."""
    year = col("wahljahr")
    means = _aggregate_party_means(
        shares.filter(year.isin(earlier, later)), _deterministic_mean("vote_share")
    )
    rank_window = Window.partitionBy(year).orderBy(desc("mean"))
    ranked = means.withColumn("rank", rank().over(rank_window))

    def get_value(column: str, election_year: int) -> Column:
        # A null party name cannot be matched to the earlier election.
        is_matchable = isnotnull("partei") | (year == later)
        return F.max(when((year == election_year) & is_matchable, col(column)))

    party_ranks = ranked.groupBy("partei").agg(
        *[
            rounded(get_value("mean", y)).alias(f"vote_share_{y}")
            for y in (earlier, later)
        ],
        *[get_value("rank", y).alias(f"rank_{y}") for y in (earlier, later)],
        (get_value("rank", earlier) - get_value("rank", later)).alias("rank_change"),
    )
    return party_ranks.filter(isnotnull(f"rank_{later}")).orderBy(f"rank_{later}")


def rank_top_districts(shares: DataFrame, top_n: int) -> DataFrame:
    """Return each party's ``top_n`` districts by vote share per election."""
    group_cols = ["wahljahr", "partei"]
    district_cols = ["wahlkreis_id", "wahlkreis_name"]
    order_by = [desc_nulls_last("vote_share"), *map(asc_nulls_last, district_cols)]
    ranked = top_per_group(shares, group_cols, order_by, top_n, "rang")
    result = ranked.select(
        *group_cols, *district_cols, rounded("vote_share").alias("vote_share"), "rang"
    )
    return result.orderBy(*group_cols, "rang")


def classify_swings(
    shares: DataFrame, earlier: int = EARLIER_ELECTION, later: int = LATER_ELECTION
) -> DataFrame:
    """Classify each party's gain or loss per district, largest gain first.

    Duplicate rows for a party and district are each compared, so no value is dropped.
    """
    join_keys = ["partei", "wahlkreis_id"]
    year = col("wahljahr")
    share = col("vote_share")
    before = shares.filter(year == earlier).select(*join_keys, share.alias("before"))
    after = shares.filter(year == later).select(
        *join_keys, "wahlkreis_name", share.alias("after")
    )
    change = col("after") - col("before")
    rules = {
        "Starker Gewinn": change >= _STRONG_SWING_THRESHOLD,
        "Leichter Gewinn": change > 0,
        "Starker Verlust": change <= -_STRONG_SWING_THRESHOLD,
        "Leichter Verlust": change < 0,
    }
    swings = many_to_many_join(after, before, join_keys).select(
        *join_keys,
        "wahlkreis_name",
        rounded("before").alias(f"vote_share_{earlier}"),
        rounded("after").alias(f"vote_share_{later}"),
        rounded(change).alias("change_pp"),
        first_match(rules, "Unverändert").alias("change_category"),
    )
    # Rows with equal sort keys go to one task; salt with the partition ID to avoid skew.
    return swings.orderBy(desc("change_pp"), *join_keys, spark_partition_id())


def compute_turnout_correlation(shares: DataFrame) -> DataFrame:
    """Fit a least-squares regression of vote share on district turnout per party and election."""
    share = "vote_share"
    turnout = "wahlbeteiligung_pct"
    # Detect constant columns with min/max, since rounding error can make their variance nonzero.
    turnout_varies, share_varies = (
        F.min(name) < F.max(name) for name in (turnout, share)
    )
    covariance = covar_pop(share, turnout)
    correlation = try_divide(covariance, stddev_pop(share) * stddev_pop(turnout))
    slope = when(share_varies, try_divide(covariance, var_pop(turnout))).otherwise(0.0)
    intercept = when(share_varies, avg(share) - slope * avg(turnout)).otherwise(
        F.min(share)
    )
    return (
        shares.filter(isnotnull(share) & isnotnull(turnout))
        .groupBy("wahljahr", "partei")
        .agg(
            count("*").alias("row_count"),
            when(turnout_varies & share_varies, correlation).alias("correlation"),
            when(turnout_varies, slope).alias("slope"),
            when(turnout_varies, intercept).alias("intercept"),
        )
    )


def _aggregate_party_means(shares: DataFrame, mean_expr: Column) -> DataFrame:
    return shares.groupBy("wahljahr", "partei").agg(mean_expr.alias("mean"))


def _deterministic_mean(column: str) -> Column:
    """Average as decimals when all values fit, so ties do not depend on summation order."""
    as_decimal = col(column).try_cast("decimal(26, 18)")
    all_castable = count(as_decimal) == count(column)
    return when(all_castable, avg(as_decimal).cast("double")).otherwise(avg(column))
