"""Vote share queries over a directory of input tables. Published output goes to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import spelling_variants
from tallyhouse.plans.shares import jobs, profiles, trends
from tallyhouse.plans.shares.trends import EARLIER_ELECTION, LATER_ELECTION
from tallyhouse.sources.lake import read_table
from tallyhouse.sources.serving import get_default_store
from tallyhouse.sources.tables import DISTRICT_SHARES
from tallyhouse.workspace import create_scratch_folder


def party_mean_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's mean district share per election."""
    return trends.compute_mean_shares(read_table(spark, data_dir, DISTRICT_SHARES))


def party_share_change(
    spark: SparkSession, data_dir: str, year: int = LATER_ELECTION
) -> DataFrame:
    """Compare each party's mean share in ``year`` with its previous election."""
    return trends.compute_share_change(
        read_table(spark, data_dir, DISTRICT_SHARES), year
    )


def party_rank_change(
    spark: SparkSession,
    data_dir: str,
    earlier: int = EARLIER_ELECTION,
    later: int = LATER_ELECTION,
) -> DataFrame:
    """Return each party's change in rank between two elections."""
    return trends.rank_change(
        read_table(spark, data_dir, DISTRICT_SHARES), earlier, later
    )


def party_top_districts(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return each party's top districts by vote share per election."""
    return trends.rank_top_districts(
        read_table(spark, data_dir, DISTRICT_SHARES), places
    )


def district_swing_classes(
    spark: SparkSession,
    data_dir: str,
    earlier: int = EARLIER_ELECTION,
    later: int = LATER_ELECTION,
) -> DataFrame:
    """Classify each party's swing per district between two elections into five categories."""
    return trends.classify_swings(
        read_table(spark, data_dir, DISTRICT_SHARES), earlier, later
    )


def district_volatility(
    spark: SparkSession,
    data_dir: str,
    earlier: int = EARLIER_ELECTION,
    later: int = LATER_ELECTION,
) -> DataFrame:
    """Return each district's volatility between two elections and its party fragmentation."""
    return profiles.compute_volatility(
        read_table(spark, data_dir, DISTRICT_SHARES), earlier, later
    )


def party_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that trend queries treat as separate parties due to exact matching."""
    return spelling_variants(read_table(spark, data_dir, DISTRICT_SHARES), "partei")


def turnout_share_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each party's share and district turnout."""
    return trends.compute_turnout_correlation(
        read_table(spark, data_dir, DISTRICT_SHARES)
    )


def shares_serving_view(
    spark: SparkSession, data_dir: str, year: int = LATER_ELECTION
) -> DataFrame:
    """Read the shares of one election through a named view in the serving store."""
    return jobs.serve_election_view(spark, data_dir, get_default_store(spark), year)


def serving_table_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the serving table's columns, including completeness and max text length."""
    return jobs.describe_served_shares(spark, data_dir, get_default_store(spark))


def district_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the 2022 districts into five clusters by their party shares."""
    return jobs.publish_district_types(
        spark, data_dir, create_scratch_folder(spark, "shares")
    )


def voter_transition_estimate(
    spark: SparkSession,
    data_dir: str,
    earlier: int = EARLIER_ELECTION,
    later: int = LATER_ELECTION,
) -> DataFrame:
    """Estimate voter transitions between parties from one election to a later one."""
    return profiles.estimate_voter_transitions(
        read_table(spark, data_dir, DISTRICT_SHARES), earlier, later
    )


def district_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 2022 shares for the holdout districts."""
    predictions = jobs.publish_share_forecast(
        spark, data_dir, create_scratch_folder(spark, "shares")
    )
    return predictions.drop("actual_share").withColumnRenamed(
        "base_share", "vote_share_2017"
    )
