"""District clustering, volatility and voter transitions, based on vectors of party shares."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.operators.kmeans import fit_kmeans
from tallyhouse.operators.regression import fit_transitions
from tallyhouse.operators.vectors import collect_vector
from tallyhouse.plans.shares.trends import EARLIER_ELECTION, LATER_ELECTION
from tallyhouse.workspace import materialize

# Relative tolerance on the fit error, well below the uncertainty of ecological inference.
_FLOW_TOLERANCE = 0.009


@dataclass(frozen=True)
class DistrictClusters:
    """Each district's cluster and distance, and each cluster's size and mean share per party."""

    districts: DataFrame
    clusters: DataFrame


def known_shares(shares: DataFrame) -> DataFrame:
    """Average shares per year, district and party, dropping rows with null required fields."""
    keys = ["wahljahr", "wahlkreis_id", "partei"]
    return (
        shares.filter(_has_required_fields())
        .groupBy(*keys)
        .agg(avg("vote_share").alias("vote_share"))
    )


def district_types(
    shares: DataFrame, year: int = LATER_ELECTION, k: int = 5
) -> DistrictClusters:
    """Cluster the districts of one election using k-means on their party shares."""
    valid_shares = _with_party_hash(
        known_shares(shares.filter(col("wahljahr") == year))
    )
    vectors = _build_share_vectors(valid_shares, profile=year)
    model = fit_kmeans(vectors, "profile", k)
    assignments = vectors.select("wahlkreis_id", model.assign("profile").alias("place"))
    districts = materialize(
        assignments.select("wahlkreis_id", "place.*"), "district-types"
    )

    sizes = dict(districts.groupBy("cluster_no").count().collect())
    size_array = lit([sizes[cluster_no] for cluster_no in sorted(sizes)]).cast(
        "array<bigint>"
    )
    grid = valid_shares.select("partei").distinct()
    grid = grid.select(
        posexplode(size_array).alias("cluster_no", "district_count"), "partei"
    )
    grouped = valid_shares.join(districts, "wahlkreis_id").groupBy(
        "cluster_no", "partei"
    )
    sums = grouped.agg(F.sum("vote_share").alias("sum"))
    mean = coalesce("sum", lit(0.0)) / col("district_count")
    stats = grid.join(sums, ["cluster_no", "partei"], "left")
    return DistrictClusters(
        districts, stats.select(*grid.columns, mean.alias("mean_share"))
    )


def compute_volatility(
    shares: DataFrame, earlier: int = EARLIER_ELECTION, later: int = LATER_ELECTION
) -> DataFrame:
    """Compute electoral volatility and the effective number of parties per district.

    ``volatility_pp`` is half the sum of absolute share changes (Pedersen index); a missing party
    has a share of 0. The effective number of parties is the Laakso-Taagepera index.
    """

    def mean_share(year: int) -> Column:
        return avg(when(col("wahljahr") == year, col("vote_share")))

    def effective_parties(share_col: str) -> Column:
        return try_divide(F.pow(F.sum(share_col), 2), F.sum(F.pow(share_col, 2)))

    party_shares = (
        shares.filter(col("wahljahr").isin(earlier, later) & _has_required_fields())
        .groupBy("wahlkreis_id", "partei")
        .agg(mean_share(earlier).alias("before"), mean_share(later).alias("after"))
    )
    abs_change = F.abs(coalesce("after", lit(0.0)) - coalesce("before", lit(0.0)))
    districts = party_shares.groupBy("wahlkreis_id").agg(
        (F.sum(abs_change) / 2).alias("volatility_pp"),
        effective_parties("before").alias(f"effective_parties_{earlier}"),
        effective_parties("after").alias(f"effective_parties_{later}"),
        ((count("before") > 0) & (count("after") > 0)).alias("in_both"),
    )
    return districts.filter("in_both").drop("in_both")


def estimate_voter_transitions(
    shares: DataFrame, earlier: int = EARLIER_ELECTION, later: int = LATER_ELECTION
) -> DataFrame:
    """Estimate the fraction of each party's voters that went to each party in the later election.

    Fits a transition matrix that predicts later shares from earlier shares, using districts
    present in both elections. This is ecological inference and does not describe individuals.
    """
    if earlier >= later:
        raise ValueError(f"{earlier} is not earlier than {later}")
    valid_shares = known_shares(shares.filter(col("wahljahr").isin(earlier, later)))
    has_both_years = (F.min("wahljahr") < F.max("wahljahr")).alias("spans_both")
    common_districts = (
        valid_shares.groupBy("wahlkreis_id").agg(has_both_years).filter("spans_both")
    )
    valid_shares = _with_party_hash(
        valid_shares.join(common_districts, "wahlkreis_id", "left_semi")
    )
    parties = (
        valid_shares.select("wahljahr", "axis", "partei")
        .distinct()
        .toArrow()
        .sort_by("axis")
    )
    sources, targets = (
        parties.filter(np.equal(parties["wahljahr"], y)) for y in (earlier, later)
    )
    transitions = np.zeros((0, 0))
    if len(parties):
        axes = sources["axis"].to_numpy(), targets["axis"].to_numpy()
        vectors = _build_share_vectors(valid_shares, before=earlier, after=later)
        transitions = fit_transitions(vectors, *axes, _FLOW_TOLERANCE)

    # Send the matrix to Spark as one array per source party and explode it into pairs there.
    matrix_rows = pa.array(list(transitions), pa.list_(pa.float64()))
    outflows = pa.table({"from_partei": sources["partei"], "flows": matrix_rows})
    target_lookup = pa.table(
        {"target": np.arange(len(targets)), "to_partei": targets["partei"]}
    )
    outflows, target_lookup = map(
        shares.sparkSession.createDataFrame, (outflows, target_lookup)
    )
    pairs = outflows.select("from_partei", posexplode("flows").alias("target", "flow"))
    return pairs.join(target_lookup, "target").select(
        "from_partei", "to_partei", "flow"
    )


def _has_required_fields() -> Column:
    return isnotnull("wahlkreis_id") & isnotnull("partei") & isnotnull("vote_share")


def _with_party_hash(shares: DataFrame) -> DataFrame:
    return materialize(shares.withColumn("axis", xxhash64("partei")), "known-shares")


def _build_share_vectors(shares: DataFrame, **years: int) -> DataFrame:
    """Materialize sparse share vectors per district, one column per ``name=year`` argument."""
    vectors = [
        collect_vector(col("axis"), when(col("wahljahr") == year, col("vote_share")))
        for year in years.values()
    ]
    districts = (
        shares.groupBy("wahlkreis_id").agg(*vectors).toDF("wahlkreis_id", *years)
    )
    return materialize(districts, "profiles")
