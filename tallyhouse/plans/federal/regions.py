"""Regional aggregations of district-level party votes: ticket splitting and seat allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, lit

from tallyhouse.operators.apportion import allocate_highest_averages
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import pivot_measures
from tallyhouse.plans.federal.results import DISTRICT, FIRST_VOTE, PARTY, SECOND_VOTE

_REGION_KEY = ("wahljahr", "region_id")


def compute_ticket_splitting(results: DataFrame) -> DataFrame:
    """Compare each party's first and second votes per region, over districts where it has both."""
    first_votes = col("first")
    second_votes = col("second")
    return (
        _aggregate_district_votes(results)
        .dropna(subset=["first", "second"])
        .groupBy(*_REGION_KEY, "partei")
        .agg(
            count("*").alias("district_count"),
            F.sum(first_votes).alias("erststimmen"),
            F.sum(second_votes).alias("zweitstimmen"),
            F.sum(F.abs(first_votes - second_votes)).alias("split_votes"),
            count_if(first_votes > second_votes).alias("candidate_ahead"),
        )
    )


def seats(
    results: DataFrame, seats_per_district: int, threshold_percent: int
) -> DataFrame:
    """Allocate each region's seats to the parties that meet its second-vote share threshold."""
    has_second_votes = (col("stimme") == SECOND_VOTE) & (col("anzahl") > 0)
    votes = _aggregate_district_votes(
        results.filter(has_second_votes & isnotnull("ueggebietsnummer"))
    )
    party_totals = votes.groupBy(*_REGION_KEY, "partei").agg(
        F.sum("second").alias("stimmen")
    )
    region_totals = votes.groupBy(*_REGION_KEY).agg(
        F.sum("second").alias("all_votes"),
        (count_distinct("gebietsnummer") * seats_per_district).alias("house_size"),
    )
    party_lists = lookup_join(party_totals, region_totals, _REGION_KEY, "inner")

    party_votes, total_votes = (
        col(name).cast("decimal(19, 0)") for name in ("stimmen", "all_votes")
    )
    meets_threshold = party_votes * 100 >= total_votes * threshold_percent
    allocated = allocate_highest_averages(
        party_lists.filter(meets_threshold),
        _REGION_KEY,
        "partei",
        "stimmen",
        "house_size",
    )
    below_threshold = party_lists.filter(~meets_threshold).withColumn(
        "seats", lit(0).cast("bigint")
    )
    return allocated.unionByName(below_threshold.select(allocated.columns))


def _aggregate_district_votes(results: DataFrame) -> DataFrame:
    """Return the maximum ``first`` and ``second`` vote counts per district and party."""
    district_results = results.filter(
        (col("gebietsart") == DISTRICT)
        & (col("gruppenart") == PARTY)
        & isnotnull("gebietsnummer")
        & isnotnull("gruppenname")
    ).withColumnsRenamed(
        {
            "election_year": "wahljahr",
            "ueggebietsnummer": "region_id",
            "gruppenname": "partei",
        }
    )
    vote_type = col("stimme")
    measures = {
        "first": ("anzahl", vote_type == FIRST_VOTE),
        "second": ("anzahl", vote_type == SECOND_VOTE),
    }
    return pivot_measures(
        district_results, [*_REGION_KEY, "gebietsnummer", "partei"], measures
    )
