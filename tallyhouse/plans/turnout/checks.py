"""Quality checks for the standard turnout table: coverage, vote balances, duplicates, outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull

from tallyhouse.functions.evaluation import first_match
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.medians import exact_medians
from tallyhouse.operators.quality import key_versions, residual_frequencies
from tallyhouse.plans.turnout.summary import (
    ELECTION_KEY,
    is_included_in_summary,
    turnout_percent,
)
from tallyhouse.plans.turnout.unify import PRECINCT
from tallyhouse.workspace import materialize

_AREA_LEVELS = ("wahlkreis", "gemeinde", "wahlbezirk")
_AREA_KEY = tuple(f"{level}_id" for level in _AREA_LEVELS)


def vote_residuals() -> dict[str, Column]:
    """Return the voter count minus valid and invalid votes for each vote type."""
    voters = col("waehler")
    return {
        "check_erst": voters
        - col("gueltige_erststimmen")
        - col("ungueltige_erststimmen"),
        "check_zweit": voters
        - col("gueltige_zweitstimmen")
        - col("ungueltige_zweitstimmen"),
    }


def count_balance_residuals(turnout: DataFrame) -> DataFrame:
    """Count distinct rows per pair of residuals; ``(0, 0)`` means the row is balanced."""
    return residual_frequencies(turnout.distinct(), vote_residuals())


def find_duplicate_areas(turnout: DataFrame) -> DataFrame:
    """Return areas with multiple rows, which the state summary double-counts.

    Districts, municipalities and precincts are keyed by ID, so duplicates are detected even after
    a rename. The key falls back to the name only when the source has no ID.
    """
    area_keys = {
        level: coalesce(f"{level}_id", f"{level}_name") for level in _AREA_LEVELS
    }
    key = ["wahljahr", "wahltyp", "bundesland", *area_keys, "gebietstyp"]
    return key_versions(
        turnout.filter(is_included_in_summary()).withColumns(area_keys), key, "waehler"
    )


def coverage(turnout: DataFrame) -> DataFrame:
    """Count rows, districts, municipalities, areas and voters per election and area type."""
    group_key = [*ELECTION_KEY, "gebietstyp"]
    voter_sums = [F.sum(name).alias(name) for name in ("wahlberechtigte", "waehler")]
    areas = turnout.groupBy(*group_key, *_AREA_KEY).agg(
        count("*").alias("rows"), *voter_sums
    )
    return areas.groupBy(*group_key).agg(
        F.sum("rows").alias("row_count"),
        count_distinct("wahlkreis_id").alias("district_count"),
        count_distinct("gemeinde_id").alias("municipality_count"),
        count("*").alias("area_count"),
        *voter_sums,
    )


def find_outliers(turnout: DataFrame, mad_multiplier: float = 5.0) -> DataFrame:
    """Return precincts whose turnout exceeds 100% or is far from their election's median.

    The threshold is ``mad_multiplier`` times the median absolute deviation (MAD), which is robust
    to the outliers themselves.
    """
    has_turnout = (col("wahlberechtigte") > 0) & isnotnull("waehler")
    deduplicated = turnout.filter(
        (col("gebietstyp") == PRECINCT) & has_turnout
    ).distinct()
    precincts = materialize(
        deduplicated.select(
            *ELECTION_KEY,
            *_AREA_KEY,
            turnout_percent().alias("turnout_pct"),
            (col("waehler") > col("wahlberechtigte")).alias("impossible"),
        ),
        "precincts",
    )
    medians = exact_medians(precincts, ELECTION_KEY, "turnout_pct", "median_pct")
    deviation = col("turnout_pct") - col("median_pct")
    centred = lookup_join(precincts, medians, ELECTION_KEY).withColumn(
        "distance", F.abs(deviation)
    )
    abs_deviations = materialize(centred.select(*ELECTION_KEY, "distance"), "distances")
    mad = exact_medians(abs_deviations, ELECTION_KEY, "distance", "spread_pct")
    # Join both statistics to the precincts at once: Spark cannot split a large election's skewed
    # partition in chained joins.
    stats = medians.join(mad, list(ELECTION_KEY))

    threshold = mad_multiplier * col("spread_pct")
    reasons = {
        "above_100": col("impossible"),
        "high": deviation > threshold,
        "low": -deviation > threshold,
    }
    flagged = lookup_join(precincts, stats, ELECTION_KEY).withColumn(
        "reason", first_match(reasons)
    )
    return flagged.filter(isnotnull("reason")).drop("impossible")
