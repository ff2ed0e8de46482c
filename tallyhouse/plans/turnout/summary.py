"""Aggregate turnout by state, district and municipality without double-counting total rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnotnull, lag, when

from tallyhouse.functions.numbers import percent, rounded
from tallyhouse.plans.cities.results import CITY_STATE
from tallyhouse.plans.turnout.unify import SUBTOTAL
from tallyhouse.sources.tables import TURNOUT_MEASURES

ELECTION_KEY = ("bundesland", "wahljahr")

# This state reports subtotals under a district ID that is a real district in other states.
_SUBTOTAL_STATE = "Nordrhein-Westfalen"
_SUBTOTAL_DISTRICT = "0"

_VOTER_COUNT_COLUMNS = ["wahlberechtigte", "waehler"]


def turnout_percent() -> Column:
    """Return turnout as a percentage of eligible voters."""
    return percent("waehler", "wahlberechtigte")


def is_included_in_summary() -> Column:
    """Return a predicate matching the turnout rows that count toward the state summary."""
    state = col("bundesland")
    is_area = (state != _SUBTOTAL_STATE) | (col("wahlkreis_id") != _SUBTOTAL_DISTRICT)
    return (state != CITY_STATE) & is_area


def summarize_by_state(turnout: DataFrame, cities: DataFrame) -> DataFrame:
    """Sum the measures for each state election.

    City rows mix precincts with subtotals at several levels, so their state is instead aggregated
    from the rows in ``cities`` with non-null voter counts.
    """
    state = col("bundesland")
    areas = turnout.filter(is_included_in_summary()).select(
        *ELECTION_KEY, *TURNOUT_MEASURES
    )
    city_totals = (
        cities.filter(state == CITY_STATE)
        .dropna(subset=_VOTER_COUNT_COLUMNS)
        .select(*ELECTION_KEY, *_VOTER_COUNT_COLUMNS)
    )
    grouped = areas.unionByName(city_totals, allowMissingColumns=True).groupBy(
        *ELECTION_KEY
    )
    state_totals = grouped.agg(*_sums(*TURNOUT_MEASURES))
    return state_totals.withColumn("wahlbeteiligung_pct", rounded(turnout_percent()))


def build_rollup(turnout: DataFrame) -> DataFrame:
    """Roll up turnout by municipality, district and state, with the grain in ``area_level``."""
    district_key = [*ELECTION_KEY, "wahlkreis_id"]
    municipality_key = [*district_key, "gemeinde_id"]
    # Pre-aggregate by municipality to avoid expanding every precinct row once per grouping set.
    municipalities = (
        _filter_counted_precincts(turnout)
        .groupBy(*municipality_key)
        .agg(count("*").alias("row_count"), *_sums(*_VOTER_COUNT_COLUMNS))
    )
    level = (
        when(grouping("wahlkreis_id") == 1, "land")
        .when(grouping("gemeinde_id") == 1, "wahlkreis")
        .otherwise("gemeinde")
    )
    rollup = municipalities.groupingSets(
        [municipality_key, district_key, ELECTION_KEY], *municipality_key
    ).agg(level.alias("area_level"), *_sums("row_count", *_VOTER_COUNT_COLUMNS))
    turnout_pct = turnout_percent().alias("wahlbeteiligung_pct")
    return rollup.select(
        "area_level", *municipality_key, "row_count", *_VOTER_COUNT_COLUMNS, turnout_pct
    )


def compute_municipality_change(turnout: DataFrame) -> DataFrame:
    """Compute each municipality's percentage-point turnout change since its previous election."""
    elections = (
        _filter_counted_precincts(turnout)
        .filter(isnotnull("gemeinde_id"))
        .groupBy("bundesland", "gemeinde_id", "wahljahr")
        .agg(percent(F.sum("waehler"), F.sum("wahlberechtigte")).alias("turnout_pct"))
    )
    window = Window.partitionBy("bundesland", "gemeinde_id").orderBy("wahljahr")
    with_previous = elections.withColumns(
        {
            "previous_year": lag("wahljahr").over(window),
            "previous_pct": lag("turnout_pct").over(window),
        }
    )
    return with_previous.withColumn(
        "change_pp", col("turnout_pct") - col("previous_pct")
    )


def _filter_counted_precincts(turnout: DataFrame) -> DataFrame:
    precincts = turnout.filter(~col("gebietstyp").eqNullSafe(SUBTOTAL))
    return precincts.filter(
        isnotnull("wahlberechtigte") & isnotnull("waehler")
    ).distinct()


def _sums(*column_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]
