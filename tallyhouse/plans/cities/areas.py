"""City area aggregations. Total rows are mixed in with precincts; never sum the two together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    isnotnull,
    when,
)

from tallyhouse.functions.evaluation import first_match
from tallyhouse.functions.numbers import percent, rounded
from tallyhouse.operators.ranking import top_overall
from tallyhouse.operators.reshape import pivot_measures
from tallyhouse.plans.cities.results import AREA_CODES
from tallyhouse.sources.tables import Table, columns_of_type

# Area number of a city's total rows, and precinct type codes for in-person and postal voting.
CITY_TOTAL = "162"
BALLOT_BOX = "11"
POSTAL = "21"

_CITY_KEY = ("wahljahr", "bundesland", "stadt")
_MEASURE_COLUMNS = ("wahlberechtigte", "waehler")

CITY_TURNOUT = Table(
    "city_turnout",
    {
        "bundesland": "string",
        "wahljahr": "int",
        "stadt": "string",
        **columns_of_type("bigint", *_MEASURE_COLUMNS),
        "wahlbeteiligung_pct": "double",
    },
)


def extract_city_rows(sources: DataFrame) -> DataFrame:
    """Filter the mixed turnout sources to city rows and flatten them into long-format results."""
    return sources.filter(isnotnull("city")).select("wahljahr", "bundesland", "city.*")


def turnout_totals(results: DataFrame) -> DataFrame:
    """Compute each city's turnout from its total rows.

    Postal voters are registered in their in-person precinct, so voters are summed across both
    precinct types while eligible voters come from the in-person total only.
    """
    precinct_type = col("stimmbezirksart")
    totals = pivot_measures(
        results.filter(col("gebietsnummer") == CITY_TOTAL),
        _CITY_KEY,
        {
            "wahlberechtigte": ("wahlberechtigte", precinct_type == BALLOT_BOX),
            "in_person": ("waehler", precinct_type == BALLOT_BOX),
            "by_post": ("waehler", precinct_type == POSTAL),
        },
    ).withColumn("waehler", col("in_person") + col("by_post"))
    turnout = rounded(percent("waehler", "wahlberechtigte"))
    return totals.withColumn("wahlbeteiligung_pct", turnout).select(
        *CITY_TURNOUT.columns
    )


def reconcile_totals(results: DataFrame) -> DataFrame:
    """Return totals per city and precinct type that are missing or differ from the precinct sum.

    City turnout depends solely on these totals. ``reason`` is ``absent`` if there is no total row,
    ``total_unstated`` if only the total is null, ``precincts_unstated`` if only the precinct sum
    is null, and ``differs`` otherwise. Measures that are null on both sides are not reported.
    If an area has multiple values, the maximum is used.
    """
    group_keys = [*_CITY_KEY, "stimmbezirksart"]
    areas = results.groupBy(*group_keys, "gebietsnummer").agg(
        *[F.max(c).alias(c) for c in _MEASURE_COLUMNS]
    )
    is_total = col("gebietsnummer").eqNullSafe(CITY_TOTAL)
    value = col("figure")
    published_total = F.max(when(is_total, value))
    precinct_sum = F.sum(when(~is_total, value))
    reasons = {
        "absent": ~bool_or(is_total),
        "total_unstated": published_total.isNull() & precinct_sum.isNotNull(),
        "precincts_unstated": published_total.isNotNull() & precinct_sum.isNull(),
        "differs": published_total != precinct_sum,
    }
    comparison = (
        areas.unpivot(
            [*group_keys, "gebietsnummer"], list(_MEASURE_COLUMNS), "measure", "figure"
        )
        .groupBy(*group_keys, "measure")
        .agg(
            published_total.alias("published"),
            count_if(~is_total).alias("precinct_count"),
            precinct_sum.alias("precinct_sum"),
            (published_total - precinct_sum).alias("difference"),
            first_match(reasons).alias("reason"),
        )
    )
    return comparison.filter(isnotnull("reason"))


def find_ambiguous_area_numbers(results: DataFrame) -> DataFrame:
    """Return the area numbers that a city uses for more than one precinct type."""
    areas = results.select(
        *_CITY_KEY, "gebietsnummer", "stimmbezirksart", *_MEASURE_COLUMNS
    ).distinct()
    type_counts = areas.groupBy(*_CITY_KEY, "gebietsnummer").agg(
        count_distinct("stimmbezirksart").alias("anzahl_typen"),
        count("*").alias("row_count"),
    )
    return type_counts.filter(col("anzahl_typen") > 1)


def sum_by_area_codes(results: DataFrame) -> DataFrame:
    """Sum distinct areas by city, area type and precinct type; equal sums indicate total rows."""
    areas = results.select(*_CITY_KEY, *AREA_CODES, *_MEASURE_COLUMNS).distinct()
    return areas.groupBy(*_CITY_KEY, "gebietsart_schluessel", "stimmbezirksart").agg(
        count("*").alias("row_count"),
        count_distinct("gebietsnummer").alias("gebiete"),
        *[F.sum(name).alias(name) for name in _MEASURE_COLUMNS],
    )


def rank_largest_areas(results: DataFrame, limit: int = 50) -> DataFrame:
    """Rank the top areas by eligible voters, which helps detect unmarked total rows."""
    key_columns = ("stadt", *AREA_CODES)
    order_by = [
        *map(desc_nulls_last, _MEASURE_COLUMNS),
        *map(asc_nulls_last, key_columns),
    ]
    return top_overall(
        results.select(*key_columns, *_MEASURE_COLUMNS).distinct(),
        order_by,
        limit,
        "rang",
    )
