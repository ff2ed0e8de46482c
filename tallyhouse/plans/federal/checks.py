"""Consistency checks for federal results: duplicate keys, rollups, restated counts and winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from tallyhouse.functions.evaluation import first_match
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quality import key_versions
from tallyhouse.plans.federal.results import (
    DISTRICT,
    FIRST_VOTE,
    NATION,
    REGION,
    SYSTEM_GROUP,
)
from tallyhouse.workspace import materialize

_AREA_KEY = ("election_year", "gebietsart", "gebietsnummer")
_RESULT_KEY = (*_AREA_KEY, "gruppenname", "stimme")


def find_duplicate_keys(results: DataFrame) -> DataFrame:
    """Return the result keys that occur more than once, with the range of their counts."""
    return key_versions(results, [*_AREA_KEY, "stimme", "gruppenname"], "anzahl")


def reconcile_rollups(results: DataFrame) -> DataFrame:
    """Return regional and national totals that differ from the sum of their child areas.

    If a key has multiple counts, the maximum is used.
    """
    valid_rows = results.filter(isnotnull("anzahl") & isnotnull("gebietsnummer"))
    parent_level = first_match(
        {
            level: col("ueggebietsart").rlike(rf"(?i)\A{level}\z")
            for level in (REGION, NATION)
        }
    )
    by_parent = valid_rows.groupBy(
        *_RESULT_KEY, parent_level.alias("parent_level"), "ueggebietsnummer"
    )
    deduplicated = materialize(
        by_parent.agg(F.max("anzahl").alias("anzahl")), "figures"
    )

    counts = deduplicated.groupBy(*_RESULT_KEY).agg(F.max("anzahl").alias("published"))
    parent_links = deduplicated.drop("anzahl").dropna(
        subset=["parent_level", "ueggebietsnummer"]
    )
    parent_key_columns = {
        "gebietsart": col("parent_level"),
        "gebietsnummer": col("ueggebietsnummer"),
    }
    child_totals = (
        lookup_join(parent_links, counts, _RESULT_KEY, "inner")
        .withColumns(parent_key_columns)
        .groupBy(*_RESULT_KEY)
        .agg(count("*").alias("child_count"), F.sum("published").alias("child_sum"))
    )

    parent_totals = counts.filter(col("gebietsart").isin(REGION, NATION))
    comparison = lookup_join(parent_totals, child_totals, _RESULT_KEY).fillna(
        {"child_count": 0, "child_sum": 0}
    )
    difference = col("published") - col("child_sum")
    return comparison.withColumn("difference", difference).filter(difference != 0)


def find_restated_counts(results: DataFrame) -> DataFrame:
    """Return results whose previous-election count differs from the originally published count.

    Published changes are based on the restated count, so they differ from changes computed across
    years after a boundary change or recount. If a key has multiple counts, the maximum is used.
    Keys missing from the table's previous election have no baseline and are skipped.
    """
    valid_rows = results.filter(isnotnull("gebietsnummer") & isnotnull("gruppenname"))
    counts = valid_rows.groupBy(*_RESULT_KEY).agg(
        F.max("anzahl").alias("anzahl"), F.max("vorpanzahl").alias("quoted")
    )
    election_years = results.select(collect_set("election_year")).first()[0]
    years_array = lit(election_years).cast("array<int>")
    previous_year = array_max(
        F.filter(years_array, lambda year: year < col("election_year"))
    )
    year_window = Window.partitionBy(*_RESULT_KEY[1:]).orderBy("election_year")
    is_consecutive = lag("election_year").over(year_window) == previous_year
    comparison = counts.select(
        *_RESULT_KEY,
        previous_year.alias("previous_year"),
        when(is_consecutive, lag("anzahl").over(year_window)).alias("published"),
        "quoted",
    )
    difference = col("quoted") - col("published")
    return comparison.withColumn("difference", difference).filter(difference != 0)


def check_declared_winners(results: DataFrame) -> DataFrame:
    """Return each district's first-vote leader and whether it matches the declared winner.

    Real ties are decided by lot, so ties are broken in favor of the declared winner, then by
    ascending name. ``confirmed`` is null if no winner was declared.
    """
    candidates = results.filter(
        (col("gebietsart") == DISTRICT)
        & (col("gruppenart") != SYSTEM_GROUP)
        & (col("stimme") == FIRST_VOTE)
    ).dropna(subset=["gebietsnummer", "gruppenname", "anzahl"])
    not_declared_winner = ~col("gruppenname").eqNullSafe(col("gewaehlt"))
    sort_key = struct(-col("anzahl"), not_declared_winner, "gruppenname")
    districts = candidates.groupBy("election_year", "gebietsnummer").agg(
        F.min(sort_key)["gruppenname"].alias("leader"),
        F.max("anzahl").alias("leader_votes"),
        F.max("gewaehlt").alias("declared"),
    )
    return districts.withColumn("confirmed", col("leader") == col("declared"))
