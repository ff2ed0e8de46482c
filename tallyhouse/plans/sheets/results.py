"""Compute district and party votes, shares, totals and winners from sheets with located headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.functions.numbers import parse_integer, percent, sum_or_zero
from tallyhouse.functions.text import cell_at
from tallyhouse.operators.reshape import unpivot_cells
from tallyhouse.plans.sheets import layout
from tallyhouse.plans.sheets.layout import (
    FIRST_VOTE,
    SECOND_VOTE,
    SHEET_KEY,
    party_columns,
)

STATE_ELECTION = "Landtagswahl"


def long_results(located: DataFrame) -> DataFrame:
    """Unpivot to one row per data line, vote type and party, keeping totals and duplicates."""
    lines = layout.parse_all_lines(located, groups=_all_party_columns()).withColumns(
        {
            "wahl": cell_at("cells", layout.ELECTION_CELL),
            "wahlkreisnr": cell_at("cells", layout.NUMBER_CELL),
            "wahlkreisname": cell_at("cells", layout.NAME_CELL),
        }
    )
    return _unpivot_votes(lines).select(
        "sheet_id",
        "wahl",
        "wahlkreisnr",
        "wahlkreisname",
        "wahlvorschlag",
        "stimmen",
        "stimmenart",
        "wahljahr",
        lit(STATE_ELECTION).alias("wahltyp"),
        "bundesland",
    )


def count_long_results(located: DataFrame) -> int:
    """Return the row count of :func:`long_results` without generating the rows."""
    rows_per_vote_type = array_size("data").cast("bigint") * array_size("parties")
    return (
        len(layout.VOTE_COLUMN_PREFIXES)
        * located.select(sum_or_zero(rows_per_vote_type)).first()[0]
    )


def summarize_vote_type_coverage(results: DataFrame) -> DataFrame:
    """Count rows and distinct parties per vote type in the long-format results."""
    return results.groupBy("stimmenart").agg(
        count("*").alias("row_count"),
        count_distinct("wahlvorschlag").alias("party_count"),
    )


def compute_state_totals(located: DataFrame) -> DataFrame:
    """Sum district votes by state, election, vote type and party name, and add the vote share."""
    contest_key = ["bundesland", "wahljahr", "stimmenart"]
    totals = (
        _unpivot_votes(
            layout.parse_district_lines(located, groups=_all_party_columns())
        )
        .groupBy(*contest_key, "wahlvorschlag")
        .agg(
            F.sum("stimmen").alias("stimmen"), count("stimmen").alias("district_count")
        )
    )
    total_votes = F.sum("stimmen").over(Window.partitionBy(*contest_key))
    return totals.withColumn("stimmen_pct", percent("stimmen", total_votes))


def reconcile_totals(located: DataFrame) -> DataFrame:
    """Return parties whose votes on a sheet's total line differ from the sum of its districts.

    ``missing_districts`` counts missing or non-numeric cells, which may explain a mismatch.
    """
    lines = layout.parse_deduplicated_lines(located, groups=_all_party_columns())
    is_total = col("is_total")
    votes = col("stimmen")
    party_totals = (
        _unpivot_votes(lines.withColumn("is_total", layout.is_total_line()))
        .groupBy(*SHEET_KEY, "stimmenart", "list_no", "wahlvorschlag")
        .agg(
            F.max(when(is_total, votes)).alias("published"),
            sum_or_zero(when(~is_total, votes)).alias("district_sum"),
            count_if(~is_total & votes.isNull()).alias("missing_districts"),
        )
    )
    difference = col("published") - col("district_sum")
    return party_totals.withColumn("difference", difference).filter(difference != 0)


def vote_shares(located: DataFrame) -> DataFrame:
    """Return each party's share of a district's parseable second votes, with district turnout."""
    lines = layout.parse_district_lines(
        located,
        groups=party_columns(SECOND_VOTE),
        eligible=layout.column_position(layout.ELIGIBLE_COLUMN),
        voters=layout.column_position(layout.VOTERS_COLUMN),
    ).withColumn("counted", evaluate_once(_parties_with_vote_counts()))
    districts = lines.select(
        *SHEET_KEY,
        cell_at("cells", layout.NUMBER_CELL).alias("wahlkreis_id"),
        cell_at("cells", layout.NAME_CELL).alias("wahlkreis_name"),
        percent(
            _parse_integer_at(col("voters")), _parse_integer_at(col("eligible"))
        ).alias("turnout"),
        aggregate(
            "counted.stimmen", lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("total"),
        "counted",
    )
    return districts.select("*", inline("counted")).select(
        *SHEET_KEY,
        "wahlkreis_id",
        "wahlkreis_name",
        "list_no",
        "partei",
        "stimmen",
        percent("stimmen", "total").alias("vote_share"),
        col("turnout").alias("wahlbeteiligung_pct"),
    )


def winners(located: DataFrame) -> DataFrame:
    """Return each district's first-vote winner and runner-up; the lowest ``list_no`` wins ties."""
    sortable_parties = transform(
        _parties_with_vote_counts(),
        lambda party: struct(
            party["stimmen"].alias("stimmen"),
            -party["list_no"],
            party["partei"].alias("partei"),
        ),
    )
    lines = layout.parse_district_lines(located, groups=party_columns(FIRST_VOTE))
    ranked = lines.withColumn(
        "ranked", evaluate_once(sort_array(sortable_parties, asc=False))
    )
    winner = get("ranked", 0)
    runner_up = get("ranked", 1)
    margin = winner["stimmen"] - runner_up["stimmen"]
    return ranked.filter(winner.isNotNull()).select(
        *SHEET_KEY,
        cell_at("cells", layout.NUMBER_CELL).alias("wahlkreis_id"),
        winner["partei"].alias("winner"),
        winner["stimmen"].alias("winner_votes"),
        runner_up["partei"].alias("runner_up"),
        margin.alias("margin"),
        margin.eqNullSafe(0).alias("tied"),
    )


def _all_party_columns() -> Column:
    return concat(party_columns(FIRST_VOTE), party_columns(SECOND_VOTE))


def _unpivot_votes(lines: DataFrame) -> DataFrame:
    unpivoted = unpivot_cells(lines, "cells", "groups", ["stimmen"])
    votes = unpivoted.withColumn("stimmen", parse_integer(col("stimmen")))
    return votes.withColumnRenamed("partei", "wahlvorschlag")


def _parse_integer_at(position: Column) -> Column:
    return parse_integer(cell_at("cells", position))


def _parties_with_vote_counts() -> Column:
    """Replace cell positions in ``groups`` with parsed votes, dropping parties with null votes."""
    parties = transform(
        "groups",
        lambda party: party.withField("stimmen", _parse_integer_at(party["stimmen"])),
    )
    return F.filter(parties, lambda party: party["stimmen"].isNotNull())
