"""Unpivot city sheets, which have three columns per party, into typed long-format results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    col,
    greatest,
    least,
    lit,
    struct,
    transform,
    trim,
    when,
)

from tallyhouse.functions.evaluation import first_match, evaluate_once
from tallyhouse.functions.numbers import parse_grouped_integer, parse_percent
from tallyhouse.functions.text import cell_at, has_content, split_cells
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import unpivot_cells, pivot_measures
from tallyhouse.plans.cities.archives import ARCHIVE_KEY, VOTE_KINDS, explode_lines
from tallyhouse.sources.tables import Table, columns_of_type

# State and election type shared by all archives.
CITY_STATE = "Bayern"
CITY_ELECTION = "Landtagswahl"

# The first ten columns of a sheet, in order, and the header prefixes of the per-party columns.
AREA_CODES = ("gebietsart_schluessel", "gebietsnummer", "stimmbezirksart")
AREA_COUNTS = (
    "wahlberechtigte",
    "wahlberechtigte_ohne_wahlschein",
    "wahlberechtigte_mit_wahlschein",
    "wahlberechtigte_nicht_im_verzeichnis",
    "waehler",
    "waehler_mit_wahlschein",
    "ungueltige_stimmen",
)
GROUP_PREFIXES = {
    "partei": "Partei",
    "stimmen": "Anzahl Stimmen",
    "prozent": "Prozentzahl",
}

CITY_RESULTS = Table(
    "city_results",
    {
        "archive_id": "bigint",
        **columns_of_type("string", *AREA_CODES),
        **columns_of_type("bigint", *AREA_COUNTS),
        **columns_of_type("string", "stimmenart", "partei"),
        "stimmen": "bigint",
        "prozent": "double",
        "wahljahr": "int",
        **columns_of_type("string", "wahltyp", "bundesland", "stadt"),
    },
)

# Expected unique key of the long-format results.
RESULT_KEY = (
    "wahljahr",
    "stadt",
    "gebietsnummer",
    "stimmbezirksart",
    "stimmenart",
    "partei",
)


def build_from_sheets(sheets: DataFrame) -> DataFrame:
    """Parse unpacked sheets into one row per area, vote type and party, without a shuffle."""
    sheets_with_groups = _with_header(sheets).withColumn(
        "groups", evaluate_once(_column_groups())
    )
    return _unpivot_results(
        explode_lines(sheets_with_groups).filter(col("line_no") > 1)
    )


def build_from_lines(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """Build long-format results by joining extracted lines to their header and archive metadata."""
    headers = (
        lines.filter(col("line_no") == 1)
        .withColumn("header", evaluate_once(split_cells("line")))
        .select("archive_id", "member", _column_groups().alias("groups"))
        .join(archives.select(*ARCHIVE_KEY), "archive_id")
    )
    data_lines = lines.filter(col("line_no") > 1)
    return _unpivot_results(lookup_join(data_lines, headers, ["archive_id", "member"]))


def unequal_groups(sheets: DataFrame) -> DataFrame:
    """Return the sheets with mismatched numbers of party, vote and percent columns."""
    counts = {
        f"{name}_columns": array_size(_column_positions(name))
        for name in GROUP_PREFIXES
    }
    sheet_counts = (
        _with_header(sheets).withColumns(counts).select(*ARCHIVE_KEY, "member", *counts)
    )
    return sheet_counts.filter(least(*counts) != greatest(*counts))


def find_vote_discrepancies(results: DataFrame) -> DataFrame:
    """Return areas and parties whose total votes differ from the sum of first and second votes."""
    vote_type = col("stimmenart")
    measures = {
        "erststimmen": ("stimmen", vote_type == "Erststimme"),
        "zweitstimmen": ("stimmen", vote_type == "Zweitstimme"),
        "gesamtstimmen": ("stimmen", vote_type == "Gesamtstimme"),
    }
    votes = pivot_measures(results, ["archive_id", *AREA_CODES, "partei"], measures)
    difference = col("gesamtstimmen") - col("erststimmen") - col("zweitstimmen")
    return votes.withColumn("difference", difference).filter(col("difference") != 0)


def _with_header(sheets: DataFrame) -> DataFrame:
    return sheets.withColumn("header", evaluate_once(split_cells("first_line")))


def _column_positions(field: str) -> Column:
    """Return the 1-based positions of the header columns that start with the field's prefix."""
    prefix = GROUP_PREFIXES[field]
    return array_compact(
        transform(
            "header", lambda name, index: when(name.startswith(prefix), index + 1)
        )
    )


def _column_groups() -> Column:
    """Zip the party, vote and percent column positions, truncating to the shortest array."""
    groups = arrays_zip(
        *[_column_positions(field).alias(field) for field in GROUP_PREFIXES]
    )
    return F.slice(
        groups, 1, least(*[array_size(_column_positions(f)) for f in GROUP_PREFIXES])
    )


def _unpivot_results(lines: DataFrame) -> DataFrame:
    split_lines = lines.filter(has_content(col("line"))).withColumn(
        "cells", evaluate_once(split_cells("line"))
    )
    areas = split_lines.select(
        *ARCHIVE_KEY, "cells", "groups", evaluate_once(_parse_area()).alias("area")
    )
    parties = unpivot_cells(areas, "cells", "groups", list(GROUP_PREFIXES))
    typed_rows = parties.filter(trim("partei") != "").withColumns(
        {
            "stimmen": parse_grouped_integer(col("stimmen"), separators=".,"),
            "prozent": parse_percent(col("prozent")),
            "wahltyp": lit(CITY_ELECTION),
            "bundesland": lit(CITY_STATE),
        }
    )
    return typed_rows.select("*", "area.*").select(*CITY_RESULTS.columns)


def _parse_area() -> Column:
    """Build a typed struct of the shared fields, so they are parsed once per line, not per party."""
    cells = {
        name: cell_at("cells", pos)
        for pos, name in enumerate(AREA_CODES + AREA_COUNTS, 1)
    }
    vote_type = first_match(
        {label: col("member") == name for name, label in VOTE_KINDS.items()}
    )
    return struct(
        *[cells[name].alias(name) for name in AREA_CODES],
        *[parse_grouped_integer(cells[name]).alias(name) for name in AREA_COUNTS],
        vote_type.alias("stimmenart"),
    )
