"""Header detection and line parsing for state result sheets.

Preamble length and column order vary, so each sheet's layout is resolved once from its own header
and attached to its data lines. None of these transformations requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.functions.text import (
    cell_at,
    has_content,
    split_lines,
    split_quoted_cells,
)

SHEET_KEY = ("sheet_id", "bundesland", "wahljahr")

# Sheet format: the header prefix, the positions of the three leading columns, the ID of the
# total line, the turnout columns, and the party column prefix for each vote type.
HEADER_PREFIX = "Wahl;"
ELECTION_CELL, NUMBER_CELL, NAME_CELL = 1, 2, 3
TOTAL_LINE_ID = "0"
ELIGIBLE_COLUMN, VOTERS_COLUMN = "A", "B"
FIRST_VOTE = "Erststimme"
SECOND_VOTE = "Zweitstimme"
VOTE_COLUMN_PREFIXES = {FIRST_VOTE: "D", SECOND_VOTE: "F"}


def locate_headers(sheets: DataFrame) -> DataFrame:
    """Split each body into ``header_line`` (1-based), ``header_text``, ``header`` and ``data``.

    ``header`` holds the column names and ``data`` the non-blank lines after the header. All four
    are null if the sheet has no header.
    """
    with_lines = sheets.select(
        *SHEET_KEY, "parties", evaluate_once(split_lines(col("body"))).alias("lines")
    )
    is_header = transform("lines", lambda line: line.startswith(HEADER_PREFIX))
    located = with_lines.withColumn(
        "found", evaluate_once(array_position(is_header, True).cast("int"))
    )
    header_line = when(col("found") > 0, col("found"))
    header_text = get("lines", header_line - 1)
    return located.select(
        *SHEET_KEY,
        "parties",
        header_line.alias("header_line"),
        header_text.alias("header_text"),
        split_quoted_cells(header_text).alias("header"),
        F.filter(F.slice("lines", header_line + 1, size("lines")), has_content).alias(
            "data"
        ),
    )


def column_position(name: Column | str) -> Column:
    """Return the 1-based position of a column in the sheet's header, or 0 if it is missing."""
    return array_position("header", name)


def party_columns(vote_type: str) -> Column:
    """Return each party's ``list_no``, name, vote type and column position (as ``stimmen``)."""

    def build_party_struct(party: Column, index: Column) -> Column:
        column_name = concat(
            lit(VOTE_COLUMN_PREFIXES[vote_type]), (index + 1).cast("string")
        )
        return struct(
            (index + 1).alias("list_no"),
            party.alias("partei"),
            lit(vote_type).alias("stimmenart"),
            column_position(column_name).alias("stimmen"),
        )

    return transform("parties", build_party_struct)


def parse_all_lines(located: DataFrame, **layout: Column) -> DataFrame:
    """Parse each data line into ``cells``, with ``layout`` columns computed once per sheet."""
    return _explode_lines(located, transform("data", split_quoted_cells), layout)


def parse_deduplicated_lines(located: DataFrame, **layout: Column) -> DataFrame:
    """Like :func:`parse_all_lines`, but keep only the last line for each district number.

    Later lines are corrections that supersede earlier ones.
    """
    indexed_lines = transform(
        transform("data", split_quoted_cells),
        lambda cells, index: struct(
            cell_at(cells, NUMBER_CELL).alias("number"),
            index.alias("place"),
            cells.alias("cells"),
        ),
    )
    sorted_lines = sort_array(
        F.filter(indexed_lines, lambda line: line["number"].isNotNull())
    )
    latest_lines = F.filter(
        "by_number",
        lambda line, i: ~line["number"].eqNullSafe(get("by_number", i + 1)["number"]),
    )
    with_sorted_lines = located.withColumn("by_number", evaluate_once(sorted_lines))
    return _explode_lines(with_sorted_lines, latest_lines["cells"], layout)


def parse_district_lines(located: DataFrame, **layout: Column) -> DataFrame:
    """Like :func:`parse_deduplicated_lines`, but exclude the total line."""
    return parse_deduplicated_lines(located, **layout).filter(~is_total_line())


def is_total_line() -> Column:
    """Return whether a line holds the sheet's totals rather than a district's results."""
    return cell_at("cells", NUMBER_CELL) == TOTAL_LINE_ID


def _explode_lines(
    sheets: DataFrame, lines: Column, layout: dict[str, Column]
) -> DataFrame:
    with_layout = sheets.withColumns(layout)
    return with_layout.select(*SHEET_KEY, *layout, explode(lines).alias("cells"))
