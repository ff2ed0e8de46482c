"""Split text into lines, delimited cells and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

CELL_SEPARATOR = ";"

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'


def split_lines(text: Column) -> Column:
    """Split on LF or CRLF, stripping a leading BOM. A trailing newline adds no empty line."""
    no_bom = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    is_unterminated = ~text.endswith("\n") & ~text.isin("", _BYTE_ORDER_MARK)
    line_count = regexp_count(text, lit("\n")) + is_unterminated.cast("int")
    return F.slice(split(replace(no_bom, lit("\r\n"), lit("\n")), "\n"), 1, line_count)


def has_content(line: Column) -> Column:
    """Check whether a line contains a non-whitespace character."""
    return line.rlike(r"\S")


def split_cells(line: Column | str) -> Column:
    """Split a delimited line into cells, without quote handling."""
    return split(line, CELL_SEPARATOR)


def split_quoted_cells(line: Column) -> Column:
    """Split a delimited line, ignoring delimiters inside double quotes, and unquote the cells.

    Unlike ``from_csv``, this does not require a fixed number of columns.
    """
    pattern = f"({_QUOTED_CELL}|[^{CELL_SEPARATOR}]*+){CELL_SEPARATOR}"
    cells = regexp_extract_all(concat(line, lit(CELL_SEPARATOR)), lit(pattern))
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split_cells(line)
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.rlike(rf"\A{_QUOTED_CELL}\z"), unquoted).otherwise(cell)


def cell_at(cells: Column | str, position: Column | int) -> Column:
    """Return the cell at the 1-based ``position``, or null if it is empty or out of range.

    Position 0, which ``array_position`` returns for an unknown column name, also yields null.
    """
    cell = get(cells, (lit(position) - 1).cast("int"))
    return when(cell != "", cell)


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)
