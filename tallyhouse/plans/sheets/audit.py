"""Cell validity and schema drift checks on the output of ``locate_headers``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    struct,
    transform,
    when,
)

from tallyhouse.functions.evaluation import first_match, evaluate_once
from tallyhouse.functions.numbers import is_placeholder, parse_integer
from tallyhouse.functions.text import split_cells, split_quoted_cells
from tallyhouse.operators.documents import list_length
from tallyhouse.operators.quality import row_counts
from tallyhouse.plans.sheets.layout import VOTE_COLUMN_PREFIXES
from tallyhouse.workspace import materialize

_VOTE_COLUMN_PATTERN = rf"\A[{''.join(VOTE_COLUMN_PREFIXES.values())}][0-9]+\z"
_CELL_CLASSES = ("number_cells", "sentinel_cells", "bad_cells", "absent_cells")


def cell_audit(located: DataFrame) -> DataFrame:
    """Count the numeric, placeholder, invalid and missing vote cells in each sheet."""
    vote_indexes = array_compact(
        transform(
            "header", lambda name, index: when(name.rlike(_VOTE_COLUMN_PATTERN), index)
        )
    )
    cell_classes = transform(
        transform("data", split_quoted_cells),
        lambda cells: transform("indexes", lambda index: _classify(get(cells, index))),
    )
    classified = located.withColumn("indexes", evaluate_once(vote_indexes)).withColumn(
        "classes", evaluate_once(flatten(cell_classes))
    )
    return classified.select(
        "sheet_id",
        "header_line",
        list_length("data").cast("bigint").alias("data_lines"),
        *[_count_occurrences("classes", name).alias(name) for name in _CELL_CLASSES],
    )


def detect_header_drift(located: DataFrame) -> DataFrame:
    """Return yearly sheet counts and position ranges for every column name seen in any year."""
    headers = materialize(row_counts(located, ["wahljahr", "header_text"]), "headers")
    columns = headers.withColumn(
        "names", evaluate_once(split_cells("header_text"))
    ).withColumn("column_name", explode(array_distinct(array_remove("names", ""))))
    position = array_position("names", col("column_name")).cast("int")
    observed = columns.groupBy("wahljahr", "column_name").agg(
        F.sum("row_count").alias("sheets_with"),
        F.min(position).alias("min_position"),
        F.max(position).alias("max_position"),
    )
    # Every header starts with the same column, so a year's max count is its total sheet count.
    sheet_counts = observed.groupBy("wahljahr").agg(
        F.max("sheets_with").alias("sheets")
    )
    all_years = sheet_counts.agg(collect_list(struct("wahljahr", "sheets"))).scalar()
    expected = observed.select("column_name").distinct().withColumn("years", all_years)
    comparison = expected.select("column_name", inline("years")).join(
        observed, ["wahljahr", "column_name"], "left"
    )
    return comparison.fillna({"sheets_with": 0}).select(
        "wahljahr",
        "column_name",
        "sheets_with",
        (col("sheets") - col("sheets_with")).alias("sheets_without"),
        "min_position",
        "max_position",
    )


def _classify(cell: Column) -> Column:
    rules = {
        "absent_cells": cell.isNull(),
        "sentinel_cells": is_placeholder(cell),
        "number_cells": parse_integer(cell).isNotNull(),
    }
    return first_match(rules, "bad_cells")


def _count_occurrences(array_col: str, value: str) -> Column:
    return list_length(F.filter(array_col, lambda element: element == value)).cast(
        "bigint"
    )
