"""Single-pass unpivot (wide to long) and pivot (long to wide) operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, inline_outer, when

from tallyhouse.functions.text import cell_at


def unpivot_cells(
    df: DataFrame, cells_col: str, layout_col: str, value_fields: Sequence[str]
) -> DataFrame:
    """Unpivot each row of a sheet into one row per column group.

    ``DataFrame.unpivot`` needs the same columns in every file. Here each row carries its sheet's
    layout in ``layout_col`` instead: an array with one struct per group. The ``value_fields`` of
    the struct index into ``cells_col`` and are replaced by those cells; its other fields are
    labels and pass through. Empty and missing cells become null, and their rows are kept.
    """
    exploded = df.select("*", inline_outer(layout_col)).filter(
        array_size(layout_col) > 0
    )
    melted = exploded.withColumns(
        {name: cell_at(cells_col, col(name)) for name in value_fields}
    )
    return melted.drop(cells_col, layout_col)


def pivot_measures(
    df: DataFrame,
    key: Sequence[Column | str],
    measures: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Pivot long-format rows into one row per key.

    Each measure is defined by a value column and a filter condition. The result is the maximum
    matching value, so duplicate rows have no effect, or null if there is none.
    """
    return df.groupBy(*key).agg(
        *[
            F.max(when(condition, col(value_col))).alias(name)
            for name, (value_col, condition) in measures.items()
        ]
    )
