"""Ranking and top-N operators that never shuffle a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallyhouse.operators.joins import lookup_join


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so only the local top rows move.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of the DataFrame, numbered from 1 in ``rank_col``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Rank all rows of each group by ``count_col`` descending; ties share a rank and leave gaps.

    The window runs over the distinct counts instead of the rows. Counts that sum to n have
    fewer than sqrt(2n) + 1 distinct values. ``df`` is read twice.
    """
    histogram = df.groupBy(*group_cols, count_col).agg(count("*").alias("_rows"))
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(desc(count_col))
    )
    ranks = histogram.select(
        *group_cols,
        count_col,
        (running_count - col("_rows") + 1).cast("int").alias(rank_col),
    )
    return lookup_join(df, ranks, [*group_cols, count_col], "inner")
