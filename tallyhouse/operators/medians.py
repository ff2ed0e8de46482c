"""Exact medians for groups of any size.

Spark's ``median`` collects all distinct values of a group in one task. Here each pass builds a
fixed-size histogram per group and narrows the search to the bucket that contains the median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    shiftright,
    try_divide,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize


def exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    median_col: str,
    n_buckets: int = 16_384,
) -> DataFrame:
    """Return each group's median of ``value_col`` as ``median_col``. Values must be finite.

    Nulls are ignored, and an even count takes the mean of the two middle values. Each pass scans
    ``df`` and splits the search range into ``n_buckets``, until at most that many values remain.
    """
    non_null = df.filter(isnotnull(value_col))
    values = non_null.select(*group_cols, col(value_col).cast("double").alias("_value"))
    # The two middle values lie in [_low, _high], at these ranks among the _left values in range.
    ranges = values.groupBy(*group_cols).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        count("*").alias("_left"),
        shiftright(count("*") + 1, 1).alias("_lower_rank"),
        (shiftright(count("*"), 1) + 1).alias("_upper_rank"),
    )
    # A materialized table has size statistics, so a small one is broadcast to avoid a shuffle.
    pending = materialize(ranges, "median-search")
    converged = None
    while True:
        narrowed = materialize(
            _narrow_search_ranges(values, pending, group_cols, n_buckets),
            "median-search",
        )
        newly_converged = narrowed.filter("_settled")
        converged = (
            newly_converged
            if converged is None
            else converged.unionByName(newly_converged)
        )
        pending = narrowed.filter(~col("_settled")).drop("_settled")
        if pending.isEmpty():
            return converged.select(
                *group_cols, ((col("_low") + col("_high")) / 2).alias(median_col)
            )


def _narrow_search_ranges(
    values: DataFrame, ranges: DataFrame, group_cols: Sequence[str], n_buckets: int
) -> DataFrame:
    """Narrow each group's search range. Once ``_settled``, its bounds are the two middle values."""
    low = col("_low")
    high = col("_high")
    value = col("_value")
    rank_cols = ["_lower_rank", "_upper_rank"]
    bucket_index = floor(try_divide(value - low, high - low) * n_buckets)
    bucket = when(col("_left") <= n_buckets, value).otherwise(bucket_index)
    histogram = (
        lookup_join(values, ranges, group_cols, "inner")
        .filter(value.between(low, high))
        .groupBy(*group_cols, *rank_cols, bucket.alias("_bucket"))
        .agg(
            count("*").alias("_rows"),
            F.min(value).alias("_min"),
            F.max(value).alias("_max"),
        )
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_bucket")
    )
    median_buckets = histogram.withColumn(
        "_before", running_count - col("_rows")
    ).filter(
        (col("_before") < col("_upper_rank"))
        & (col("_before") + col("_rows") >= col("_lower_rank"))
    )
    # If the middle values span two buckets, they are the first one's max and the second one's min.
    spans_buckets = count("*") == 2
    return (
        median_buckets.groupBy(*group_cols, *rank_cols)
        .agg(
            when(spans_buckets, F.min("_max")).otherwise(F.min("_min")).alias("_low"),
            when(spans_buckets, F.max("_min")).otherwise(F.max("_max")).alias("_high"),
            (spans_buckets | (F.min("_min") == F.max("_max"))).alias("_settled"),
            F.sum("_rows").alias("_left"),
            F.min("_before").alias("_before"),
        )
        .withColumns({name: col(name) - col("_before") for name in rank_cols})
        .drop("_before")
    )
