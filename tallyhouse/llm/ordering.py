"""Compute global row numbers and cumulative sums without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from tallyhouse.workspace import materialize

# monotonically_increasing_id() puts the local row number in these low bits, the partition ID above.
_ROW_BITS = 33


def with_global_position(
    df: DataFrame, sort_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add ``position``, the zero-based row number by ``sort_cols``; also return the row count.

    The last sort column should be a unique tiebreaker, so skewed keys are split across partitions.
    """
    sorted_df = _sort_and_materialize(df, sort_cols)
    partition_offset, total = _partition_weight_offsets(sorted_df, lit(1))
    position = partition_offset + col("position").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn("position", position), total


def with_cumulative_weight(
    df: DataFrame, sort_cols: Sequence[str], weight: str
) -> tuple[DataFrame, int]:
    """Add ``position``, the sum of ``weight`` over all preceding rows; also return the total."""
    sorted_df = _sort_and_materialize(df, sort_cols)
    partition_offset, total = _partition_weight_offsets(sorted_df, col(weight))
    running_sum = F.sum(weight).over(
        Window.partitionBy(_partition_id()).orderBy("position")
    )
    return (
        sorted_df.withColumn("position", partition_offset + running_sum - col(weight)),
        total,
    )


def _sort_and_materialize(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort the rows, assign IDs and materialize the result so that the IDs stay stable."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.withColumn("position", monotonically_increasing_id()), "sorted"
    )


def _partition_id() -> Column:
    return shiftright("position", _ROW_BITS).cast("int")


def _partition_weight_offsets(
    sorted_df: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Collect per-partition weights; return each partition's starting offset and the total."""
    weights = dict(sorted_df.groupBy(_partition_id()).agg(F.sum(weight)).collect())
    partition_ids = range(max(weights, default=0) + 1)
    *offsets, total = accumulate(
        (weights.get(pid, 0) for pid in partition_ids), initial=0
    )
    offsets_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return get(offsets_array, _partition_id()), total
