"""Hilbert curve sharding in native Spark expressions.

Each dimension is split into equal-frequency bins, and rows are sorted by the Hilbert index of their
grid cell. Any contiguous range of that order has a compact bounding box, so per-file min/max
statistics let readers skip most shards when filtering on any dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    get,
    getbit,
    isnotnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.llm.columns import flatten_struct, unique_column_name
from tallyhouse.llm.ordering import with_cumulative_weight, with_global_position

_MOST_BITS, _MOST_CURVE_BITS = 12, 62


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 8,
    tie: str = "doc_id",
) -> DataFrame:
    """Add ``shard``, ``slot`` (consecutive from 0 within each shard) and ``curve_index``.

    Shards are contiguous ranges of the curve whose row counts differ by at most one; with fewer
    rows than shards, some are empty. A dimension may be a numeric, string, date or time column and
    is split into ``2 ** bits`` bins, with nulls in the lowest. Rows in the same cell are ordered by
    ``tie``, so a heavily skewed value can be split across shards. Duplicates get adjacent slots.
    """
    if (
        shards < 1
        or bits > _MOST_BITS
        or not 0 < bits * len(dimensions) <= _MOST_CURVE_BITS
    ):
        raise ValueError(
            f"need a shard, 1 to {_MOST_BITS} bits per dimension and 1 to {_MOST_CURVE_BITS} in all"
        )
    edge_tasks = [
        partial(_compute_bin_edges, df.select(name), 2**bits) for name in dimensions
    ]
    indexed_df = df.select(struct("*").alias("row"), col(tie).alias("tie"))
    axes = []
    for name, edges in zip(dimensions, run_concurrently(df.sparkSession, *edge_tasks)):
        if edges:
            axes.append(f"axis_{len(axes)}")
            edges_col = lit(edges).cast(ArrayType(df.schema[name].dataType))
            indexed_df = _with_bin_index(
                indexed_df, axes[-1], col("row")[name], edges_col, bits
            )
    indexed_df = with_curve_index(indexed_df, axes, bits).drop(*axes)

    ordered_df, total_rows = with_global_position(indexed_df, ["curve_index", "tie"])
    shard = _integer_divide(col("position") * shards, max(total_rows, 1))
    slot = col("position") - _integer_divide(shard * total_rows + shards - 1, shards)
    name = unique_column_name(df, "place")
    assignment = struct(
        shard.cast("int").alias("shard"), slot.alias("slot"), "curve_index"
    )
    return flatten_struct(ordered_df.select("row.*", assignment.alias(name)), name)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard.

    Rows are already in curve order, so there is no shuffle and a large shard spans many files.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-dimension ``min`` and ``max`` for pruning."""
    bounds = [
        struct(F.min(d).alias("min"), F.max(d).alias("max")).alias(d)
        for d in dimensions
    ]
    return sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def with_curve_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add ``curve_index`` from the bin indices in ``axes``, overwriting those columns.

    Uses Skilling's transform (2004): from the highest bit down, the lower bits are reflected or
    swapped with those of the first axis. Interleaving the result gives the Gray code of the index.
    """
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            first_axis = col(axes[0])
            is_set = getbit(axis, lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(col(axis)).bitwiseAND(low_mask)
            updates = {axis: col(axis).bitwiseXOR(when(is_set, 0).otherwise(swap_mask))}
            updates[axes[0]] = first_axis.bitwiseXOR(
                when(is_set, low_mask).otherwise(swap_mask)
            )
            df = df.withColumns(updates)
    gray_bits = [
        getbit(axis, lit(level)) for level in range(bits) for axis in reversed(axes)
    ]
    shifted_bits = [
        shiftleft(bit.cast("long"), shift) for shift, bit in enumerate(gray_bits)
    ]
    df = df.withColumn("curve_index", sum(shifted_bits, lit(0).cast("long")))
    for step in range((len(gray_bits) - 1).bit_length()):
        prefix_xor = col("curve_index").bitwiseXOR(shiftright("curve_index", 1 << step))
        df = df.withColumn("curve_index", prefix_xor)
    return df


def _compute_bin_edges(values: DataFrame, cells: int) -> list:
    """Return each bin's lower edge as an exact quantile, or an empty list if all values are null."""
    counts_df = values.toDF("value").filter(isnotnull("value")).groupBy("value").count()
    ranked_df, total = with_cumulative_weight(counts_df, ["value"], "count")
    first_bin = _integer_divide(col("position") * cells + total - 1, max(total, 1))
    last_bin = _integer_divide(
        (col("position") + col("count")) * cells - 1, max(total, 1)
    )
    edges_df = ranked_df.filter(first_bin <= last_bin).select(
        explode(sequence(first_bin, last_bin)), "value"
    )
    return edges_df.toDF("cell", "value").toArrow().sort_by("cell")["value"].to_pylist()


def _with_bin_index(
    df: DataFrame, axis: str, value: Column, edges: Column, bits: int
) -> DataFrame:
    """Binary search for the last bin whose lower edge is at most ``value``; add it as ``axis``."""
    df = df.withColumn(axis, lit(0))
    for level in reversed(range(bits)):
        candidate = col(axis) + (1 << level)
        df = df.withColumn(
            axis, when(value >= get(edges, candidate), candidate).otherwise(col(axis))
        )
    return df


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
