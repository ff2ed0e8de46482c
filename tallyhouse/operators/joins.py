"""Joins on nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    null_safe: bool = True,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key; null-safe by default.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if runtime statistics show it is small.
    Otherwise adaptive query execution (AQE) splits skewed partitions. That requires both sides to
    come directly from a shuffle, which is not the case in a plain join to an aggregate; the
    null-safe comparison hashes differently from the aggregate and so reintroduces the shuffle.

    With ``null_safe=False``, null keys never match, and inputs already partitioned by ``key`` are
    joined without another shuffle.
    """
    aliases = {name: f"_fact_{name}" for name in key}
    key_pairs = [(col(name), col(alias)) for name, alias in aliases.items()]
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], block_rows: int = 1000
) -> DataFrame:
    """Inner-join on a key that may repeat on both sides, salting skewed keys across tasks.

    Spark's skew handling considers only a join's input size, not its output size. Rows with a
    skewed key are therefore salted into blocks on each side, and each block pair joins separately.
    """
    tagged_keys = left.select(*key, lit(0).alias("_side")).union(
        right.select(*key, lit(1))
    )
    num_blocks = [ceil(count_if(col("_side") == side) / block_rows) for side in (0, 1)]
    block_counts = (
        tagged_keys.dropna().groupBy(*key).agg(array(*num_blocks).alias("_blocks"))
    )
    skewed_keys = block_counts.filter(col("_blocks")[0] * col("_blocks")[1] > 1)
    if skewed_keys.isEmpty():
        return left.join(right, list(key))

    def salt_and_replicate(df: DataFrame, side: int) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(col("_blocks")[i], lit(1)) for i in (side, 1 - side)
        )
        hashed = df.withColumn("_lot", xxhash64(monotonically_increasing_id()))
        salted = lookup_join(hashed, skewed_keys, key).select(
            *df.columns,
            pmod("_lot", num_salts).alias(f"_block_{side}"),
            explode(sequence(lit(0), num_replicas - 1)).alias(f"_block_{1 - side}"),
        )
        return salted.repartition(num_partitions, *salted_key)

    # An explicit partition count prevents AQE from coalescing partitions based on input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = [*key, "_block_0", "_block_1"]
    return (
        salt_and_replicate(left, 0)
        .join(salt_and_replicate(right, 1), salted_key)
        .drop("_block_0", "_block_1")
    )
