"""Repartitioning and skew detection for scans whose size on disk is a poor measure of cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Sorting or grouping this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 500_000

# Number of hash buckets per shuffle partition used to measure key skew.
_SLOTS_PER_TASK = 8


def repartition_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that is expensive to parse across all cores; ``key`` must be unique.

    Text compresses so well that a few row groups can hold hours of work. A scan with more
    partitions than cores is returned unchanged, so at most one file split per core is shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores, key)


def fits_one_task(n_rows: int) -> bool:
    """Return whether ``n_rows`` rows fit in one task, so that partitioning does not matter."""
    return n_rows <= ROWS_PER_TASK


def repartition_by_row_count(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` into enough partitions for ``n_rows`` input or output rows.

    The partition count scales with the row count, regardless of ``spark.sql.shuffle.partitions``.
    Data that fits in one task is returned unchanged.
    """
    if fits_one_task(n_rows):
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(-(-n_rows // ROWS_PER_TASK), n_cores), *key)


def detect_skewed_keys(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate matching the keys that would overload a task in a shuffle by ``key``.

    Rows are counted eagerly, per hash bucket rather than per key, so only a few counts per shuffle
    partition are shuffled. A bucket is skewed if it exceeds both twice the mean bucket size and
    its share of ``ROWS_PER_TASK``. Rare keys that hash to a skewed bucket also match.
    """
    n_buckets = _SLOTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64(*key), lit(n_buckets))
    counts = dict(rows.groupBy(bucket).count().collect())
    threshold = max(
        2 * sum(counts.values()) / n_buckets, ROWS_PER_TASK / _SLOTS_PER_TASK
    )
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > threshold]
    )
