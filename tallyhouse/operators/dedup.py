"""Row deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, struct
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns, preserving nulls.

    Rows with the same key and version must be exact duplicates. A single version column must not
    be null; with several, nulls sort lowest. Partial aggregation runs before the shuffle, so even
    a skewed key shuffles only one row per task.
    """
    value_fields = [field for field in rows.schema if field.name not in key]
    value_cols = [field.name for field in value_fields]
    grouped = rows.groupBy(*key)
    if len(version) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    ):
        # Fixed-width buffers let Spark use a hash aggregate instead of a sort aggregate.
        latest = grouped.agg(
            *[max_by(name, version[0]).alias(name) for name in value_cols]
        )
    else:
        latest_struct = F.max(
            struct(*version, *[name for name in value_cols if name not in version])
        )
        latest = grouped.agg(latest_struct.alias("_winner")).select(*key, "_winner.*")
    return latest.select(*rows.columns)


def distinct_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact duplicates (null-safe), leaving the result partitioned and sorted by ``key``.

    A subsequent join on ``key`` needs no extra shuffle or sort. All rows for a key go to one
    task, so prefer ``distinct`` for skewed keys.
    """
    duplicate_window = Window.partitionBy(*key, *rows.drop(*key).columns).orderBy(*key)
    numbered = rows.repartition(*key).withColumn(
        "_copy", row_number().over(duplicate_window)
    )
    return numbered.filter(col("_copy") == 1).drop("_copy")
