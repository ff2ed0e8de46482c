"""Lag and run detection (gaps and islands) over the history of each key.

A window partitioned only by key would sort a key's whole history in one task. These operators also
partition by day, process the days in parallel, and merge the results at the day boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.times import utc_date
from tallyhouse.workspace import materialize


def with_previous(df: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """Add the struct ``previous``: the non-key columns of the key's preceding row, or null.

    ``time_col`` must be a non-null timestamp that is unique within each key.
    """
    payload = struct(*[name for name in df.columns if name not in key])
    day_window = Window.partitionBy(*key, "_day").orderBy(time_col)
    lagged = df.withColumn("_day", utc_date(time_col)).withColumns(
        {
            "previous": lag(payload).over(day_window),
            "_next": lead(time_col).over(day_window),
        }
    )
    # The first and last rows of all days share one window partition, where each first row follows
    # the last row of an earlier day. Interior rows are already resolved and stay split by day.
    is_interior = col("previous").isNotNull() & col("_next").isNotNull()
    boundary_window = Window.partitionBy(*key, when(is_interior, col("_day"))).orderBy(
        time_col
    )
    previous = coalesce("previous", lag(payload).over(boundary_window))
    return lagged.select(*df.columns, previous.alias("previous"))


def value_runs(
    df: DataFrame, key: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same value into one row per run.

    Returns the key, ``run_no`` from 1, the value, ``valid_from``, ``valid_to`` (the start of the
    next run) and ``row_count``. Key, time and value must be non-null, and times unique per key.
    """
    segments = materialize(
        _daily_run_segments(df, key, time_col, value_col), "run-pieces"
    )
    # Only a day's first and last segments can belong to a run that spans multiple days.
    is_boundary = (col("_piece_no") == 1) | isnull("valid_to")
    boundary_segments = _merge_daily_segments(
        segments.filter(is_boundary), key, value_col
    )
    boundary_runs = boundary_segments.groupBy(*key, "run_no", value_col).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("_ends", "valid_from").alias("valid_to"),
        F.sum("row_count").alias("row_count"),
    )

    first_segments = boundary_segments.filter(
        (col("_piece_no") == 1) & isnotnull("valid_to")
    )
    interior = segments.filter(~is_boundary).join(
        first_segments.select(*key, "_day", "run_no"), [*key, "_day"]
    )
    interior_runs = interior.withColumn("run_no", col("run_no") + col("_piece_no") - 1)
    runs = boundary_runs.unionByName(interior_runs.select(boundary_runs.columns))
    return runs.withColumn("run_no", col("run_no").cast("int"))


def _daily_run_segments(
    df: DataFrame, key: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one row per segment, the part of a run that falls within a single day."""
    day_partition = Window.partitionBy(*key, "_day")
    day_window = day_partition.orderBy(time_col)
    numbered = df.withColumn("_day", utc_date(time_col)).withColumns(
        {
            "_starts": ~col(value_col).eqNullSafe(lag(value_col).over(day_window)),
            "_place": row_number().over(day_window),
            "_day_rows": count("*").over(day_partition),
        }
    )
    next_start_row = coalesce(lead("_place").over(day_window), col("_day_rows") + 1)
    return numbered.filter("_starts").select(
        *key,
        "_day",
        row_number().over(day_window).alias("_piece_no"),
        value_col,
        col(time_col).alias("valid_from"),
        lead(time_col).over(day_window).alias("valid_to"),
        (next_start_row - col("_place")).alias("row_count"),
    )


def _merge_daily_segments(
    boundary_segments: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Assign ``run_no`` to each day's first and last segments, and an end time to the last ones."""
    key_window = Window.partitionBy(*key).orderBy("valid_from")
    has_changed = ~col(value_col).eqNullSafe(lag(value_col).over(key_window))
    segment_no = col("_piece_no")
    with_increments = boundary_segments.withColumns(
        {
            "_begun": when(segment_no == 1, has_changed.cast("int")).otherwise(
                segment_no - 1
            ),
            "_ends": coalesce("valid_to", lead("valid_from").over(key_window)),
        }
    )
    return with_increments.withColumn("run_no", F.sum("_begun").over(key_window))
