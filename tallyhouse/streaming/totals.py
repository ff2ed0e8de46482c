"""Incrementally update video totals when a newer fetch supersedes an older one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.plans.video.metrics import FETCH_ORDER, TOTAL_ALIASES, current_videos
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.tables import Table, columns_of_type

# Number of videos with a non-null value per metric; if there are none, the total is null, not 0.
_NON_NULL_COUNT_COLUMNS = {metric: f"{metric}_shown" for metric in TOTAL_ALIASES}
_MEASURES = ("video_count", *TOTAL_ALIASES.values(), *_NON_NULL_COUNT_COLUMNS.values())


def open_totals_table(
    spark: SparkSession, root: str, name: str, key: Mapping[str, str]
) -> MergeTable:
    """Open a table of totals per ``key`` that is updated with additive deltas."""

    def sum_deltas(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*key).agg(
            *[F.sum(name).alias(name) for name in _MEASURES]
        )
        return totals_df.filter(col("video_count") > 0)

    table = Table(name, {**key, **columns_of_type("bigint", *_MEASURES)})
    return MergeTable(spark, root, table, list(key), sum_deltas)


def read_totals(totals: MergeTable, hidden_as_zero: bool = False) -> DataFrame:
    """Return the current totals. An all-null metric sums to null, or 0 if ``hidden_as_zero``."""
    totals_df = totals.read()
    if not hidden_as_zero:
        totals_df = totals_df.withColumns(
            {
                name: when(col(_NON_NULL_COUNT_COLUMNS[metric]) > 0, col(name))
                for metric, name in TOTAL_ALIASES.items()
            }
        )
    return totals_df.drop(*_NON_NULL_COUNT_COLUMNS.values())


def revise_totals(
    videos: MergeTable,
    totals: MergeTable,
    group: Sequence[Column | str],
    fetches: DataFrame,
    version: int,
) -> None:
    """Upsert a micro-batch of fetches into ``videos`` and its deltas per ``group`` into ``totals``.

    Only videos in the micro-batch are shuffled, and only changed groups are written.
    """
    incoming_df = videos.upsert(
        current_videos(fetches.select(*videos.table.columns)), version
    )
    existing_df = videos.unmerged(before=version, near=incoming_df).join(
        incoming_df, "video_id", "left_semi"
    )
    sign = col("sign")
    deltas_df = (
        _build_signed_changes(existing_df, incoming_df)
        .groupBy(*group)
        .agg(
            F.sum(sign).alias("video_count"),
            *[
                sum_or_zero(sign * col(metric)).alias(name)
                for metric, name in TOTAL_ALIASES.items()
            ],
            *[
                sum_or_zero(when(isnotnull(metric), sign)).alias(name)
                for metric, name in _NON_NULL_COUNT_COLUMNS.items()
            ],
        )
    )
    totals.upsert(deltas_df.filter(greatest(*map(F.abs, _MEASURES)) > 0), version)


def _build_signed_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Emit each video's latest fetch with ``sign`` 1 and retract its previous latest with -1."""
    fetches_df = existing_df.withColumn("known", lit(True)).unionByName(
        incoming_df, allowMissingColumns=True
    )
    sort_key = struct(*[name for name in FETCH_ORDER if name in incoming_df.columns])

    def build_signed_row(sign: int) -> Column:
        return struct(lit(sign).alias("sign"), *incoming_df.drop("video_id").columns)

    changes_df = fetches_df.groupBy("video_id").agg(
        max_by(build_signed_row(1), sort_key).alias("now"),
        max_by(build_signed_row(-1), when(col("known"), sort_key)).alias("before"),
    )
    return changes_df.select(inline(array("now", "before"))).filter(isnotnull("sign"))
