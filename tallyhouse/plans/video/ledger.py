"""Track processed raw batches so that incremental runs read only new files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.plans.video.batches import VALIDATION_COLUMNS
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.raw import FILE_METADATA_COLUMNS
from tallyhouse.sources.tables import Table

LEDGER = Table("video_batch_ledger", {**VALIDATION_COLUMNS, **FILE_METADATA_COLUMNS})

_FILE_KEY = ["modified_at", "file"]


def filter_pending_batches(lake: Lake, batches: DataFrame) -> DataFrame:
    """Filter raw batches to files modified at or after the oldest file missing from the ledger.

    Only paths and modification times are compared, so older files are never opened. Batches with
    no modification time (packed or zero-byte batches) are always pending.
    """
    if not lake.has(LEDGER):
        return batches
    unprocessed_files = batches.select(*_FILE_KEY).join(
        lake.read(LEDGER), _FILE_KEY, "left_anti"
    )
    cutoff_micros = unprocessed_files.select(unix_micros(F.min("modified_at"))).first()[
        0
    ]
    cutoff = timestamp_micros(lit(cutoff_micros).cast("bigint"))
    return batches.filter((col("modified_at") >= cutoff) | isnull("modified_at"))


def get_latest_validation_results(lake: Lake, validated_df: DataFrame) -> DataFrame:
    """Return validation results from this and prior runs, using the latest for rewritten files."""
    current_results = validated_df.select(*LEDGER.columns)
    if not lake.has(LEDGER):
        return current_results
    previous_results = lake.read(LEDGER).join(current_results, "file", "left_anti")
    return current_results.unionByName(
        latest_per_key(previous_results, ["file"], ["modified_at"])
    )


def record_batches(lake: Lake, validated_df: DataFrame) -> None:
    """Record the batches as processed. Call this only after their items have been written."""
    lake.append_missing(
        LEDGER, validated_df.filter(isnotnull("modified_at")), _FILE_KEY
    )
