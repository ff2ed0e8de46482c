"""Run checkpointed streaming queries over all currently available files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tallyhouse.session import default_settings
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.merge_table import MergeTable

# Each micro-batch has a fixed overhead, so process a backlog in a few large batches.
FILES_PER_BATCH = 100_000

# Raw files are small. Spark's default 4 MB open cost would limit each task to 32 files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128k"}

# State grows with the data, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamReport:
    """A report partitioned by micro-batch, so a replay overwrites only its own partition."""

    lake: Lake
    subject: str
    name: str

    def add(self, issues_df: DataFrame, micro_batch_id: int) -> None:
        self.lake.report(self.subject, **{self._folder(micro_batch_id): issues_df})

    def add_empty_files(self, issues_df: DataFrame) -> None:
        """Report the current zero-byte files under micro-batch -1, since the stream skips them."""
        if (
            self.lake.has_report(self.subject, self._folder(-1))
            or not issues_df.isEmpty()
        ):
            self.add(issues_df, -1)

    def _folder(self, micro_batch_id: int) -> str:
        return f"{self.name}/micro_batch={micro_batch_id}"


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` with each available micro-batch and its ID, then stop."""
    spark = stream_df.sparkSession
    # Cap listing parallelism; Spark would otherwise start one task per file in the micro-batch.
    parallelism = str(spark.sparkContext.defaultParallelism)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    with default_settings(
        spark, _ROCKSDB_STATE_CONF | _SMALL_FILES_CONF | listing_conf
    ):
        query = writer.start(checkpointLocation=checkpoint_path)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def merge_available_batches(stream_df: DataFrame, table: MergeTable) -> None:
    """Merge each available micro-batch into ``table``. The stream must have the table's columns."""

    def upsert_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id == table.last_version():
            # Already committed to the table, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        table.upsert(table.merge(batch_df), micro_batch_id)

    process_available_batches(stream_df, get_checkpoint_path(table), upsert_batch)


def get_checkpoint_path(table: MergeTable) -> str:
    """Return a checkpoint path inside the target table's directory, so the two stay together."""
    return f"{table.root}/{table.table.name}/_checkpoint"


def aggregate_stream_by_key(
    stream_df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key in each micro-batch, with running ``aggregates`` for that key.

    ``is_new`` flags keys seen for the first time. ``dropDuplicates`` would shuffle all duplicates
    of a row to one task, whereas partial aggregation combines them before the shuffle. New keys
    are detected using the micro-batch timestamp, which is stable across replays.
    """
    is_new = (F.min("_seen") == F.max("_seen")).alias("is_new")
    return (
        stream_df.withColumn("_seen", current_timestamp())
        .groupBy(*key)
        .agg(is_new, *aggregates)
    )
