"""Read and write the data lake's Parquet tables and their data quality reports."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.concurrency import run_concurrently
from tallyhouse.session import default_settings
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.tables import Table

logger = logging.getLogger(__name__)

# Spark's partition directory naming: the printable characters it escapes and its null placeholder.
_PARTITION_ESCAPE_CHARS = "\"#%'*/:=?[\\]^{\x7f"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# File open overhead dominates writes to a small table with many partitions, so even a few
# kilobytes justify a separate task while cores are idle.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Spark's default timestamp type (INT96) has no min/max statistics for data skipping.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def read_table(spark: SparkSession, lake_root: str, table: Table) -> DataFrame:
    """Read a table from the lake at ``lake_root``."""
    return Lake(spark, lake_root).read(table)


@dataclass(frozen=True)
class Lake:
    """Stores tables at ``<root>/<name>.parquet`` and reports at ``<root>/reports/<subject>/<name>``."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("a lake needs a folder")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, table: Table) -> bool:
        return Location(self.spark, self.path(table.name)).exists()

    def read(self, table: Table) -> DataFrame:
        """Read a table stored as a single file, a flat directory or ``column=value`` partitions."""
        df = self.spark.read.schema(table.ddl).parquet(self.path(table.name))
        return _restore_partition_columns(df, table.columns, table.split_by)

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Stream the files appended to a table."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            table.ddl
        )
        return reader.parquet(self.path(table.name))

    def read_partition(
        self, table: Table, partition_values: Sequence[object]
    ) -> DataFrame:
        """Read one partition without listing the others; a missing partition returns no rows."""
        partition_path = self._partition_path(table, partition_values)
        if not Location(self.spark, partition_path).exists():
            return create_empty_df(self.spark, table)
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", self.path(table.name)
        )
        return _restore_partition_columns(
            reader.parquet(partition_path), table.columns, table.split_by
        )

    def overwrite(
        self, name: str, df: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an entire table and return a scan of the written data.

        There is no shuffle, so each task writes a file to every partition it has rows for.
        """
        writer = df.write.partitionBy(*partition_cols)
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path(name), "overwrite"
        )
        logger.info("wrote table %s", self.path(name))
        written_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return _restore_partition_columns(written_df, dict(df.dtypes), partition_cols)

    def overwrite_gathered(
        self, name: str, df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        """Rebalance, then :meth:`overwrite`; suits tables with many partitions but adds a shuffle."""
        with default_settings(self.spark, _PARALLEL_WRITE_CONF):
            return self.overwrite(
                name, _rebalance_for_write(df, partition_cols), partition_cols
            )

    def append_missing(self, table: Table, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose ``key`` is not already in the table.

        This is idempotent: a rerun adds no duplicates and completes a partial append. The first
        key column should increase over time so that Parquet statistics can skip old files.
        """
        df = df.select(*table.columns)
        if self.has(table):
            min_key = df.select(F.min(key[0])).toArrow()[0][0].as_py()
            existing_keys_df = (
                self.read(table).filter(col(key[0]) >= lit(min_key)).select(*key)
            )
            df = df.join(existing_keys_df, list(key), "left_anti").select(
                *table.columns
            )
        writer = _rebalance_for_write(df, table.split_by).write.partitionBy(
            *table.split_by
        )
        with default_settings(self.spark, _TIMESTAMP_MICROS_CONF):
            writer.parquet(self.path(table.name), "append")
        logger.info("appended to table %s", self.path(table.name))

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[tuple],
        single_file: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, whose rows must all belong to those partitions.

        Other partitions are unchanged. A listed partition with no rows in ``df`` is truncated,
        whereas a dynamic overwrite alone would keep its stale rows. ``single_file`` writes each
        partition from a single task and is only suitable for small partitions.
        """
        df = df.select(*table.columns)
        partition_cols = table.split_by
        partitions_to_truncate = set()
        if self.has(table):
            incoming_partitions = df.select(*partition_cols).distinct().collect()
            partitions_to_truncate = set(partitions) - {
                tuple(row) for row in incoming_partitions
            }
        repartitioned_df = (
            df.repartition(*partition_cols)
            if single_file
            else _rebalance_for_write(df, partition_cols)
        )
        writer = repartitioned_df.write.partitionBy(*partition_cols).mode("overwrite")
        with default_settings(self.spark, _PARALLEL_WRITE_CONF):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path(table.name)
            )
        for partition_values in partitions_to_truncate:
            partition_path = self._partition_path(table, partition_values)
            if Location(self.spark, partition_path).exists():
                df.drop(*partition_cols).limit(0).write.parquet(
                    partition_path, "overwrite"
                )
        logger.info("replaced folders of table %s", self.path(table.name))

    def report(self, subject: str, **reports: DataFrame) -> None:
        """Write each report as a separate table, overwriting the previous run's output."""
        writes = [
            partial(df.write.parquet, self._report_path(subject, name), "overwrite")
            for name, df in reports.items()
        ]
        run_concurrently(self.spark, *writes)
        for name in reports:
            logger.info("wrote report %s", self._report_path(subject, name))

    def has_report(self, subject: str, name: str) -> bool:
        return Location(self.spark, self._report_path(subject, name)).exists()

    def read_report(self, subject: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self._report_path(subject, name))

    def report_names(self) -> list[tuple[str, str]]:
        """Return the (subject, name) pair of every stored report."""
        reports_dir = f"{self.root}/reports"
        return [
            (subject, name)
            for subject in Location(self.spark, reports_dir).child_names()
            for name in Location(self.spark, f"{reports_dir}/{subject}").child_names()
        ]

    def _report_path(self, subject: str, name: str) -> str:
        return f"{self.root}/reports/{subject}/{name}"

    def _partition_path(self, table: Table, partition_values: Sequence[object]) -> str:
        partition_spec = zip(table.split_by, partition_values, strict=True)
        segments = [
            f"{column}={_escape_partition_value(value)}"
            for column, value in partition_spec
        ]
        return "/".join([self.path(table.name), *segments])


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that picks up every new file regardless of its age.

    By default, Spark ignores files over a week older than the newest one, such as backfilled files.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the schema of ``table`` that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(dtype).alias(name) for name, dtype in table.columns.items()
    ]
    return spark.range(0).select(*columns).limit(0)


def _restore_partition_columns(
    df: DataFrame, column_types: Mapping[str, str], partition_cols: Sequence[str]
) -> DataFrame:
    """Restore the column order and empty strings after a partitioned read.

    Spark moves partition columns to the end and reads empty partition values back as null.
    """
    fill_values = {
        name: "" for name in partition_cols if column_types[name] == "string"
    }
    return (df.fillna(fill_values) if fill_values else df).select(*column_types)


def _rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to write fewer files; skewed partitions are split."""
    return df.hint("rebalance", *partition_cols)


def _escape_partition_value(value: object) -> str:
    if value is None or value == "":
        return _NULL_PARTITION_VALUE
    return "".join(
        f"%{ord(char):02X}" if char < " " or char in _PARTITION_ESCAPE_CHARS else char
        for char in str(value)
    )
