"""Raw layer readers. Each returns one row per input file, including the file's full content.

A raw path is a single file, a landing directory or, if it ends in ``.parquet``, a compacted table
with one file per row. Compaction keeps years of small files cheap to scan.

A file's name or size never causes it to be dropped or a job to fail. Video batches and activity
pages include ``file`` and ``modified_at`` metadata columns; both are null for a compacted table.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    substring_index,
    translate,
    try_to_timestamp,
    when,
    xxhash64,
)

from tallyhouse.operators.partitioning import repartition_scan
from tallyhouse.sources.files import read_empty_files, read_files, stream_files
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.lake import create_empty_df
from tallyhouse.sources.tables import (
    ACTIVITY_PAGES,
    CITY_ARCHIVES,
    STATE_SHEETS,
    VIDEO_BATCHES,
    Table,
)

FILE_METADATA_COLUMNS = {"file": "string", "modified_at": "timestamp"}

_JSON_GLOB = "*.json"
# Filename timestamps are in UTC, formatted like 20251229T003005 or 20251229_003005.
_FILENAME_TIMESTAMP_PATTERN = r"(?<!\d)(\d{8}[T_-]\d{6}(?:\.\d{6})?)(?!\d)"
_MONTH_PARTITION_PATTERN = r"/(?:folder_)?year=(\d+)/(?:folder_)?month=(\d+)/"

# Broadcast manifests up to this size to avoid shuffling the file contents.
_MAX_BROADCAST_BYTES = 128 << 20


def read_video_batches(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read video search batches, one JSON file per poll.

    The feed ID, batch ID and fetch time are parsed from filenames like
    ``feed-3_batch-17_20251229T003005Z.json``. When missing, they default to null, a negative hash
    of the path and the file's modification time, respectively.
    """
    if _is_parquet_path(raw_path):
        return _with_null_file_metadata(
            _read_raw_parquet(spark, raw_path, VIDEO_BATCHES)
        )
    return _to_video_batches(read_files(spark, raw_path, _JSON_GLOB))


def stream_video_batches(
    spark: SparkSession, landing: str, files_per_batch: int
) -> DataFrame:
    """Stream video batches from a landing directory."""
    return _to_video_batches(stream_files(spark, landing, _JSON_GLOB, files_per_batch))


def read_empty_video_batches(spark: SparkSession, landing: str) -> DataFrame:
    """Read the zero-byte batch files, which the stream skips."""
    return _to_video_batches(read_empty_files(spark, landing, _JSON_GLOB))


def read_activity_pages(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read activity pages, one JSON file each, from partitions like ``year=2020/month=11``.

    The page ID is parsed from filenames like ``page-42.json`` and defaults to a negative hash of
    the path. Files outside a month partition get a null month and body.
    """
    if _is_parquet_path(raw_path):
        return _with_null_file_metadata(
            _read_raw_parquet(spark, raw_path, ACTIVITY_PAGES)
        )
    return _to_activity_pages(read_files(spark, raw_path, _JSON_GLOB))


def read_activity_pages_for_month(
    spark: SparkSession, raw_path: str, year: int, month: int
) -> DataFrame:
    """Read one month of activity pages without listing the files in other partitions."""
    if _is_parquet_path(raw_path):
        in_month = (col("folder_year") == year) & (col("folder_month") == month)
        return read_activity_pages(spark, raw_path).filter(in_month)
    if not Location(spark, raw_path).exists():
        raise FileNotFoundError(raw_path)
    candidate_paths = {
        f"{raw_path}/{year_prefix}year={year}/{month_prefix}month={month:0{width}d}"
        for year_prefix, month_prefix, width in product(
            ("", "folder_"), ("", "folder_"), (1, 2)
        )
    }
    partition_paths = [
        path for path in candidate_paths if Location(spark, path).exists()
    ]
    return _to_activity_pages(read_files(spark, partition_paths, _JSON_GLOB))


def stream_activity_pages(
    spark: SparkSession, landing: str, files_per_batch: int
) -> DataFrame:
    """Stream activity pages from a landing directory partitioned by month."""
    return _to_activity_pages(stream_files(spark, landing, _JSON_GLOB, files_per_batch))


def read_empty_activity_pages(spark: SparkSession, landing: str) -> DataFrame:
    """Read the zero-byte page files, which the stream skips."""
    return _to_activity_pages(read_empty_files(spark, landing, _JSON_GLOB))


def read_state_sheets(
    spark: SparkSession,
    raw_path: str,
    state: str | None = None,
    year: int | None = None,
    parties: str | None = None,
) -> DataFrame:
    """Read CSV result sheets with their state, year and party list from the manifest.

    If ``state``, ``year`` and ``parties`` (semicolon-separated) are passed instead, ``raw_path``
    is a single sheet or a directory of sheets, and no manifest is required.
    """
    metadata = {
        "bundesland": state,
        "wahljahr": year,
        "parties": parties and parties.split(";"),
    }
    return _read_files_with_metadata(spark, raw_path, STATE_SHEETS, metadata)


def read_city_archives(
    spark: SparkSession, raw_path: str, city: str | None = None, year: int | None = None
) -> DataFrame:
    """Read ZIP archives with their city and year from the manifest.

    If both are passed instead, ``raw_path`` is a single archive and no manifest is required.
    """
    return _read_files_with_metadata(
        spark, raw_path, CITY_ARCHIVES, {"wahljahr": year, "stadt": city}
    )


def unlisted_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """List each input ``file`` that cannot be loaded because it is missing from the manifest."""
    if (
        _is_parquet_path(raw_path)
        or not Location(spark, f"{raw_path}/manifest").exists()
    ):
        return create_empty_df(spark, Table("unlisted_files", {"file": "string"}))
    manifest_df = spark.read.json(
        f"{raw_path}/manifest", "file string", mode="FAILFAST"
    )
    return (
        _read_delivered_files(spark, raw_path)
        .select("file")
        .join(manifest_df, "file", "left_anti")
    )


def _is_parquet_path(raw_path: str) -> bool:
    if not raw_path:
        raise ValueError("the path of the raw files is missing")
    return raw_path.rstrip("/").endswith(".parquet")


def _read_raw_parquet(spark: SparkSession, raw_path: str, table: Table) -> DataFrame:
    id_column = next(iter(table.columns))
    return repartition_scan(spark.read.schema(table.ddl).parquet(raw_path), id_column)


def _with_null_file_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(None).cast(data_type)
            for name, data_type in FILE_METADATA_COLUMNS.items()
        }
    )


def _to_video_batches(files_df: DataFrame) -> DataFrame:
    timestamp_str = concat(
        translate(regexp_extract(_name(), _FILENAME_TIMESTAMP_PATTERN, 1), "_-", "TT"),
        lit("Z"),
    )
    filename_timestamp = try_to_timestamp(
        timestamp_str, lit("yyyyMMdd'T'HHmmss[.SSSSSS]X")
    )
    return files_df.select(
        coalesce(_extract_filename_number("batch"), _path_hash_id()).alias("batch_id"),
        _extract_filename_number("feed").alias("feed_id"),
        coalesce(filename_timestamp, "modified_at").alias("fetched_at"),
        col("content").cast("string").alias("body"),
        *FILE_METADATA_COLUMNS,
    )


def _to_activity_pages(files_df: DataFrame) -> DataFrame:
    year, month = (
        regexp_extract("file", _MONTH_PARTITION_PATTERN, n).try_cast("int")
        for n in (1, 2)
    )
    return files_df.select(
        coalesce(_extract_filename_number("page"), _path_hash_id()).alias("page_id"),
        year.alias("folder_year"),
        month.alias("folder_month"),
        when(year.isNotNull() & month.isNotNull(), col("content").cast("string")).alias(
            "body"
        ),
        *FILE_METADATA_COLUMNS,
    )


def _name() -> Column:
    return substring_index("file", "/", -1)


def _extract_filename_number(prefix: str) -> Column:
    return regexp_extract(_name(), rf"(?:\A|_){prefix}-(-?\d+)[_.]", 1).try_cast(
        "bigint"
    )


def _path_hash_id() -> Column:
    return xxhash64("file").bitwiseOR(-(2**63))


def _read_files_with_metadata(
    spark: SparkSession, raw_path: str, table: Table, metadata: Mapping[str, object]
) -> DataFrame:
    """Read files into the schema of ``table``: an ID, metadata columns and the file content."""
    id_column, *_, content_column = table.columns
    if all(value is None for value in metadata.values()):
        if _is_parquet_path(raw_path):
            return _read_raw_parquet(spark, raw_path, table)
        files_df = _join_manifest(spark, raw_path, table)
    elif None in metadata.values() or _is_parquet_path(raw_path):
        raise ValueError(f"files without a manifest need all of {', '.join(metadata)}")
    else:
        metadata_columns = {
            name: lit(value).cast(table.columns[name])
            for name, value in metadata.items()
        }
        files_df = read_files(spark, raw_path).withColumns(
            {id_column: _path_hash_id(), **metadata_columns}
        )
    typed_content = col("content").cast(table.columns[content_column])
    return files_df.withColumn(content_column, typed_content).select(*table.columns)


def _join_manifest(spark: SparkSession, raw_path: str, table: Table) -> DataFrame:
    """Join ``<raw_path>/files`` to the JSON Lines metadata in ``<raw_path>/manifest`` on ``file``.

    Files that are listed but missing get empty content, so they are reported as unreadable
    instead of being silently dropped.
    """
    manifest_df = spark.read.json(
        f"{raw_path}/manifest", f"file string, {table.ddl}", mode="FAILFAST"
    )
    files_df = _read_delivered_files(spark, raw_path)
    missing_df = manifest_df.join(files_df, "file", "left_anti").withColumn(
        "content", lit(b"")
    )
    if Location(spark, f"{raw_path}/manifest").size() <= _MAX_BROADCAST_BYTES:
        manifest_df = broadcast(manifest_df)
    return manifest_df.join(files_df, "file").unionByName(missing_df)


def _read_delivered_files(spark: SparkSession, raw_path: str) -> DataFrame:
    return read_files(spark, f"{raw_path}/files").select(
        _name().alias("file"), "content"
    )
