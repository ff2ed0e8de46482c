"""Read files, including empty ones, as rows of ``file``, ``size``, ``modified_at`` and ``content``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from tallyhouse.sources.lake import create_file_stream_reader

_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Spark assumes a 4 MB open cost per file, which caps a task at 32 files. With these limits, a task
# of coalesced small files still reads no more bytes than a regular task.
_TINY_BYTES = 128 << 10
_TINY_FILES_PER_TASK = 1024


def read_files(
    spark: SparkSession, paths: str | Sequence[str], name_glob: str = "*"
) -> DataFrame:
    """Recursively read the files in ``paths`` whose names match ``name_glob``.

    A filter on ``modified_at`` prunes files before they are opened. The column is null for
    zero-byte files, for which Spark only reports the path.
    """
    scan_df = _scan(spark, paths, name_glob)
    is_small = col("_metadata.file_size") < _TINY_BYTES
    parallelism = spark.sparkContext.defaultParallelism
    size_flags_df = scan_df.select(is_small.alias("tiny")).coalesce(parallelism)
    num_small, num_large = size_flags_df.select(
        count_if("tiny"), count_if(~col("tiny"))
    ).first()
    files_df = _select_file_columns(scan_df.filter(is_small)).coalesce(
        max(num_small // _TINY_FILES_PER_TASK, parallelism)
    )
    if num_large:
        files_df = files_df.union(_select_file_columns(scan_df.filter(~is_small)))
    if num_small + num_large < len(scan_df._jdf.inputFiles()):
        files_df = files_df.union(_find_skipped_files(scan_df))
    return files_df


def stream_files(
    spark: SparkSession, landing_dir: str, name_glob: str, files_per_batch: int
) -> DataFrame:
    """Stream the files under ``landing_dir``; see :func:`read_empty_files` for zero-byte files."""
    reader = create_file_stream_reader(spark, files_per_batch)
    return _select_file_columns(
        reader.load(
            landing_dir, "binaryFile", _SCHEMA, **_file_lookup_options(name_glob)
        )
    )


def read_empty_files(
    spark: SparkSession, landing_dir: str, name_glob: str
) -> DataFrame:
    """Return only the zero-byte files, which the streaming source never emits."""
    return _find_skipped_files(_scan(spark, landing_dir, name_glob))


def _file_lookup_options(name_glob: str) -> dict[str, object]:
    return {"pathGlobFilter": name_glob, "recursiveFileLookup": True}


def _scan(spark: SparkSession, paths: str | Sequence[str], name_glob: str) -> DataFrame:
    return spark.read.load(
        paths, "binaryFile", _SCHEMA, **_file_lookup_options(name_glob)
    )


def _select_file_columns(scan_df: DataFrame) -> DataFrame:
    selected_df = scan_df.select(
        "path", "length", "_metadata.file_modification_time", "content"
    )
    return selected_df.toDF("file", "size", "modified_at", "content")


def _find_skipped_files(scan_df: DataFrame) -> DataFrame:
    """Return the files that appear in the scan's input listing but produce no row.

    The listing stays in the JVM, and no file content is read.
    """
    spark = scan_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listed_df = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    scanned_paths_df = scan_df.select("path").coalesce(
        spark.sparkContext.defaultParallelism
    )
    skipped_df = listed_df.join(
        scanned_paths_df, _normalize_uri("value") == col("path"), "left_anti"
    )
    return skipped_df.select(
        _normalize_uri("value").alias("file"),
        lit(0).cast("bigint").alias("size"),
        lit(None).cast("timestamp").alias("modified_at"),
        lit(b"").alias("content"),
    )


def _normalize_uri(uri_col: str) -> Column:
    """Normalize a URI to Hadoop's path format: decode percent escapes and drop an empty host."""
    decoded = url_decode(replace(uri_col, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"\A([^:]+):///", "$1:/")
