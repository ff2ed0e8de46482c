"""Inspect city ZIP archives and extract their result sheets as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    inline_outer,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    split,
)

from tallyhouse.sources.archives import (
    inspect_text_members,
    list_zip_entries,
    extract_line_chunks,
)

ARCHIVE_KEY = ("archive_id", "wahljahr", "stadt")

# Maps the file name of each of an archive's three result sheets to its vote type.
VOTE_KINDS = {
    "ltw.stimmbezirke.erststimmen.csv": "Erststimme",
    "ltw.stimmbezirke.zweitstimmen.csv": "Zweitstimme",
    "ltw.stimmbezirke.gesamtstimmen.csv": "Gesamtstimme",
}


def list_archive_members(archives: DataFrame) -> DataFrame:
    """Return one row per archive entry; an unreadable or empty archive yields one null entry."""
    archives_with_size = archives.select(
        "archive_id",
        length("zip_bytes").cast("bigint").alias("archive_bytes"),
        "zip_bytes",
    )
    entries = list_zip_entries(archives_with_size, "zip_bytes").select(
        "*", inline_outer("entries")
    )
    is_result = coalesce(col("member").isin(*VOTE_KINDS), lit(False))
    return entries.withColumn("is_result", is_result).drop("entries")


def inspect_sheets(archives: DataFrame) -> DataFrame:
    """Return the ``first_line`` of each archive's three sheets, or its ``problem`` if invalid."""
    return inspect_text_members(archives, "zip_bytes", list(VOTE_KINDS))


def refused_archives(inspected: DataFrame) -> DataFrame:
    """Return the rejected archives with the reason for each rejection."""
    return inspected.filter(isnotnull("problem")).select(*ARCHIVE_KEY, "problem")


def unpack_sheets(archives: DataFrame) -> DataFrame:
    """Extract the three sheets of every valid archive in chunks of ``lines``."""
    return extract_line_chunks(archives, "zip_bytes", list(VOTE_KINDS))


def explode_lines(sheets: DataFrame) -> DataFrame:
    """Explode chunks into one row per ``line``, with a 1-based ``line_no`` within each sheet."""
    lines = sheets.select("*", posexplode("lines").alias("index", "line")).drop("lines")
    return lines.withColumn("line_no", col("lines_before") + col("index") + 1)


def write_sheet_lines(sheets: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with the sheet lines as text, partitioned by member name.

    Each line has the format ``archive_id<TAB>line_no<TAB>text``, so many archives can share one
    large file and readers can split it anywhere without losing a sheet's line order.
    """
    sorted_lines = explode_lines(sheets).sortWithinPartitions(
        "member", "archive_id", "line_no"
    )
    prefixed_lines = sorted_lines.select(
        "member", concat_ws("\t", "archive_id", "line_no", "line")
    )
    writer = prefixed_lines.write.partitionBy("member").option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").text(folder)


def read_sheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the text dataset written by :func:`write_sheet_lines`."""
    prefixed_lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    parts = split("value", "\t", 3)
    return prefixed_lines.select(
        parts[0].cast("bigint").alias("archive_id"),
        regexp_extract("_metadata.file_path", r"member=([^/]+)/[^/]+\z", 1).alias(
            "member"
        ),
        parts[1].cast("int").alias("line_no"),
        parts[2].alias("line"),
    )
