"""Write WARC archives, make them seekable, and read them back in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. :func:`normalise_archives` decompresses each such file once, rewrites every record as a
separate gzip member and stores its offset in a sidecar index. :func:`read_archives` can then split
even a single large archive across many tasks, and decompress only the requested records.

Tasks stream archives through PyArrow, which must have access to the folders' file system.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    floor,
    isnotnull,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.columns import repartition_by_key, sanitize_text
from tallyhouse.llm.kernels.members import (
    RECORD_END,
    CorruptArchiveError,
    iter_gzip_members,
    parse_member,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.filesystem import Location
from tallyhouse.workspace import materialize, shuffle_cleanup

ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"

# The WARC 1.1 revisit profile for identical payloads.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base-32 alphabets of Spark's conv() and of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BUFFER_BYTES = 1 << 20
_INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, target_uri string"
)
_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": _FIELDS_TYPE,
        "http_fields": _FIELDS_TYPE,
        "payload": pa.binary(),
    }
)
_NORMALISE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "damage": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record per ``page_id``, ``url`` and ``html`` row to a new folder of gzip files.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the lowest
    id is written as a response, and the others as revisits of it. Rows tied for the lowest id are
    all responses, and null ids sort last. Null html becomes an empty payload, and a null url
    ``about:blank``. Other columns are ignored; empty input produces an archive with no records.
    """
    payload = sanitize_text("html")
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    payloads = payloads.withColumn("size", octet_length("payload"))
    candidates = payloads.where(
        isnotnull("page_id") & (col("size") >= revisit_from_bytes)
    )
    originals = candidates.groupBy("sha1", "size").agg(
        F.min(struct("page_id", "url")).alias("original")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = lookup_join(payloads, originals, ["sha1", "size"]).select(
        _format_record(date)
    )
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    with shuffle_cleanup(pages.sparkSession):
        writer.text(folder, compression="gzip", lineSep=RECORD_END.decode())


def normalise_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 1
) -> DataFrame:
    """Rewrite each ``*.gz`` file in ``source`` as a seekable archive and its index in ``target``.

    Returns ``source``, ``archive``, ``n_records`` and ``damage`` per file. If a file is truncated
    or malformed, the complete records before the error are kept and ``damage`` holds the error
    message. Files are renamed into place only when complete, so retries and reruns are idempotent.
    """
    folder = Location(spark, target).qualified()
    if Location(spark, source).qualified() == folder:
        raise ValueError("archives cannot be normalised in place")

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalise_archive(path, folder, compression_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _NORMALISE_RESULT_SCHEMA)

    files = spark.read.load(source, "binaryFile", pathGlobFilter="*.gz").select("path")
    return materialize(
        files.mapInArrow(normalise, from_arrow_schema(_NORMALISE_RESULT_SCHEMA)),
        "normalised",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``archive``, ``offset``, ``length``, ``record_type`` and ``target_uri`` per record."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    predicate: Column | str = "true",
    split_bytes: int = 4 << 20,
) -> DataFrame:
    """Read the records of normalised archives whose index entries satisfy ``predicate``.

    Returns ``archive``, ``offset``, the WARC header ``fields``, the ``http_fields`` and the raw
    ``payload``. Field names are lower-cased. Archives are distributed across tasks in splits of
    ``split_bytes``.
    """
    location = Location(spark, folder).qualified()

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        for (archive, _), split_entries in groupby(entries, itemgetter(0, 1)):
            yield _read_member_range(
                location, archive, [entry[2:] for entry in split_entries]
            )

    split_id = floor(col("offset") / split_bytes).alias("stretch")
    entries = (
        read_index(spark, folder)
        .where(predicate)
        .select("archive", split_id, "offset", "length")
    )
    sorted_entries = repartition_by_key(
        entries, "archive", "stretch"
    ).sortWithinPartitions("archive", "offset")
    return sorted_entries.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


def base32_digest(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the Base32 used in WARC headers: 8 digits per 5 bytes."""
    groups = [conv(substring(sha1, start, 10), 16, 32) for start in range(1, 41, 10)]
    digits = concat(*[lpad(group, 8, "0") for group in groups])
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _format_record(date: str) -> Column:
    """Serialize a page as a WARC record, omitting null fields and the trailing line breaks."""
    page = struct("page_id", "url")
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    is_revisit = original.isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _sanitize_target_uri(page),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_digest(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE_URI),
        "WARC-Refers-To": when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": when(is_revisit, _sanitize_target_uri(original)),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": original["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page: Column) -> Column:
    """Derive a name-based UUID, so that a revisit can reference its response without a lookup."""
    digest = md5(concat_ws(" ", "sha1", page["page_id"], page["url"]))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sanitize_target_uri(page: Column) -> Column:
    """Strip control characters from a URL, as browsers do; they could terminate the header."""
    url = replace(regexp_replace(page["url"], r"\p{Cntrl}", ""), lit(" "), lit("%20"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _normalise_archive(source: str, folder: str, compression_level: int) -> dict:
    name = source.rpartition("/")[2]
    archive = name if name.endswith(ARCHIVE_SUFFIX) else name + ARCHIVE_SUFFIX
    result = {"source": source, "archive": archive, "n_records": 0, "damage": None}
    fs, path = _resolve_filesystem(source)
    with (
        fs.open_input_stream(path, None, _BUFFER_BYTES) as source_file,
        _atomic_write(f"{folder}/{archive}{INDEX_SUFFIX}") as index_file,
        _atomic_write(f"{folder}/{archive}") as archive_file,
    ):
        try:
            for fields, member in iter_gzip_members(
                gzip.GzipFile(fileobj=source_file, mode="rb"), compression_level
            ):
                entry = {
                    "archive": archive,
                    "offset": archive_file.tell(),
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "target_uri": fields.get("warc-target-uri"),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                result["n_records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            result["damage"] = str(error)
    return result


def _read_member_range(
    folder: str, archive: str, members: list[tuple[int, int]]
) -> pa.RecordBatch:
    """Fetch neighbouring gzip members, given as (offset, length) pairs, in a single range read."""
    fs, path = _resolve_filesystem(f"{folder}/{archive}")
    start = members[0][0]
    with fs.open_input_file(path) as file:
        data = file.read_at(sum(members[-1]) - start, start)
    records = [
        (archive, offset, *parse_member(data[offset - start : offset - start + length]))
        for offset, length in members
    ]
    return pa.record_batch(list(map(list, zip(*records))), _RECORD_SCHEMA)


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file that readers ignore, and rename it to ``uri`` on success."""
    fs, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, host, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(/.*)", uri, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )
