"""Read ZIP archives on the executors.

Spark has no ZIP reader, so extraction runs in Python; field parsing and casting stay in the JVM.
Uncompressed text is many times larger than its archive, so members are streamed rather than loaded
into memory in full.
"""

from __future__ import annotations

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of characters per chunk of lines; also the threshold for flushing a batch.
CHUNK_SIZE = 4 << 20

_HEADER_SCHEMA = "problem string, member string, first_line string"

# Raised by the standard library for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# The (row, size) pairs that a reader yields from the bytes of an archive.
SizedRows = Iterator[tuple[dict, int]]


def list_zip_entries(archives_df: DataFrame, content_col: str) -> DataFrame:
    """Replace ``content_col`` with ``entries``, the ZIP directory listing (null if unreadable)."""
    added_ddl = "entries array<struct<member: string, member_bytes: bigint>>"
    return _map_archives(
        archives_df, content_col, _read_zip_directory, added_ddl, CHUNK_SIZE
    )


def inspect_text_members(
    archives_df: DataFrame, content_col: str, members: Sequence[str]
) -> DataFrame:
    """Return each requested ``member`` with its ``first_line``, or one error row per bad archive.

    Error rows set ``problem`` to ``unreadable``, ``incomplete`` or ``not_utf8``.
    """
    return _map_archives(
        archives_df,
        content_col,
        partial(_read_first_lines, members=members),
        _HEADER_SCHEMA,
        CHUNK_SIZE,
    )


def extract_line_chunks(
    archives_df: DataFrame,
    content_col: str,
    members: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Extract each requested ``member`` in chunks of ``lines``, each including its ``first_line``.

    ``lines_before`` is the chunk's line offset within the member. Lines end in LF or CRLF, and any
    byte order mark is stripped. An invalid archive produces no rows, not even partial output. If
    entry names are duplicated, the last entry is used.
    """
    added_ddl = (
        "member string, first_line string, lines_before int, lines array<string>"
    )
    read_fn = partial(_read_member_chunks, members=members, size=chunk_size)
    return _map_archives(archives_df, content_col, read_fn, added_ddl, chunk_size)


def _read_zip_directory(data: bytes) -> SizedRows:
    try:
        zip_infos = _open(data).infolist()
        entries = [
            {"member": info.orig_filename, "member_bytes": info.file_size}
            for info in zip_infos
        ]
    except _CORRUPT_ARCHIVE_ERRORS:
        entries = None
    yield {"entries": entries}, len(data)


def _read_first_lines(data: bytes, members: Sequence[str]) -> SizedRows:
    if error := _find_archive_error(data, members):
        yield {"problem": error}, 0
        return
    for member in members:
        [line] = next(_iter_line_chunks(data, member, 0), [""])
        yield {"member": member, "first_line": line}, len(line)


def _read_member_chunks(data: bytes, members: Sequence[str], size: int) -> SizedRows:
    for member in () if _find_archive_error(data, members) else members:
        line_offset, metadata = 0, None
        for lines in _iter_line_chunks(data, member, size):
            metadata = metadata or {"member": member, "first_line": lines[0]}
            yield {**metadata, "lines_before": line_offset, "lines": lines}, sum(
                map(len, lines), len(lines)
            )
            line_offset += len(lines)


def _find_archive_error(data: bytes, members: Sequence[str]) -> str | None:
    """Return the archive's error code, or ``None`` if it is valid.

    Members are read to the end because an error may only surface in their last bytes.
    """
    try:
        archive = _open(data)
        if not set(members) <= set(archive.namelist()):
            return "incomplete"
        for member in members:
            with io.TextIOWrapper(
                archive.open(member), "utf-8", newline="\n"
            ) as stream:
                while stream.read(CHUNK_SIZE):
                    pass
    except UnicodeDecodeError:
        return "not_utf8"
    except _CORRUPT_ARCHIVE_ERRORS:
        return "unreadable"
    return None


def _iter_line_chunks(data: bytes, member: str, size: int) -> Iterator[list[str]]:
    with io.TextIOWrapper(
        _open(data).open(member), "utf-8-sig", newline="\n"
    ) as stream:
        while chunk := stream.read(size) + stream.readline():
            yield chunk.replace("\r\n", "\n").removesuffix("\n").split("\n")


def _open(data: bytes) -> zipfile.ZipFile:
    return zipfile.ZipFile(io.BytesIO(data))


def _map_archives(
    archives_df: DataFrame,
    content_col: str,
    read_fn: Callable[[bytes], SizedRows],
    added_ddl: str,
    batch_size: int,
) -> DataFrame:
    """Flat-map ``read_fn`` over ``content_col``, passing the other columns through."""
    added_schema = StructType.fromDDL(added_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_indices, rows in _batch_rows_by_size(
                batch[content_col], read_fn, batch_size
            ):
                passthrough = batch.drop_columns([content_col]).take(archive_indices)
                extracted = pa.RecordBatch.from_pylist(rows, arrow_schema)
                yield pa.record_batch(
                    passthrough.columns + extracted.columns,
                    passthrough.column_names + added_schema.names,
                )

    return archives_df.mapInArrow(
        read_batches, StructType([*archives_df.drop(content_col).schema, *added_schema])
    )


def _batch_rows_by_size(
    contents: pa.Array, read_fn: Callable[[bytes], SizedRows], batch_size: int
) -> Iterator[tuple[list[int], list[dict]]]:
    """Yield batches of archive indices and rows, flushing once their size reaches ``batch_size``."""
    archive_indices, rows, buffered_size = [], [], 0
    for archive_idx, data in enumerate(contents):
        for row, size in read_fn(data.as_py() or b""):
            archive_indices.append(archive_idx)
            rows.append(row)
            if (buffered_size := buffered_size + size) >= batch_size:
                yield archive_indices, rows
                archive_indices, rows, buffered_size = [], [], 0
    if rows:
        yield archive_indices, rows
