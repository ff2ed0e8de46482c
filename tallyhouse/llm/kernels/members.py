"""Read WARC records from a stream and compress each one as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

GZIP_FRAMING = 31
RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_BLANK_LINES = b"\r\n", b"\n"


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and gzip member for each record in a decompressed stream.

    Content blocks are delimited only by Content-Length, so they may contain text that looks like a
    record. Each block is streamed in chunks, and only its compressed form is fully buffered.
    """
    while header := _read_header(stream):
        fields = parse_fields(header)
        if not (length := fields.get("content-length", "")).isdecimal():
            raise CorruptArchiveError("a record does not state its length")
        compressor = zlib.compressobj(level, wbits=GZIP_FRAMING)
        remaining = int(length)
        parts = [compressor.compress(header)]
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise CorruptArchiveError("the last record is cut off")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(RECORD_END), compressor.flush()]
        )


def parse_member(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Return a record's WARC headers, HTTP headers (empty for non-HTTP records) and payload."""
    fields, block = _split_message(
        zlib.decompress(member, GZIP_FRAMING).removesuffix(RECORD_END)
    )
    if fields.get("content-type", "").startswith("application/http"):
        return fields, *_split_message(block)
    return fields, {}, block


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines after a header's first line, lowercasing the names."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r")
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t\r")
    return fields


def _read_header(stream: BinaryIO) -> bytes:
    while (line := stream.readline(_MAX_HEADER_BYTES)) in _BLANK_LINES:
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with the WARC version")
    header = bytearray(line)
    while header and line not in _BLANK_LINES:
        header += (line := stream.readline(_MAX_HEADER_BYTES))
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header does not end")
    return bytes(header)


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header_end = len(message)
    for blank_line in _BLANK_LINES:
        if (pos := message.find(b"\n" + blank_line, 0, header_end)) >= 0:
            header_end = pos + 1 + len(blank_line)
    return parse_fields(message[:header_end]), message[header_end:]
