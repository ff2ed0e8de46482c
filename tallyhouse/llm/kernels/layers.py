"""Decode nested encodings in a text and map decoded spans back to the original bytes."""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

import xxhash
import zstandard

Span = tuple[int, int]

_URL_ESCAPE = r"%[0-9A-Fa-f]{2}"
_UNICODE_ESCAPE = (
    r"""\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\["'/\\]"""
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|apos|quot|equals|colon);"
)
# Characters that obfuscate ASCII text: the soft hyphen, zero-width characters and full-width forms.
_INVISIBLE_CHARS = "".join(map(chr, (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)))
_OBFUSCATED_CHAR = "|".join([*_INVISIBLE_CHARS, *map(chr, range(0xFF01, 0xFF5F))])
_BASE64_DIGIT = r"[A-Za-z0-9+/_-]"
_BASE64_RUN = _BASE64_DIGIT + "{16,}"

# A text with no match for this pattern has nothing to decode.
ENCODING_PATTERN = "|".join(
    [_URL_ESCAPE, _UNICODE_ESCAPE, _OBFUSCATED_CHAR, _BASE64_RUN]
)

_URL = re.compile(_URL_ESCAPE.encode())
_UNICODE = re.compile(
    rb"(?=[\\%&\xc2\xe2\xef])(?:"
    + f"{_UNICODE_ESCAPE}|{_OBFUSCATED_CHAR}".encode()
    + b")"
)
# Long base64 runs may be line-wrapped, as in MIME messages and PEM files.
_BASE64 = re.compile(
    rf"{_BASE64_RUN}(?:(?<={_BASE64_DIGIT}{{60}})\r?\n{_BASE64_DIGIT}+)*={{0,2}}".encode()
)
_BASE64_LINE = re.compile(f"{_BASE64_DIGIT}+".encode())
_URLSAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")
_CONTROL_BYTES = bytes([*range(9), *range(14, 32)])

# Magic bytes per compression format. The zlib header is too short to scan for, so it is anchored.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\Ax[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESSORS: dict[str, Callable[[memoryview, int], bytes]] = {
    "gzip": lambda data, max_size: zlib.decompressobj(31).decompress(data, max_size),
    "zlib": lambda data, max_size: zlib.decompressobj().decompress(data, max_size),
    "bzip2": lambda data, max_size: bz2.BZ2Decompressor().decompress(data, max_size),
    "xz": lambda data, max_size: lzma.LZMADecompressor().decompress(data, max_size),
    "zstd": lambda data, max_size: zstandard.ZstdDecompressor()
    .stream_reader(data)
    .read(max_size),
}


@dataclass(frozen=True, eq=False)
class Layer:
    """Bytes decoded from a parent layer. ``to_parent`` maps a span to offsets in the parent."""

    data: bytes
    encoding: str = ""
    parent: Layer | None = None
    to_parent: Callable[[int, int], Span] | None = None

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the corresponding span in the original and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


def decode_layers(data: bytes, budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield ``(layer, expanded)`` for the original and every layer decoded from it.

    Layers are expanded breadth-first until no new ones appear. They are deduplicated by content
    and original span, which breaks cycles such as an archive that contains itself. Once more than
    ``budget`` bytes have been decoded, new layers are yielded without being expanded.
    """
    queue, seen = deque([Layer(data)]), set()
    while queue:
        yield (layer := queue.popleft()), True
        for child in _decode_child_layers(layer, lambda: max(budget, 0) + 1):
            dedup_key = (
                xxhash.xxh3_128_digest(child.data),
                child.trace(0, len(child.data))[0],
            )
            if dedup_key not in seen:
                seen.add(dedup_key)
                budget -= len(child.data)
                if budget >= 0:
                    queue.append(child)
                else:
                    yield child, False


def _decode_child_layers(
    layer: Layer, get_max_size: Callable[[], int]
) -> Iterator[Layer]:
    # Don't unescape random bytes (about 10% control characters): they match many false escapes.
    num_printable = len(layer.data.translate(None, _CONTROL_BYTES))
    if layer.encoding != "base64" or num_printable >= 0.95 * len(layer.data):
        yield from _decode_escapes(
            layer, "url", _URL, lambda escape: binascii.unhexlify(escape[1:])
        )
        yield from _decode_escapes(layer, "unicode", _UNICODE, _decode_character)
    for match in _BASE64.finditer(layer.data):
        yield from _decode_base64(layer, match)
    for magic in _COMPRESSION_MAGIC.finditer(layer.data) if layer.parent else ():
        start, codec = magic.start(), magic.lastgroup
        with suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            if data := _DECOMPRESSORS[codec](
                memoryview(layer.data)[start:], get_max_size()
            ):
                yield Layer(
                    data,
                    codec,
                    layer,
                    partial(_constant_span, (start, len(layer.data))),
                )


def _constant_span(span: Span, _start: int, _end: int) -> Span:
    return span


def _decode_escapes(
    layer: Layer, encoding: str, pattern: re.Pattern, decode: Callable[[bytes], bytes]
) -> Iterator[Layer]:
    """Decode all escapes inline, so that a partially escaped secret is recovered in full."""
    child_starts, child_ends, parent_starts, parent_ends = (
        array("q", [0]) for _ in range(4)
    )

    def replace_escape(escape: re.Match) -> bytes:
        decoded = decode(escape[0])
        child_starts.append(child_ends[-1] + escape.start() - parent_ends[-1])
        child_ends.append(child_starts[-1] + len(decoded))
        parent_starts.append(escape.start())
        parent_ends.append(escape.end())
        return decoded

    def map_offset(offset: int) -> Span:
        idx = bisect_right(child_starts, offset) - 1
        if offset < child_ends[idx]:
            return parent_starts[idx], parent_ends[idx]
        offset += parent_ends[idx] - child_ends[idx]
        return offset, offset + 1

    data, num_replaced = pattern.subn(replace_escape, layer.data)
    if num_replaced and data:
        yield Layer(
            data,
            encoding,
            layer,
            lambda start, end: (map_offset(start)[0], map_offset(end - 1)[1]),
        )


def _decode_character(escape: bytes) -> bytes:
    text = escape.decode()
    if text.startswith("\\x"):
        return binascii.unhexlify(text[2:])
    if text[0] in "\\%":
        return (chr(int(text[2:], 16)) if text[2:] else text[1]).encode(
            errors="replace"
        )
    if text[0] == "&":
        return html.unescape(text).encode()
    return (
        b""
        if text in _INVISIBLE_CHARS
        else unicodedata.normalize("NFKC", text).encode()
    )


def _decode_base64(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """Decode a base64 run at all four alignments, since it may be prefixed by a path or name."""
    digits, digit_offsets, parent_offsets = bytearray(), [], []
    for line in _BASE64_LINE.finditer(layer.data, *match.span()):
        digit_offsets.append(len(digits))
        parent_offsets.append(line.start())
        digits += line[0].translate(_URLSAFE_TO_STANDARD)

    def map_offset(digit_idx: int) -> int:
        line_idx = bisect_right(digit_offsets, digit_idx) - 1
        return parent_offsets[line_idx] + digit_idx - digit_offsets[line_idx]

    def map_span(shift: int, start: int, end: int) -> Span:
        last = shift + (4 * end - 1) // 3
        at_end = last == len(digits) - 1
        return map_offset(shift + 4 * start // 3), (
            match.end() if at_end else map_offset(last) + 1
        )

    for shift in range(4):
        size = (len(digits) - shift) * 3 // 4
        data = binascii.a2b_base64(digits[shift:] + b"A" * ((shift - len(digits)) % 4))
        yield Layer(data[:size], "base64", layer, partial(map_span, shift))
