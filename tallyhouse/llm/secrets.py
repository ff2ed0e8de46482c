"""Detect and redact credentials, including those inside nested encodings.

Each text is scanned as is, then again after each recursive decoding of URL escapes, Unicode
escapes, base64 or compression. A finding in any decoded layer is mapped back to its character span
in the original text. This is a map-only operation with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.columns import limit_arrow_batch_size, sanitize_text
from tallyhouse.llm.kernels.layers import ENCODING_PATTERN, Span, decode_layers

# Secret kind -> (regex whose capture group is the secret, minimum secret length).
DETECTORS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Content exceeding the decoded size limit may contain secrets, so it is reported as its own kind.
OPAQUE = "opaque"
KINDS = (*DETECTORS, OPAQUE)

# Decoded size is limited to this multiple of the input size, plus ``spare_bytes``.
_MAX_EXPANSION_RATIO = 16
_COMPILED_DETECTORS = {
    kind: (re.compile(pattern.encode()), min_length)
    for kind, (pattern, min_length) in DETECTORS.items()
}
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in DETECTORS.values()), ENCODING_PATTERN]
)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
        "match_start": pa.int64(),
    }
)


def scan_secrets(docs: DataFrame, spare_bytes: int = 32 << 20) -> DataFrame:
    """Add ``secrets``, a list of ``kind``, ``start``, ``end``, ``layers`` and ``match_start``.

    Positions are code point offsets into ``text``, and ``end`` is exclusive. ``layers`` lists the
    encodings around the secret, outermost first, and is empty for a plaintext secret. Findings are
    sorted by start, then by the order of ``KINDS``; spans of different kinds may coincide.

    The secret itself begins at ``start``, and the full match at ``match_start``. They differ for
    an assignment, where the match begins with the key name.

    A null or empty text has no secrets. Each row is scanned independently and in full, including
    long texts and duplicates. Content that decodes to more than 16 times the text size plus
    ``spare_bytes``, such as a decompression bomb, is reported as ``opaque`` rather than skipped.
    """

    @arrow_udf(from_arrow_type(pa.list_(_FINDING_TYPE)))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_batch(texts, spare_bytes), pa.list_(_FINDING_TYPE))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("secrets", scan_udf(sanitize_text()))


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", spare_bytes: int = 32 << 20
) -> DataFrame:
    """Redact the spans of ``text`` detected by :func:`scan_secrets`, merging overlapping spans.

    No rows are dropped. Texts without secrets, including nulls, are left unchanged.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        scan_results = zip(texts, _scan_batch(texts, spare_bytes))
        redacted = [
            _redact_spans(text.as_py(), findings, placeholder) if findings else None
            for text, findings in scan_results
        ]
        return pa.array(redacted, pa.string())

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("text", coalesce(redact_udf(sanitize_text()), "text"))


def _scan_batch(texts: pa.Array, spare_bytes: int) -> Iterator[list[dict]]:
    """Scan a batch, using a single-pass regex prefilter to skip texts with no candidate match."""
    for text, is_candidate in zip(
        texts, pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    ):
        yield _scan(text.as_buffer().to_pybytes(), spare_bytes) if is_candidate else []


def _scan(text: bytes, spare_bytes: int) -> list[dict]:
    findings, byte_offsets = {}, {0}
    for layer, is_decoded in decode_layers(
        text, _MAX_EXPANSION_RATIO * len(text) + spare_bytes
    ):
        full_span = (0, len(layer.data))
        for kind, secret_span, match_span in (
            _find_matches(layer.data)
            if is_decoded
            else [(OPAQUE, full_span, full_span)]
        ):
            (start, end), layers = layer.trace(*secret_span)
            (match_start, _), _ = layer.trace(*match_span)
            findings.setdefault((start, KINDS.index(kind), end), (layers, match_start))
            byte_offsets.update((match_start, start, end))
    sorted_offsets = sorted(byte_offsets)
    char_lengths = (
        len(text[start:end].decode(errors="ignore"))
        for start, end in pairwise(sorted_offsets)
    )
    char_offsets = dict(zip(sorted_offsets, accumulate(char_lengths, initial=0)))
    return [
        {
            "kind": KINDS[kind],
            "start": char_offsets[start],
            "end": char_offsets[end],
            "layers": layers,
            "match_start": char_offsets[match_start],
        }
        for (start, kind, end), (layers, match_start) in sorted(findings.items())
    ]


def _find_matches(data: bytes) -> Iterator[tuple[str, Span, Span]]:
    """Yield the kind, secret span and full match span of each detected secret."""
    for kind, (pattern, min_length) in _COMPILED_DETECTORS.items():
        for match in pattern.finditer(data):
            if len(match[1]) >= min_length:
                yield kind, match.span(1), match.span()


def _redact_spans(text: str, findings: Sequence[dict], placeholder: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], placeholder]
        cursor = max(cursor, finding["end"])
    return "".join([*parts, text[cursor:]])
