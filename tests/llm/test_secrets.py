"""All credentials in this module are fake test values."""

import base64
import bz2
import gzip
import lzma
import random
import re
import zlib
from hashlib import sha256
from urllib.parse import quote

import zstandard

from tallyhouse.llm.kernels import layers
from tallyhouse.llm.queries import secret_findings
from tallyhouse.llm.secrets import redact_secrets, scan_secrets
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    make_text,
)
from tests.support import assert_rows, collect_tuples

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "()(AKIA[A-Z0-9]+)", 20),
    ("hex", "()([0-9a-f]+)", 24),
]


def reference_spans(text: str | None, group: int = 2) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(group), rank, kind, match.end(group))
        for rank, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def b64(data: str | bytes) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def escape_chars(text: str, template: str) -> str:
    return "".join(template.format(ord(char)) for char in text)


def collect_findings(spark, texts: list[str], **options) -> list[list[tuple]]:
    """Return a list of (kind, matched substring, encoding layers) findings for each text."""
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), **options)
    return [
        [
            (hit["kind"], text[hit["start"] : hit["end"]], hit["layers"])
            for hit in secrets
        ]
        for _, text, secrets in sorted(
            collect_tuples(scanned_df.select("doc_id", "text", "secrets"))
        )
    ]


def test_plaintext_findings_match_reference_patterns(spark):
    rng = random.Random(8)
    parts = [
        "Token",
        "api_KEY",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    parts += ["0123456789ab", "0123456789", "%41", "token=x"]
    rows = [
        (n, "".join(rng.choices(parts, k=25))) for n in range(1500)
    ] + make_edge_case_documents()
    scanned_df = scan_secrets(documents(spark, rows))
    actual = [
        (
            doc_id,
            [
                (hit["kind"], hit["start"], hit["end"])
                for hit in hits
                if not hit["layers"]
            ],
        )
        for doc_id, hits in collect_tuples(scanned_df.select("doc_id", "secrets"))
    ]
    assert_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])
    assert_conflicting_columns_preserved(scanned_df)


def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(spark):
    compressors = {
        "gzip": gzip,
        "zlib": zlib,
        "bzip2": bz2,
        "xz": lzma,
        "zstd": zstandard,
    }
    padded = f"{'filler ' * 40}{FAKE_ACCESS_KEY[4:]} {FAKE_ACCESS_KEY}".encode()
    layers_by_text = {
        "%41" + FAKE_ACCESS_KEY[1:]: ["url"],
        quote(quote(escape_chars(FAKE_ACCESS_KEY, "%{:02x}"))): ["url", "url", "url"],
        escape_chars(FAKE_ACCESS_KEY, "\\u{:04x}"): ["unicode"],
        quote(escape_chars(FAKE_ACCESS_KEY, "&#{};")): ["url", "unicode"],
        "\u200b".join(chr(ord(char) + 0xFEE0) for char in FAKE_ACCESS_KEY): ["unicode"],
        b64(b64(FAKE_ACCESS_KEY)): ["base64", "base64"],
        escape_chars(b64(escape_chars(FAKE_ACCESS_KEY, "\\x{:02x}")), "%{:02X}"): [
            "url",
            "base64",
            "unicode",
        ],
        b64(gzip.compress(bz2.compress(padded) * 9)): ["base64", "gzip", "bzip2"],
        **{
            b64(compressor.compress(padded)): ["base64", name]
            for name, compressor in compressors.items()
        },
    }
    actual = collect_findings(spark, [f"é😀 %20 {text} end" for text in layers_by_text])
    assert actual == [
        [("access", text, encodings)] for text, encodings in layers_by_text.items()
    ]


def test_base64_is_decoded_across_lines_and_after_url_path_prefix(spark):
    mime_body = base64.encodebytes(
        f"{'.' * 48}{FAKE_ACCESS_KEY}{'.' * 40}".encode()
    ).decode()
    assert collect_findings(
        spark, [mime_body, f"example.org/files/{b64(FAKE_ACCESS_KEY)}"]
    ) == [
        [("access", mime_body[64:92], ["base64"])],
        [("access", b64(FAKE_ACCESS_KEY), ["base64"])],
    ]


def test_decoding_stops_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setitem(
        layers._DECOMPRESSORS, "gzip", lambda data, max_bytes: bytes(data)
    )
    decoded_layers = list(layers.decode_layers(b"%1f%8b%08", budget=1000))
    assert [(layer.encoding, is_decoded) for layer, is_decoded in decoded_layers] == [
        ("", True),
        ("url", True),
    ]


def test_reports_decompression_bomb_but_not_benign_encodings(spark):
    bomb = b64(gzip.compress(bytes(5_000_000)))
    noise = b64(random.Random(1).randbytes(30_000))
    texts = [
        f"{FAKE_ACCESS_KEY} {bomb}",
        f"{noise} {quote(make_text(1, 50))} {b64(make_text(2, 50))}",
    ]
    [plaintext_finding, *opaque_findings], benign_findings = collect_findings(
        spark, texts, spare_bytes=1000
    )
    assert plaintext_finding == ("access", FAKE_ACCESS_KEY, []) and opaque_findings == [
        ("opaque", bomb, ["base64", "gzip"])
    ]
    assert benign_findings == []


def test_redacts_each_secret_once_and_preserves_other_text(spark):
    rows = [
        (1, f'é token = "{"0a" * 20}" and {b64(FAKE_ACCESS_KEY)}.'),
        *make_edge_case_documents(),
    ]
    redacted_df = redact_secrets(documents(spark, rows))
    expected = [
        (1, 'é token = "[REDACTED]" and [REDACTED].'),
        *make_edge_case_documents(),
    ]
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    assert_conflicting_columns_preserved(redacted_df)


def test_secret_findings_counts_and_lists_plaintext_secrets(spark, data_dir, sample):
    actual = collect_tuples(secret_findings(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(sample)
    for doc_id, *counts, digest, spans in actual:
        expected_spans = [
            ":".join(map(str, span))
            for span in reference_spans(sample[doc_id]["text"], group=0)
        ]
        assert counts == [
            sum(span.startswith(rule[0]) for span in expected_spans)
            for rule in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans


def test_secret_findings_orders_full_matches_by_start_then_kind(spark, tmp_path):
    hex_digits = "0a" * 12
    compressed_b64 = b64(
        bz2.compress(f"{hex_digits} {FAKE_ACCESS_KEY} token=abcdef".encode())
    )
    plaintext_cases = {
        f'é😀 Token = "{hex_digits}"': (1, 0, 1, "assign:3:36,hex:12:36"),
        f"{hex_digits}api_key:{FAKE_ACCESS_KEY}": (
            1,
            1,
            1,
            "hex:0:25,assign:24:52,access:32:52",
        ),
        "token=token: abcdefgh": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    encoded_cases = {
        "é %74oken=abcdef": "assign:2:16",
        compressed_b64: ",".join(
            f"{kind}:0:{len(compressed_b64)}" for kind in ("assign", "access", "hex")
        ),
    }
    documents(spark, enumerate([*plaintext_cases, *encoded_cases])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (*counts, sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in plaintext_cases.values()
    ]
    expected += [
        (0, 0, 0, sha256().hexdigest(), spans) for spans in encoded_cases.values()
    ]
    findings_df = secret_findings(spark, str(tmp_path))
    assert_rows(findings_df, [(doc_id, *row) for doc_id, row in enumerate(expected)])
