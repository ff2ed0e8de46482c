"""All pages and archives in this module are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import random
from hashlib import sha1

import pytest

from tallyhouse.llm.warc import (
    normalise_archives,
    read_archives,
    read_index,
    write_archives,
)
from tests.llm.corpus import make_text, with_conflicting_columns
from tests.support import (
    assert_rows,
    make_df,
    utc_timestamp,
    collect_records,
    collect_tuples,
)


def make_warc_record(uri_id: int, block: bytes, record_type: str = "resource") -> bytes:
    fields = f"WARC-Type: {record_type}\r\nWARC-Target-URI: urn:test:{uri_id}\r\nNote: two\r\n lines"
    header = f"WARC/1.0\r\n{fields}\r\ncontent-length:{len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def round_trip(spark, base_dir, rows, **options) -> list[dict]:
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    write_archives(pages_df.repartition(3), f"{base_dir}/streams", **options)
    report_df = normalise_archives(spark, f"{base_dir}/streams", f"{base_dir}/seekable")
    assert report_df.filter("damage is not null").isEmpty()
    return collect_records(read_archives(spark, f"{base_dir}/seekable"))


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    nested_record = make_warc_record(1, b"inner").decode()
    long_text = make_text(1, 500_000)
    rows = [
        *[
            (3, "http://a.example/ b\r\nPage-ID: 9", "é😀"),
            (2, None, "é😀"),
            (None, "", "é😀"),
        ],
        *[
            (4, "u", None),
            (5, "u", ""),
            (6, "u", nested_record),
            (6, "u", nested_record),
            (None, "u", long_text),
        ],
    ]
    records = round_trip(
        spark,
        tmp_path / "a 100% odd name",
        rows,
        captured_at=utc_timestamp("2020-01-02"),
    )
    actual = [
        (
            r["fields"].get("page-id"),
            r["fields"].get("refers-to-page-id"),
            r["payload"].decode(),
        )
        for r in ({**record, "fields": dict(record["fields"])} for record in records)
    ]
    expected = [("3", "2", ""), ("2", None, "é😀"), (None, "2", ""), ("4", None, "")]
    expected += [
        ("5", "4", ""),
        ("6", None, nested_record),
        ("6", None, nested_record),
        (None, None, long_text),
    ]
    assert_rows(actual, expected)

    payloads = {
        dict(record["fields"])["warc-record-id"]: record["payload"]
        for record in records
    }
    for fields in (dict(record["fields"]) for record in records):
        original_payload = payloads[
            fields.get("warc-refers-to", fields["warc-record-id"])
        ]
        digest = base64.b32encode(sha1(original_payload).digest()).decode()
        assert fields["warc-payload-digest"] == f"sha1:{digest}"
        assert fields["warc-date"] == "2020-01-02T00:00:00Z"


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "éé"), (4, "u", "éé")]
    headers = [
        dict(r["fields"])
        for r in round_trip(spark, tmp_path, rows, revisit_from_bytes=4)
    ]
    assert [
        fields["page-id"] for fields in headers if fields["warc-type"] == "revisit"
    ] == ["4"]


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    rng = random.Random(10)
    originals = [
        make_warc_record(n, rng.randbytes(n * 9), ("resource", "note")[n % 2])
        for n in range(80)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(originals)))
    target_dir = str(tmp_path / "seekable")
    for _ in range(2):
        report_df = normalise_archives(
            spark, str(tmp_path / "crawl.warc.gz"), target_dir
        )
    assert collect_tuples(report_df.drop("source")) == [("crawl.warc.gz", 80, None)]

    archive_bytes = (tmp_path / "seekable" / "crawl.warc.gz").read_bytes()
    entries = sorted(
        collect_tuples(read_index(spark, target_dir).select("offset", "length"))
    )
    assert [
        gzip.decompress(archive_bytes[offset : offset + size])
        for offset, size in entries
    ] == originals
    assert gzip.decompress(archive_bytes) == b"".join(originals)

    notes = collect_records(
        read_archives(spark, target_dir, "record_type = 'note'", split_bytes=2000)
    )
    assert sorted(len(record["payload"]) for record in notes) == [
        n * 9 for n in range(1, 80, 2)
    ]
    assert dict(notes[0]["fields"])["note"] == "two lines"


def test_corrupt_archives_are_reported_and_complete_records_recovered(spark, tmp_path):
    small_record = make_warc_record(1, b"kept")
    large_record = make_warc_record(2, random.Random(1).randbytes(500_000))
    files = {
        "members.gz": (gzip.compress(small_record) * 2, 2, False),
        "none.gz": (gzip.compress(b""), 0, False),
        "cut_stream.gz": (gzip.compress(small_record + large_record)[:-1000], 1, True),
        "cut_block.gz": (gzip.compress(small_record + large_record[:-100]), 1, True),
        "cut_header.gz": (gzip.compress(small_record + small_record[:20]), 1, True),
        "no_length.gz": (gzip.compress(small_record + b"WARC/1.0\r\n\r\n"), 1, True),
        "not_warc.gz": (gzip.compress(b"<html>"), 0, True),
        "not_gzip.gz": (small_record, 0, True),
    }
    (source_dir := tmp_path / "source").mkdir()
    for name, (content, *_) in files.items():
        (source_dir / name).write_bytes(content)
    report_df = normalise_archives(spark, str(source_dir), str(tmp_path / "seekable"))
    expected = [(f"{name}.warc.gz", *outcome) for name, (_, *outcome) in files.items()]
    assert_rows(
        report_df.selectExpr("archive", "n_records", "damage is not null"), expected
    )
    assert_rows(
        read_archives(spark, str(tmp_path / "seekable"))[["payload"]], [(b"kept",)] * 6
    )
    with pytest.raises(ValueError, match="in place"):
        normalise_archives(spark, str(source_dir), f"file:{source_dir}")
