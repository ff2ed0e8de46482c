"""Tests for extracting archives in size-limited chunks and batches, using synthetic data."""

import pyarrow as pa
import pytest

from tallyhouse.sources import archives
from tests.samples import make_zip
from tests.support import make_df, collect_records

LINES = [
    "a;b",
    "",
    "\ufeffkept",
    "lone\rreturn",
    *[f"line {n} ü" for n in range(300)],
    "last\r",
]


@pytest.mark.parametrize("chunk_size", [1, 100, archives.CHUNK_SIZE])
def test_extracts_each_line_exactly_once_for_any_chunk_size(spark, chunk_size):
    content = make_zip([("sheet", "\ufeff" + "\r\n".join(LINES))])
    archives_df = make_df(
        spark, "id int, content binary", [(n, content) for n in range(3)]
    )
    lines_by_archive = {}
    for chunk in collect_records(
        archives.extract_line_chunks(archives_df, "content", ["sheet"], chunk_size)
    ):
        lines = lines_by_archive.setdefault(chunk["id"], [])
        assert (chunk["first_line"], chunk["lines_before"]) == ("a;b", len(lines))
        assert sum(map(len, chunk["lines"][:-1])) <= chunk_size
        lines += chunk["lines"]
    assert lines_by_archive == dict.fromkeys(range(3), LINES)


def test_flushes_batch_at_byte_limit():
    def read_rows(data):
        return (({"size": size}, size) for size in data)

    batches = archives._batch_rows_by_size(
        pa.array([bytes([6, 6, 6]), b"", bytes([1, 9, 2])]), read_rows, 10
    )
    assert [source_indices for source_indices, _ in batches] == [[0, 0], [0, 2, 2], [2]]
