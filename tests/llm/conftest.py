"""Fixture that loads the sample documents without Spark."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(data_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
