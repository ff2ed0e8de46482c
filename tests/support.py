"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import math
import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources.tables import Table

SPARSE_VECTOR_TYPE = "array<struct<axis: bigint, value: double>>"

_STDOUT_LOCK = threading.Lock()


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def sparse(values: Iterable[float]) -> list[tuple[int, float]]:
    """Convert a dense vector to a ``SPARSE_VECTOR_TYPE`` value."""
    return [(axis, float(value)) for axis, value in enumerate(values) if value]


def make_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the table's schema, filling missing columns with null."""
    return make_df(
        spark, table.ddl, [[row.get(name) for name in table.columns] for row in rows]
    )


def append_table_rows(
    data_dir: Path | str, table: Table, rows: Iterable[Mapping]
) -> None:
    """Append rows to a lake table as a single Parquet file."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"part-{uuid4()}.parquet"
    )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return [dict(zip(df.columns, row, strict=True)) for row in collect_tuples(df)]


def read_stored_records(data_dir: str, table: Table) -> list[dict]:
    """Read a lake table as a list of dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def assert_column_mapping(
    spark: SparkSession,
    transform: Callable[[Column], Column],
    cases: Mapping,
    dtype: str = "string",
) -> None:
    """Assert that a column expression maps each key of ``cases`` to its value."""
    input_df = make_df(spark, f"value {dtype}", [[value] for value in cases])
    assert (
        dict(collect_tuples(input_df.select("value", transform(col("value"))))) == cases
    )


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _rows_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    spark: SparkSession,
    query: Callable[..., DataFrame],
    sql: str,
    data_dirs: Sequence[str],
) -> None:
    """Assert that column names, types and rows match DuckDB's result for each data directory.

    The physical plan must also contain no Cartesian product or nested loop join.
    """

    def compare_results(data_dir: str) -> None:
        actual = query(spark, data_dir)
        expected = run_sql(data_dir, sql)
        expected_dtypes = [
            (f.name, f.dataType.simpleString())
            for f in from_arrow_schema(expected.schema)
        ]
        try:
            assert (
                actual.dtypes == expected_dtypes
            ), f"{actual.dtypes} instead of {expected_dtypes}"
            assert_rows(actual, collect_tuples(expected))
            assert not re.search(
                "CartesianProduct|NestedLoopJoin", get_physical_plan(actual)
            )
        except AssertionError as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(
        spark, *[partial(compare_results, data_dir) for data_dir in data_dirs]
    )


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each data file under ``directory`` to its modification time."""
    paths = [path for path in Path(directory).rglob("part-*") if path.is_file()]
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which includes the final adaptive plan once an action has run."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Execute ``df`` and return the input columns of each hash-partitioned shuffle."""
    df.collect()
    plan = get_physical_plan(df)
    executed_ids = re.findall(
        r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    inputs = re.findall(
        r"\((\d+)\) Exchange\nInput (.*)\nArguments: hashpartitioning", plan
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for node_id, columns in inputs
        if node_id in executed_ids
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Simulate a job crash at the first ``owner.name`` call matching ``when``; the block must raise."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value:.9g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _rows_match(actual_row: tuple, expected_row: tuple) -> bool:
    return len(actual_row) == len(expected_row) and all(
        (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(actual, float) and isinstance(expected, float)
            else actual == expected
        )
        for actual, expected in zip(actual_row, expected_row)
    )
