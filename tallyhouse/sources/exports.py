"""Read and write CSV exports with a header row and lossless round trips.

Nulls are written as empty fields and empty strings as ``""``. Whitespace, quotes and line breaks
in strings are preserved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count

from tallyhouse.operators.conform import SchemaMismatchError, parse_text_columns
from tallyhouse.sources.tables import Table

_CSV_OPTIONS = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that matches no real value; by default, "" would also be read as null.
_READ_OPTIONS = {"enforceSchema": False, "nullValue": "\x00"}
# Always widen integers to bigint so that serving columns keep their type as values grow.
_INFERRED_TYPE_MAP = {
    "int": "bigint",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
}


def export_path(export_dir: str, name: str) -> str:
    return f"{export_dir}/{name}.csv"


def write_export(df: DataFrame, export_dir: str, name: str) -> DataFrame:
    """Overwrite ``<export_dir>/<name>.csv`` with one file per task and return a typed scan of it."""
    path = export_path(export_dir, name)
    df.write.options(**_CSV_OPTIONS, **_WRITE_OPTIONS).csv(path, mode="overwrite")
    reader = df.sparkSession.read.options(**_CSV_OPTIONS, **_READ_OPTIONS)
    raw_df = reader.csv(path, schema=_build_string_schema(df.columns), multiLine=True)
    return parse_text_columns(raw_df, dict(df.dtypes))


def read_export(
    spark: SparkSession,
    path: str,
    table: Table,
    multi_line: bool = False,
    header: bool = True,
    all_columns: bool = False,
) -> DataFrame:
    """Read a CSV file or directory as strings and cast them; unparsable values become null.

    The table's columns are matched by name and extra columns are ignored. Lines may end in LF or
    CRLF. The read fails if a column is missing or headers differ between files. Without a
    ``header``, the leading fields map to the table's columns by position.

    ``all_columns`` appends the extra columns, at the cost of a schema inference pass. An extra
    column is numeric or a date if all of its values are, and a string otherwise.

    Large files are split across tasks, which is not possible if fields contain line breaks. Such
    files require ``multi_line`` and are rejected without it rather than parsed incorrectly.
    """
    has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
    if (
        not multi_line
        and not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
    ):
        raise ValueError(
            f"a quoted cell of {path} goes on in the next line; this needs multi_line"
        )
    reader = spark.read.options(**_CSV_OPTIONS, **_READ_OPTIONS).options(
        multiLine=multi_line, header=header
    )
    column_types = dict(table.columns)
    if all_columns:
        inferred_types = reader.csv(path, inferSchema=True).dtypes[
            0 if header else len(column_types) :
        ]
        column_types |= {
            name: _INFERRED_TYPE_MAP.get(dtype, "string")
            for name, dtype in inferred_types
            if name not in column_types
        }
    raw_df = reader.csv(
        path,
        schema=None if header else _build_string_schema(column_types),
        inferSchema=False,
    )
    if missing := [name for name in table.columns if name not in raw_df.columns]:
        raise SchemaMismatchError(f"the header of {path} lacks {', '.join(missing)}")
    return parse_text_columns(raw_df, column_types)


def _build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in columns)
