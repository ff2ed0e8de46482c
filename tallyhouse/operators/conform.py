"""Conform tables with different schemas to one standard schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from tallyhouse.functions.numbers import parse_decimal, parse_integer
from tallyhouse.functions.times import parse_day, parse_instant

_TEXT_PARSERS = {
    "string": lambda text: text,
    "int": lambda text: parse_integer(text).try_cast("int"),
    "bigint": parse_integer,
    "double": parse_decimal,
    "date": parse_day,
    "timestamp": parse_instant,
}


class SchemaMismatchError(ValueError):
    """Raised when schemas that are expected to match differ."""


def build_projection(
    schema: Mapping[str, str], sources: Mapping[str, Column | str]
) -> list[Column]:
    """Return the projection onto ``schema``, a mapping of target column names to types.

    ``sources`` maps each target column to its source column or expression. Target columns
    without a source are null, and unmapped input columns are dropped.
    """
    if unknown := sorted(set(sources) - set(schema)):
        raise SchemaMismatchError(f"not in the standard schema: {', '.join(unknown)}")
    expressions = {
        name: col(source) if isinstance(source, str) else source
        for name, source in sources.items()
    }
    default = lit(None)
    return [
        expressions.get(name, default).cast(dtype).alias(name)
        for name, dtype in schema.items()
    ]


def parse_text_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse string columns to the types in ``schema``. Invalid values become null; rows are kept."""
    columns = {name: col(f"`{name.replace('`', '``')}`") for name in schema}
    return df.select(
        *[
            _TEXT_PARSERS[dtype](columns[name]).alias(name)
            for name, dtype in schema.items()
        ]
    )


def schema_differences(left: DataFrame, right: DataFrame) -> dict[str, tuple]:
    """Map each mismatched column to its (left, right) types; ``None`` marks a missing column."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    return {
        name: (left_types.get(name), right_types.get(name))
        for name in left_types | right_types
        if left_types.get(name) != right_types.get(name)
    }


def require_same_schema(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`SchemaMismatchError` unless all tables have the same columns and types."""
    (first_name, first), *others = tables.items()
    for name, table in others:
        if differences := schema_differences(first, table):
            raise SchemaMismatchError(
                f"{first_name} and {name} differ in {differences}"
            )


def union_conformed(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables after validating that their schemas match, to prevent silent type coercion."""
    require_same_schema(tables)
    return reduce(DataFrame.unionByName, tables.values())


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables with the same schema, prepending a column with the source table's name."""
    return union_conformed(
        {
            name: table.select(lit(name).alias(label_col), "*")
            for name, table in tables.items()
        }
    )


def describe_schema(
    spark: SparkSession, columns: Iterable[tuple[str, str]]
) -> DataFrame:
    """Convert (name, type) pairs to rows of ``column_name``, ``column_no`` and ``data_type``."""
    column_structs = [
        struct(lit(name), lit(position), lit(dtype))
        for position, (name, dtype) in enumerate(columns, start=1)
    ]
    return spark.tvf.inline(array(*column_structs)).toDF(
        "column_name", "column_no", "data_type"
    )
