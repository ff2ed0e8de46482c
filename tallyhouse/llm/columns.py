"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
)

from tallyhouse.session import apply_default_settings

WORD = r"[^\x20\x09-\x0D]+"

# A batch grows about 30x in memory while its words are indexed, hashed and sorted.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size."""
    apply_default_settings(spark, _ARROW_BATCH_CONF)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def tokenize_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def num_partitions_for(total: int | None, partition_size: int) -> int:
    """Return ``ceil(total / partition_size)``, or 1 if ``total`` is zero or None."""
    return max(-(-(total or 0) // partition_size), 1)


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key``, for rows that are small but expensive to process.

    The explicit partition count stops adaptive query execution from coalescing the partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def stash_extra_columns(docs: DataFrame) -> DataFrame:
    """Keep ``doc_id`` and ``text``, nesting other columns in a struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
    )


def restore_extra_columns(docs: DataFrame) -> DataFrame:
    """Undo :func:`stash_extra_columns`, keeping the current value of ``text``."""
    return docs.select(col("rest").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of ``struct_expr`` as top-level columns."""
    temp_col = unique_column_name(df, "result")
    return flatten_struct(df.withColumn(temp_col, struct_expr), temp_col)


def with_lookup_columns(
    df: DataFrame, lookup_df: DataFrame, key: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have one row per key.

    ``key`` maps each join key column of ``lookup_df`` to an expression over ``df``. Unmatched rows
    get nulls. Keys are computed before the shuffle, so text used only to derive them is not
    shuffled. The join is null-safe, which also lets adaptive query execution split skewed keys.
    """
    left_key, right_key, struct_col = (
        unique_column_name(df, name) for name in ("own_key", "fact_key", "facts")
    )
    left_df = df.withColumn(
        left_key, struct(*[expr.alias(field) for field, expr in key.items()])
    )
    value_cols = [column for column in lookup_df.columns if column not in key]
    right_df = lookup_df.select(
        struct(*key).alias(right_key), struct(*value_cols).alias(struct_col)
    )
    conditions = [
        col(left_key)[field].eqNullSafe(col(right_key)[field]) for field in key
    ]
    return flatten_struct(
        left_df.join(right_df, conditions, "left").drop(left_key, right_key), struct_col
    )


def flatten_struct(df: DataFrame, col_name: str) -> DataFrame:
    """Replace the struct column ``col_name`` with its fields."""
    fields = df.schema[col_name].dataType.names
    return df.withColumns({field: col(col_name)[field] for field in fields}).drop(
        col_name
    )
