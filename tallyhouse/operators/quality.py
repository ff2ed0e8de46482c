"""Data quality checks. Each produces a DataFrame that a job can store or a query can return."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    inline_outer,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    lower,
    replace,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitioning import (
    detect_skewed_keys,
    repartition_by_row_count,
    fits_one_task,
)


def row_counts(df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count the rows of each group as ``row_count``."""
    return df.groupBy(*by).agg(count("*").alias("row_count"))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that have more than one row, with their ``row_count``."""
    return row_counts(df, key).filter(col("row_count") > 1)


def null_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``column_name``, ``null_count`` and ``row_count`` for every column not in ``by``."""
    profiled_cols = [name for name in df.columns if name not in by]
    null_counts = [
        struct(
            lit(name).alias("column_name"), count_if(isnull(name)).alias("null_count")
        )
        for name in profiled_cols
    ]
    grouped = df.groupBy(*by)
    counts = grouped.agg(
        array(*null_counts).alias("_nulls"), count("*").alias("row_count")
    )
    return counts.select(*by, inline_outer("_nulls"), "row_count")


def completeness_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``filled_rows`` and, for strings, ``max_length`` in code points."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("filled_rows"),
            F.max(length(name if dtype == "string" else lit(None))).alias("max_length"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("_fills")).select(inline_outer("_fills"))


def fingerprint_rows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace the columns not in ``keep`` with a 128-bit hash, so row comparisons shuffle less.

    The probability of a collision among a trillion distinct rows is below 1e-14.
    """
    hash_inputs = []
    for field in df.drop(*keep).schema:
        # xxhash64 skips nulls, so add a null flag; JSON encodes those inside arrays and structs.
        value = (
            field.name
            if isinstance(field.dataType, AtomicType)
            else to_json(field.name)
        )
        hash_inputs += [isnull(field.name), value]
    hashes = [
        xxhash64(lit(salt), *hash_inputs).alias(f"_fingerprint_{salt}")
        for salt in (0, 1)
    ]
    return df.select(*keep, *hashes)


def count_copies(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns and number of ``copies`` of each distinct row (null-safe).

    Most rows are unique and a small file can hold millions of them, so map-side aggregation would
    keep nearly all of a task's input in memory. The rows are therefore counted eagerly, and a large
    table is repartitioned across enough tasks before it is grouped.
    """
    hashed = fingerprint_rows(df, keep)
    n_rows = df.count()
    key, copies = hashed.columns, count("*")
    if not fits_one_task(n_rows):
        hashed = repartition_by_row_count(_copies_per_batch(hashed), n_rows, *key)
        copies = sum_or_zero("copies")
    return hashed.groupBy(*key).agg(copies.alias("copies")).select(*keep, "copies")


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, ``distinct_rows`` and ``exact_duplicates``."""
    counts = count_copies(df).agg(
        sum_or_zero("copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return counts.withColumn(
        "exact_duplicates", col("row_count") - col("distinct_rows")
    )


def repetition_counts(
    df: DataFrame, key: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Return the :func:`duplicate_counts` metrics plus ``refiled_copies`` and ``repeated_keys``.

    ``refiled_copies`` counts duplicates that differ only in ``partition_cols``. Both kinds of
    duplicate share their key, so one shuffle by key serves all counts. Skewed keys are detected
    eagerly and pre-aggregated by content hash.
    """
    hashed = fingerprint_rows(df, keep=[*key, *partition_cols])
    is_skewed = detect_skewed_keys(hashed, key)
    unskewed_totals = _key_totals_by_rank(
        hashed.filter(~is_skewed), key, partition_cols
    )
    key_totals = unskewed_totals.unionByName(
        _key_totals_by_content(hashed.filter(is_skewed), key, partition_cols)
    )
    return key_totals.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero("filings").alias("distinct_rows"),
        sum_or_zero(col("rows") - col("filings")).alias("exact_duplicates"),
        sum_or_zero(col("filings") - col("contents")).alias("refiled_copies"),
        count_if(col("rows") > 1).alias("repeated_keys"),
    )


def key_versions(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return duplicate keys with ``row_count``, ``version_count`` and the range of ``value_col``.

    A ``version_count`` of 1 means that the key's rows are exact duplicates.
    """
    versions = count_copies(df, keep=[*key, value_col]).groupBy(*key)
    return versions.agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        F.min(value_col).alias(f"min_{value_col}"),
        F.max(value_col).alias(f"max_{value_col}"),
    ).filter(col("row_count") > 1)


def spelling_variants(df: DataFrame, col_name: str) -> DataFrame:
    """Return values of ``col_name`` that differ from a more frequent one only in case and spaces.

    Each comes with its ``row_count``, the ``usual_spelling`` and that spelling's ``usual_rows``.
    """
    spellings = row_counts(df.filter(isnotnull(col_name)), [col_name]).withColumn(
        "_letters", lower(replace(col_name, lit(" ")))
    )
    most_frequent = F.min(struct(-col("row_count"), col_name))[col_name]
    canonical = spellings.groupBy("_letters").agg(
        most_frequent.alias("usual_spelling"), F.max("row_count").alias("usual_rows")
    )
    joined = lookup_join(spellings, canonical, ["_letters"]).drop("_letters")
    return joined.filter(col(col_name) != col("usual_spelling"))


def residual_frequencies(df: DataFrame, residuals: Mapping[str, Column]) -> DataFrame:
    """Count the rows with each combination of named residuals, most frequent first."""
    residual_cols = [residual.alias(name) for name, residual in residuals.items()]
    return row_counts(df, residual_cols).orderBy(desc("row_count"))


def _key_totals_by_rank(
    hashed: DataFrame, key: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Count each key's rows, distinct rows and distinct hashes using the ranks of its last row."""
    hash_cols = hashed.drop(*key, *partition_cols).columns
    window = Window.partitionBy(*key).orderBy(*hash_cols, *partition_cols)
    ranked = hashed.select(
        lead(lit(False), default=True).over(window).alias("last"),
        row_number().over(window).alias("rows"),
        dense_rank().over(window).alias("filings"),
        dense_rank()
        .over(Window.partitionBy(*key).orderBy(*hash_cols))
        .alias("contents"),
    )
    return ranked.filter(col("last")).drop("last")


def _key_totals_by_content(
    hashed: DataFrame, key: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Compute the same totals by two-stage aggregation, so no task gets all the rows of a key."""
    # The partition columns have low cardinality, so the collected set stays small.
    content_totals = hashed.groupBy(*hashed.drop(*partition_cols).columns).agg(
        count("*").alias("rows"),
        size(collect_set(struct(*partition_cols))).alias("filings"),
    )
    key_totals = content_totals.groupBy(*key).agg(
        F.sum("rows").alias("rows"),
        F.sum("filings").alias("filings"),
        count("*").alias("contents"),
    )
    return key_totals.drop(*key)


def _copies_per_batch(df: DataFrame) -> DataFrame:
    """Pre-aggregate ``copies`` per Arrow batch, so a heavily duplicated row does not cause skew."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.schema.names
            counts = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()

    return df.mapInArrow(
        count_rows, df.withColumn("copies", lit(None).cast("bigint")).schema
    )
