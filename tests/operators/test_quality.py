from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.operators import partitioning, quality
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    get_shuffled_columns,
    collect_tuples,
)


def test_empty_string_and_zero_are_not_counted_as_null(spark):
    df = make_df(spark, "text string, number int", [("", 0), (None, 1), (None, None)])
    assert_rows(quality.null_profile(df), [("text", 2, 3), ("number", 1, 3)])


def test_empty_table_returns_zero_counts(spark):
    df = make_df(spark, "key string, folder int", [])
    assert_rows(quality.null_profile(df), [("key", 0, 0), ("folder", 0, 0)])
    assert_rows(quality.duplicate_counts(df), [(0, 0, 0)])
    assert_rows(quality.repetition_counts(df, ["key"], ["folder"]), [(0, 0, 0, 0, 0)])


def test_string_length_is_measured_in_code_points(spark):
    df = make_df(
        spark, "text string, number int", [("🗳ä ", None), ("", 12345), (None, 1)]
    )
    assert_rows(quality.completeness_profile(df), [("text", 2, 3), ("number", 2, None)])


def test_rows_that_collide_when_concatenated_are_not_duplicates(spark):
    distinct_rows = [
        ("ab", "c", None),
        ("a", "bc", None),
        ("a", None, None),
        (None, "a", None),
        ("a", "", None),
        ("a", "NULL", None),
        *[
            ("a", "b", names)
            for names in (None, [], [None], [""], ["x", "y"], ["y", "x"], ["xy"])
        ],
        *[("a", "b", names) for names in (["x", None], [None, "x"])],
    ]
    df = make_df(
        spark, "one string, two string, names array<string>", distinct_rows * 2
    )
    assert_rows(quality.duplicate_counts(df), [(30, 15, 15)])


def test_distinguishes_exact_duplicates_cross_folder_duplicates_and_versions(spark):
    rows = [("a", "x", 1), ("a", "x", 1), ("a", "x", 2), ("a", "y", 2), ("b", None, 1)]
    df = make_df(spark, "key string, content string, folder int", rows)
    assert_rows(quality.repetition_counts(df, ["key"], ["folder"]), [(5, 4, 1, 1, 1)])
    assert_rows(quality.repeated_keys(df, ["key"]), [("a", 4)])
    assert_rows(quality.key_versions(df, ["key"], "folder"), [("a", 4, 3, 1, 2)])


@pytest.mark.parametrize("columns", [["key", "folder"], ["key", "id", "folder"]])
def test_repetition_counts_use_one_shuffle_and_one_sort(spark, columns):
    df = spark.range(100, numPartitions=2).selectExpr(
        "id % 7 AS key", "id", "id % 2 AS folder"
    )
    counts_df = quality.repetition_counts(df.select(*columns), ["key"], ["folder"])
    assert get_physical_plan(counts_df).count(") Sort\n") == 1
    assert len(get_shuffled_columns(counts_df)) == 1


@pytest.mark.parametrize("key", [["key"], ["key", "names"]])
def test_repetition_counts_handle_edge_cases_regardless_of_key_skew(
    spark, any_crowding, key
):
    name_arrays = [None, (), (None,), ("x", "y"), ("y", "x")]
    rows = [
        (None, names, folder)
        for names in name_arrays
        for folder in (1, 1, 2, None, None)
    ]
    rows += [("a", names, 1) for names in name_arrays]
    rows += [
        ("", None, 1),
        ("A", (), 1),
        ("A", (), None),
        ("b", None, None),
        ("b", None, None),
    ]
    df = make_df(spark, "key string, names array<string>, folder int", rows)

    num_distinct = len(set(rows))
    num_contents = len({row[:2] for row in rows})
    num_repeated_keys = sum(
        n > 1 for n in Counter(row[: len(key)] for row in rows).values()
    )
    expected = (
        len(rows),
        num_distinct,
        len(rows) - num_distinct,
        num_distinct - num_contents,
        num_repeated_keys,
    )
    assert_rows(quality.repetition_counts(df, key, ["folder"]), [expected])


def test_count_copies_limits_rows_per_task_on_large_table(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1000, raising=False)
    counts_df = quality.count_copies(spark.range(30_000, numPartitions=2))
    plan = get_physical_plan(counts_df).partition("\n\n")[0]
    assert (
        plan.count("Exchange") == 1 and "Aggregate" not in plan.partition("Exchange")[2]
    )
    rows_per_task = [
        n
        for _, n in collect_tuples(
            quality.row_counts(counts_df, [spark_partition_id()])
        )
    ]
    assert sum(rows_per_task) == 30_000 and max(rows_per_task) < 1200


def test_duplicates_in_large_table_are_counted_across_batches_and_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10_000, raising=False)
    number = when(col("id") % 2 == 1, col("id") % 30_000)
    df = spark.range(60_000, numPartitions=2).select(
        when(number > 0, "odd").alias("key"), number.alias("number")
    )
    assert_rows(quality.duplicate_counts(df), [(60_000, 15_001, 44_999)])
    expected_versions = [
        (None, 30_000, 1, None, None),
        ("odd", 30_000, 15_000, 1, 29_999),
    ]
    assert_rows(quality.key_versions(df, ["key"], "number"), expected_versions)


def test_residuals_are_sorted_by_descending_frequency(spark):
    df = make_df(spark, "total int, part int", [(5, 4), (3, 3), (7, 7)])
    frequencies_df = quality.residual_frequencies(
        df, {"rest": col("total") - col("part")}
    )
    assert collect_tuples(frequencies_df) == [(0, 2), (1, 1)]
