from tallyhouse.operators.dedup import latest_per_key
from tests.support import assert_rows, make_df, get_physical_plan


def test_null_in_latest_row_is_not_filled_from_older_row(spark):
    for data_type, old_value in (("bigint", 5), ("string", "five")):
        rows = [
            ("a", 1, old_value),
            ("a", 2, None),
            ("a", 2, None),
            ("b", 1, old_value),
            (None, 3, old_value),
        ]
        df = make_df(spark, f"id string, version int, value {data_type}", rows)
        latest_df = latest_per_key(df, ["id"], ["version"])
        assert_rows(
            latest_df, [("a", 2, None), ("b", 1, old_value), (None, 3, old_value)]
        )


def test_secondary_version_columns_break_ties_and_nulls_sort_lowest(spark):
    rows = [("a", None, 9), ("a", 1, 1), ("a", 1, 2), ("b", None, 1), ("b", None, 2)]
    df = make_df(spark, "id string, updated int, folder int", rows)
    assert_rows(
        latest_per_key(df, ["id"], ["updated", "folder"]), [("a", 1, 2), ("b", None, 2)]
    )


def test_partial_aggregation_runs_before_shuffle(spark):
    df = spark.range(1000).selectExpr(
        "id % 3 AS key", "id AS version", "string(id) AS value"
    )
    plan = get_physical_plan(latest_per_key(df, ["key"], ["version"]))
    assert plan.index("partial_max") < plan.index("hashpartitioning")
