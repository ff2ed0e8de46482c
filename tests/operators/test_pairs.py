from collections import Counter
from itertools import product

from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators.joins import many_to_many_join
from tests.support import assert_rows, make_df, collect_tuples


def test_many_to_many_join_returns_all_pairs_and_splits_hot_key_across_partitions(
    spark,
):
    left_values = [n // 2 for n in range(120)]
    right_values = list(range(90))
    left_df = make_df(
        spark,
        "key string, one int",
        [*product("h", left_values), ("a", 1), (None, 2), ("b", 3)],
    )
    right_df = make_df(
        spark,
        "key string, other int",
        [*product("h", right_values), ("a", 4), (None, 5)],
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"], block_rows=20)
    actual = collect_tuples(joined_df.withColumn("task", spark_partition_id()))
    assert_rows(
        [row[:3] for row in actual],
        [*product("h", left_values, right_values), ("a", 1, 4)],
    )
    assert max(Counter(row[3] for row in actual).values()) < 0.4 * len(actual)
