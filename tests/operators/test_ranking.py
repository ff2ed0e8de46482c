import random

from pyspark.sql.functions import desc

from tallyhouse.operators.ranking import rank_by_count, top_overall, top_per_group
from tests.support import assert_rows, make_df, collect_tuples

SCHEMA = "team string, name string, score bigint"
SCORES = [("x", "a", 5), ("x", "b", 7), ("x", "c", 5), (None, "d", None)]


def score_desc_order():
    return [desc("score"), "name"]


def test_top_per_group_returns_top_n_rows_for_each_group(spark):
    top_df = top_per_group(
        make_df(spark, SCHEMA, SCORES), ["team"], score_desc_order(), 2, "place"
    )
    assert_rows(top_df, [("x", "b", 7, 1), ("x", "a", 5, 2), (None, "d", None, 1)])


def test_top_overall_returns_top_n_rows_in_order(spark):
    top_df = top_overall(make_df(spark, SCHEMA, SCORES), score_desc_order(), 2, "place")
    assert collect_tuples(top_df) == [(1, "x", "b", 7), (2, "x", "a", 5)]


def test_rank_by_count_matches_sql_rank_semantics(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["x", "y", None]), str(n), rng.randrange(8)) for n in range(120)
    ]
    expected = [
        (
            team,
            name,
            score,
            1 + sum(other[0] == team and other[2] > score for other in rows),
        )
        for team, name, score in rows
    ]
    assert_rows(
        rank_by_count(make_df(spark, SCHEMA, rows), ["team"], "score", "place"),
        expected,
    )
