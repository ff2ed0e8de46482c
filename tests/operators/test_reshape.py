from pyspark.sql.functions import col

from tallyhouse.operators.reshape import unpivot_cells, pivot_measures
from tests.support import assert_rows, make_df


def test_unpivot_cells_uses_per_row_layout(spark):
    schema = (
        "id int, cells array<string>, layout array<struct<party: string, votes: int>>"
    )
    rows = [
        (1, ["10", "20"], [("a", 1), ("b", 2)]),
        (2, ["30", ""], [("b", 1), ("a", 2), ("c", 3), ("d", 0)]),
        (3, ["40"], []),
    ]
    long_df = unpivot_cells(make_df(spark, schema, rows), "cells", "layout", ["votes"])
    non_null_rows = [(1, "a", "10"), (1, "b", "20"), (2, "b", "30")]
    assert_rows(
        long_df, [*non_null_rows, (2, "a", None), (2, "c", None), (2, "d", None)]
    )


def test_pivot_measures_converts_coded_rows_to_columns(spark):
    rows = [("a", 1, 5), ("a", 1, 6), ("a", 2, 7), (None, 3, 8)]
    code = col("code")
    measures = {"first": ("votes", code == 1), "second": ("votes", code == 2)}
    wide_df = pivot_measures(
        make_df(spark, "area string, code int, votes int", rows), ["area"], measures
    )
    assert_rows(wide_df, [("a", 6, 7), (None, None, None)])
