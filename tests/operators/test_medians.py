import random
import statistics

import pytest

from tallyhouse.operators.medians import exact_medians
from tests.support import make_df, collect_tuples


@pytest.mark.parametrize("buckets", [4, 16, 16_384])
def test_medians_are_exact_regardless_of_bucket_count(spark, buckets):
    rng = random.Random(5)
    groups = {
        "single": [3.5],
        "pair": [-1.0, 2.0],
        "constant": [7.0] * 50,
        "two heaps": [1.0] * 20 + [9.0] * 20,
        "odd": [rng.gauss(60, 9) for _ in range(401)],
        "outlier": [rng.random() for _ in range(199)] + [1e12],
        None: [float(rng.randrange(5)) for _ in range(100)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, "name string, value double", [*rows, ("unknown", None)])
    medians_df = exact_medians(df, ["name"], "value", "median", buckets)
    assert dict(collect_tuples(medians_df)) == {
        name: statistics.median(groups[name]) for name in groups
    }
