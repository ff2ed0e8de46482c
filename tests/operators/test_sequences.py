import random
from datetime import timedelta
from itertools import groupby

import pytest

from tallyhouse.operators.sequences import value_runs, with_previous
from tests.support import assert_rows, make_df, utc_timestamp

SCHEMA = "key string, time timestamp, value string"


@pytest.fixture(scope="module")
def histories() -> dict[str, list[tuple]]:
    """Return time-ordered rows per key, from one row to sub-second bursts, spanning the Unix epoch."""
    rng = random.Random(3)
    start = utc_timestamp("1969-12-30T23:59:00")
    history_specs = {
        "single": (1, timedelta(days=1), "ab"),
        "sparse": (40, timedelta(days=4000), "ab"),
        "daily": (150, timedelta(days=30), "aaab"),
        "burst": (150, timedelta(minutes=2), "abc"),
        "steady": (60, timedelta(days=9), "a"),
    }
    return {
        key: [
            (key, start + duration * step / 10_000, rng.choice(values))
            for step in sorted(rng.sample(range(10_000), num_rows))
        ]
        for key, (num_rows, duration, values) in history_specs.items()
    }


@pytest.fixture(scope="module")
def rows(spark, histories):
    shuffled_rows = [row for history in histories.values() for row in history]
    random.Random(4).shuffle(shuffled_rows)
    return make_df(spark, SCHEMA, shuffled_rows)


def test_with_previous_adds_preceding_row_per_key(rows, histories):
    expected = [
        (*row, *previous_row[1:])
        for history in histories.values()
        for previous_row, row in zip([(None, None, None), *history], history)
    ]
    result_df = with_previous(rows, ["key"], "time")
    flattened_df = result_df.selectExpr(
        "* EXCEPT (previous)", "previous.time AS t", "previous.value AS v"
    )
    assert_rows(flattened_df, expected)


def test_value_runs_are_maximal_numbered_and_contiguous(rows, histories):
    expected = []
    for key, history in histories.items():
        runs = [list(run) for _, run in groupby(history, key=lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for run_number, (run, end_time) in enumerate(
            zip(runs, end_times, strict=True), start=1
        ):
            expected.append((key, run_number, run[0][2], run[0][1], end_time, len(run)))
    assert_rows(value_runs(rows, ["key"], "time", "value"), expected)
