import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product
from zlib import crc32

import pytest
from pyspark.sql.functions import array, col, lit

from tallyhouse.llm.ordering import with_cumulative_weight, with_global_position
from tallyhouse.llm.queries import curve_shards
from tallyhouse.llm.sharding import (
    assign_shards,
    shard_bounds,
    with_curve_index,
    write_shards,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    collect_records,
    settings,
    collect_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_balanced_and_contiguous(sharded_df, num_shards: int, num_rows: int) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(collect_tuples(sharded_df.select("shard", "slot"))):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == num_rows and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_global_position_and_cumulative_weight_span_partitions(spark):
    df = spark.range(500).select((col("id") * 37 % 500).alias("value"))
    with settings(spark, NO_COALESCE_CONF):
        numbered_df, count = with_global_position(df, ["value"])
        weighted_df, total = with_cumulative_weight(df, ["value"], "value")
    assert (count, total) == (500, sum(range(500)))
    assert_rows(numbered_df, [(value, value) for value in range(500)])
    assert_rows(weighted_df, [(value, sum(range(value))) for value in range(500)])


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3)])
def test_curve_index_is_bijective_and_consecutive_cells_are_adjacent(
    spark, dimensions, bits
):
    axes = [f"axis_{i}" for i in range(dimensions)]
    cells = product(range(2**bits), repeat=dimensions)
    grid_df = make_df(spark, ", ".join(f"{axis} int" for axis in axes), cells)
    indexed_df = with_curve_index(grid_df.withColumn("cell", array(*axes)), axes, bits)
    indexes, path = zip(
        *sorted(collect_tuples(indexed_df.select("curve_index", "cell")))
    )
    assert indexes == tuple(range(2 ** (bits * dimensions)))
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(path))


def test_shard_bounds_allow_pruning_on_either_skewed_dimension(spark, tmp_path):
    rows = [(64 * x + y, 1.5**x, f"host-{y:02}") for x in range(64) for y in range(64)]
    with settings(spark, NO_COALESCE_CONF):
        df = make_df(spark, "doc_id long, size double, host string", rows)
        sharded_df = assign_shards(df, ["size", "host"], shards=16, bits=4)
    all_bounds = collect_records(shard_bounds(sharded_df, ["size", "host"]))
    for column, value in (("size", 1.5**20), ("host", "host-40")):
        assert (
            sum(
                bounds[column]["min"] <= value <= bounds[column]["max"]
                for bounds in all_bounds
            )
            == 4
        )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_balanced_and_contiguous(
        spark.read.parquet(str(tmp_path / "shards")), 16, len(rows)
    )


def test_shards_are_balanced_with_nulls_duplicates_and_hot_key(spark):
    rng = random.Random(3)
    sources = ["hot"] * 9 + [None, "", "x" * 100_000]
    days = [None, date(2020, 1, 1)]
    numbers = [None, float("nan"), 0.5]
    rows = [
        (
            rng.choice([n, 7, None]),
            rng.choice(sources),
            rng.choice(days),
            rng.choice(numbers),
        )
        for n in range(400)
    ]
    df = make_df(spark, "doc_id long, source string, day date, shard double", rows)
    df = with_conflicting_columns(df).withColumn("none", lit(None).cast("int"))
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(
            df, ["source", "day", "shard", "none"], shards=7, bits=2
        )
    assert_balanced_and_contiguous(sharded_df, 7, 400)
    assert Counter(collect_tuples(sharded_df.select("doc_id", "source"))) == Counter(
        r[:2] for r in rows
    )
    assert_conflicting_columns_preserved(sharded_df)


def test_allows_fewer_rows_than_shards_but_requires_a_dimension(spark):
    assert_balanced_and_contiguous(
        assign_shards(spark.range(3), ["id"], 16, bits=1, tie="id"), 16, 3
    )
    with pytest.raises(ValueError, match="bits"):
        assign_shards(spark.range(3), [], 16)


def test_curve_shards_covers_all_documents_without_python_udfs(spark, data_dir, sample):
    sharded_df = curve_shards(spark, data_dir)
    texts = {doc_id: (row["text"] or "").encode() for doc_id, row in sample.items()}
    expected = [(doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts.items()]
    assert_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_and_contiguous(sharded_df, 16, len(sample))
    assert "Python" not in get_physical_plan(sharded_df)
