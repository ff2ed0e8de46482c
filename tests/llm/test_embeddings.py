import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import embeddings
from tallyhouse.llm.embeddings import link_similar_vectors, plan_passes
from tallyhouse.llm.kernels.sketches import SketchLayout
from tallyhouse.llm.queries import vector_classes
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    capture_intermediate_tables,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = ids
    while not np.array_equal(
        component_ids,
        updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
    ):
        component_ids = updated_ids
    columns = ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids
    return list(zip(*(column.tolist() for column in columns)))


def test_cluster_larger_than_window_and_tile_keeps_all_links(spark):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(24) + 0.05 * rng.standard_normal((200, 24))
    vectors = np.vstack([cluster, rng.standard_normal((300, 24)), cluster[:20]])
    rows = [(n, vector.tolist(), int(n % 10 == 0)) for n, vector in enumerate(vectors)]
    linked_df = link_similar_vectors(
        make_df(spark, SCHEMA, rows), window=8, tile_rows=64
    )
    assert_rows(linked_df.select(RESULT_COLUMNS), brute_force_clusters(rows))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, rows = np.random.default_rng(2), []
    for pair in range(2000):
        base, orthogonal = np.linalg.qr(rng.standard_normal((48, 2)))[0].T
        cosine = 0.9301 if pair % 2 else 0.9299
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, base.tolist(), 0), (2 * pair + 1, rotated.tolist(), 0)]
    linked_df = link_similar_vectors(make_df(spark, SCHEMA, rows), window=8)
    link_counts = np.array(
        sorted(collect_tuples(linked_df.select("vec_id", "n_links")))
    )[:, 1].reshape(-1, 4)
    assert (
        not link_counts[:, :2].any()
        and link_counts.max() == 1
        and link_counts[:, 2:].mean() >= 0.98
    )


def test_edge_case_vectors_stay_unlinked_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    singletons += [(23, [1.0], 1), (24, [1.0] * 5000, 1)]
    duplicates = [(31, [1.0, 1.0], 1), (31, [1.0, 1.0], 1), (32, [1e300] * 2, 1)]
    duplicates += [(None, [1e-300] * 2, 1)]
    linked_df = link_similar_vectors(
        with_conflicting_columns(make_df(spark, SCHEMA, singletons + duplicates))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    expected += [(vec_id, 3, 31, vec_id == 31) for vec_id, *_ in duplicates]
    assert_rows(linked_df.select(RESULT_COLUMNS), expected)
    assert_conflicting_columns_preserved(linked_df)


def test_only_candidate_vectors_are_shuffled_and_not_in_every_pass(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2000, 64))
    vectors[:50] = vectors[50:100] + 0.01 * rng.standard_normal((50, 64))
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    candidate_tables = capture_intermediate_tables(monkeypatch, embeddings, "likely")
    linked_df = link_similar_vectors(make_df(spark, SCHEMA, rows))
    assert_rows(linked_df.select(RESULT_COLUMNS), brute_force_clusters(rows))
    shuffle_counts = [len(row.meetings) for row in candidate_tables[0].collect()]
    assert len(shuffle_counts) == 100 and sum(shuffle_counts) <= 110


@pytest.mark.parametrize(("run_bits", "turn"), [(3, 0), (3, 2), (11, 1), (11, 19)])
def test_sketch_filter_matches_bitwise_comparison(run_bits, turn):
    rng = np.random.default_rng(turn)
    layout = SketchLayout(run_bits, 20, 0.93, 1e-4)
    vectors = rng.standard_normal((100, 16)).repeat(3, axis=0) + 0.4 * rng.normal(
        size=(300, 16)
    )
    sketches = layout.sketch(vectors, seed=0)
    starts = np.arange(280) + 1
    ends = starts + rng.integers(0, 20, 280)
    bits = np.unpackbits(sketches, axis=1)
    expected = set()
    for i in range(280):
        for j in range(starts[i], ends[i]):
            bit_diffs = bits[i] != bits[j]
            prefix_diffs = (
                bit_diffs[8 * layout.stride * prior_pass :][:run_bits]
                for prior_pass in range(turn)
            )
            if all(map(any, prefix_diffs)) and bit_diffs.sum() <= layout.limit:
                expected |= {i, j}
    candidate_mask = layout.new_partners(sketches, starts, ends, turn)
    assert expected and set(np.flatnonzero(candidate_mask)) == expected


def test_empty_input_returns_no_rows(spark):
    assert link_similar_vectors(make_df(spark, SCHEMA, [])).collect() == []


def test_larger_tables_need_more_passes_for_same_recall():
    small_plan, large_plan = (
        plan_passes(num_rows, 128, 0.93, 0.99) for num_rows in (10**4, 10**9)
    )
    assert (
        small_plan < large_plan
        and small_plan[1] < large_plan[1]
        and plan_passes(10**9, 128, 1.0, 0.99)[1] == 1
    )


def test_vector_classes_matches_brute_force(spark, data_dir):
    rows = collect_tuples(pq.read_table(f"{data_dir}/embeddings.parquet"))
    assert_rows(vector_classes(spark, data_dir), brute_force_clusters(rows))
