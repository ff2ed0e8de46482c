import numpy as np

from tallyhouse.operators.kmeans import fit_kmeans
from tests.support import SPARSE_VECTOR_TYPE, make_df, sparse, collect_tuples

SCHEMA = f"id int, point {SPARSE_VECTOR_TYPE}"


def get_cluster_members(df, num_clusters: int) -> set[frozenset]:
    model = fit_kmeans(df, "point", num_clusters, summary_rows=24)
    assignments = collect_tuples(df.select("id", model.assign("point")["cluster_no"]))
    return {
        frozenset(point_id for point_id, label in assignments if label == cluster_id)
        for _, cluster_id in assignments
    }


def test_separates_imbalanced_clusters(spark):
    rng = np.random.default_rng(8)
    clusters = [range(0, 200), range(200, 260), range(260, 300)]
    rows = [
        (point_id, sparse(rng.normal([40.0 * cluster_id, 0.0], 1)))
        for cluster_id, members in enumerate(clusters)
        for point_id in members
    ]
    assert get_cluster_members(make_df(spark, SCHEMA, rows), 3) == set(
        map(frozenset, clusters)
    )


def test_clustering_is_independent_of_row_order_and_partitioning(spark):
    rows = list(enumerate(map(sparse, np.random.default_rng(9).random((120, 2)))))
    coalesced_df = make_df(spark, SCHEMA, rows).coalesce(1)
    reversed_df = make_df(spark, SCHEMA, rows[::-1])
    assert get_cluster_members(coalesced_df, 4) == get_cluster_members(reversed_df, 4)


def test_cluster_count_does_not_exceed_distinct_points(spark):
    df = make_df(spark, SCHEMA, [(1, []), (2, [(0, 0.0)]), (3, [(0, 5.0)])])
    assert get_cluster_members(df, 5) == {frozenset({1, 2}), frozenset({3})}
