"""K-means whose cluster assignments are independent of row order and partitioning.

A few hundred rows are sampled by hash, and each is weighted by the number of input rows nearest to
it. Many random initialisations run on this weighted sample on the driver, and the best is refined
by Lloyd iterations over all rows. MLlib's k-means offers one initialisation, sampled per partition.

Rows stay sparse throughout. Only the centres are dense.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    count,
    inline,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.vectors import Points, SparseRows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_INITS = 32
_SUMMARY_ITERATIONS = 100
_MAX_PASSES = 300


@dataclass(frozen=True)
class Clustering:
    """A fitted model: ``centres`` assign rows to clusters, and ``means`` are the cluster means."""

    centres: Points
    means: Points

    def assign(self, vector_col: str) -> Column:
        """Return a struct of ``cluster_no`` and the ``distance`` to that cluster's mean."""

        @arrow_udf("cluster_no int, distance double")
        def assign_cluster(vectors: pa.Array) -> pa.Array:
            batch = SparseRows(vectors)
            labels = (
                batch.squared_distances(self.centres).argmin(axis=1).astype(np.int32)
            )
            sq_dists = batch.squared_distances(self.means)[
                np.arange(len(labels)), labels
            ]
            return pa.StructArray.from_arrays(
                [labels, sq_dists**0.5], ["cluster_no", "distance"]
            )

        return assign_cluster(vector_col)


def fit_kmeans(
    df: DataFrame,
    vector_col: str,
    k: int,
    tolerance: float = 0.005,
    summary_rows: int = 512,
) -> Clustering:
    """Fit ``k`` non-empty clusters to sparse vectors, or fewer if there are fewer distinct vectors.

    Converges when the fraction of rows nearer to another cluster's mean is at most ``tolerance``.
    ``summary_rows`` only limits the sample used for initialisation. ``df`` is scanned in every
    iteration and should be materialized.
    """
    nonzero = F.filter(vector_col, lambda entry: entry["value"] != 0).alias(vector_col)
    candidates = df.select(nonzero).distinct().orderBy(xxhash64(vector_col), vector_col)
    sample = SparseRows(
        candidates.limit(max(summary_rows, k)).toArrow()[0].combine_chunks()
    )
    dense_sample = sample.as_points()
    if not dense_sample.matrix.size:
        origin = Points(np.zeros(1, np.int64), np.zeros((1, 1)))
        return Clustering(origin, origin)
    assignments = df.select(
        _cluster_assignments(vector_col, dense_sample)[0].alias("anchor")
    )
    counts = dict(assignments.groupBy("anchor").count().collect())
    weights = np.array([counts.get(i, 1) for i in range(len(dense_sample.matrix))])
    # Project the sample onto its own orthonormal basis, so it has no more dimensions than rows.
    basis = np.linalg.qr(dense_sample.matrix.T)[0]
    init_centres = _fit_initial_centres(
        dense_sample.matrix @ basis, weights, min(k, len(weights))
    )

    centres = Points(dense_sample.axes, init_centres @ basis.T)
    model = None
    for _ in range(_MAX_PASSES):
        prev_centres = centres if model is None else model.centres
        means, reassigned_fraction = _run_lloyd_iteration(
            df, vector_col, centres, prev_centres
        )
        if model is not None and reassigned_fraction <= tolerance:
            return model
        if len(means.matrix) == len(init_centres):
            model, centres = Clustering(centres, means), means
        else:
            model = None
            centres = _reseed_empty_clusters(means, len(init_centres), sample)
    raise RuntimeError(f"k-means did not settle in {_MAX_PASSES} passes")


def _cluster_assignments(vector_col: str, *centre_sets: Points) -> Column:
    """Return an array with the index of the row's nearest centre in each set of centres."""

    @arrow_udf("array<long>")
    def find_nearest_centres(vectors: pa.Array) -> pa.Array:
        batch = SparseRows(vectors)
        labels = np.column_stack(
            [batch.squared_distances(centres).argmin(axis=1) for centres in centre_sets]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, labels.size + 1, len(centre_sets)), labels.ravel()
        )

    return find_nearest_centres(vector_col)


def _run_lloyd_iteration(
    df: DataFrame, vector_col: str, centres: Points, prev_centres: Points
) -> tuple[Points, float]:
    """Return the mean of each non-empty cluster and the fraction of rows that were reassigned."""
    label = col("places")[0]
    prev_label = col("places")[1]
    # A sentinel entry with a null axis counts the row and flags whether it was reassigned.
    sentinel = struct(lit(None).cast("long"), (label != prev_label).cast("double"))
    entries = array_append(
        vector_col, sentinel.cast(df.schema[vector_col].dataType.elementType)
    )
    assigned = df.select(
        vector_col,
        _cluster_assignments(vector_col, centres, prev_centres).alias("places"),
    )
    grouped = assigned.select(label.alias("cluster"), inline(entries)).groupBy(
        "cluster", "axis"
    )
    totals = grouped.agg(
        F.sum("value").alias("sum"), count("*").alias("rows")
    ).toArrow()

    counts = totals.filter(totals["axis"].is_null()).sort_by("cluster")
    totals = totals.drop_null()
    axes, col_indices = np.unique(totals["axis"], return_inverse=True)
    sums = np.zeros((len(counts), len(axes)))
    sizes = counts["rows"].to_numpy()
    sums[np.searchsorted(counts["cluster"], totals["cluster"]), col_indices] = totals[
        "sum"
    ]
    return (
        Points(axes, sums / sizes[:, None]),
        counts["sum"].to_numpy().sum() / sizes.sum(),
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(points - centre).sum(axis=1) for centre in centres]
    )


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squared_distances(points, centres).argmin(axis=1)


def _reseed_empty_clusters(means: Points, k: int, sample: SparseRows) -> Points:
    """Reseed each empty cluster with the sample point farthest from all other centres."""
    dense_sample = sample.as_points()
    while len(means.matrix) < k:
        farthest = sample.squared_distances(means).min(axis=1).argmax()
        centre = np.zeros(len(means.axes))
        centre[np.searchsorted(means.axes, dense_sample.axes)] = dense_sample.matrix[
            farthest
        ]
        means = Points(means.axes, np.vstack([means.matrix, centre]))
    return means


def _fit_initial_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means from several k-means++ initialisations and keep the lowest-cost fit."""
    rng = np.random.default_rng(0)
    results = [
        _run_weighted_kmeans(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng)
        )
        for _ in range(_NUM_INITS)
    ]
    costs = np.array(
        [
            weights @ _squared_distances(points, centres).min(axis=1)
            for centres in results
        ]
    )
    # Equal optima differ by floating-point error, so take the first one within tolerance.
    return results[np.isclose(costs, costs.min(), rtol=1e-9, atol=0).argmax()]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    indices, sampling_weights = [], weights
    for _ in range(k):
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(_SUMMARY_ITERATIONS):
        labels = _nearest_centre(points, centres)
        new_centres = centres.copy()
        for cluster in np.unique(labels):
            mask = labels == cluster
            new_centres[cluster] = np.average(
                points[mask], axis=0, weights=weights[mask]
            )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres
