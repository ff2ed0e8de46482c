"""Sparse vectors: arrays of (``axis``, ``value``) structs sorted by axis; omitted axes are 0."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct, when

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Points:
    """A small dense ``matrix`` with a row per vector and a column per entry of sorted ``axes``."""

    axes: np.ndarray
    matrix: np.ndarray


class SparseRows:
    """A batch of sparse vectors inside a task, in coordinate (COO) format."""

    def __init__(self, vectors: pa.Array) -> None:
        entries = vectors.flatten()
        self._count = len(vectors)
        self._rows = np.repeat(
            np.arange(self._count), pc.list_value_length(vectors).to_numpy()
        )
        self._axes, self._values = (
            entries.field(name).to_numpy() for name in ("axis", "value")
        )

    def as_points(self) -> Points:
        """Convert the vectors to a dense matrix over the axes that they use."""
        axes, col_indices = np.unique(self._axes, return_inverse=True)
        matrix = np.zeros((self._count, len(axes)))
        matrix[self._rows, col_indices] = self._values
        return Points(axes, matrix)

    def squared_distances(self, points: Points) -> np.ndarray:
        """Return squared distances from vectors (rows) to points (columns) without densifying."""
        col_indices = np.minimum(
            np.searchsorted(points.axes, self._axes), len(points.axes) - 1
        )
        is_shared_axis = points.axes[col_indices] == self._axes
        distances = []
        for point in points.matrix:
            aligned = point[col_indices] * is_shared_axis
            # Both sums accumulate in axis order, so they cancel exactly when the remainder is 0.
            remainder = np.cumsum(np.square(point))[-1] - self._sum(np.square(aligned))
            distances.append(
                self._sum(np.square(self._values - aligned)) + remainder.clip(0)
            )
        return np.column_stack(distances)

    def _sum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, values, self._count)


def collect_vector(axis: Column, value: Column) -> Column:
    """Aggregate a group's rows, one per axis, into a sparse vector, skipping null values."""
    entry = when(value.isNotNull(), struct(axis.alias("axis"), value.alias("value")))
    return sort_array(collect_list(entry))


def sum_outer_products(
    pairs: DataFrame, left_axes: np.ndarray, right_axes: np.ndarray
) -> np.ndarray:
    """Sum the outer products of the two sparse vectors in each row of ``pairs``.

    The result's rows and columns follow the sorted ``left_axes`` and ``right_axes``. Tasks emit
    only non-zero partial sums, which Spark then aggregates.
    """

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK_ROWS):
                block = batch.slice(start, _BLOCK_ROWS)
                left, right = (
                    SparseRows(vectors).as_points() for vectors in block.columns
                )
                row_indices, col_indices = np.nonzero(
                    products := left.matrix.T @ right.matrix
                )
                yield pa.record_batch(
                    {
                        "row": np.searchsorted(left_axes, left.axes)[row_indices],
                        "column": np.searchsorted(right_axes, right.axes)[col_indices],
                        "value": products[row_indices, col_indices],
                    }
                )

    partial_sums = pairs.toDF("left", "right").mapInArrow(
        multiply_blocks, "row long, column long, value double"
    )
    row_indices, col_indices, values = (
        partial_sums.groupBy("row", "column").sum("value").toArrow().columns
    )
    total = np.zeros((len(left_axes), len(right_axes)))
    total[row_indices.to_numpy(), col_indices.to_numpy()] = values.to_numpy()
    return total
