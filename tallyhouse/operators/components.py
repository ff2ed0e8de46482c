"""Connected components by randomized contraction (after Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every task computes the local components of its edges, and each node is merged
into its lowest-hash candidate root across all tasks. This removes a constant fraction of the nodes
regardless of graph topology, so the number of iterations is logarithmic even for one long chain.
Iteration stops when the remaining edges fit in one block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize, materialize_steps, materialized

# Pickle this module's functions by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    memberships: DataFrame, node_col: str, link_col: str, block_size: int = 1_000_000
) -> DataFrame:
    """Group the nodes that share a ``link_col`` value, directly or transitively.

    Returns each node with ``component_id``, the smallest node in its component, and
    ``component_size``. Neither input column may be null. A task holds at most ``block_size`` edges
    in memory at a time.
    """
    members = memberships.select(
        col(node_col).alias("node"), col(link_col).alias("link")
    )
    # A star around one member gives the same connectivity as all pairs of a link's nodes.
    hubs = members.groupBy("link").agg(F.min("node").alias("other"))
    edges = lookup_join(members.distinct(), hubs, ["link"]).select("node", "other")
    labelled = label_components(members.select("node").distinct(), edges, block_size)
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(labelled, components, ["label"]).select(
        col("node").alias(node_col), "component_id", "component_size"
    )


def label_components(
    nodes: DataFrame, edges: DataFrame, block_size: int = 1_000_000
) -> DataFrame:
    """Add a ``label`` column that uniquely identifies the connected component of each ``node``.

    ``edges`` has two columns, the endpoints of each edge. The result is materialized, so it is
    cheap to reuse. All intermediate data is removed from scratch space.
    """

    def compute_labels() -> DataFrame:
        labels = _label_nodes(edges.toDF("node", "other"), block_size)
        return _remap_nodes(nodes.withColumn("label", col("node")), labels, "label")

    return materialize_steps(nodes.sparkSession, compute_labels, "labels")


def local_component_labels(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label the ``size`` nodes of an in-memory graph with the smallest index in their component."""
    root = np.arange(size)
    while not np.array_equal(src, dst):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
    return root


def _label_nodes(edges: DataFrame, block_size: int) -> DataFrame:
    """Map every ``source`` node that has an edge to one ``target`` per component.

    Each iteration's edges are deleted as soon as the next iteration's are materialized.
    """
    mappings = []
    with ExitStack() as stack:
        for iteration in count():
            with stack.pop_all():
                edges = stack.enter_context(
                    materialized(_distinct_edges(edges), "edges")
                )
            num_blocks = edges.count() // block_size + 1
            mapping = _choose_targets(
                edges.repartition(num_blocks), iteration, block_size
            )
            mappings.append(materialize(mapping, "moves"))
            if num_blocks == 1:
                return _compose_mappings(mappings)
            edges = _remap_nodes(
                _remap_nodes(edges, mappings[-1], "node"), mappings[-1], "other"
            )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _choose_targets(edges: DataFrame, iteration: int, block_size: int) -> DataFrame:
    """Map every node that has an edge to a node in its component; ``iteration`` seeds the hash."""

    def find_candidate_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_size):
            yield _local_roots(block)

    hashes = {
        f"{endpoint}_lot": xxhash64(lit(iteration), endpoint)
        for endpoint in ("node", "other")
    }
    candidates = edges.withColumns(hashes).mapInArrow(
        find_candidate_roots, edges.toDF("source", "target").schema
    )
    best = F.min(struct(xxhash64(lit(iteration), "target"), "target"))
    return candidates.groupBy("source").agg(best["target"].alias("target"))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup a task's batches into blocks of at most ``size`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            chunk = batch.slice(start, size)
            if buffered_rows + chunk.num_rows > size:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(chunk)
            buffered_rows += chunk.num_rows
    if buffer:
        yield pa.concat_batches(buffer)


def _local_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a block to the lowest-hash node in its local component."""
    hashes = np.concatenate([edges["node_lot"], edges["other_lot"]])
    hash_order = np.argsort(hashes)
    # Dictionary encoding assigns indices by first appearance, so they follow hash order.
    encoded = (
        pa.concat_arrays([edges["node"], edges["other"]])
        .take(hash_order)
        .dictionary_encode()
    )
    endpoints = np.empty(len(hashes), np.int64)
    endpoints[hash_order] = encoded.indices
    nodes = encoded.dictionary
    root = local_component_labels(*endpoints.reshape(2, -1), len(nodes))
    return pa.record_batch({"source": nodes, "target": nodes.take(root)})


def _remap_nodes(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their targets, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, mapping.withColumnRenamed("source", column), [column])
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def _compose_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the mappings from last to first, so that the large early ones are joined only once.

    A target is always in the same component as its source, so components never share a label.
    """
    *earlier_mappings, composed = mappings
    for mapping in reversed(earlier_mappings):
        remapped = _remap_nodes(
            mapping.withColumnRenamed("target", "label"), composed, "label"
        )
        composed = remapped.withColumnRenamed("label", "target")
    return composed
