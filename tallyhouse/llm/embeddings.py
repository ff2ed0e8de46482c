"""Near-duplicate vector detection using sorted passes over random projections (Charikar, 2002).

Each pass concatenates the sign bits of random projections into a key and sorts the vectors of each
label by it. Every vector is compared with a sliding window of the vectors that follow it. Vectors
with the same key prefix form a bucket (``run``). If a bucket exceeds the window, the window extends
to the end of the bucket, so dense clusters do not lose links because of their size. Verified pairs
from all passes are merged into connected components.

The sorted vectors are split into tiles, and a task compares one pair of tiles at a time. The passes
shuffle only the sign bits. A full vector is fetched only if its sketch has a candidate match that
shared no bucket with it in an earlier pass. Verification tasks emit link counts and a spanning
forest instead of individual pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.classes import (
    LINK_SUMMARY_SCHEMA,
    content_key,
    summarize_links,
    with_component_ids,
    with_link_counts,
)
from tallyhouse.llm.columns import with_lookup_columns, limit_arrow_batch_size
from tallyhouse.llm.kernels.arrays import to_binary_array, raw_bytes
from tallyhouse.llm.kernels.sketches import SketchLayout
from tallyhouse.llm.ordering import with_global_position
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize

# Maximum prefix length: with two extra bytes, the sort key still fits in a long.
_MOST_RUN_BITS = 40
# Fraction of the false-negative budget allocated to the sign-bit prefilter.
_SCREEN_SHARE = 0.01
_MEETING = ["turn", "earlier", "later"]


def link_similar_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    window: int = 128,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors, adding ``n_links``, ``component_id`` and ``kept``.

    The input must have ``vec_id``, ``embedding`` and ``label`` columns. Two rows are linked if they
    have the same label and dimension and their cosine similarity, in double precision, is at least
    ``threshold``. There are no false positives. The number of passes is chosen so that a pair
    exactly at the threshold is found with probability ``recall``; recall is higher for more similar
    pairs. ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum ID in
    the connected component, and ``kept`` is true if that is the row's own ID.

    A row has no links if its label or vector is null, or if its vector is empty, all zeros or
    contains a null or non-finite value. Duplicate rows link to each other. Null IDs are ignored when
    choosing a component ID, so such a row is kept only if no row in its component has an ID.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")
    limit_arrow_batch_size(vectors_df.sparkSession)
    label = col("label")
    embedding = col("embedding")
    is_valid = label.isNotNull() & _is_finite_nonzero(embedding)
    join_key = content_key(label, embedding)
    distinct_df = vectors_df.filter(is_valid).select("vec_id", "label", "embedding")
    distinct_df = distinct_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), count("*").alias("copies")
    )
    blocking_key = xxhash64(label, size(embedding))
    node_cols = {
        "node": monotonically_increasing_id(),
        "family": blocking_key,
        **join_key,
    }
    nodes_df = materialize(distinct_df.withColumns(node_cols).drop("label"), "vectors")

    max_block_size = (
        nodes_df.groupBy("family").count().agg(F.max("count")).first()[0] or 1
    )
    miss_rate = _SCREEN_SHARE * (1 - recall)
    layout = SketchLayout(
        *plan_passes(max_block_size, window, threshold, recall + miss_rate),
        threshold,
        miss_rate,
    )
    positions_df = _compute_window_positions(
        _compute_sketches(nodes_df, layout, seed), layout, window
    )
    candidates_df = _find_candidates(positions_df, layout, tile_rows).join(
        positions_df.select("node", "places"), "node"
    )
    links_df = materialize(
        _compare_candidates(nodes_df.join(candidates_df, "node"), threshold, tile_rows),
        "links",
    )

    link_counts_df = with_link_counts(
        nodes_df.select("node", "id", "copies", *join_key), links_df
    )
    components_df = with_component_ids(link_counts_df, links_df)
    result_df = with_lookup_columns(
        vectors_df,
        components_df,
        {name: when(is_valid, expr) for name, expr in join_key.items()},
    )
    defaults = {"n_links": lit(0), "component_id": col("vec_id")}
    result_df = result_df.withColumns(
        {
            name: coalesce(name, default).cast("long")
            for name, default in defaults.items()
        }
    )
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def plan_passes(
    rows: int, window: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the prefix length in bits for buckets of about half a window, and the pass count."""
    prefix_bits = min(max(math.ceil(math.log2(2 * rows / window)), 1), _MOST_RUN_BITS)
    miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return prefix_bits, math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _compute_sketches(
    nodes_df: DataFrame, layout: SketchLayout, seed: int
) -> DataFrame:
    @arrow_udf("binary")
    def sketch_udf(embeddings: pa.Array) -> pa.Array:
        sign_bits = np.empty((len(embeddings), layout.size), np.uint8)
        for indices, unit_vectors in _group_by_dimension(embeddings):
            sign_bits[indices] = layout.sketch(unit_vectors, seed)
        return to_binary_array(
            sign_bits.ravel(), np.arange(len(embeddings) + 1) * layout.size
        )

    return materialize(
        nodes_df.select("node", "family", sketch_udf("embedding").alias("sketch")),
        "signs",
    )


def _compute_window_positions(
    sketches_df: DataFrame, layout: SketchLayout, window: int
) -> DataFrame:
    """Compute each node's sort position and window extent (``back``, ``ahead``) for every pass."""
    key_bytes = substring("sketch", col("turn") * layout.stride + 1, layout.key_bytes)
    passes_df = sketches_df.withColumn(
        "turn", explode(sequence(lit(0), lit(layout.passes - 1)))
    )
    keyed_df = passes_df.withColumn(
        "key", conv(F.hex(key_bytes), 16, 10).cast("long")
    ).drop("sketch")
    sorted_df, _ = with_global_position(keyed_df, ["turn", "family", "key", "node"])
    sorted_df = sorted_df.withColumn(
        "run", shiftright("key", 8 * layout.key_bytes - layout.run_bits)
    )
    bucket_cols = ["turn", "family", "run"]
    position = col("position")
    bounds_df = sorted_df.groupBy(bucket_cols).agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    window_struct = struct(
        position,
        greatest(position - col("first"), lit(window)).alias("back"),
        greatest(col("last") - position, lit(window)).alias("ahead"),
    )
    by_node = lookup_join(sorted_df, bounds_df, bucket_cols).groupBy("node")
    positions_df = by_node.agg(sort_array(collect_list(window_struct)).alias("places"))
    return materialize(sketches_df.drop("family").join(positions_df, "node"), "places")


def _find_candidates(
    positions_df: DataFrame, layout: SketchLayout, tile_rows: int
) -> DataFrame:
    """Compare sketches in every tile pair spanned by a window.

    Returns the nodes with a candidate match. ``meetings`` lists the pass and tile pair combinations
    in which each node has one.
    """

    def prefilter(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        pass_idx, left_tile, right_tile = (rows[name][0].as_py() for name in _MEETING)
        position = rows["position"].to_numpy()
        left_end, right_start = np.searchsorted(
            position, [(left_tile + 1) * tile_rows, right_tile * tile_rows]
        )
        starts = np.maximum(np.arange(left_end) + 1, right_start)
        ends = np.searchsorted(
            position, (position + rows["ahead"].to_numpy())[:left_end], "right"
        )
        sketches = raw_bytes(rows["sketch"].combine_chunks())[0].reshape(len(rows), -1)
        is_candidate = layout.new_partners(sketches, starts, ends, pass_idx)
        return rows.select(["node", *_MEETING]).filter(is_candidate)

    position = col("position")
    first_tile, node_tile, last_tile = (
        floor(pos / tile_rows)
        for pos in (position - col("back"), position, position + col("ahead"))
    )
    passes_df = positions_df.select(
        "node", "sketch", posexplode("places").alias("turn", "place")
    )
    tiles_df = passes_df.select("*", "place.*").withColumn(
        "met", explode(sequence(first_tile, last_tile))
    )
    tile_pairs_df = tiles_df.select(
        *("node", "sketch", "position", "ahead", "turn"),
        least("met", node_tile).alias("earlier"),
        greatest("met", node_tile).alias("later"),
    )
    schema = "node long, turn int, earlier long, later long"
    by_node = (
        tile_pairs_df.groupBy(_MEETING).applyInArrow(prefilter, schema).groupBy("node")
    )
    return materialize(
        by_node.agg(collect_list(struct(*_MEETING)).alias("meetings")), "likely"
    )


def _compare_candidates(
    candidates_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Group candidate vectors by pass and tile pair, and verify the pairs in each group."""

    def verify_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _verify_pairs(
            rows, *(part.as_py() for part in key), threshold, tile_rows
        )

    tile_pairs_df = candidates_df.select(
        *(inline("meetings"), "node", "family", "copies", "embedding"),
        col("places.position").alias("positions"),
        col("places.ahead").alias("aheads"),
    )
    return tile_pairs_df.groupBy(_MEETING).applyInArrow(
        verify_group, LINK_SUMMARY_SCHEMA
    )


def _verify_pairs(
    rows: pa.Table,
    pass_idx: int,
    left_tile: int,
    right_tile: int,
    threshold: float,
    tile_rows: int,
) -> pa.Table:
    """Verify candidate pairs by cosine similarity and summarize the resulting links.

    A pair is counted only in the first pass that compares it, determined from its positions alone.
    """
    blocking_keys = rows["family"].to_numpy()
    positions, lookaheads = (
        pc.list_flatten(rows[name]).to_numpy().reshape(len(rows), -1).T
        for name in ("positions", "aheads")
    )
    pairs = []
    for indices, unit_vectors in _group_by_dimension(
        rows["embedding"].combine_chunks()
    ):
        in_left, in_right = (
            positions[pass_idx, indices] // tile_rows == tile
            for tile in (left_tile, right_tile)
        )
        matches = np.nonzero(
            unit_vectors[in_left] @ unit_vectors[in_right].T >= threshold
        )
        pairs.append([indices[in_left][matches[0]], indices[in_right][matches[1]]])
    src, dst = np.concatenate(pairs, axis=1)

    keep_mask = (blocking_keys[src] == blocking_keys[dst]) & (
        positions[pass_idx, src] < positions[pass_idx, dst]
    )
    for i, (position, window_end) in enumerate(
        zip(positions[: pass_idx + 1], positions + lookaheads)
    ):
        src, dst = src[keep_mask], dst[keep_mask]
        in_window = (position[src] <= window_end[dst]) & (
            position[dst] <= window_end[src]
        )
        keep_mask = in_window if i == pass_idx else ~in_window
    return summarize_links(rows, src[keep_mask], dst[keep_mask])


def _group_by_dimension(embeddings: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and L2-normalized vectors for each distinct embedding dimension."""
    dims = pc.list_value_length(embeddings).to_numpy()
    groups = []
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            embeddings.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        groups.append((indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))
    return groups
