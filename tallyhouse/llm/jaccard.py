"""An exact Jaccard self-join on word shingles, using T-occurrence search in a sharded index.

1. Deduplicate identical texts into nodes and count shingle frequencies. Prune nodes that have too
   many unique shingles to reach the similarity threshold.
2. Partition the remaining nodes into tiles of bounded size, co-locating most near-duplicates.
3. Each node probes its own tile and the other tile most likely to contain a match, running
   DivideSkip on the tile's inverted index. This pass usually merges a group of near-duplicates
   into one connected component, however many tiles it spans.
4. Any remaining link must involve a prefix shingle shared by multiple components. For each such
   shingle, the nodes outside its dominant component probe the tiles that contain it.
5. Merge the links from all tiles into global connected components.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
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
from tallyhouse.llm.columns import (
    with_lookup_columns,
    num_partitions_for,
    restore_extra_columns,
    stash_extra_columns,
    repartition_by_key,
    sanitize_text,
)
from tallyhouse.llm.kernels.divide_skip import TileIndex
from tallyhouse.llm.shingles import shingle_sets
from tallyhouse.operators.components import label_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize

# Minimum weight of a set, in shingles. This also bounds the number of members per tile.
_LEAST_WEIGHT = 256


def link_similar_texts(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 6 << 20,
    tile_shingles: int = 500_000,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    A document's shingles are its distinct n-grams of ``width`` words, with ASCII letters
    lowercased. A shorter text is a single shingle. Two documents are linked if their shingle sets
    have a Jaccard similarity of at least ``threshold``, compared using integer arithmetic. The only
    approximation is that shingles are identified by 64-bit hashes; texts are never truncated.

    A null or blank text has no shingles and no links. Every row is a separate document, even if
    its id is duplicated. Null ids are ignored when labeling a component, so ``component_id`` is
    null only if every id in the component is null.

    ``count_links`` adds ``n_links``, the number of other rows linked directly. The components are
    the same, but every pair within one must then be verified, which is quadratic in the size of a
    group of near-duplicates.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold lie in (0, 1]")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    sets = shingle_sets(docs, width, ratio, block_bytes)
    candidates = sets.filter(isnotnull("home"))
    tiled = _assign_tiles(candidates, tile_shingles)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, ratio, count_links)

    def find_links(members: DataFrame, probes: DataFrame) -> DataFrame:
        routes = _build_routes(members.drop("prefix"), probes, tile_shingles)
        routed = candidates.select("node", "copies", "n_shingles", "shingles").join(
            routes, "node"
        )
        by_tile = repartition_by_key(routed, "tile", "wave").groupBy("tile", "wave")
        return materialize(
            by_tile.applyInArrow(search_tile, LINK_SUMMARY_SCHEMA), "links"
        )

    if count_links:
        links = find_links(
            tiled, _plan_probes(_postings(tiled).withColumn("stays", lit(False)))
        )
    else:
        links = find_links(tiled, _select_initial_probes(tiled))
        labeled = label_components(tiled, links.select("node", "root"))
        probes = _plan_probes(_filter_cross_component_postings(labeled))
        targets = lookup_join(
            labeled, probes.select("tile").distinct(), ["tile"], "left_semi"
        )
        links = links.union(find_links(targets, probes))

    join_key = content_key(sanitize_text())
    is_blank = col("n_shingles") == 0
    copies = when(is_blank, 1).otherwise(col("copies")).alias("copies")
    nodes = sets.select("node", "id", copies, *join_key, "n_shingles")
    if count_links:
        nodes = with_link_counts(nodes, links)
    linked = with_lookup_columns(
        docs, with_component_ids(nodes.drop("copies"), links), join_key
    )
    singleton_id = when(is_blank, col("doc_id"))
    return linked.withColumn(
        "component_id", singleton_id.otherwise(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component from :func:`link_similar_texts`, with its columns unchanged.

    The row with the smallest id is kept. Ties on both id and text are broken arbitrarily.
    """
    linked = link_similar_texts(stash_extra_columns(docs), width, threshold)
    representatives = linked.filter(col("doc_id").eqNullSafe(col("component_id")))
    return restore_extra_columns(representatives.dropDuplicates(["doc_id", "text"]))


def _assign_tiles(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each node a ``tile`` by hashing its ``home``, splitting oversized buckets."""
    weight = greatest(shiftright(length("shingles"), 3), lit(_LEAST_WEIGHT))
    nodes = sets.select("node", "prefix", "home", weight.alias("weight"))
    num_buckets = 2 * num_partitions_for(
        nodes.agg(F.sum("weight")).first()[0], tile_shingles
    )
    nodes = nodes.withColumn("bucket", _lot("home", lit(num_buckets)))
    splits = nodes.groupBy("bucket").agg(
        ceil(F.sum("weight") / tile_shingles).alias("parts")
    )
    tile = col("bucket") + num_buckets * _lot("node", col("parts"))
    tiled = lookup_join(nodes, splits, ["bucket"]).select(
        "node", "prefix", "weight", tile.alias("tile")
    )
    return materialize(tiled, "tiles")


def _postings(tiled: DataFrame) -> DataFrame:
    return tiled.withColumn("shingle", explode("prefix")).drop("prefix")


def _select_initial_probes(tiled: DataFrame) -> DataFrame:
    """Route each node to the tile with the most postings for any one of its prefix shingles."""
    postings = _postings(tiled)
    cross_tile = lookup_join(
        postings, _find_dominant_groups(postings, "tile"), ["shingle"], "inner"
    )
    best_tiles = cross_tile.groupBy("node", "weight", "tile").agg(
        F.max("leader").alias("leader")
    )
    probes = best_tiles.filter(col("leader.tile") != col("tile"))
    return materialize(probes.select("node", "weight", "leader.tile"), "visits")


def _filter_cross_component_postings(labeled: DataFrame) -> DataFrame:
    """Keep postings of shingles that span components; ``stays`` flags the dominant component."""
    postings = _postings(labeled)
    shared = lookup_join(
        postings, _find_dominant_groups(postings, "label"), ["shingle"], "inner"
    )
    is_dominant = (col("label") == col("leader.label")).alias("stays")
    return materialize(
        shared.select("node", "weight", "tile", "shingle", is_dominant), "contested"
    )


def _find_dominant_groups(postings: DataFrame, group: str) -> DataFrame:
    """For each shingle that spans groups, return the group with the most postings as ``leader``."""
    by_shingle = postings.groupBy("shingle", group).count().groupBy("shingle")
    stats = by_shingle.agg(
        F.max(struct("count", group)).alias("leader"), count("*").alias("n")
    )
    return stats.filter(col("n") > 1).drop("n")


def _plan_probes(postings: DataFrame) -> DataFrame:
    """Plan probes to compare all nodes that share a shingle, unless both are flagged ``stays``.

    An unflagged node probes the tile of a flagged one. If neither is flagged, the node in the
    higher-numbered tile probes the lower-numbered tile.
    """

    def should_probe(dest: Column) -> Column:
        return (dest["tile"] < col("tile")) | (
            dest["stays"] & (dest["tile"] > col("tile"))
        )

    targets = postings.groupBy("shingle").agg(
        collect_set(struct("tile", "stays")).alias("hosts")
    )
    probe_side = postings.filter(~col("stays"))
    candidates = lookup_join(
        probe_side, targets.filter(size("hosts") > 1), ["shingle"], "inner"
    )
    target_tiles = sort_array(F.filter("hosts", should_probe)["tile"])
    by_node = candidates.groupBy("node", "weight").agg(
        collect_set(target_tiles).alias("tiles")
    )
    target_tile = explode(array_distinct(flatten("tiles"))).alias("tile")
    return materialize(by_node.select("node", "weight", target_tile), "visits")


def _build_routes(
    members: DataFrame, probes: DataFrame, tile_shingles: int
) -> DataFrame:
    """Map each node to its ``tile`` and ``wave`` groups, as either a ``member`` or a probe.

    A tile's probes are split into batches (``wave``) of bounded weight, and its members are
    replicated to every batch.
    """
    batches = probes.groupBy("tile").agg(
        ceil(F.sum("weight") / tile_shingles).alias("waves")
    )
    nodes = members.withColumn("member", lit(True)).unionByName(
        probes.withColumn("member", lit(False)), allowMissingColumns=True
    )
    num_batches = coalesce("waves", lit(1))
    member_batches = when(col("member"), sequence(lit(0), num_batches - 1))
    batch = explode(member_batches.otherwise(array(_lot("node", num_batches))))
    return (
        lookup_join(nodes, batches, ["tile"])
        .withColumn("wave", batch)
        .drop("weight", "waves")
    )


def _lot(column: str, num_buckets: Column) -> Column:
    return pmod(xxhash64(column), num_buckets)


def _search_tile(tile: pa.Table, threshold: Fraction, find_all: bool) -> pa.Table:
    """Index a tile's members, then query the index with each member followed by each probe.

    Every batch recomputes the links between members, so a probe needs only one link per component,
    but only the first batch emits them. Members that already have a component ``label`` are not
    queried again.
    """
    tile = tile.sort_by([("member", "descending"), ("node", "ascending")])
    sizes = tile["n_shingles"].to_numpy()
    num_members = np.count_nonzero(tile["member"])
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    labels = (
        tile["label"][:num_members].to_numpy() if "label" in tile.column_names else None
    )
    index = TileIndex(sets[:num_members], sizes[:num_members], threshold, labels)
    query_rows = range(0 if labels is None else num_members, len(tile))
    results = [
        list(
            index.link(
                sets[query],
                sizes[query],
                query if query < num_members else None,
                find_all,
            )
        )
        for query in query_rows
    ]
    queries = np.repeat(
        np.array(query_rows, int), [len(matches) for matches in results]
    )
    matches = np.fromiter(chain.from_iterable(results), int)
    should_emit = (queries >= num_members) | (tile["wave"][0].as_py() == 0)
    return summarize_links(tile, queries[should_emit], matches[should_emit])
