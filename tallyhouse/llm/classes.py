"""Group linked nodes into connected components, each identified by its minimum ID."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tallyhouse.operators.components import label_components, local_component_labels
from tallyhouse.operators.joins import lookup_join

LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def content_key(*cols: Column) -> dict[str, Column]:
    """Return a 128-bit content hash as two columns, for use as a join key."""
    return {f"key_{seed}": xxhash64(lit(seed), *cols) for seed in (1, 2)}


def summarize_links(table: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Aggregate the links between a task's rows, each with a ``node`` and its ``copies`` count.

    For each linked node, ``root`` identifies its local connected component and ``links`` is the
    total number of copies of its neighbors. This avoids emitting individual pairs from the task.
    """
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    degrees = np.bincount(src, copies[dst], len(table)) + np.bincount(
        dst, copies[src], len(table)
    )
    roots = nodes[local_component_labels(src, dst, len(table))]
    summary = pa.table(
        {"node": nodes, "root": roots, "links": degrees.astype(np.int64)}
    )
    return summary.filter(degrees > 0)


def with_link_counts(nodes_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Replace ``copies`` with ``n_links``, the node's degree including its own duplicates."""
    degrees_df = summaries_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    link_counts_df = nodes_df.join(degrees_df, "node", "left").withColumn(
        "n_links", n_links
    )
    return link_counts_df.drop("links", "copies")


def with_component_ids(nodes_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Replace ``node`` and ``id`` with ``component_id``, the connected component's minimum ID."""
    labeled_df = label_components(nodes_df, summaries_df.select("node", "root"))
    min_ids_df = labeled_df.groupBy("label").agg(F.min("id").alias("component_id"))
    return lookup_join(labeled_df, min_ids_df, ["label"]).drop("label", "node", "id")
