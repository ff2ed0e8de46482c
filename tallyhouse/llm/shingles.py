"""Build shingle sets for all distinct texts, ranking shingles by corpus-wide frequency.

Exploding to one row per shingle would take several times the size of the corpus. Instead, blocks of
texts send their shingles as packed arrays to hash buckets for counting, and get back one frequency
byte per shingle, in request order. Blocks and buckets grow in number with the corpus, not in size.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, octet_length, pmod

from tallyhouse.llm.classes import content_key
from tallyhouse.llm.columns import num_partitions_for, sanitize_text
from tallyhouse.llm.kernels.arrays import (
    HashedWords,
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    raw_bytes,
    run_offsets,
    run_start_mask,
)
from tallyhouse.workspace import materialize

_MIN_DOC_BYTES = 64
_MAX_SHINGLE_COUNT = np.iinfo(np.uint16).max
_SHINGLE_SETS_SCHEMA = (
    "node long, id long, copies long, key_1 long, key_2 long, n_shingles long,"
    " shingles binary, prefix array<long>, home long"
)


def shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one ``node`` per distinct text, with minimum ``id``, ``copies``, key and ``n_shingles``.

    For prefix filtering, ``prefix`` holds a set's rarest shingles; similar sets share at least one.
    A text whose prefix shingles occur nowhere else cannot match, so its remaining columns are null.
    Other texts get a ``prefix`` and their ``shingles``, both excluding shingles that occur only
    once, and a ``home`` shingle that near-duplicates tend to agree on.
    """
    text = col("text")
    input_df = docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    distinct_df = input_df.groupBy("text").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    doc_size = greatest(octet_length(text), lit(_MIN_DOC_BYTES))
    texts = materialize(
        distinct_df.withColumns({**content_key(text), "size": doc_size}), "texts"
    )
    num_blocks = num_partitions_for(texts.agg(F.sum("size")).first()[0], block_bytes)
    by_block = texts.withColumn("block", pmod("key_1", lit(num_blocks))).groupBy(
        "block"
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, width, buckets=num_blocks)

    def build_sets(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _build_shingle_sets(block, frequencies, width, threshold)

    partial_counts_df = by_block.applyInArrow(
        count_shingles, "bucket long, asker long, tails binary, counts binary"
    )
    frequencies_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _compute_log_frequencies, "bucket long, asker long, grades binary"
    )
    sets_df = by_block.cogroup(frequencies_df.groupBy("asker")).applyInArrow(
        build_sets, _SHINGLE_SETS_SCHEMA
    )
    return materialize(sets_df, "shingle-sets")


def _shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's shingle hashes in text order, and the number of shingles per text."""
    words = HashedWords(pc.ascii_lower(block["text"].combine_chunks()))
    widths = np.minimum(words.counts, width)
    counts = words.counts - np.maximum(widths, 1) + 1
    starts = expand_ranges(words.offsets[:-1], counts)
    return words.hash_runs(starts, np.repeat(widths, counts)), counts


def _count_block_shingles(block: pa.Table, width: int, buckets: int) -> pa.Table:
    """Count a block's shingles, bucketing by the high 32 hash bits and emitting the low 32."""
    hashes, counts = np.unique(_shingles(block, width)[0], return_counts=True)
    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.int64)
    offsets = run_offsets(bucket_ids)
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "asker": pa.repeat(block["block"][0], len(offsets) - 1),
            "tails": to_binary_array(hashes.astype(np.uint32), offsets),
            "counts": to_binary_array(
                np.minimum(counts, _MAX_SHINGLE_COUNT).astype(np.uint16), offsets
            ),
        }
    )


def _compute_log_frequencies(questions: pa.Table) -> pa.Table:
    """Aggregate per-block counts into a log frequency per shingle, where 0 means one occurrence.

    Shingles that collide on bucket and low hash bits are counted together. A collision can only
    make a shingle appear shared, which costs an extra comparison but never misses a match.
    """
    hash_bytes, offsets = raw_bytes(questions["tails"].combine_chunks())
    counts = raw_bytes(questions["counts"].combine_chunks())[0].view(np.uint16)
    shingle_indices = np.unique(hash_bytes.view(np.uint32), return_inverse=True)[1]
    log_freqs = np.ceil(4 * np.log2(np.bincount(shingle_indices, counts))).astype(
        np.uint8
    )
    packed_freqs = to_binary_array(log_freqs[shingle_indices], offsets // 4)
    return questions.select(["bucket", "asker"]).append_column("grades", packed_freqs)


def _build_shingle_sets(
    block: pa.Table, frequencies: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    hashes, counts = _shingles(block, width)
    hash_order = np.argsort(hashes, kind="stable")
    hashes = hashes[hash_order]
    doc_indices = np.repeat(np.arange(len(block)), counts)[hash_order]
    distinct_hash_freqs = raw_bytes(
        frequencies.sort_by("bucket")["grades"].combine_chunks()
    )[0]
    log_freqs = distinct_hash_freqs[np.cumsum(run_start_mask(hashes)) - 1]
    is_first = run_start_mask(hashes, doc_indices)
    is_shared = is_first & (log_freqs > 0)
    set_sizes, shared_counts = (
        np.bincount(doc_indices[mask], minlength=len(block))
        for mask in (is_first, is_shared)
    )

    min_overlap = -(-set_sizes * threshold.numerator // threshold.denominator)
    shared_counts[shared_counts < min_overlap] = 0
    keep_indices = np.flatnonzero(is_shared & (shared_counts > 0)[doc_indices])
    keep_indices = keep_indices[np.argsort(doc_indices[keep_indices], kind="stable")]
    hashes = hashes[keep_indices]
    log_freqs = log_freqs[keep_indices]
    offsets = lengths_to_offsets(shared_counts)
    packed_sets, prefixes, anchor_shingles = ([None] * len(block) for _ in range(3))
    for i in np.flatnonzero(shared_counts):
        doc_slice = slice(offsets[i], offsets[i + 1])
        shingles = hashes[doc_slice].view(np.int64)
        rarest_first = np.argsort(log_freqs[doc_slice], kind="stable")
        packed_sets[i] = shingles.tobytes()
        prefixes[i] = shingles[rarest_first[: shared_counts[i] - min_overlap[i] + 1]]
        median_log_freq = log_freqs[doc_slice][rarest_first[shared_counts[i] // 2]]
        anchor_shingles[i] = shingles[log_freqs[doc_slice] >= median_log_freq][0]
    return pa.table(
        {
            "node": block["block"].to_numpy() << 32 | np.arange(len(block)),
            **{name: block[name] for name in ("id", "copies", "key_1", "key_2")},
            "n_shingles": set_sizes,
            "shingles": pa.array(packed_sets, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "home": pa.array(anchor_shingles, pa.int64()),
        }
    )
