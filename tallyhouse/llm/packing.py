"""Pack related documents into training sequences using lexical retrieval.

Documents that share a word stem tend to be assigned to the same shard of a few megabytes. Each
shard builds its own BM25 index, and each sequence is filled with the nearest neighbours of its
first document. Texts are shuffled once and tokenized once, within their shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, octet_length, xxhash64

from tallyhouse.llm.bpe import load_vocabulary
from tallyhouse.llm.columns import limit_arrow_batch_size, sanitize_text
from tallyhouse.llm.kernels.arrays import (
    to_binary_array,
    list_offsets,
    lengths_to_offsets,
)
from tallyhouse.llm.kernels.backtracking import Encoder
from tallyhouse.llm.kernels.retrieval import Bm25Index, pack_sequences, topic_hashes

_NUM_TOPICS = 1 << 16
# Minimum size counted per document, which also caps the number of documents per shard.
_MIN_DOC_BYTES = 256
_PIECES_PER_BATCH = 512
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " token_bytes binary"
)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    window: int = 2048,
    tokenizer: str | None = None,
    query_terms: int = 32,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack into ``window``-token sequences.

    Returns one row per document piece: ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its
    token ids as little-endian uint32 ``token_bytes``. The pieces of a sequence are adjacent, in
    order and without gaps. Only the last sequence of each shard may be partially filled.

    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Every row
    is packed, including duplicates and rows with a null id. Ties are broken by the smaller id.
    Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    vocabulary = load_vocabulary(tokenizer)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoder = Encoder(vocabulary)
        words = encoder.split(shard["text"].combine_chunks())
        encoded = encoder.encode(*words)
        doc_offsets = list_offsets(encoded)
        token_ids = np.insert(encoded.flatten().to_numpy(), doc_offsets[1:], end_id)
        lengths = np.diff(doc_offsets) + 1

        pieces = pack_sequences(
            Bm25Index(*words, query_terms), lengths.tolist(), window
        )
        doc_index, start, length, sequence, offset = np.array(list(pieces)).T
        piece_offsets, piece_index = np.unique(
            lengths_to_offsets(lengths)[doc_index] + start, return_inverse=True
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "doc_tokens": lengths[doc_index],
                "sequence_id": shard["shard"][0].as_py() << 32 | sequence,
                "offset": offset,
                "token_bytes": to_binary_array(
                    token_ids, np.append(piece_offsets, len(token_ids))
                ).take(piece_index),
            }
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_shard(pa.Table.from_batches(batches)).to_batches(
            _PIECES_PER_BATCH
        )
        # Release freed buffers, which Arrow would otherwise retain while the worker is idle.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return (
        _with_shards(texts, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack_batches, _PIECES_SCHEMA)
    )


def _with_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a ``shard`` column that groups documents by topic into shards of about ``shard_bytes``.

    Topics get consecutive byte ranges matching their sizes, and each document is hashed to an
    offset in its topic's range. Large topics span many shards, while small ones share a shard.
    """

    @arrow_udf("long")
    def topic_id_udf(batch: pa.Array) -> pa.Array:
        return pa.array(_compute_topic_ids(batch))

    doc_size = greatest(octet_length("text"), lit(_MIN_DOC_BYTES))
    doc_sizes_df = texts.select(
        topic_id_udf("text").alias("topic"), doc_size.alias("size")
    )
    topic_totals = doc_sizes_df.groupBy("topic").sum("size").toArrow()
    topic_sizes = np.zeros(_NUM_TOPICS, np.int64)
    topic_sizes[topic_totals[0].to_numpy()] = topic_totals[1].to_numpy()
    topic_offsets = lengths_to_offsets(topic_sizes)

    @arrow_udf("long")
    def shard_id_udf(batch: pa.Array, doc_hashes: pa.Array) -> pa.Array:
        topics = _compute_topic_ids(batch)
        return pa.array(
            (topic_offsets[topics] + doc_hashes.to_numpy() % topic_sizes[topics])
            // shard_bytes
        )

    return texts.withColumn("shard", shard_id_udf("text", xxhash64("doc_id", "text")))


def _compute_topic_ids(texts: pa.Array) -> np.ndarray:
    return (topic_hashes(texts) % _NUM_TOPICS).astype(np.int64)
