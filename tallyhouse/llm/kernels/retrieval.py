"""Per-shard BM25 indexing and greedy packing of related documents into sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    expand_ranges,
    raw_bytes,
    word_bounds,
)

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
_STEM_BYTES = 6
_STEM_MASK, _LOWER_CASE = (
    int.from_bytes(byte * _STEM_BYTES) for byte in (b"\xff", b"\x20")
)


def topic_hashes(texts: pa.Array) -> np.ndarray:
    """Return a MinHash over the stems of each text's long words, or 0 if it has none.

    Two texts collide with probability equal to the Jaccard similarity of their stems.
    """
    data, offsets = raw_bytes(texts)
    starts, ends = word_bounds(data, offsets)
    starts = starts[ends - starts >= _STEM_BYTES]
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = mix64((uint64_view[starts] & _STEM_MASK) | _LOWER_CASE)
    stem_offsets = np.searchsorted(starts, offsets)
    min_hashes = np.zeros(len(texts), np.uint64)
    nonempty = np.flatnonzero(np.diff(stem_offsets))
    min_hashes[nonempty] = np.minimum.reduceat(hashes, stem_offsets[nonempty])
    return min_hashes


class Bm25Index:
    """Inverted index of lowercased alphanumeric terms that occur in at least two documents.

    A document's query consists of its ``query_terms`` highest-weighted terms.
    """

    def __init__(
        self, tokens: pa.DictionaryArray, offsets: np.ndarray, query_terms: int
    ) -> None:
        self._size = len(offsets) - 1
        lengths = np.diff(offsets)
        vocab = pc.ascii_ltrim_whitespace(tokens.dictionary.view(pa.string()))
        words = pc.if_else(pc.utf8_is_alnum(vocab), pc.utf8_lower(vocab), None)
        terms = (
            words.dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)
        )
        pairs = (terms << 32)[tokens.indices.to_numpy()] | np.repeat(
            np.arange(self._size), lengths
        )
        pairs, term_freqs = np.unique(pairs[pairs >= 0], return_counts=True)

        doc_freqs = np.bincount(pairs >> 32)
        is_shared = np.repeat(doc_freqs > 1, doc_freqs)
        doc_freqs = doc_freqs[doc_freqs > 1]
        term_freqs = term_freqs[is_shared].astype(np.float32)
        self._documents = pairs[is_shared] & 0xFFFFFFFF
        self._list_starts = lengths_to_offsets(doc_freqs)
        self._list_lengths = doc_freqs
        idf = np.log1p(
            (self._size - doc_freqs + 0.5) / (doc_freqs + 0.5), dtype=np.float32
        )
        length_norm = (_K1 * (1 - _B + _B * lengths / max(lengths.mean(), 1))).astype(
            np.float32
        )
        saturated_tf = (
            term_freqs * (_K1 + 1) / (term_freqs + length_norm[self._documents])
        )
        self._weights = np.repeat(idf, doc_freqs) * saturated_tf

        # Positive floats sort like their bit patterns, so one key sorts by document, then weight.
        sort_idx = np.argsort(self._documents << 32 | self._weights.view(np.int32))
        self._terms = np.repeat(np.arange(len(doc_freqs)), doc_freqs)[sort_idx]
        doc_offsets = lengths_to_offsets(
            np.bincount(self._documents, minlength=self._size)
        )
        query_starts = np.maximum(doc_offsets[:-1], doc_offsets[1:] - query_terms)
        self._queries = list(map(slice, query_starts, doc_offsets[1:]))

    def search(self, query_doc: int) -> np.ndarray:
        """Return the BM25 score of every document in the shard against ``query_doc``."""
        terms = self._terms[self._queries[query_doc]]
        postings = expand_ranges(self._list_starts[terms], self._list_lengths[terms])
        return np.bincount(
            self._documents[postings], self._weights[postings], self._size
        )


def pack_sequences(
    index: Bm25Index, lengths: list[int], seq_len: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(doc_idx, start, length, seq_idx, offset)`` for each chunk, in packed order.

    Each sequence starts with a seed document, followed by its highest-scoring unused neighbours.
    A document that overflows is split and its remainder seeds the next sequence, so only the last
    sequence can be partially filled. Ties, including zero scores, go to the earliest document.
    """
    used_penalty = np.zeros(len(lengths))
    scores = None
    seq_idx = offset = seed_doc = 0
    for _ in lengths:
        if scores is None:
            scores = used_penalty + index.search(seed_doc) if offset else used_penalty
        doc_idx, start = int(scores.argmax()), 0
        used_penalty[doc_idx] = scores[doc_idx] = -np.inf
        while start < lengths[doc_idx]:
            if not offset:
                seed_doc, scores = doc_idx, None
            length = min(lengths[doc_idx] - start, seq_len - offset)
            yield doc_idx, start, length, seq_idx, offset
            start += length
            seq_idx, offset = divmod(seq_idx * seq_len + offset + length, seq_len)
