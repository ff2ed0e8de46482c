"""Kernels for splitting texts into overlapping excerpts by minimizer and removing word spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.kernels.arrays import (
    HashedWords,
    to_binary_array,
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    raw_bytes,
    run_offsets,
    split_words,
    to_struct_array,
    word_bounds,
)


def find_excerpts(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each excerpt's text index, and its ``anchor``, ``content``, ``start`` and ``length``.

    A window's anchor is its minimizer: the smallest hash of its n-grams, where n is a quarter of
    the window size. Identical windows therefore have the same anchor regardless of position. An
    excerpt covers up to ``window`` consecutive windows with the same anchor, and every window
    belongs to exactly one excerpt. ``content`` is the hash of the excerpt's words.
    """
    words = HashedWords(texts)
    ngram_size = max(window // 4, 1)
    minima = words.hash_runs(np.arange(words.offsets[-1] - ngram_size + 1), ngram_size)
    width = ngram_size
    while width < window:
        step = min(width - ngram_size + 1, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    counts = np.maximum(words.counts - window + 1, 0)
    starts = expand_ranges(words.offsets[:-1], counts)
    text_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
    anchors = minima[starts]
    runs = run_offsets(anchors, text_idx)
    splits = -(-np.diff(runs) // window)
    first_idx = np.repeat(runs[:-1], splits) + window * expand_ranges(
        np.zeros_like(splits), splits
    )
    lengths = np.diff(first_idx, append=len(starts)) + window - 1
    return text_idx[first_idx], {
        "anchor": anchors[first_idx].view(np.int64),
        "content": words.hash_runs(starts[first_idx], lengths).view(np.int64),
        "start": (starts[first_idx] - words.offsets[text_idx[first_idx]]).astype(
            np.int32
        ),
        "length": lengths.astype(np.int32),
    }


def quote(
    texts: pa.Array, text_idx: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract word spans from the texts at ``text_idx``, joining the words with single spaces."""
    words, offsets = split_words(texts)
    span_words = words.take(expand_ranges(offsets[text_idx] + starts, lengths))
    return pc.binary_join(to_list_array(span_words, lengths_to_offsets(lengths)), " ")


def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given (``start``, ``end``) word spans, which may overlap, from each text.

    Returns the remaining ``text`` (null if nothing was removed), ``n_words``, ``n_removed`` and the
    merged ``removed`` spans. Each word is removed together with its trailing whitespace.
    """
    data, offsets = raw_bytes(texts)
    word_starts, _ = word_bounds(data, offsets)
    word_offsets = np.searchsorted(word_starts, offsets)
    text_idx, starts, ends = _merged(spans, word_offsets)

    word_to_byte = np.append(word_starts, len(data))
    bounds = np.minimum(
        word_to_byte[word_offsets[text_idx] + np.stack([starts, ends])],
        offsets[text_idx + 1],
    )
    segment_lengths = np.diff(bounds.T.ravel(), prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    cleaned = to_binary_array(
        kept_bytes, offsets - lengths_to_offsets(bounds[1] - bounds[0])[span_offsets]
    )
    n_removed = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
    return to_struct_array(
        text=pc.if_else(n_removed > 0, cleaned.view(pa.string()), None),
        n_words=np.diff(word_offsets),
        n_removed=n_removed,
        removed=to_list_array(to_struct_array(start=starts, end=ends), span_offsets),
    )


def _merged(
    spans: pa.Array, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their text indices, starts and ends."""
    text_idx = offsets_to_segment_ids(list_offsets(spans))
    # Shift to global positions, with a gap of one so spans from different texts never merge.
    shift = word_offsets[:-1] + np.arange(len(spans))
    starts, ends = (
        np.sort(spans.flatten().field(name).to_numpy() + shift[text_idx])
        for name in ("start", "end")
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    text_idx = text_idx[is_gap[:-1]]
    return (
        text_idx,
        starts[is_gap[:-1]] - shift[text_idx],
        ends[is_gap[1:]] - shift[text_idx],
    )
