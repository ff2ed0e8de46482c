"""An FM-index over one shard's passages that computes matching statistics by backward search.

The search follows Ohlebusch, Gog and Kügel (SPIRE 2010): extend the match to the left using the
Burrows-Wheeler transform, and on failure fall back to the parent interval in the longest common
prefix (LCP) array. Here a match counts only if it occurs in a document earlier than the query's.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.kernels.arrays import BitVector, run_start_mask


class WaveletTree:
    """A pointerless wavelet tree that stores a symbol sequence as one bit vector per level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append((BitVector(bits), len(bits) - np.count_nonzero(bits)))
            symbols = symbols[np.argsort(bits, kind="stable")]

    def last_to_first(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: count all smaller symbols, plus equal ones before each position.

        Levels partition on the least significant bit first, so the leaves are sorted and the final
        position of a traversal equals this sum.
        """
        for level, (bits, num_zeros) in enumerate(self._levels):
            num_ones = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, num_zeros + num_ones, positions - num_ones
            )
        return positions


class RangeMinimum:
    """A sparse table for range minimum queries, storing the minimum of each power-of-two range."""

    def __init__(self, values: np.ndarray) -> None:
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            prev_row = self._table[level - 1]
            self._table[level] = prev_row
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[level, starts], self._table[level, ends - (1 << level)]
        )

    def nearest_below(self, bounds: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Expand the left and right ``bounds`` to the nearest values below ``limits``."""
        left, right = bounds
        for level in reversed(range(len(self._table))):
            step, minima = 1 << level, self._table[level]
            left = left - step * (minima[np.maximum(left - step + 1, 0)] >= limits)
            right = right + step * (minima[right] >= limits)
        return np.stack([left, right])


class FmIndex:
    """Indexes passages of word ids, each with a document id, for matches up to ``max_length``."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        max_length: int,
    ) -> None:
        text = np.insert(words + 1, offsets[1:], 0)
        suffixes, lcp = _build_suffix_array(text)
        self._longest, self._size = max_length, len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        lcp_dtype = np.min_scalar_type(-max_length - 1)
        self._common = np.pad(
            np.minimum(lcp, max_length).astype(lcp_dtype), 1, constant_values=-1
        )
        self._common_minima = RangeMinimum(self._common)
        self._owners, ranks = np.unique(doc_ids, return_inverse=True)
        ranks = ranks.astype(np.min_scalar_type(len(self._owners)))
        self._earliest = RangeMinimum(np.repeat(ranks, np.diff(offsets) + 1)[suffixes])

    def matching_statistics(
        self, words: np.ndarray, offsets: np.ndarray, query_doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search on all query passages in lockstep; their words must be indexed.

        Returns, for each position, the length of the longest match that starts there and occurs in
        a document with a smaller id than the query's, and the smallest document id for that match.
        """
        lengths, sources = np.zeros((2, len(words)), np.int64)
        start, pos = offsets[:-1], offsets[1:] - 1
        bounds = np.repeat([[0], [self._size]], len(pos), axis=1)
        match_len = np.zeros(len(pos), np.int64)
        while len(pos):
            at_limit = np.flatnonzero(match_len == self._longest)
            self._shorten(bounds, match_len, at_limit, self._longest - 1)

            new_bounds = self._transform.last_to_first(words[pos] + 1, bounds)
            nonempty = np.flatnonzero(new_bounds[0] < new_bounds[1])
            source = self._owners[self._earliest.between(*new_bounds[:, nonempty])]
            is_earlier = source < query_doc_ids[nonempty]
            hits = nonempty[is_earlier]
            bounds[:, hits], match_len[hits] = new_bounds[:, hits], match_len[hits] + 1
            lengths[pos[hits]], sources[pos[hits]] = match_len[hits], source[is_earlier]

            should_retry = match_len > 0
            should_retry[hits] = False
            failed = np.flatnonzero(should_retry)
            parent_lcp = np.maximum(self._common[bounds[:, failed]].max(axis=0), 0)
            self._shorten(bounds, match_len, failed, parent_lcp)

            pos = pos - ~should_retry
            active = np.flatnonzero(pos >= start)
            pos = pos[active]
            start = start[active]
            query_doc_ids = query_doc_ids[active]
            bounds = bounds[:, active]
            match_len = match_len[active]
        return lengths, sources

    def _shorten(
        self,
        bounds: np.ndarray,
        match_len: np.ndarray,
        idx: np.ndarray,
        new_len: np.ndarray | int,
    ) -> None:
        """Truncate the matches at ``idx`` to ``new_len`` words and widen their suffix intervals."""
        match_len[idx] = new_len
        idx = idx[self._common[bounds[:, idx]].max(axis=0) >= new_len]
        if len(idx):
            bounds[:, idx] = self._common_minima.nearest_below(
                bounds[:, idx], match_len[idx]
            )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its LCP array.

    Each 0 terminates a passage and is treated as a unique sentinel, so the number of rounds is
    logarithmic in the passage length rather than the text length.
    """
    size, levels = len(text), []
    keys = np.where(text == 0, np.arange(size), text.astype(np.int64) + size)
    suffixes = np.argsort(keys)
    while not (is_run_start := run_start_mask(keys[suffixes])).all():
        ranks = np.empty(size, np.int32)
        ranks[suffixes] = np.cumsum(is_run_start)
        keys = ranks.astype(np.int64) << 32 | np.roll(ranks, -(1 << len(levels)))
        suffixes = suffixes[np.argsort(keys[suffixes], kind="stable")]
        levels.append(ranks)
    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) << level
    return suffixes, lcp
