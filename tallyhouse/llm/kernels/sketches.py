"""Random-projection sign sketches (SimHash) for finding candidate pairs without full vectors."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np

_MIN_WORDS = 4
_STRIP_ROWS = 128


class SketchLayout:
    """Per-pass LSH key offsets within a sketch, and the Hamming distance limit for candidates.

    Keys of consecutive passes start ``stride`` bytes apart, so their bucket prefixes (the first
    ``run_bits`` bits) never overlap. For two vectors with cosine similarity ``threshold``, the
    Hamming distance of their sketches exceeds ``limit`` with probability at most ``miss_rate``.
    """

    def __init__(
        self, run_bits: int, passes: int, threshold: float, miss_rate: float
    ) -> None:
        self.run_bits, self.passes = run_bits, passes
        self.stride = math.ceil(run_bits / 8)
        self.key_bytes = self.stride + 2
        min_bytes = (passes - 1) * self.stride + self.key_bytes
        self.size = 8 * max(math.ceil(min_bytes / 8), _MIN_WORDS)
        mismatch_prob = math.acos(threshold) / math.pi
        binomial_pmf = reduce(
            np.convolve, [[1 - mismatch_prob, mismatch_prob]] * (8 * self.size)
        )
        self.limit = int(np.searchsorted(binomial_pmf.cumsum(), 1 - miss_rate))

    def sketch(self, vectors: np.ndarray, seed: int) -> np.ndarray:
        """Return a sketch of ``size`` bytes for each row of ``vectors``."""
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], 8 * self.size)
        )
        return np.packbits(vectors @ hyperplanes > 0, axis=1)

    def new_partners(
        self, sketches: np.ndarray, starts: np.ndarray, ends: np.ndarray, pass_idx: int
    ) -> np.ndarray:
        """Flag both rows of each candidate pair that did not share a bucket in an earlier pass.

        Row ``n`` is compared with the rows in ``starts[n]:ends[n]``.
        """
        words = np.ascontiguousarray(sketches).view(np.uint64).T.copy()
        prior_buckets = self._runs(sketches, pass_idx)
        is_candidate = np.zeros(len(sketches), bool)
        for block_start in range(0, len(starts), _STRIP_ROWS):
            block = slice(block_start, min(block_start + _STRIP_ROWS, len(starts)))
            window = slice(starts[block].min(), ends[block].max())
            distances = (
                np.bitwise_count(word[block, None] ^ word[window]) for word in words
            )
            left, right = np.nonzero(
                sum(dist.astype(np.int32) for dist in distances) <= self.limit
            )
            left = left + block_start
            right = right + window.start
            is_eligible = (starts[left] <= right) & (right < ends[left])
            for bucket_ids in prior_buckets:
                left = left[is_eligible]
                right = right[is_eligible]
                is_eligible = bucket_ids[left] != bucket_ids[right]
            is_candidate[left[is_eligible]] = is_candidate[right[is_eligible]] = True
        return is_candidate

    def _runs(self, sketches: np.ndarray, passes: int) -> np.ndarray:
        """Return the bucket IDs (key prefixes) of the first ``passes`` passes, one row per pass."""
        digits = sketches[:, : passes * self.stride].reshape(
            len(sketches), passes, self.stride
        )
        prefixes = digits @ 256 ** np.arange(self.stride)[::-1]
        return prefixes.T >> (8 * self.stride - self.run_bits)
