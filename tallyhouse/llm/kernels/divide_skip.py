"""T-occurrence search over the inverted index of one tile (Li, Lu and Lu, ICDE 2008).

A set that shares T shingles with a query appears in T of the query's posting lists. DivideSkip
sets aside the L longest lists, merges the rest with a heap that skips entries that cannot occur
T - L times, and looks up the remaining candidates in the long lists by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from tallyhouse.llm.kernels.arrays import run_offsets

# The paper's coefficient for the cost of a binary search relative to a merge step.
_PROBE_COST = 0.0085
_SIGNATURE_BITS = 1024


class TileIndex:
    """An inverted index over sets of shingle hashes that also tracks their connected components.

    Each set is given as the sorted shingles that other documents may share, plus its total size.
    Sets with equal ``labels`` start in the same component.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        labels: np.ndarray | None = None,
    ) -> None:
        self._sizes = sizes
        self._share = threshold / (1 + threshold)
        self._listed = np.array([len(shingles) for shingles in sets])
        self._signatures = np.array([_bitmap_signature(shingles) for shingles in sets])
        self._class_of = np.arange(len(sets)) if labels is None else labels.copy()

        shingles = np.concatenate(sets)
        shingle_order = np.argsort(shingles, kind="stable")
        members = np.repeat(np.arange(len(sets)), self._listed)[shingle_order]
        self._offsets = run_offsets(shingles[shingle_order])
        self._shingles = shingles[shingle_order[self._offsets[:-1]]]
        self._members = members.tolist()
        # Pack (list offset, member) into one sorted key so a single search can probe many lists.
        self._postings = (
            np.repeat(self._offsets[:-1], np.diff(self._offsets)) << 32 | members
        )

    def link(
        self,
        shingles: np.ndarray,
        size: int,
        member: int | None = None,
        find_all: bool = False,
    ) -> Iterator[int]:
        """Yield one similar member from each matching component, and merge those components.

        A query that is itself a ``member`` is compared only with earlier members. Once a component
        matches, its other members are skipped, so near-duplicates cost at most one link each.
        With ``find_all``, yield every similar member and leave the components unchanged.
        """
        size_sums = self._sizes[:member] + size
        required_overlap = -(
            -size_sums * self._share.numerator // self._share.denominator
        )
        candidate_flags = bytearray(len(self._sizes))
        is_candidate = np.frombuffer(candidate_flags, bool)[:member]
        is_candidate[:] = self._overlap_bounds(shingles, member) >= required_overlap
        if not is_candidate.any():
            return
        representative = member
        min_overlap = int(required_overlap[is_candidate].min())
        for candidate, overlap in self._divide_skip(
            shingles, min_overlap, candidate_flags
        ):
            if overlap < required_overlap[candidate]:
                continue
            yield candidate
            if not find_all:
                representative = candidate if representative is None else representative
                in_component = self._class_of == self._class_of[candidate]
                self._class_of[in_component] = self._class_of[representative]
                is_candidate &= ~in_component[:member]

    def _overlap_bounds(self, shingles: np.ndarray, end: int | None) -> np.ndarray:
        """Return overlap upper bounds; each differing signature bit implies an unshared shingle."""
        diff_bits = np.bitwise_count(
            self._signatures[:end] ^ _bitmap_signature(shingles)
        )
        lengths = self._listed[:end]
        signature_bound = (
            lengths + len(shingles) - diff_bits.sum(axis=1, dtype=np.int64)
        ) // 2
        return np.minimum(signature_bound, np.minimum(lengths, len(shingles)))

    def _divide_skip(
        self, shingles: np.ndarray, min_overlap: int, is_candidate: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield each candidate that may appear in ``min_overlap`` lists, with its exact overlap."""
        slots = np.searchsorted(self._shingles, shingles)
        slots = slots[self._shingles.take(slots, mode="clip") == shingles]
        if len(slots) < min_overlap:
            return
        slots = slots[np.argsort(self._offsets[slots] - self._offsets[slots + 1])]
        starts = self._offsets[slots]
        ends = self._offsets[slots + 1]
        num_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(ends[0] - starts[0]) + 1)),
            min_overlap - 1,
        )
        short_lists = list(zip(starts[num_long:].tolist(), ends[num_long:].tolist()))
        long_prefixes = np.sort(starts[:num_long]) << 32
        for member, count in merge_skip(
            self._members, short_lists, min_overlap - num_long, is_candidate
        ):
            probe_keys = long_prefixes | member
            hits = self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            yield member, count + np.count_nonzero(hits == probe_keys)


def merge_skip(
    members: list[int],
    lists: Sequence[tuple[int, int]],
    min_count: int,
    is_candidate: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield each candidate that appears in at least ``min_count`` lists, with its count.

    Each list is a sorted range of ``members``. The caller may clear ``is_candidate`` flags between
    results.
    """
    heap = [(members[pos], pos, end) for pos, end in lists]
    heapify(heap)
    while len(heap) >= min_count:
        min_member, popped = heap[0][0], []
        while heap and (heap[0][0] == min_member or len(popped) < min_count - 1):
            popped.append(heappop(heap))
        meets_threshold = len(popped) >= min_count
        if meets_threshold and is_candidate[min_member]:
            yield min_member, len(popped)
        target = is_candidate.find(
            True, min_member + 1 if meets_threshold else heap[0][0]
        )
        if target < 0:
            return
        for _, pos, end in popped:
            if (pos := bisect_left(members, target, pos, end)) < end:
                heappush(heap, (members[pos], pos, end))


def _bitmap_signature(shingles: np.ndarray) -> np.ndarray:
    """Build a signature by toggling one bit per shingle (Sandes, Teodoro and Melo, 2020)."""
    counts = np.bincount(
        (shingles % _SIGNATURE_BITS).astype(np.intp), minlength=_SIGNATURE_BITS
    )
    return np.packbits(counts & 1).view(np.uint64)
