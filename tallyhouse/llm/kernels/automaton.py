"""A vectorized Aho-Corasick automaton that finds the longest token at every string position."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from tallyhouse.llm.kernels.arrays import BitVector, expand_ranges

_CHUNK_BYTES = 256


class LongestMatchAutomaton:
    """An automaton over reversed tokens that scans from right to left.

    The state at each position therefore identifies the longest token that *starts* there, at a
    constant cost per byte. States are numbered in breadth-first order, so an edge's target state
    is its rank in a single bit vector. Every individual byte must be a token.
    """

    def __init__(self, tokens: Mapping[bytes, int]) -> None:
        reversed_tokens = {token[::-1]: token_id for token, token_id in tokens.items()}
        paths = {
            token[:size] for token in reversed_tokens for size in range(len(token) + 1)
        }
        states = {
            path: i for i, path in enumerate(sorted(paths, key=lambda p: (len(p), p)))
        }
        edges = np.zeros(len(states) * 256, bool)
        failure, longest = [0], [-1]
        for path in filter(None, states):
            edges[states[path[:-1]] * 256 + path[-1]] = True
            suffixes = (path[start:] for start in range(1, len(path) + 1))
            failure.append(
                next(states[suffix] for suffix in suffixes if suffix in states)
            )
            longest.append(reversed_tokens.get(path, longest[failure[-1]]))
        self._edges = BitVector(edges)
        self._failure = np.array(failure, np.int32)
        self._longest = np.array(longest, np.int32)
        self._reach = max(map(len, tokens))

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte, without crossing string boundaries.

        All strings are scanned in lockstep. Long strings are split into chunks that overlap by
        the maximum token length.
        """
        num_chunks = -(-np.diff(offsets) // _CHUNK_BYTES)
        string_end = np.repeat(offsets[1:], num_chunks)
        start = np.repeat(offsets[:-1], num_chunks)
        start += expand_ranges(np.zeros_like(num_chunks), num_chunks) * _CHUNK_BYTES
        end = start + _CHUNK_BYTES
        pos = np.minimum(end + self._reach, string_end) - 1

        longest = np.empty(len(data), np.int32)
        state = np.zeros(len(pos), np.int64)
        while len(pos):
            state = self._advance(state, data[pos])
            in_chunk = pos < end
            longest[pos[in_chunk]] = self._longest[state[in_chunk]]
            active = np.flatnonzero(pos > start)
            pos = pos[active] - 1
            state = state[active]
            start = start[active]
            end = end[active]
        return longest

    def _advance(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        edge = state * 256 + byte
        unmatched = np.flatnonzero(~self._edges[edge])
        while len(unmatched):
            edge[unmatched] = (
                self._failure[edge[unmatched] >> 8] * 256 + byte[unmatched]
            )
            unmatched = unmatched[~self._edges[edge[unmatched]]]
        return self._edges.rank(edge).astype(np.int64) + 1
