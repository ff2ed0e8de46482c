"""Byte-pair encoding (BPE) by backtracking, based on van Antwerpen and Neubeck (2024).

Two tokens are compatible if encoding their concatenated bytes yields the same two tokens. Each
piece has exactly one tokenization in which all adjacent tokens are compatible, and it equals the
result of merging by rank. The encoder greedily takes the longest token compatible with the previous
one and backtracks when there is none. The tokenization of every prefix is also unique, so the
encoder never advances to the same position twice and runs in linear time.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyhouse.llm.kernels.arrays import (
    to_binary_array,
    list_offsets,
    to_list_array,
    mix64,
    raw_bytes,
)
from tallyhouse.llm.kernels.automaton import LongestMatchAutomaton
from tallyhouse.llm.kernels.pieces import PreTokenizer

_NONE = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max
_PAIR_TABLE_BITS = 20


class Vocabulary:
    """Lookup tables for byte-level BPE, loaded from a Hugging Face ``tokenizers`` JSON file."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _unicode_to_bytes()
        self.reserved = {
            entry["content"].encode(): entry["id"] for entry in config["added_tokens"]
        }
        id_to_bytes = {token_id: token for token, token_id in self.reserved.items()}
        for token_str, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(byte_decoder.get, token_str))
        self.size = max(id_to_bytes) + 1
        # Token bytes are stored in one contiguous buffer, with an offset per token id.
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)], pa.binary()
        )

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = np.array(
            [[vocab[a], vocab[b], vocab[a + b]] for a, b in pairs], np.int64
        )
        left, right, merged = merges.reshape(-1, 3).T
        self._left, self._right, self._rank = np.full((3, self.size), _NONE)
        self._left[merged], self._right[merged] = left, right
        self._rank[merged] = ranks = np.arange(len(merged))
        pair_order = np.argsort(left * self.size + right)
        self._pairs = np.append((left * self.size + right)[pair_order], self.size**2)
        self._pair_ranks = np.append(pair_order, _NO_MERGE_RANK)
        in_order = (np.maximum(self._rank[left], self._rank[right]) < ranks).all()
        if not in_order or not self.stay_apart(left, right, self._rank[merged]).all():
            raise ValueError(
                "the merges must be those of training: each token made in one way"
            )

        tokens = {
            id_to_bytes[i]: i
            for i in [*(vocab[c] for c in byte_decoder), *merged.tolist()]
        }
        self.matches = LongestMatchAutomaton(tokens)
        self.lengths = np.diff(raw_bytes(self.spellings)[1])
        self.next_shorter = np.full(self.size, _NONE)
        for token, token_id in tokens.items():
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self.next_shorter[token_id] = next(
                (tokens[p] for p in prefixes if p in tokens), _NONE
            )

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, per token pair, that no merge ranked below ``rank_limit`` crosses its boundary.

        The merges that built the two tokens are undone in reverse order. At each step, the
        subtokens adjacent to the boundary must not merge earlier than the merge just undone.
        Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            key = left * self.size + right
            slot = np.searchsorted(self._pairs, key)
            would_merge = (self._pairs[slot] == key) & (
                self._pair_ranks[slot] < rank_limit
            )
            is_compatible[pair_idx[would_merge]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(~would_merge & (undo_left | (right_rank != _NONE)))
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self._right[left], left)[active]
            right = np.where(undo_left, right, self._left[right])[active]
            pair_idx = pair_idx[active]
        return is_compatible


class Encoder:
    """A per-task BPE encoder that caches token pair compatibility across batches."""

    def __init__(self, vocabulary: Vocabulary, match_reserved: bool = True) -> None:
        self._vocabulary = vocabulary
        self._reserved = vocabulary.reserved if match_reserved else {}
        self._cutter = PreTokenizer(self._reserved)
        # Use a fixed-size, direct-mapped cache: a table of all pairs would take hundreds of
        # megabytes. Each slot holds its most recent pair, with compatibility in the lowest bit.
        self._pair_table = np.full(1 << _PAIR_TABLE_BITS, _NONE)

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize ``texts`` (no nulls allowed) and return the pieces and per-text offsets."""
        data, offsets = raw_bytes(texts)
        bounds = self._cutter.cut(data, offsets)
        return to_binary_array(data, bounds).dictionary_encode(), np.searchsorted(
            bounds, offsets
        )

    def encode(self, pieces: pa.DictionaryArray, offsets: np.ndarray) -> pa.Array:
        """Convert :meth:`split` output to token ids per text, encoding each distinct piece once."""
        encoded = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[offsets])

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        data, offsets = raw_bytes(pieces)
        ids_by_end = self._backtrack(
            self._vocabulary.matches.scan(data, offsets), offsets
        )
        for token, token_id in self._reserved.items():
            if (piece_idx := pieces.index(token).as_py()) >= 0:
                ids_by_end[offsets[piece_idx] + 1 : offsets[piece_idx + 1]] = _NONE
                ids_by_end[offsets[piece_idx + 1]] = token_id
        ends = np.flatnonzero(ids_by_end != _NONE)
        return to_list_array(
            ids_by_end[ends].astype(np.int32), np.searchsorted(ends, offsets, "right")
        )

    def _backtrack(self, longest: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the token ending at each position, processing all pieces in lockstep."""
        lengths = self._vocabulary.lengths
        next_shorter = self._vocabulary.next_shorter
        ids_by_end = np.full(len(longest) + 1, _NONE)
        start, end = offsets[:-1], offsets[1:]
        pos = start.copy()
        token = longest[start].astype(np.int64)
        while len(pos):
            accepted = pos == start
            interior = np.flatnonzero(~accepted)
            accepted[interior] = self._compatible(
                ids_by_end[pos[interior]], token[interior]
            )
            pos += lengths[token] * accepted
            ids_by_end[pos[accepted]] = token[accepted]
            token = np.where(
                accepted, longest.take(pos, mode="clip"), next_shorter[token]
            )

            exhausted = np.flatnonzero(token == _NONE)
            while len(exhausted):
                prev_token = ids_by_end[pos[exhausted]]
                ids_by_end[pos[exhausted]] = _NONE
                pos[exhausted] -= lengths[prev_token]
                token[exhausted] = next_shorter[prev_token]
                exhausted = exhausted[token[exhausted] == _NONE]

            active = np.flatnonzero(pos < end)
            pos = pos[active]
            token = token[active]
            start = start[active]
            end = end[active]
        return ids_by_end

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._vocabulary.size + right
        slot = (mix64(key.view(np.uint64)) >> (64 - _PAIR_TABLE_BITS)).view(np.int64)
        entry = self._pair_table[slot]
        if len(misses := np.flatnonzero(entry >> 1 != key)):
            new_keys, inverse = np.unique(key[misses], return_inverse=True)
            pairs = np.divmod(new_keys, self._vocabulary.size)
            compatible = self._vocabulary.stay_apart(
                *pairs, np.full(len(new_keys), _NO_MERGE_RANK)
            )
            self._pair_table[slot[misses]] = entry[misses] = (
                new_keys << 1 | compatible
            )[inverse]
        return entry & 1 == 1


def decode(id_to_bytes: pa.Array, ids: pa.Array) -> pa.Array:
    """Decode each list of token ids to a string, skipping unknown ids."""
    flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
    is_unknown = (flat_ids < 0) | (flat_ids >= len(id_to_bytes))
    data, offsets = raw_bytes(
        id_to_bytes.take(pa.array(flat_ids, mask=is_unknown)).fill_null(b"")
    )
    byte_strings = to_binary_array(data, offsets[list_offsets(ids)]).to_pylist()
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


def _unicode_to_bytes() -> dict[str, int]:
    """Map the byte-level BPE alphabet back to bytes; printable bytes keep their own code point."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_opts = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = "single_word", "lstrip", "rstrip"
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_opts))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE that leaves the text unchanged is supported"
        )
