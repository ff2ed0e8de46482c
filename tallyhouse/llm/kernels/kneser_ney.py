"""Character n-gram extraction and Kneser-Ney scoring for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.kernels.arrays import (
    mix64,
    dictionary_encode_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    raw_bytes,
)

_BOUNDARY = ord(" ")
# All models interpolate their unigrams with the same uniform distribution over Unicode characters.
_UNSEEN_PROBABILITY = 1 / 150_000


class CharacterNgrams:
    """Within-word character n-grams of a batch, one per letter and per end-of-word boundary.

    Letters are lowercased, and any character other than a letter or mark is a word boundary.
    Contexts never cross a boundary, so each distinct word in the batch is processed only once.

    ``distinct`` holds one row of code points per distinct n-gram, left-padded with spaces.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        words, offsets = dictionary_encode_words(texts)
        self._texts = len(texts)
        self._vocabulary = len(words.dictionary)
        self._words = words.indices.to_numpy()
        self._text_of_word = offsets_to_segment_ids(offsets)
        symbols, self._word_of_gram, self._is_letter = _words_to_symbols(
            words.dictionary
        )

        columns = [symbols]
        in_word = np.ones(len(symbols), bool)
        for lag in range(1, order):
            prev_symbols = np.roll(symbols, lag)
            in_word &= prev_symbols != _BOUNDARY
            columns.insert(0, np.where(in_word, prev_symbols, _BOUNDARY))
        encoded = pa.array(_hash(columns)).dictionary_encode()
        self._grams = encoded.indices.to_numpy()
        distinct_idx = np.empty(len(encoded.dictionary), np.int64)
        distinct_idx[self._grams] = np.arange(len(symbols))
        self.distinct = np.stack([column[distinct_idx] for column in columns], axis=1)

    def spellings(self) -> pa.Array:
        return pa.array(
            self.distinct.view(f"<U{self.distinct.shape[1]}").ravel().tolist(), "utf8"
        )

    def counts(self) -> np.ndarray:
        """Count how often each distinct n-gram occurs in the batch."""
        word_counts = np.bincount(self._words, minlength=self._vocabulary)
        return np.bincount(self._grams, word_counts[self._word_of_gram]).astype(
            np.int64
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct n-gram, over the n-grams of each text."""
        return self._per_text(values[self._grams])

    def has_letter(self) -> np.ndarray:
        return self._per_text(self._is_letter) > 0

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        word_sums = np.bincount(self._word_of_gram, values, self._vocabulary)
        return np.bincount(self._text_of_word, word_sums[self._words], self._texts)


class CharacterModel:
    """Kneser-Ney model for one language, keyed by sorted arrays of n-gram and context hashes.

    Each n-gram maps to its discounted probability and each context to its backoff weight: the
    probability mass freed by discounting or pruning, which goes to the next lower order.
    """

    def __init__(self, ngrams: Sequence[str], probs: np.ndarray, order: int) -> None:
        chars = np.array(ngrams, f"<U{order}").view(np.uint32).reshape(-1, order)
        self._grams, first_idx = np.unique(_hash(chars.T), return_index=True)
        self._shares = probs[first_idx].astype(np.float32)
        chars[np.arange(len(chars)), np.count_nonzero(chars, axis=1) - 1] = 0
        self._contexts, context_ids = np.unique(
            _hash(chars[first_idx].T), return_inverse=True
        )
        self._left_over = (1 - np.bincount(context_ids, probs[first_idx])).astype(
            np.float32
        )

    def bits(self, lookups: Sequence[tuple[HashLookup, HashLookup]]) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last character, interpolating all orders."""
        probability = np.float64(_UNSEEN_PROBABILITY)
        for ngrams, contexts in lookups:
            backoff = contexts.find(self._contexts, self._left_over, absent=1)
            probability = (
                ngrams.find(self._grams, self._shares, absent=0) + backoff * probability
            )
        return -np.log2(probability)


class HashLookup:
    """Query hashes, deduplicated and sorted once for lookups against multiple models."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sorted, self._place = np.unique(hashes, return_inverse=True)

    def find(self, keys: np.ndarray, values: np.ndarray, absent: float) -> np.ndarray:
        idx = np.minimum(np.searchsorted(keys, self._sorted), len(keys) - 1)
        return np.where(keys[idx] == self._sorted, values[idx], absent)[self._place]


def information_bits(
    ngrams: CharacterNgrams, models: Sequence[CharacterModel]
) -> np.ndarray:
    """Return the negative log-likelihood in bits for each model (rows) and text (columns)."""
    lookups = build_lookups(ngrams.distinct)
    return np.array(
        [ngrams.sum_per_text(model.bits(lookups)) for model in models], np.float64
    )


def build_lookups(ngrams: np.ndarray) -> list[tuple[HashLookup, HashLookup]]:
    """Build an (n-gram, context) lookup pair for each order, lowest order first."""
    columns = ngrams.T
    padding = np.zeros(len(ngrams), np.uint32)
    return [
        (
            HashLookup(_hash(columns[start:])),
            HashLookup(_hash([*columns[start:-1], padding])),
        )
        for start in reversed(range(len(columns)))
    ]


def _hash(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash strings given as columns of code points, ignoring trailing zeros."""
    factors = mix64(np.arange(1, len(columns) + 1, dtype=np.uint64)) | 1
    return sum(column * factor for column, factor in zip(columns, factors))


def _words_to_symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbols to predict in ``words``, their word indices and an is-letter mask."""
    padded = pc.binary_join_element_wise(words, " ", "")
    code_points = np.frombuffer(
        raw_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    freqs = np.bincount(code_points)
    symbol_map = np.full(len(freqs), _BOUNDARY, np.uint32)
    is_letter = np.zeros(len(freqs), bool)
    for code in np.flatnonzero(freqs):
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            symbol_map[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    symbols = symbol_map[code_points]
    scored_idx = np.flatnonzero(
        (symbols != _BOUNDARY) | (np.roll(symbols, 1) != _BOUNDARY)
    )
    word_ids = offsets_to_segment_ids(
        lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    )
    return symbols[scored_idx], word_ids[scored_idx], is_letter[code_points[scored_idx]]
