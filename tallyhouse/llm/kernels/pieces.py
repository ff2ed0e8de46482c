r"""Split texts into the pre-tokens that a byte-level tokenizer encodes independently.

The splits are equivalent to those of the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each split depends only on a few surrounding characters, so the search can be vectorized.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _BLANK = range(5)
_CHAR_CLASS_SAMPLES = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"
_SPACE, _APOSTROPHE = b" '"
# The lowest code points that need two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = 0x80, 0x800, 0x10000


class PreTokenizer:
    """Finds pre-token boundaries. Each of ``special_tokens`` always forms its own pre-token."""

    def __init__(self, special_tokens: Iterable[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._reserved = re.compile(b"|".join(map(re.escape, longest_first)))
        self._kinds = np.zeros(0x110000, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() + bytes(128)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token offsets for the texts in ``data`` delimited by ``offsets``."""
        raw = data.tobytes()
        special_spans = self._find_reserved(raw, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, int)] = True

        char_classes = self._classify(raw)
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != _SPACE
        )
        _split_off_last_whitespace(is_start, is_boundary, data, char_classes)
        _split_off_contractions(is_start, is_boundary, data)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _find_reserved(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        spans = pairwise(offsets.tolist()) if self._reserved.pattern else []
        return [
            match.span()
            for span in spans
            for match in self._reserved.finditer(raw, *span)
        ]

    def _classify(self, raw: bytes) -> np.ndarray:
        """Label each byte with the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(raw).translate(self._ascii_kinds), np.uint8
        )
        non_ascii_idx = np.flatnonzero(char_classes == _UNKNOWN)
        characters = np.frombuffer(raw, np.uint8)[non_ascii_idx].tobytes().decode()
        code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
        widths = 1 + np.searchsorted(_UTF8_WIDTH_THRESHOLDS, code_points, "right")
        char_classes[non_ascii_idx] = np.repeat(self._kinds_of(code_points), widths)
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` on cache misses as Unicode versions vary."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            matches = (
                class_id
                for class_id, char in _CHAR_CLASS_SAMPLES.items()
                if len(split(char + chr(code))) == 1
            )
            self._kinds[code] = next(matches, _BLANK)
        return self._kinds[code_points]


def _split_off_last_whitespace(
    is_start: np.ndarray,
    is_boundary: np.ndarray,
    data: np.ndarray,
    char_classes: np.ndarray,
) -> None:
    """Split before the last character of each whitespace run that does not end at a boundary."""
    is_space = char_classes == _BLANK
    last_idx = np.flatnonzero(
        (is_space[:-1] > is_space[1:]) > (is_boundary[1:-1] | is_start[:-2])
    )
    while (is_continuation := data[last_idx] & 0xC0 == 0x80).any():
        last_idx -= is_continuation
    is_start[last_idx] = True


def _split_off_contractions(
    is_start: np.ndarray, is_boundary: np.ndarray, data: np.ndarray
) -> None:
    apostrophe_idx = np.flatnonzero((data == _APOSTROPHE) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophe_idx
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
