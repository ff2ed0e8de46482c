"""Text statistics used by the quality rules, implemented as native column expressions.

A measure's parameter names declare its dependencies: ``text`` or other measures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.columns import WORD, tokenize_words

WINDOW_WORDS = 8


def words(text: Column) -> Column:
    return tokenize_words(text)


def n_words(words: Column) -> Column:
    return _count(words)


def word_chars(words: Column) -> Column:
    """Count the code points in all words."""
    return length(concat_ws("", words)).cast("long")


def n_symbols(text: Column) -> Column:
    """Count characters typical of markup, tables and decoration."""
    return regexp_count(text, lit("[#*$%&|<>]")).cast("long")


def n_non_letters(text: Column) -> Column:
    """Count code points in words that are neither letters nor combining marks."""
    return regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")).cast("long")


def n_stutters(words: Column) -> Column:
    """Count words that repeat the immediately preceding word."""
    return _count(F.filter(words, lambda word, i: word == get(words, i - 1)))


def lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def n_lines(lines: Column) -> Column:
    return _count(lines)


def n_dup_lines(lines: Column) -> Column:
    """Count lines that duplicate an earlier line."""
    return _count(lines) - _count(array_distinct(lines))


def windows(words: Column) -> Column:
    """Return all word 8-grams, built by repeatedly doubling the n-gram width."""
    ngrams, width = words, 1
    while width < WINDOW_WORDS:
        ngrams = _double_ngram_width(ngrams, width)
        width = 2 * width
    return ngrams


def n_repeat_words(windows: Column) -> Column:
    """Count words covered by duplicate n-grams, including their first occurrences."""
    indexed = transform(
        windows, lambda ngram, i: struct(ngram.alias("run"), i.alias("at"))
    )
    n_covered = _bind(_bind(sort_array(indexed), _repeated_starts), _covered_words)
    return when(_count(array_distinct(windows)) < _count(windows), n_covered).otherwise(
        0
    )


MEASURES: dict[str, Callable[..., Column]] = {
    measure.__name__: measure
    for measure in (
        words,
        n_words,
        word_chars,
        n_symbols,
        n_non_letters,
        n_stutters,
        lines,
        n_lines,
        n_dup_lines,
        windows,
        n_repeat_words,
    )
}


def _count(values: Column) -> Column:
    return array_size(values).cast("long")


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _double_ngram_width(ngrams: Column, width: int) -> Column:
    def concat_halves(halves: Column) -> Column:
        count = greatest(array_size(halves) - width, lit(0))
        left = F.slice(halves, 1, count)
        right = F.slice(halves, width + 1, count)
        return zip_with(left, right, lambda x, y: concat(x, lit(" "), y))

    return _bind(ngrams, concat_halves)


def _repeated_starts(in_order: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_ngram = get(in_order, i - 1)
        next_ngram = get(in_order, i + 1)
        return (ngram["run"] == prev_ngram["run"]) | (ngram["run"] == next_ngram["run"])

    return sort_array(F.filter(in_order, is_duplicate)["at"])


def _covered_words(starts: Column) -> Column:
    def clip_width(start: Column, i: Column) -> Column:
        return least(get(starts, i + 1) - start, lit(WINDOW_WORDS))

    return aggregate(
        transform(starts, clip_width), lit(0).cast("long"), lambda acc, x: acc + x
    )
