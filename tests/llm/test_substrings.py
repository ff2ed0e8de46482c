import math
import random

import numpy as np
import pytest

from tallyhouse.llm.kernels.arrays import lengths_to_offsets
from tallyhouse.llm.kernels.fm_index import FmIndex
from tallyhouse.llm.substrings import deduplicate_substrings, remove_repeated_substrings
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    make_text,
    split_words,
)
from tests.support import assert_rows, collect_tuples


def brute_force_substring_dedup(rows, window: int) -> list[tuple]:
    def get_ngrams(words):
        return [
            " ".join(words[pos : pos + window])
            for pos in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, math.inf), doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = enumerate(get_ngrams(words)) if doc_id is not None else ()
        removed_positions = {
            pos + n
            for pos, ngram in ngrams
            if min_doc_ids[ngram] < doc_id
            for n in range(window)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                remaining_words,
            )
        )
    return results


def make_overlapping_documents(window: int) -> list[tuple[int, str]]:
    """Generate documents that share substrings of about `window` words or common boilerplate."""
    rng = random.Random(window)
    boilerplate = make_text(1, window + 3).split()
    texts = [
        make_text(2, 4 * window).split(),
        ["ha"] * 5 * window,
        ["ha", "ho"] * 2 * window,
    ]
    for doc_index in range(150):
        words = []
        for part in range(rng.randrange(1, 5)):
            source = rng.choice(texts)
            copied_words = source[rng.randrange(len(source)) :][
                : window + rng.randrange(-1, 9)
            ]
            new_words = make_text(
                1000 + 10 * doc_index + part, rng.randrange(1, window + 1)
            ).split()
            words += new_words + rng.choice([copied_words, copied_words, boilerplate])
        texts.append(words)
    texts += texts[:20]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("alphabet", [1, 2, 5, 300])
def test_matching_statistics_match_brute_force_search(alphabet):
    rng = random.Random(alphabet)
    passages = [rng.choices(range(alphabet), k=rng.randrange(1, 30)) for _ in range(50)]
    doc_ids, query_doc_ids = (
        np.array(rng.choices(range(-10, 10), k=50)) for _ in range(2)
    )
    min_doc_ids = {}
    for doc_id, passage in sorted(zip(doc_ids, passages), reverse=True):
        ngrams = (
            passage[pos : pos + size]
            for pos in range(len(passage))
            for size in range(1, 8)
        )
        min_doc_ids |= dict.fromkeys(map(tuple, ngrams), doc_id)
    expected = []
    for query_doc_id, passage in zip(query_doc_ids, passages):
        for pos in range(len(passage)):
            ngrams = [tuple(passage[pos : pos + size]) for size in range(1, 8)]
            matches = [
                (len(ngram), min_doc_ids[ngram])
                for ngram in ngrams
                if min_doc_ids[ngram] < query_doc_id
            ]
            expected.append(max(matches, default=(0, 0)))
    words = np.concatenate(passages)
    offsets = lengths_to_offsets([len(tokens) for tokens in passages])
    actual = FmIndex(words, offsets, doc_ids, 7).matching_statistics(
        words, offsets, query_doc_ids
    )
    assert list(zip(*actual)) == expected


@pytest.mark.parametrize(
    ("window", "shard_words"), [(50, 250_000), (50, 3000), (6, 300), (1, 500)]
)
def test_removed_spans_match_brute_force_dedup(spark, window, shard_words):
    rows = make_overlapping_documents(window) + make_edge_case_documents()
    deduped_df = remove_repeated_substrings(documents(spark, rows), window, shard_words)
    actual = [
        (
            *counts,
            [pos for span in spans for pos in range(*span.values())],
            split_words(text),
        )
        for *counts, spans, text in collect_tuples(
            deduped_df["doc_id", "n_words", "n_removed", "removed", "text"]
        )
    ]
    assert_rows(actual, brute_force_substring_dedup(rows, window))
    assert_conflicting_columns_preserved(deduped_df)


def test_dedup_preserves_surrounding_whitespace_and_drops_emptied_documents(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na\tb c\né  z\n"),
        (3, "a b  c "),
        (4, None),
        (5, "y a b c"),
    ]
    docs_df = documents(spark, rows).withColumnRenamed("node", "n_words")
    deduped_df = deduplicate_substrings(docs_df, window=3)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "a b c"), (2, " x\n\né  z\n"), (4, None), (5, "y ")]
    assert_rows(
        deduped_df.select("doc_id", "text", "n_words"),
        [(*row, "node") for row in expected],
    )
