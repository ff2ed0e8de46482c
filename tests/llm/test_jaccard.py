import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest

from tallyhouse.llm import jaccard
from tallyhouse.llm.jaccard import drop_near_duplicates, link_similar_texts
from tallyhouse.llm.kernels.divide_skip import TileIndex, merge_skip
from tallyhouse.operators.components import local_component_labels
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    make_text,
    capture_intermediate_tables,
    split_words,
)
from tests.support import assert_rows


def brute_force_clusters(rows, width: int, threshold: Fraction) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    labels, link_counts = list(range(len(rows))), Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
            link_counts.update((i, j))
    ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(ids, reverse=True))
    return [
        (row[0], len(shingle_sets[n]), min_id_by_label.get(labels[n]), link_counts[n])
        for n, row in enumerate(rows)
    ]


def make_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate texts by cumulative random edits, so that many pairs lie near any threshold."""
    rng = random.Random(seed)
    texts = []
    footer = make_text(99, 12).split()
    for group_id, (num_words, num_variants) in enumerate(
        [(60, 150), (25, 40), (900, 12), (4, 20), (150, 50)]
    ):
        variants = [make_text(group_id, num_words).split() + footer]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + num_words // 30)):
                pos = rng.randrange(len(words))
                words[pos : pos + 1] = rng.choice(
                    [[], ["x"], [words[pos].upper()], [words[pos], "y"]]
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("least", [1, 2, 5, 9])
def test_merge_skip_matches_brute_force_counts(least):
    rng = random.Random(least)
    posting_lists = [
        sorted(rng.sample(range(60), rng.randrange(1, 50))) for _ in range(12)
    ]
    members = [member for postings in posting_lists for member in postings]
    is_eligible = bytearray(rng.random() < 0.8 for _ in range(60))
    ranges = list(pairwise(accumulate(map(len, posting_lists), initial=0)))
    counts = sorted(Counter(members).items())
    expected = [
        (member, count)
        for member, count in counts
        if count >= least and is_eligible[member]
    ]
    assert list(merge_skip(members, ranges, least, is_eligible)) == expected


@pytest.mark.parametrize("universe", [12, 300, 20_000])
def test_tile_index_finds_exact_components_even_with_uninformative_signatures(universe):
    rng = np.random.default_rng(universe)
    threshold = Fraction(4, 5)
    shingles = np.sort(rng.integers(2**63, size=universe, dtype=np.uint64))
    shingle_arrays = [
        shingles[rng.random(universe) < rng.uniform(0.75, 0.92)] for _ in range(40)
    ]
    index = TileIndex(
        shingle_arrays[:30],
        np.array([len(array) for array in shingle_arrays[:30]]),
        threshold,
    )
    actual_pairs = [
        (query, member)
        for query, query_shingles in enumerate(shingle_arrays)
        for member in index.link(
            query_shingles, len(query_shingles), query if query < 30 else None
        )
    ]
    shingle_sets = [set(array.tolist()) for array in shingle_arrays]
    similar_pairs = [
        (query, member)
        for query, query_shingles in enumerate(shingle_sets)
        for member, member_shingles in enumerate(shingle_sets[: min(query, 30)])
        if len(query_shingles & member_shingles)
        >= threshold * len(query_shingles | member_shingles)
    ]
    components = [
        local_component_labels(*np.array(pairs).T, 40).tolist()
        for pairs in (actual_pairs, similar_pairs)
    ]
    assert set(actual_pairs) <= set(similar_pairs) and components[0] == components[1]


@pytest.mark.parametrize(
    ("width", "threshold", "sizes"),
    [
        (4, "0.85", (20_000, 4000)),
        (5, "0.8", (1 << 20, 500_000)),
        (2, "0.5", (50_000, 10_000)),
    ],
)
def test_clusters_match_brute_force(spark, width, threshold, sizes):
    rows = make_near_duplicates(width) + make_edge_case_documents()
    linked_df = link_similar_texts(
        documents(spark, rows), width, float(threshold), *sizes
    )
    expected = [
        row[:3] for row in brute_force_clusters(rows, width, Fraction(threshold))
    ]
    assert_rows(linked_df.select("doc_id", "n_shingles", "component_id"), expected)
    assert_conflicting_columns_preserved(linked_df)


def test_near_duplicates_spanning_many_tiles_probe_one_tile_each(spark, monkeypatch):
    original = make_text(1, 100)
    near_duplicates = [(n, f"{original} edition{n}") for n in range(2000)]
    non_duplicate = (2000, f"{original} {make_text(2, 23)}")
    probe_tables = capture_intermediate_tables(monkeypatch, jaccard, "visits")
    linked_df = link_similar_texts(
        documents(spark, [*near_duplicates, non_duplicate]), 5, 0.805, 1 << 20, 256 * 40
    )
    expected = [*[(n, 0) for n, _ in near_duplicates], (2000, 2000)]
    assert_rows(linked_df.select("doc_id", "component_id"), expected)
    initial_probes_df, remaining_probes_df = probe_tables
    assert (
        initial_probes_df.count() <= 2001
        and remaining_probes_df.select("node").distinct().count() == 1
    )


def test_count_links_counts_each_link_once(spark):
    rows = make_near_duplicates(7) + make_edge_case_documents()
    linked_df = link_similar_texts(
        documents(spark, rows), 3, 0.75, 20_000, 4000, count_links=True
    )
    expected = brute_force_clusters(rows, 3, Fraction(3, 4))
    assert_rows(
        linked_df.select("doc_id", "n_shingles", "component_id", "n_links"), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = make_text(1, 104).split()
    original, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:84], words[21:])
    )
    rows = [
        (1, original),
        (1, original),
        (2, at_threshold),
        (3, below_threshold),
        (4, ""),
        (5, ""),
        (None, original),
    ]
    docs_df = documents(spark, rows).withColumnRenamed("node", "component_id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, original), (3, below_threshold), (4, ""), (5, "")]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "component_id"),
        [(*r, "node") for r in expected],
    )
