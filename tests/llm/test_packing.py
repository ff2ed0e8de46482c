import math
import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.bpe import load_vocabulary
from tallyhouse.llm.kernels.backtracking import Encoder
from tallyhouse.llm.kernels.retrieval import Bm25Index
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import packed_pieces
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_documents,
    make_text,
)
from tests.support import assert_rows, collect_records, collect_tuples


def make_topic_texts(count: int, topics: int) -> list[str]:
    """Generate texts, sampling text n from the synthetic vocabulary of topic ``n % topics``."""
    rng = random.Random(6)
    vocabularies = [
        [word + "ing" for word in make_text(n, 30).split()] for n in range(topics)
    ]
    return [
        " the ".join(rng.choices(vocabularies[n % topics], k=12)) for n in range(count)
    ]


def group_and_check_sequences(pieces: list[dict], window: int) -> list[list[dict]]:
    """Group pieces by sequence and assert that each sequence is contiguous and fits the window."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece["length"] for piece in sequence), initial=0)
        assert [piece["offset"] for piece in sequence] == offsets and total <= window
    return list(sequences.values())


def test_scores_match_bm25_formula():
    texts = [
        "Red fox red hen",
        "red dog",
        "blue fox fox jumps over",
        "green",
        "RED hen",
    ]
    term_counts = [Counter(text.lower().split()) for text in texts]
    mean_length = np.mean([counts.total() for counts in term_counts])

    def score_term(term: str, counts: Counter) -> float:
        doc_freq = sum(term in other for other in term_counts)
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        return idf * counts[term] * 2.2 / (counts[term] + length_norm)

    index = Bm25Index(*Encoder(load_vocabulary()).split(pa.array(texts)), query_terms=9)
    expected = [
        sum(score_term(term, counts) for term in term_counts[0])
        for counts in term_counts
    ]
    assert index.search(0) == pytest.approx(expected, rel=1e-5)


def test_each_token_of_edge_case_documents_is_packed_exactly_once(spark):
    rows = make_edge_case_documents()
    pieces = collect_records(
        pack_documents(documents(spark, rows), 1, window=64, shard_bytes=1000)
    )
    group_and_check_sequences(pieces, 64)
    packed_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece["token_bytes"], "<u4"), piece["start"]
        )
    )
    encoded = [(doc_id, [*reference_token_ids(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )


def test_sequences_group_related_documents_regardless_of_partitioning(spark):
    docs_df = documents(spark, enumerate(make_topic_texts(900, topics=6)))
    packed_df = pack_documents(docs_df, 1, window=256, shard_bytes=80_000)
    sequences = group_and_check_sequences(collect_records(packed_df), 256)
    assert (
        np.mean(
            [
                len({piece["doc_id"] % 6 for piece in sequence}) == 1
                for sequence in sequences
            ]
        )
        > 0.8
    )
    repacked_df = pack_documents(
        docs_df.repartition(5), 1, window=256, shard_bytes=80_000
    )
    assert_rows(repacked_df, collect_tuples(packed_df))


def test_duplicate_texts_are_balanced_across_shards(spark):
    docs_df = documents(spark, [(n, "always identical wording") for n in range(1000)])
    pieces = collect_records(pack_documents(docs_df, 1, shard_bytes=25_600))
    pieces_per_shard = Counter(piece["sequence_id"] >> 32 for piece in pieces)
    assert len(pieces_per_shard) == 10 and max(pieces_per_shard.values()) < 150


def test_packed_pieces_matches_reference_checksums_with_little_padding(
    spark, data_dir, sample
):
    pieces = collect_records(packed_pieces(spark, data_dir))
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(row["text"]), 1], "<u4")
        for doc_id, row in sample.items()
    }
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == crc32(expected_ids.tobytes())
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert total_tokens > 0.99 * 2048 * len(group_and_check_sequences(pieces, 2048))
