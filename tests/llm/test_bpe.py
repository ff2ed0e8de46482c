import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tallyhouse.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from tallyhouse.llm.kernels.arrays import raw_bytes
from tallyhouse.llm.kernels.automaton import LongestMatchAutomaton
from tallyhouse.llm.kernels.backtracking import Encoder
from tallyhouse.llm.queries import token_round_trip
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    reference_token_ids,
    library_tokenizer,
    make_edge_case_documents,
)
from tests.support import assert_rows, make_df, get_physical_plan, collect_tuples

FRAGMENTS = [
    *"abstdm''  \n\t\xa0\u3000\x1c\x85é1٣!😀中\x00",
    "re",
    "ve",
    "ll",
    "aaaa",
    "====",
]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def encode():
    encoder = Encoder(load_vocabulary())
    return lambda texts: encoder.encode(
        *encoder.split(pa.array(texts, pa.string()))
    ).to_pylist()


def test_automaton_finds_longest_token_at_every_position():
    rng = random.Random(1)
    multibyte_tokens = {
        bytes(rng.choices(b"ab", k=rng.randrange(2, 9))) for _ in range(60)
    }
    vocabulary = {
        token: n
        for n, token in enumerate(
            [*(bytes([b]) for b in range(256)), *multibyte_tokens]
        )
    }
    strings = [bytes(rng.choices(b"abbac", k=size)) for size in (1, 7, 256, 257, 900)]
    expected = [
        vocabulary[
            max(
                (token for token in vocabulary if string.startswith(token, pos)),
                key=len,
            )
        ]
        for string in strings
        for pos in range(len(string))
    ]
    assert (
        LongestMatchAutomaton(vocabulary).scan(*raw_bytes(pa.array(strings))).tolist()
        == expected
    )


def test_encoding_matches_reference_for_whitespace_contractions_and_long_pretokens(
    encode,
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [
        "a" * 3001,
        "=" * 1000,
        " " * 700 + "x",
        "".join(rng.choices("abcdefgh", k=3000)),
    ]
    assert encode(texts) == [reference_token_ids(text) for text in texts]


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text()))
def test_encoding_matches_reference_for_arbitrary_text(encode, texts):
    assert encode(texts) == [reference_token_ids(text) for text in texts]


def test_edge_case_documents_round_trip(spark):
    rows = make_edge_case_documents()
    decoded_df = decode_tokens(
        encode_texts(documents(spark, rows).withColumn("token_ids", lit(0)))
    )
    expected = [
        (doc_id, reference_token_ids(text), text or "") for doc_id, text in rows
    ]
    assert_rows(decoded_df.select("doc_id", "token_ids", "decoded"), expected)
    assert_conflicting_columns_preserved(decoded_df)


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    decoded_df = decode_tokens(
        encode_texts(documents(spark, [(1, "<|endoftext|>")]), None, False)
    )
    [(ids, decoded)] = collect_tuples(decoded_df.select("token_ids", "decoded"))
    assert len(ids) > 1 and decoded == "<|endoftext|>"


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert (
        decode_tokens(encode_texts(invalid_df)).select("decoded").first()[0]
        == "a\ufffdb"
    )


def test_decoding_skips_unknown_ids_and_replaces_truncated_characters(spark):
    truncated_ids = reference_token_ids("😀")[:1]
    df = make_df(
        spark,
        "token_ids array<long>",
        [[None], [[]], [[64, None, -1, 2**40]], [truncated_ids]],
    )
    decoded = [row.decoded for row in decode_tokens(df).collect()]
    assert decoded == ["", "", "a", library_tokenizer().decode(truncated_ids)]


def test_load_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_round_trip_matches_reference_without_shuffle(spark, data_dir, sample):
    def compute_count_and_digests(text):
        ids = reference_token_ids(text)
        joined_ids = ",".join(map(str, ids))
        return (
            len(ids),
            sha256(joined_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = token_round_trip(spark, data_dir)
    assert_rows(
        result_df,
        [
            (doc_id, *compute_count_and_digests(row["text"] or ""))
            for doc_id, row in sample.items()
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)
