"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import DEFAULT_TOKENIZER
from tallyhouse.workspace import materialize
from tests.support import make_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "rest",
    "result",
    "facts",
    "own_key",
    "spans",
    "place",
    "verdict",
    "node",
    "id",
]
CONFLICTING_COLUMNS += [
    "key_1",
    "position",
    "size",
    "words",
    "holder",
    "tie",
    "block",
    "sha1",
    "a.b",
]


def make_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[Document]:
    """Return rows covering nulls, duplicate IDs and rows, blank or long text and odd whitespace."""
    duplicate_text = make_text(901, 70)
    base_text = make_text(902, 70)
    return [
        *[
            (9001, None),
            (9002, None),
            (9003, ""),
            (9004, " \t\r\n"),
            (9005, "One"),
            (9006, "one"),
        ],
        *[
            (9007, duplicate_text),
            (9007, duplicate_text),
            (9007, make_text(903, 70)),
            (9008, duplicate_text),
            (None, duplicate_text),
        ],
        *[(None, None), (None, make_text(904, 70)), (-5, base_text)],
        (2**62, "\n " + base_text.replace(" ", "\x0b\x0c ") + "\r\n"),
        (9009, "no\xa0break \x00 \x1c\x85 Ünï 😀 中文 İ <|endoftext|>"),
        (9010, make_text(905, 40_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    distinct_df = df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]).distinct()
    assert [list(row) for row in distinct_df.collect()] == [CONFLICTING_COLUMNS]


def capture_intermediate_tables(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, label: str
) -> list[DataFrame]:
    """Patch ``module.materialize`` and return a list that records tables stored as ``label``."""
    tables = []

    def materialize_and_capture(df: DataFrame, name: str) -> DataFrame:
        materialized_df = materialize(df, name)
        if name == label:
            tables.append(materialized_df)
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_and_capture)
    return tables


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
