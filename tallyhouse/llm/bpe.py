"""Byte-pair encoding and decoding of text columns.

Both are map-only transformations with no shuffle. The vocabulary tables are built once and
serialized with the tasks. They use about 200 bytes per token, regardless of corpus size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.columns import limit_arrow_batch_size, sanitize_text
from tallyhouse.llm.kernels.backtracking import Encoder, Vocabulary, decode

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def load_vocabulary(tokenizer: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if tokenizer is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return _read_vocabulary(path, os.path.getmtime(path))


def encode_texts(
    docs: DataFrame, tokenizer: str | None = None, match_special: bool = True
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without adding tokens or truncating.

    The IDs match those of the ``tokenizers`` library. Null or empty text produces no tokens. Each
    row is encoded independently, regardless of length or duplicates. Special token strings are
    encoded as special tokens, or as ordinary text if ``match_special`` is false.
    """
    vocabulary = load_vocabulary(tokenizer)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, match_special)
        for texts in batches:
            yield encoder.encode(*encoder.split(texts))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    A null or empty array decodes to an empty string, and null or unknown IDs are skipped. Invalid
    UTF-8 bytes, such as those at the boundary of a truncated sequence, become U+FFFD.
    """
    token_bytes = load_vocabulary(tokenizer).spellings

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decode(token_bytes, ids)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("decoded", decode_udf("token_ids"))


@lru_cache(maxsize=2)
def _read_vocabulary(path: str, _modified: float) -> Vocabulary:
    return Vocabulary(path)
