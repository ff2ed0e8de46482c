"""Dictionary-based phrase matching, using equi-joins instead of a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    explode,
    posexplode,
    size,
    split,
)

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.functions.text import words
from tallyhouse.operators.joins import lookup_join


def normalise_phrase(text: Column | str) -> Column:
    """Join the words of a text with single spaces; a text without words becomes an empty string."""
    return array_join(words(text), " ")


def find_phrases(
    df: DataFrame, text_col: str, dictionary: DataFrame, phrase_col: str
) -> DataFrame:
    """Replace ``text_col`` with ``phrase_col``, returning one row per phrase found in the text.

    The other columns of ``df`` must uniquely identify a text, and the dictionary's ``phrase_col``
    must be normalised with :func:`normalise_phrase`. A phrase matches if its words appear
    consecutively; overlapping matches all count. Each token is joined to the lengths of the phrases
    that start with it, and only those n-grams are looked up, so the cost does not grow with the
    number of phrases. The dictionary is read several times and should be materialized.
    """
    phrase_tokens = split(phrase_col, " ")
    max_length = dictionary.select(F.max(size(phrase_tokens))).scalar()
    phrase_lengths = dictionary.groupBy(phrase_tokens[0].alias("_word")).agg(
        collect_set(size(phrase_tokens)).alias("_lengths")
    )

    id_cols = [name for name in df.columns if name != text_col]
    tokens = (
        df.select(*id_cols, evaluate_once(words(text_col)).alias("_words"))
        .select("*", posexplode("_words").alias("_at", "_word"))
        .select(
            *id_cols,
            "_word",
            F.slice("_words", col("_at") + 1, max_length).alias("_ahead"),
        )
    )
    candidates = lookup_join(tokens, phrase_lengths, ["_word"], "inner").withColumn(
        "_length", explode("_lengths")
    )
    ngram = concat_ws(" ", F.slice("_ahead", 1, col("_length")))
    matches = candidates.withColumn(phrase_col, ngram).join(
        dictionary, phrase_col, "left_semi"
    )
    return matches.select(*id_cols, phrase_col).distinct()
