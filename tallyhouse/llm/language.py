"""Language identification with interpolated Kneser-Ney character models.

Spark counts the n-grams of all labelled documents and derives the continuation counts. The models
are shipped in the task closure as sorted hash arrays, and each text is assigned the language with
the lowest cross-entropy. A text is rejected as out-of-distribution if that cross-entropy is still
far above what is typical for the labelled documents of the language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    avg,
    ceil,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    left,
    lit,
    log2,
    map_from_arrays,
    pmod,
    posexplode,
    right,
    struct,
    substr,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    with_struct_fields,
    limit_arrow_batch_size,
    sanitize_text,
)
from tallyhouse.llm.kernels.arrays import to_struct_array
from tallyhouse.llm.kernels.kneser_ney import (
    CharacterNgrams,
    CharacterModel,
    information_bits,
)
from tallyhouse.workspace import materialize

UNDETERMINED = "und"

# One fold is held out to calibrate the rejection threshold, using models trained on the others.
_NUM_FOLDS = 10
# Beyond roughly this many characters, topic affects cross-entropy more than sampling noise does.
_VARIANCE_PLATEAU_LENGTH = 400
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, cross_entropy double, n_grams long"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, their mean cross-entropies and the excess allowed before rejection."""

    order: int
    models: Mapping[str, CharacterModel]
    usual_bits: Mapping[str, float] = field(default_factory=dict)
    tolerance: float = math.inf


def train_language_models(
    labelled_df: DataFrame,
    order: int = 5,
    max_grams: int = 2_000_000,
    reject_rate: float = 0.01,
) -> LanguageModels:
    """Train a model per language on the full ``text`` of every row with a non-null ``lang``.

    All n-grams are counted, then each language is pruned to its most frequent ones. At most
    ``max_grams`` are kept in total, at up to 24 bytes each; pruned n-grams back off to lower
    orders. The threshold is calibrated to reject ``reject_rate`` of new in-distribution documents,
    or none if there is too little calibration data. Rows are not deduplicated.
    """
    if order < 2:
        raise ValueError("the models need an order of 2 or more")
    limit_arrow_batch_size(labelled_df.sparkSession)
    df = labelled_df.where(isnotnull("lang")).select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    df = df.withColumn("calibrates", pmod(xxhash64("text"), lit(_NUM_FOLDS)) == 0)
    counts = materialize(_adjusted_counts(_count_ngrams(df, order), order), "grams")
    trial, final = (
        _estimate_models(counts.where(F.col("trial") == t), order, max_grams)
        for t in (1, 0)
    )
    scored_df = identify_languages(df.where("calibrates"), LanguageModels(order, trial))
    return LanguageModels(order, final, *_calibrate(scored_df, reject_rate))


def identify_languages(docs: DataFrame, languages: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``rejected``, ``cross_entropy`` and ``n_grams``.

    ``lang_pred`` is the most likely trained language, with ties broken by name. ``rejected`` flags
    texts that are probably in an unknown language, and ``score`` is the probability of
    ``lang_pred``, normalized over the trained languages and the unknown class. Texts that are null
    or have no letters are labelled ``und`` and rejected with score 0, as are all texts if there
    are no models. Each row is scored independently, using only its full text.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, languages)

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, predict(sanitize_text()))


def _count_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Count n-grams per batch and sum them; counts with ``trial`` = 1 exclude held-out texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["lang", "calibrates"]
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([("text", "list")])
            )
            for *key_values, texts in zip(*groups.select([*keys, "text_list"]).columns):
                ngrams = CharacterNgrams(texts.values, order)
                columns = [
                    pa.repeat(value, len(ngrams.distinct)) for value in key_values
                ]
                columns += [ngrams.spellings(), ngrams.counts()]
                yield pa.record_batch(columns, [*keys, "gram", "seen"])

    counts = df.mapInArrow(
        count_batches, "lang string, calibrates boolean, gram string, seen long"
    )
    trial_count = F.sum(when(~F.col("calibrates"), F.col("seen")))
    totals = counts.groupBy("lang", "gram").agg(
        array(F.sum("seen"), trial_count).alias("sums")
    )
    exploded_df = totals.select(
        "lang", "gram", posexplode("sums").alias("trial", "seen")
    )
    return exploded_df.where(isnotnull("seen"))


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Compute the Kneser-Ney ``count`` and per-context ``total`` for n-grams of every order.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct
    characters that precede an n-gram. ``seen`` holds the raw occurrence count at every order.
    """
    keys = ["trial", "lang", "gram"]
    size = F.length("gram")
    suffixes = explode(array(*[right("gram", lit(n)) for n in range(2, order + 1)]))
    suffix_df = (
        counts.withColumn("gram", suffixes)
        .groupBy(keys)
        .agg(F.sum("seen").alias("seen"))
    )
    continuation = struct(substr("gram", lit(2)).alias("gram"), lit(1).alias("count"))
    highest_order = when(size == order, struct("gram", F.col("seen").alias("count")))
    contribs = suffix_df.select(
        "trial",
        "lang",
        "seen",
        inline(array_compact(array(continuation, highest_order))),
    )
    agg_df = contribs.groupBy(keys).agg(
        F.sum("seen").alias("seen"), F.sum("count").alias("count")
    )
    # Window partitions are bounded: a context has at most one row per character.
    context_window = Window.partitionBy("trial", "lang", left("gram", size - 1))
    return agg_df.withColumn("total", F.sum("count").over(context_window))


def _estimate_models(
    counts: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    counts = counts.withColumns(
        {"size": F.length("gram"), "grade": floor(8 * log2("seen"))}
    )
    count_aggs = [count_if(F.col("count") == n).alias(f"n{n}") for n in (1, 2)]
    stats = counts.groupBy("lang", "size", "grade").agg(
        count("*").alias("grams"), *count_aggs
    )
    stats_by_lang = dict(iter(stats.toArrow().to_pandas().groupby("lang")))
    if not stats_by_lang:
        return {}
    budget = max_grams // len(stats_by_lang)
    cutoff = _lookup_by_language(
        {
            lang: _find_pruning_threshold(pdf, budget)
            for lang, pdf in stats_by_lang.items()
        }
    )
    top_df = counts.where(F.col("grade") > cutoff).select(
        "lang", "gram", "size", "count", "total"
    )
    table, models = top_df.toArrow(), {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        discounts = _estimate_discounts(stats_by_lang[lang], order)[
            lang_table["size"].to_numpy()
        ]
        probs = (lang_table["count"].to_numpy() - discounts) / lang_table[
            "total"
        ].to_numpy()
        models[lang] = CharacterModel(lang_table["gram"].to_pylist(), probs, order)
    return models


def _find_pruning_threshold(stats: pd.DataFrame, budget: int) -> int:
    """Return the highest frequency bucket to prune to fit ``budget`` n-grams, or -1 if all fit."""
    cumulative_counts = stats.groupby("grade")["grams"].sum().iloc[::-1].cumsum()
    return int(max(cumulative_counts.index[cumulative_counts > budget], default=-1))


def _estimate_discounts(stats: pd.DataFrame, order: int) -> np.ndarray:
    """Return Ney's discount n1 / (n1 + 2 n2) per order, adding one to both counts to avoid 0."""
    n1, n2 = (
        np.bincount(stats["size"], stats[col], order + 1) + 1 for col in ("n1", "n2")
    )
    return n1 / (n1 + 2 * n2)


def _calibrate(
    scored_df: DataFrame, reject_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's mean cross-entropy and the conformal quantile of the scaled excess."""
    scores = materialize(scored_df.drop("text"), "calibration")
    scores = scores.where((F.col("lang_pred") == F.col("lang")) & ~F.col("rejected"))
    means = dict(scores.groupBy("lang").agg(F.round(avg("cross_entropy"), 6)).collect())
    if not means:
        return {}, math.inf
    excess = (
        F.col("cross_entropy") - _lookup_by_language(means)
    ) / _cross_entropy_scale(F.col("n_grams"))
    bins, counts = np.array(
        sorted(scores.groupBy(ceil(10 * excess)).count().collect())
    ).T
    meets_coverage = counts.cumsum() >= (1 - reject_rate) * (counts.sum() + 1)
    return means, (
        float(bins[meets_coverage][0] / 10) if meets_coverage.any() else math.inf
    )


def _lookup_by_language(values: Mapping[str, float]) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))[F.col("lang")]


def _cross_entropy_scale(n_grams: Column | np.ndarray) -> Column | np.ndarray:
    """Estimate the standard deviation of cross-entropy at this length, up to a constant factor."""
    return (1 / n_grams + 1 / _VARIANCE_PLATEAU_LENGTH) ** 0.5


def _predict(texts: pa.Array, languages: LanguageModels) -> pa.Array:
    ngrams = CharacterNgrams(texts, languages.order)
    langs = list(languages.models)
    counts = ngrams.sum_per_text(np.ones(len(ngrams.distinct))).astype(np.int64)
    is_scorable = ngrams.has_letter() & bool(langs)
    length = np.maximum(counts, 1)
    bits = (
        information_bits(ngrams, list(languages.models.values()))
        if langs
        else counts[None] * 0.0
    )
    best_idx = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)

    means = np.array(
        [languages.usual_bits.get(lang, math.inf) for lang in langs] + [math.inf]
    )
    threshold = length * (
        means[best_idx] + languages.tolerance * _cross_entropy_scale(length)
    )
    score = np.exp2(
        -np.logaddexp2.reduce(min_bits - np.vstack([bits, threshold]), axis=0)
    )
    return to_struct_array(
        lang_pred=pa.array([*langs, UNDETERMINED]).take(
            np.where(is_scorable, best_idx, len(langs))
        ),
        score=np.where(is_scorable, score, 0.0),
        rejected=~is_scorable | (min_bits > threshold),
        cross_entropy=pa.array(min_bits / length, mask=~is_scorable),
        n_grams=counts,
    )
