"""Quality rules, applied as a short-circuit cascade in native Spark expressions.

Each rule is profiled on a sample to measure its run time and which documents it rejects. Rules are
then ordered by rejections per second, and a rejected document skips the remaining rules. Sampling
affects only the order: the same rules apply to every document, so whether a document is kept never
depends on the sample.
"""

from __future__ import annotations

import inspect
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.llm.columns import (
    restore_extra_columns,
    stash_extra_columns,
    flatten_struct,
    unique_column_name,
    sanitize_text,
)
from tallyhouse.llm.measures import MEASURES
from tallyhouse.workspace import materialize

logger = logging.getLogger(__name__)

# A rule is a rejection predicate. Its parameter names select its inputs: ``text`` or any measure.
Rule = Callable[..., Column]

RULES: dict[str, Rule] = {
    "too_short": lambda n_words: n_words < 20,
    "repeated_passages": lambda n_repeat_words, n_words: 100 * n_repeat_words
    > 30 * n_words,
    "repeated_lines": lambda n_dup_lines, n_lines: 100 * n_dup_lines > 50 * n_lines,
    "repeated_words": lambda n_stutters, n_words: 100 * n_stutters > 30 * n_words,
    "symbols": lambda n_symbols, n_words: 100 * n_symbols > 30 * n_words,
    "few_letters": lambda n_non_letters, word_chars: 100 * n_non_letters
    > 50 * word_chars,
    "word_length": lambda word_chars, n_words: ~word_chars.between(
        2 * n_words, 20 * n_words
    ),
}


@dataclass(frozen=True)
class RuleProfile:
    """A rule's run time on the sample and the ids of the sample rows it rejected."""

    seconds: float
    rejected: frozenset[int]


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the measures named in ``report``.

    ``rejected_by`` is the first rule in the cascade that rejects the document; if several rules
    match, it may differ between runs. A null text is treated as empty, which the default rules
    reject as too short. Each row is evaluated independently on its full text, so duplicates and
    null ids need no special handling, and empty input produces empty output. A rule that evaluates
    to null does not reject the row.
    """
    order = cascade_order(profile_rules(docs, rules, sample_rows))
    logger.info("quality rules run in the order %s", ", ".join(order))
    return apply_cascade(docs, {name: rules[name] for name in order}, report)


def filter_by_quality(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Return the rows that pass all rules, with their columns unchanged."""
    return restore_extra_columns(
        evaluate_quality(stash_extra_columns(docs), rules).filter("kept")
    )


def profile_rules(
    docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int
) -> dict[str, RuleProfile]:
    """Profile each rule separately on up to ``sample_rows`` rows sampled from the whole table."""
    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    sampled_texts = docs.select("text").sample(fraction, seed=0).limit(sample_rows)
    sample_df = materialize(
        sampled_texts.withColumn("number", monotonically_increasing_id()), "sample"
    )
    profiles = {}
    for name, rule in rules.items():
        rejected_df = (
            apply_cascade(sample_df, {name: rule}).filter(~col("kept")).select("number")
        )
        start_time = time.perf_counter()
        rejected_ids = frozenset(row.number for row in rejected_df.collect())
        profiles[name] = RuleProfile(time.perf_counter() - start_time, rejected_ids)
    return profiles


def cascade_order(profiles: Mapping[str, RuleProfile]) -> list[str]:
    """Order rules greedily by rejections per second, excluding rows rejected by earlier rules."""
    remaining, rejected_ids, order = dict(profiles), set(), []

    def score_rule(name: str) -> tuple[float, float]:
        return (
            len(remaining[name].rejected - rejected_ids) / remaining[name].seconds,
            -remaining[name].seconds,
        )

    while remaining:
        order.append(max(remaining, key=score_rule))
        rejected_ids |= remaining.pop(order[-1]).rejected
    return order


def apply_cascade(
    docs: DataFrame, rules: Mapping[str, Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`evaluate_quality`, but apply the rules in the given order.

    Each measure is computed once, when a rule first needs it, and only for documents that have not
    been rejected yet. Measures in ``report`` are computed for all documents.
    """
    not_rejected = col("rejected_by").isNull()
    df = docs.select(struct("*").alias("row"), sanitize_text().alias("text"))
    df = _with_measures(df, report, lit(True))
    df = df.withColumn("rejected_by", lit(None).cast("string"))
    for name, rule in rules.items():
        df = _with_measures(df, _parameter_names(rule), not_rejected)
        result = coalesce("rejected_by", when(_apply_to_columns(rule), name))
        df = df.withColumn("rejected_by", result)
    name = unique_column_name(docs, "verdict")
    result = evaluate_once(struct(*report, "rejected_by", not_rejected.alias("kept")))
    return flatten_struct(df.select("row.*", result.alias(name)), name)


def _parameter_names(function: Callable[..., Column]) -> list[str]:
    return list(inspect.signature(function).parameters)


def _apply_to_columns(function: Callable[..., Column]) -> Column:
    return function(*map(col, _parameter_names(function)))


def _with_measures(df: DataFrame, names: Sequence[str], condition: Column) -> DataFrame:
    for name in names:
        if name not in df.columns:
            df = _with_measures(df, _parameter_names(MEASURES[name]), condition)
            df = df.withColumn(name, when(condition, _apply_to_columns(MEASURES[name])))
    return df
