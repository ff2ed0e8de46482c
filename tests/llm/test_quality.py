import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyhouse.llm import measures
from tallyhouse.llm.quality import (
    RULES,
    RuleProfile,
    apply_cascade,
    cascade_order,
    evaluate_quality,
    filter_by_quality,
    profile_rules,
)
from tallyhouse.llm.queries import read_corpus_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    make_text,
    split_words,
)
from tests.support import assert_rows, get_physical_plan, collect_tuples

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each text deliberately violates the rule named by its key; the None entry passes every rule.
TEXT_BY_REJECT_REASON = {
    None: make_text(1, 20),
    "too_short": make_text(1, 19),
    "repeated_passages": f"{make_text(2, 10)} {make_text(3, 40)} {make_text(2, 10)}",
    "repeated_lines": "".join(f"{make_text(n, 10)}\nmenu\nhome\n" for n in range(5)),
    "repeated_words": " ".join(f"{word} {word}" for word in make_text(4, 20).split()),
    "symbols": make_text(5, 30).replace(" ", "# "),
    "few_letters": " ".join(map(str, range(1000, 1030))),
    "word_length": " ".join(make_text(n, 5).replace(" ", "") for n in range(30)),
}


def reference_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(5)
    parts = ["a ", "a ", "a ", "a ", "b\n", "é#\t", "\r\n"]
    rows = [
        (n, "".join(rng.choices(parts, k=n))) for n in range(120)
    ] + make_edge_case_documents()
    evaluated_df = evaluate_quality(
        documents(spark, rows), report=METRIC_COLUMNS, sample_rows=20
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert_rows(evaluated_df.select("doc_id", *METRIC_COLUMNS), expected)
    assert_conflicting_columns_preserved(evaluated_df)


@pytest.mark.parametrize("order", [list(RULES), list(reversed(RULES))])
def test_each_rule_rejects_its_violation_regardless_of_order(spark, order):
    docs_df = documents(spark, enumerate(TEXT_BY_REJECT_REASON.values()))
    evaluated_df = apply_cascade(docs_df, {name: RULES[name] for name in order})
    expected = [
        (doc_id, rule, rule is None)
        for doc_id, rule in enumerate(TEXT_BY_REJECT_REASON)
    ]
    assert_rows(evaluated_df.select("doc_id", "rejected_by", "kept"), expected)


def test_rejection_short_circuits_later_rules_and_their_measures(spark, monkeypatch):
    def raise_on_empty(text):
        return when(text == "", raise_error("evaluated too late")).otherwise(False)

    monkeypatch.setitem(measures.MEASURES, "costly", raise_on_empty)
    rules = {"empty": lambda text: text == "", "rule": raise_on_empty}
    rules["measure"] = lambda costly: costly & ~costly
    evaluated_df = apply_cascade(documents(spark, [(1, ""), (2, "x")]), rules)
    assert collect_tuples(evaluated_df.filter("kept").select("doc_id")) == [(2,)]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    profiles = {
        "slow": RuleProfile(10.0, frozenset(range(50))),
        "idle": RuleProfile(0.5, frozenset()),
        "quick": RuleProfile(1.0, frozenset(range(20))),
        "redundant": RuleProfile(1.0, frozenset(range(19))),
    }
    assert cascade_order(profiles) == ["quick", "slow", "idle", "redundant"]


def test_profile_rules_bounds_sample_size_and_estimates_selectivity(spark):
    docs_df = spark.range(20_000).select((col("id") % 4).cast("string").alias("text"))
    rules = {"all": lambda text: text != "", "quarter": lambda text: text == "0"}
    profiles = profile_rules(docs_df, rules, sample_rows=400)
    assert 300 < len(profiles["all"].rejected) <= 400
    assert 60 < len(profiles["quarter"].rejected) < 140


def test_filter_matches_labels_without_python_udfs_or_shuffle(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and not re.search(
        "Python|Exchange", get_physical_plan(filtered_df)
    )
    accepted_ids = {
        doc_id for (doc_id,) in collect_tuples(filtered_df.select("doc_id"))
    }
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in accepted_ids) == row["quality"] for row in labels
    ) > 0.93 * len(labels)
