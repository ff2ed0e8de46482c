import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm.kernels.kneser_ney import build_lookups
from tallyhouse.llm.language import identify_languages, train_language_models
from tallyhouse.llm.queries import document_languages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import make_df, collect_records

# Synthetic languages. No model is trained for the last one.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru", "sen"],
    "ol": ["ol", "ber", "und", "isch", "ä"],
    "unknown": ["qu", "zy", "ba", "lek"],
}


def make_language_text(lang: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    syllable_counts = rng.choices((1, 2, 3), k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


LABELLED = [
    (lang, make_language_text(lang, seed))
    for lang in ("ka", "ol")
    for seed in range(600)
]


def train(spark, rows, **options):
    training_df = with_conflicting_columns(
        make_df(spark, "lang string, text string", rows)
    )
    return train_language_models(training_df.repartition(3), **options)


def extract_ngrams(text: str, order: int) -> list[str]:
    padded = [" " * (order - 1) + word + " " for word in text.split()]
    return [
        word[pos : pos + order]
        for word in padded
        for pos in range(len(word) - order + 1)
    ]


def reference_cross_entropy(training_texts: list[str], text: str, order: int) -> float:
    counts = {
        order: Counter(
            ngram for doc in training_texts for ngram in extract_ngrams(doc, order)
        )
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / 150_000
        ngram_counts = counts[len(ngram)]
        n1, n2 = (1 + list(ngram_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        backoff_mass = discount * len(successor_counts) * probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return np.mean(
        [-math.log2(probability(ngram)) for ngram in extract_ngrams(text, order)]
    )


@pytest.fixture(scope="module")
def languages(spark):
    invalid_rows = [
        (None, make_language_text("unknown", 1)),
        ("ka", None),
        ("mute", "12 34"),
    ]
    return train(spark, LABELLED + invalid_rows, order=3, reject_rate=0.05)


def test_cross_entropy_matches_reference_kneser_ney(spark, languages):
    [prediction] = collect_records(
        identify_languages(documents(spark, [(1, "Kato, 42 miZ-ru")]), languages)
    )
    training_texts = [text for lang, text in LABELLED if lang == "ka"]
    expected = reference_cross_entropy(training_texts, "kato miz ru", 3)
    assert list(languages.models) == ["ka", "ol"] and prediction["lang_pred"] == "ka"
    assert prediction["cross_entropy"] == pytest.approx(expected, rel=1e-5)


def test_rejects_unknown_languages_with_false_rejections_near_configured_rate(
    spark, languages
):
    names = list(SYLLABLES)
    rows = [(n % 3, make_language_text(names[n % 3], 5000 + n)) for n in range(900)]
    by_language = defaultdict(list)
    for row in collect_records(identify_languages(documents(spark, rows), languages)):
        by_language[names[row["doc_id"]]].append(row)
    assert all(
        row["rejected"] and row["score"] < 0.5 for row in by_language.pop("unknown")
    )
    for lang, predictions in by_language.items():
        assert all(row["lang_pred"] == lang for row in predictions)
        assert np.mean([row["rejected"] for row in predictions]) < 0.12


def test_pruned_model_stays_normalized_and_distinguishes_languages(spark):
    pruned = train(spark, LABELLED, max_grams=200)
    alphabet = sorted(set(" ".join(SYLLABLES["ka"])))
    ngrams = np.array(
        [list(map(ord, f"  ka{char}")) for char in [*alphabet, "?"]], np.uint32
    )
    *seen_probs, unseen_prob = np.exp2(-pruned.models["ka"].bits(build_lookups(ngrams)))
    assert sum(seen_probs) + unseen_prob * (150_000 - len(seen_probs)) == pytest.approx(
        1, abs=1e-5
    )
    predictions_df = identify_languages(
        documents(spark, [(1, make_language_text("ol", 7000))]), pruned
    )
    assert predictions_df.first().lang_pred == "ol"


def test_edge_case_documents_are_undetermined_only_without_letters(spark, languages):
    rows = [*make_edge_case_documents(), (1, "12 + 3 \u0301")]
    predictions_df = identify_languages(documents(spark, rows), languages)
    assert_conflicting_columns_preserved(predictions_df)
    assert len(predictions := collect_records(predictions_df)) == len(rows)
    for row in predictions:
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, row["text"] or ""))
        assert 0 <= row["score"] <= (row["lang_pred"] != "und")


def test_ties_break_alphabetically_and_no_models_returns_undetermined(spark):
    docs_df = documents(spark, [(1, "same")])
    tied = identify_languages(
        docs_df, train(spark, [("b", "same"), ("a", "same")])
    ).first()
    assert (tied.lang_pred, tied.score, tied.rejected) == ("a", 0.5, False)
    assert identify_languages(docs_df, train(spark, [])).first().lang_pred == "und"


def test_held_out_documents_are_classified_accurately(spark, data_dir, sample):
    held_out = [
        row
        for row in collect_records(document_languages(spark, data_dir))
        if row["held_out"]
    ]
    assert 0.2 < len(held_out) / len(sample) < 0.3
    assert (
        np.mean([row["lang_pred"] == sample[row["doc_id"]]["lang"] for row in held_out])
        > 0.97
    )
