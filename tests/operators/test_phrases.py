import random

from tallyhouse.operators.phrases import find_phrases
from tests.support import assert_rows, make_df


def found(spark, texts: list[str | None], phrases: list[str]):
    texts_df = make_df(spark, "id int, text string", enumerate(texts))
    dictionary_df = make_df(spark, "phrase string", [[phrase] for phrase in phrases])
    return find_phrases(texts_df, "text", dictionary_df, "phrase")


def test_find_phrases_matches_brute_force_search(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(12))) for _ in range(80)]
    phrases = [" ".join(rng.choices("abcd", k=rng.randint(1, 5))) for _ in range(40)]
    expected = {
        (text_id, phrase)
        for text_id, text in enumerate(texts)
        for phrase in phrases
        if f" {phrase} " in f" {text} "
    }
    assert_rows(found(spark, texts, phrases), expected)


def test_matches_only_whole_words_at_any_position(spark):
    texts = [None, "", "Rentenreform", "wort " * 5000 + "DIE—Linke!", "die neue Linke"]
    assert_rows(found(spark, texts, ["rente", "die linke", ""]), [(3, "die linke")])


def test_empty_dictionary_returns_no_matches(spark):
    assert_rows(found(spark, ["a b"], []), [])
