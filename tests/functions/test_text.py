import csv
import io
import random

from tallyhouse.functions import text
from tallyhouse.functions.evaluation import first_match
from tests.support import assert_column_mapping


def test_split_lines_splits_on_lf_or_crlf(spark):
    cases = {
        "": [],
        "\ufeff": [],
        "\n": [""],
        "a": ["a"],
        "\ufeffa\r\nb\n": ["a", "b"],
        "a\n\n\ufeffb\n\n": ["a", "", "\ufeffb", ""],
        "a\rb\r\r\nc\r": ["a\rb\r", "c\r"],
        None: None,
    }
    assert_column_mapping(spark, text.split_lines, cases)


def test_split_quoted_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    cases = {}
    for _ in range(300):
        cells = ["".join(rng.choices('aä ;"\\', k=rng.randrange(4))) for _ in range(4)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, delimiter=";", lineterminator="", quoting=quoting).writerow(
            cells
        )
        cases[buffer.getvalue()] = cells
    assert_column_mapping(spark, text.split_quoted_cells, cases)


def test_unmatched_quote_does_not_merge_cells(spark):
    cases = {'a"b;c': ['a"b', "c"], '"a;b': ['"a', "b"]}
    assert_column_mapping(spark, text.split_quoted_cells, cases)


def test_empty_and_missing_cells_are_null(spark):
    cases = {"a;b": "b", "a; ": " ", "a;": None, "a": None}
    assert_column_mapping(
        spark, lambda line: text.cell_at(text.split_cells(line), 2), cases
    )
    assert_column_mapping(
        spark, lambda line: text.cell_at(text.split_cells(line), 0), {"a;b": None}
    )


def test_words_are_runs_of_letters_and_digits(spark):
    cases = {
        "BÜNDNIS 90/Die Grünen": ["bündnis", "90", "die", "grünen"],
        "Gru\u0308ne": ["gru", "ne"],
        "a_b🎉c\nm²": ["a", "b", "c", "m"],
        " – ": [],
    }
    assert_column_mapping(spark, text.words, cases)


def test_first_match_returns_label_of_first_true_condition(spark):
    def classify_size(number):
        return first_match({"large": number > 9, "small": number > 0}, "none")

    assert_column_mapping(
        spark, classify_size, {10: "large", 1: "small", 0: "none", None: "none"}, "int"
    )
