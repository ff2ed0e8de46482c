from pyspark.sql.functions import lit

from tallyhouse.functions import numbers
from tests.support import assert_column_mapping


def test_parse_integer_accepts_sign_and_padding_within_int64_range(spark):
    valid = {"7": 7, "  -12 ": -12, "+3": 3, "007": 7, str(2**63 - 1): 2**63 - 1}
    invalid = [
        None,
        "",
        " ",
        "-",
        "x",
        "1.0",
        "1e3",
        "1 2",
        "\t4",
        "5\n",
        "٣",
        str(2**63),
    ]
    assert_column_mapping(spark, numbers.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_decimal_rejects_special_literals_accepted_by_cast(spark):
    valid = {"1.5": 1.5, " -.5 ": -0.5, "3.": 3.0, "1.0E-4": 0.0001}
    invalid = [None, "", ".", "NaN", "Infinity", "1d", "0x1p3", "1,5"]
    assert_column_mapping(spark, numbers.parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_grouped_integer_strips_whitespace_and_given_separators(spark):
    cases = {
        "1.234": 1234,
        "1 234": 1234,
        "1\u00a0234": 1234,
        "-": None,
        "k. A.": None,
        "9": 9,
    }
    assert_column_mapping(spark, numbers.parse_grouped_integer, cases | {"1,234": None})
    with_commas = cases | {"1,234": 1234}
    assert_column_mapping(
        spark, lambda text: numbers.parse_grouped_integer(text, ".,"), with_commas
    )


def test_parse_percent_uses_decimal_comma(spark):
    cases = {
        "12,5 %": 12.5,
        "0,0%": 0.0,
        "7": 7.0,
        "x": None,
        "%": None,
        "1.234,5": None,
    }
    assert_column_mapping(spark, numbers.parse_percent, cases)


def test_placeholders_are_trimmed_and_case_sensitive(spark):
    cases = {"": True, " - ": True, "x": True, "X": False, "0": False}
    assert_column_mapping(spark, numbers.is_placeholder, cases)


def test_percent_is_null_for_zero_or_null_denominator(spark):
    cases = {4: 25.0, 0: None, None: None}
    assert_column_mapping(
        spark, lambda total: numbers.percent(lit(1), total), cases, "bigint"
    )


def test_rounds_half_away_from_zero(spark):
    cases = {1.005: 1.01, -1.005: -1.01, 0.125: 0.13, 2.344: 2.34, None: None}
    assert_column_mapping(spark, numbers.rounded, cases, "double")
