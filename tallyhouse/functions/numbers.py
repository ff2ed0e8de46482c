"""Parsers for number formats used by statistics offices and APIs, and zero-safe ratios."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
    try_divide,
    try_multiply,
)

# Missing-value markers in result sheets: blank, "no votes" and "did not stand".
NULL_PLACEHOLDERS = ("", "-", "x")

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_placeholder(text: Column) -> Column:
    """Check whether a cell is a missing-value placeholder."""
    return trim(text).isin(*NULL_PLACEHOLDERS)


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, allowing leading and trailing spaces."""
    # Matching the regex first also avoids a JVM exception for every non-numeric cell.
    return regexp_substr(text, lit(_INTEGER)).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a number with a decimal point. Literals such as ``NaN`` return null."""
    return regexp_substr(text, lit(_DECIMAL)).try_cast("double")


def parse_grouped_integer(text: Column, separators: str = ".") -> Column:
    """Parse an integer with whitespace or any of ``separators`` as thousands separators."""
    return parse_integer(regexp_replace(text, rf"(?U)[\s{re.escape(separators)}]", ""))


def parse_percent(text: Column) -> Column:
    """Parse a percentage with a decimal comma, such as ``12,5 %``."""
    return parse_decimal(replace(replace(text, lit("%")), lit(","), lit(".")))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is zero."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def rounded(value: Column | str) -> Column:
    """Round a published metric to two decimal places, with ties rounded away from zero."""
    return F.round(value, 2)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a count column, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(value), lit(0))
