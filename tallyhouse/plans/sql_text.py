"""DuckDB SQL expression helpers shared by the ``sql`` modules of several domains."""

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + "T[0-9:.]+(Z|[+-][0-9:]+)"


def cast_integer(expr: str) -> str:
    """Cast a string expression to a 64-bit integer, allowing surrounding spaces."""
    return _strict_cast(expr, _INTEGER_PATTERN, "BIGINT")


def day(expr: str) -> str:
    """Cast a string expression in ``yyyy-MM-dd`` format to a date."""
    return _strict_cast(expr, _DATE_PATTERN, "DATE")


def cast_timestamp(expr: str) -> str:
    """Cast an ISO 8601 string expression with a time zone to a timestamp."""
    return _strict_cast(expr, _TIMESTAMP_PATTERN, "TIMESTAMPTZ")


def round_half_up(expr: str) -> str:
    """Round a double to two decimals via its string representation, so 1.005 becomes 1.01."""
    return f"round(({expr})::TEXT::DECIMAL(38, 20), 2)::DOUBLE"


def _strict_cast(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {sql_type}) END"
