"""Helpers that control how often and in what order expressions are evaluated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, lit, when


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression exactly once per row. Must be used as a top-level column.

    Predicate pushdown inlines a projected expression into the filter, which would reparse a
    document for every condition that references it. Spark never does this across a generator.
    """
    return explode(array(expr))


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first matching rule, or ``default`` if none match."""
    return coalesce(*[when(cond, name) for name, cond in rules.items()], lit(default))
