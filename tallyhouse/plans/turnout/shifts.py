"""Repair rows whose values were shifted into neighbouring columns in a spreadsheet export.

Values shifted off the sheet are unrecoverable and stay null; they are never imputed.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_prepend,
    array_remove,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    least,
    lit,
    log1p,
    size,
    sqrt,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
    zip_with,
)

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.plans.turnout.checks import vote_residuals
from tallyhouse.plans.turnout.unify import PRECINCT
from tallyhouse.sources.tables import TURNOUT_MEASURES

_MEASURE_COUNT = len(TURNOUT_MEASURES)
_ELIGIBLE, _VOTERS, _VALID_FIRST, _INVALID_FIRST, _VALID_SECOND, _INVALID_SECOND = (
    range(_MEASURE_COUNT)
)

# Minimum number of non-null values needed to infer an alignment reliably.
_MIN_VALUES = 3

# Prior mean and standard deviation of ln(measure / voters), and the prior's weight in rows.
_PRIOR_PROPORTIONS = (
    (0.6, 0.4),
    (0.0, 0.0),
    (-0.015, 0.01),
    (-4.2, 0.7),
    (-0.015, 0.01),
    (-4.2, 0.7),
)
_PRIOR_ROWS = 5
_MIN_DEVIATION = 0.01

# Penalties in log-likelihood units for each implied cell insertion or deletion point, each value
# from outside the measure columns, and vote totals that differ by more than the miscount tolerance.
_SHIFT_COST = 4.0
_EXTRA_VALUE_COST = 4.0
_IMBALANCE_COST = 4.0
_MISCOUNT_TOLERANCE = 3


def repair_right_shift(turnout: DataFrame) -> DataFrame:
    """Realign rows shifted one column to the right and flag them as ``repaired``.

    A row is shifted if its first measure is null and its first votes balance after shifting left.
    """
    observed = [col(name) for name in TURNOUT_MEASURES]
    realigned = [*observed[1:], lit(None)]
    is_balanced = (
        realigned[_VOTERS] == realigned[_VALID_FIRST] + realigned[_INVALID_FIRST]
    )
    is_shifted = (
        observed[_ELIGIBLE].isNull()
        & realigned[_ELIGIBLE].isNotNull()
        & is_balanced.eqNullSafe(True)
    )
    repaired_columns = {
        name: when(is_shifted, realigned[i]).otherwise(observed[i])
        for i, name in enumerate(TURNOUT_MEASURES)
    }
    return turnout.withColumns({**repaired_columns, "repaired": is_shifted})


def recover_unknown_shifts(turnout: DataFrame) -> DataFrame:
    """Realign rows in which any measures are shifted by any offset in either direction.

    Shifts preserve value order, so every order-preserving alignment is a candidate. Candidates are
    scored on vote balances and on proportions fitted to the table's balanced rows, and must
    improve on the original row by more than their shift penalty. Adds ``shift`` (the offset with
    the largest magnitude, positive to the right), ``moved_values`` and ``repaired``. The rows are
    not shuffled.
    """
    is_balanced = lit(True)
    for residual in vote_residuals().values():
        is_balanced &= residual.eqNullSafe(0)
    proportions = fit_proportions(turnout.filter(is_balanced))

    observed = array(*TURNOUT_MEASURES)
    non_null_indices = array_compact(
        transform(observed, lambda value, i: when(value.isNotNull(), i))
    )
    # An alignment maps each target column to the index of the source column holding its value.
    alignments = transform(
        get(_candidate_alignments(), size("filled")),
        lambda candidate: transform(candidate, lambda rank: get("filled", rank)),
    )
    best = array_min(
        transform(
            alignments, lambda alignment: _score_alignment(alignment, proportions)
        )
    )
    indexed = turnout.withColumns(
        {
            "seen": observed,
            "filled": evaluate_once(when(~is_balanced, non_null_indices)),
        }
    )
    scored = indexed.withColumn("best", evaluate_once(when(~is_balanced, best)))

    shifts = coalesce("best.slides", array())
    is_repaired = size(shifts) > 0
    repaired_columns = {
        name: when(is_repaired, get("best.values", i)).otherwise(col(name))
        for i, name in enumerate(TURNOUT_MEASURES)
    }
    max_shift = array_max(shifts)
    min_shift = array_min(shifts)
    return scored.withColumns(repaired_columns).select(
        *turnout.columns,
        coalesce(
            when(max_shift >= -min_shift, max_shift).otherwise(min_shift), lit(0)
        ).alias("shift"),
        size(shifts).alias("moved_values"),
        is_repaired.alias("repaired"),
    )


def fit_proportions(balanced_rows: DataFrame) -> tuple[tuple[float, float], ...]:
    """Estimate the mean and standard deviation of ln(measure / voters) for each measure.

    The prior counts as ``_PRIOR_ROWS`` pseudo-observations, so it determines the result for empty
    input and has less influence as the row count grows.
    """
    log_ratios = [log1p(name) - log1p("waehler") for name in TURNOUT_MEASURES]
    total_weight = F.count("*") + _PRIOR_ROWS
    estimates = []
    for log_ratio, (prior_mean, prior_stddev) in zip(
        log_ratios, _PRIOR_PROPORTIONS, strict=True
    ):
        sum_diff, sum_sq_diff = (
            coalesce(F.sum((log_ratio - prior_mean) ** n), lit(0.0)) for n in (1, 2)
        )
        variance = (sum_sq_diff + _PRIOR_ROWS * prior_stddev**2) / total_weight - (
            sum_diff / total_weight
        ) ** 2
        estimates.append(
            array(
                prior_mean + sum_diff / total_weight, sqrt(greatest(variance, lit(0.0)))
            )
        )
    valid_rows = balanced_rows.filter(
        (col("wahlberechtigte") > 0) & (least(*TURNOUT_MEASURES) >= 0)
    )
    return tuple(map(tuple, valid_rows.select(*estimates).first()))


def _candidate_alignments() -> Column:
    """Return order-preserving alignments to the measure columns, indexed by non-null count."""
    by_count = [[] for _ in range(_MEASURE_COUNT + 1)]
    for count in range(_MIN_VALUES, _MEASURE_COUNT + 1):
        for columns in combinations(range(_MEASURE_COUNT), count):
            rank_by_column = {column: rank for rank, column in enumerate(columns)}
            by_count[count].append(
                [rank_by_column.get(column) for column in range(_MEASURE_COUNT)]
            )
    # A row without nulls can only be shifted if unrelated values were shifted in from one side.
    for distance in range(1, _MEASURE_COUNT - _MIN_VALUES + 1):
        for offset in (distance, -distance):
            source_indices = [column + offset for column in range(_MEASURE_COUNT)]
            by_count[_MEASURE_COUNT].append(
                [i if 0 <= i < _MEASURE_COUNT else None for i in source_indices]
            )
    return from_json(lit(json.dumps(by_count)), "array<array<array<int>>>")


def _score_alignment(
    alignment: Column, proportions: tuple[tuple[float, float], ...]
) -> Column:
    """Return an alignment's ``cost``, non-zero offsets (``slides``) and realigned ``values``."""
    values = [get("seen", get(alignment, column)) for column in range(_MEASURE_COUNT)]
    offsets = array_compact(
        transform(alignment, lambda source, target: source - target)
    )
    shifts = array_remove(offsets, 0)
    # Inserting or deleting a cell shifts all later cells, so each offset change counts as one edit.
    offset_changes = zip_with(
        offsets, array_prepend(offsets, 0), lambda curr, prev: curr != prev
    )
    edit_count = size(F.filter(offset_changes, lambda changed: changed))
    extra_value_count = size("filled") - size(offsets)
    cost = (
        _proportion_cost(values, proportions)
        + _imbalance_cost(values)
        + _SHIFT_COST * edit_count
        + _EXTRA_VALUE_COST * extra_value_count
    )
    return struct(
        cost.alias("cost"), shifts.alias("slides"), array(*values).alias("values")
    )


def _proportion_cost(
    values: list[Column], proportions: tuple[tuple[float, float], ...]
) -> Column:
    """Sum the values' heavy-tailed (Student's t) negative log-likelihoods given the area size."""
    log_sizes = [
        log1p(value) - mean
        for value, (mean, _) in zip(values, proportions, strict=True)
    ]
    baseline = coalesce(
        *[log_sizes[i] for i in (_VOTERS, _VALID_FIRST, _VALID_SECOND, _ELIGIBLE)]
    )
    costs = [
        2.5 * log1p(F.pow((log_size - baseline) / max(stddev, _MIN_DEVIATION), 2) / 4)
        for log_size, (_, stddev) in zip(log_sizes, proportions, strict=True)
    ]
    # Only in-person precincts are guaranteed to have their own voter register.
    has_no_register = (values[_ELIGIBLE] == 0) & ~col("gebietstyp").eqNullSafe(PRECINCT)
    costs[_ELIGIBLE] = when(~has_no_register, costs[_ELIGIBLE])
    return sum(coalesce(cost, lit(0.0)) for cost in costs)


def _imbalance_cost(values: list[Column]) -> Column:
    """Penalize pairs of ballot totals that differ beyond the tolerance and reward exact matches."""
    totals = (
        values[_VOTERS],
        try_add(values[_VALID_FIRST], values[_INVALID_FIRST]),
        try_add(values[_VALID_SECOND], values[_INVALID_SECOND]),
    )
    diffs = [
        F.abs(try_subtract(left, right)) for left, right in combinations(totals, 2)
    ]
    return sum(
        when(diff > _MISCOUNT_TOLERANCE, _IMBALANCE_COST)
        .when(diff == 0, -1.0)
        .otherwise(0.0)
        for diff in diffs
    )
