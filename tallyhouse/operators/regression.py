"""Least-squares regression on Gram matrices, whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from tallyhouse.operators.vectors import sum_outer_products

_MAX_STEPS = 200_000


def fit_linear(df: DataFrame, features: Sequence[Column], target: Column) -> Column:
    """Regress ``target`` on a few features and an intercept, and return the prediction column.

    Collinear and constant features are supported. For empty input the prediction is 0.
    """
    terms = [lit(1.0), *features]
    inputs = df.select(
        *[term.alias(f"_{i}") for i, term in enumerate([*terms, target])]
    )
    upper = np.triu_indices(len(inputs.columns))
    sums = inputs.agg(
        *[F.sum(col(f"_{i}") * col(f"_{j}")) for i, j in zip(*upper)]
    ).first()
    gram = np.zeros((len(inputs.columns),) * 2)
    gram[upper] = gram.T[upper] = [value or 0.0 for value in sums]
    weights = np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-10)[0]
    return sum(
        float(weight) * term for weight, term in zip(weights, terms, strict=True)
    )


def fit_transitions(
    df: DataFrame,
    source_axes: np.ndarray,
    target_axes: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Fit the transition matrix that best maps each row's ``before`` to its ``after``.

    Both are sparse vectors, indexed by the sorted ``source_axes`` and ``target_axes``. Flows are
    non-negative and sum to 1 per source. The squared error is guaranteed to exceed the optimum by
    at most ``tolerance * (1 + optimum)``.
    """
    gram = sum_outer_products(df.select("before", "before"), source_axes, source_axes)
    cross = sum_outer_products(df.select("before", "after"), source_axes, target_axes)
    target_sum_squares = (
        df.select(inline("after")).select(F.sum(F.pow("value", 2))).first()[0]
    )

    # Accelerated projected gradient. Sources differ in size by orders of magnitude, so each has
    # its own step size; the absolute row sums of the Gram matrix bound the curvature.
    curvature = np.abs(gram).sum(axis=1, keepdims=True)
    step_size = 1 / np.where(curvature > 0, curvature, 1.0)
    flows = lookahead = np.full(cross.shape, 1 / len(target_axes))
    grad = lookahead_grad = gram @ flows - cross
    steps_since_restart, lower_bound = 0, 0.0
    for _ in range(_MAX_STEPS):
        loss = np.vdot(flows, grad) - np.vdot(flows, cross) + target_sum_squares
        # The loss is convex, so its tangent plane gives a lower bound over all feasible matrices.
        lower_bound = max(
            lower_bound, loss - 2 * (np.vdot(flows, grad) - grad.min(axis=1).sum())
        )
        if loss - lower_bound <= tolerance * (1 + lower_bound):
            return flows
        new_flows = _project_onto_simplex(lookahead - step_size * lookahead_grad)
        delta = new_flows - flows
        new_grad = gram @ new_flows - cross
        steps_since_restart = (
            0
            if np.vdot(lookahead - new_flows, delta / step_size) > 0
            else steps_since_restart + 1
        )
        momentum = steps_since_restart / (steps_since_restart + 3)
        flows = new_flows
        lookahead = new_flows + momentum * delta
        grad, lookahead_grad = new_grad, new_grad + momentum * (new_grad - grad)
    raise RuntimeError(f"the flows did not settle in {_MAX_STEPS} steps")


def _project_onto_simplex(matrix: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex (non-negative values that sum to 1)."""
    excess = np.cumsum(-np.sort(-matrix, axis=1), axis=1) - 1
    threshold = (excess / np.arange(1, matrix.shape[1] + 1)).max(axis=1, keepdims=True)
    return np.maximum(matrix - threshold, 0)
