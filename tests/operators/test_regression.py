import numpy as np
from pyspark.sql.functions import col, lit

from tallyhouse.operators.regression import fit_linear, fit_transitions
from tests.support import SPARSE_VECTOR_TYPE, assert_rows, make_df, sparse

PAIR_SCHEMA = f"before {SPARSE_VECTOR_TYPE}, after {SPARSE_VECTOR_TYPE}"


def test_fit_linear_handles_collinear_and_constant_features(spark):
    train_df = make_df(
        spark, "x double, y double", [(float(x), 3.0 - 2 * x) for x in range(20)]
    )
    x = col("x")
    prediction = fit_linear(train_df, [x, 2 * x, lit(1.0)], col("y"))
    assert_rows(make_df(spark, "x double", [(30.0,)]).select(prediction), [(-57.0,)])


def test_fit_linear_predicts_zero_for_empty_training_set(spark):
    prediction = fit_linear(
        make_df(spark, "x double, y double", []), [col("x")], col("y")
    )
    assert_rows(make_df(spark, "x double", [(1.0,)]).select(prediction), [(0.0,)])


def test_fit_transitions_recovers_known_transition_matrix(spark):
    transitions = np.array(
        [[0.8, 0.2, 0.0, 0.0], [0.0, 0.7, 0.1, 0.2], [0.1, 0.0, 0.9, 0.0]]
    )
    before = np.random.default_rng(10).random((200, 3)) * [50, 30, 2]
    train_df = make_df(
        spark, PAIR_SCHEMA, zip(map(sparse, before), map(sparse, before @ transitions))
    )
    assert np.allclose(
        fit_transitions(train_df, np.arange(3), np.arange(4)), transitions, atol=1e-3
    )


def test_transition_matrix_is_row_stochastic_without_exact_solution(spark):
    train_df = make_df(
        spark, PAIR_SCHEMA, [(sparse([1]), sparse([9, -4])), (sparse([2]), sparse([7]))]
    )
    transitions = fit_transitions(train_df, np.arange(2), np.arange(2))
    assert np.allclose(transitions[0], [1, 0], atol=1e-3)
    assert (transitions >= 0).all() and np.allclose(transitions.sum(axis=1), 1)
