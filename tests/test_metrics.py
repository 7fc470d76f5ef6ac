"""Tests for classification metrics and ROC curves."""

import numpy as np
import pytest

from cohortlab.operators.metrics import (
    binary_metrics,
    confusion_matrix,
    per_class_metrics,
)
from cohortlab.operators.roc import RocAnalysis, approximate_roc_curve
from cohortlab.queries import evaluation, evaluation_sql
from tests.helpers import to_indexed_pandas, rows, run_sql

SCORED_SCHEMA = "actual int, score double"


def assert_roc_close(approx_roc, fpr, tpr):
    """Assert that the approximate points and AUC are within tolerance of the interpolated exact ROC curve."""
    assert approx_roc.fpr.tolist() == [point / 100 for point in range(101)]
    assert approx_roc.tpr.is_monotonic_increasing and approx_roc.tpr.iloc[-1] == 1
    grid = np.linspace(0, 2, 4001)
    curve = np.column_stack([np.interp(grid, fpr + tpr, rate) for rate in (fpr, tpr)])
    assert (
        np.abs(approx_roc[["fpr", "tpr"]].to_numpy()[:, None] - curve)
        .max(axis=2)
        .min(axis=1)
        .max()
        < 0.002
    )
    assert np.abs(approx_roc.auc - np.trapezoid(tpr, fpr)).max() < 0.002


def test_metrics_with_zero_denominator_are_null(table):
    df = table("actual int, predicted int", [(0, 0), (0, 0), (None, 1), (1, None)])
    assert rows(binary_metrics(df)) == [(2, 0, 0, 2, 0, 1.0, None, None, None)]


def test_confusion_matrix_and_metrics_include_predicted_only_labels(table):
    df = table("actual int, predicted int", [(0, 0), (0, 0), (0, 0), (0, 9)])
    assert rows(confusion_matrix(df)) == [
        (0, 0, 3, 0.75),
        (0, 9, 1, 0.25),
        (9, 0, 0, None),
        (9, 9, 0, None),
    ]
    assert rows(per_class_metrics(df))[1] == (
        9,
        0,
        1,
        0,
        0.0,
        None,
        0.0,
        pytest.approx(3 / 7),
        pytest.approx(6 / 7),
    )


def test_tied_scores_share_one_roc_point_and_get_half_credit_in_auc(table):
    roc = RocAnalysis(
        table(
            SCORED_SCHEMA, [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (1, float("nan"))]
        )
    )
    points = rows(roc.curve().select("point", "threshold", "tp", "fp"))
    assert points == [(0, None, 0, 0), (1, 0.9, 1, 0), (2, 0.5, 2, 1), (3, 0.1, 2, 2)]
    assert rows(roc.area()) == [(2, 2, 0.875)]


def test_best_f1_breaks_ties_by_highest_threshold(table):
    best = (
        RocAnalysis(table(SCORED_SCHEMA, [(1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6)]))
        .best_f1()
        .first()
    )
    assert (best.threshold, best.f1) == (0.9, pytest.approx(2 / 3))


def test_approximate_roc_curves_match_exact_curves(spark, data):
    result = to_indexed_pandas(evaluation.approx_roc_curve(spark, data))
    exact = (
        run_sql(data, evaluation_sql.ROC_CURVES)
        .to_pandas()
        .dropna(subset=["tpr", "fpr"])
        .sort_values("point")
    )
    assert set(result.index) == set(exact.scorer)
    for scorer, curve in exact.groupby("scorer"):
        assert_roc_close(result.loc[scorer].sort_values("point"), curve.fpr, curve.tpr)


def test_approximate_roc_handles_high_cardinality_ties_and_class_imbalance(spark):
    score_expr = "IF(id % 3 = 0, 0.5, randn(1) + actual) AS score"
    df = spark.range(100_000).selectExpr("int(id % 50 = 0) AS actual", score_expr)
    exact = to_indexed_pandas(RocAnalysis(df).curve())
    assert_roc_close(to_indexed_pandas(approximate_roc_curve(df)), exact.fpr, exact.tpr)
