"""Tests for permutation importances and learning curves, with results checked in pandas."""

import numpy as np
import pytest

from cohortlab import study
from cohortlab.learning.trees import MODEL_KINDS, build_binary_classifier
from cohortlab.queries import classifiers
from tests.helpers import auc, rows


@pytest.fixture(scope="module")
def points(table):
    """Generate rows whose label depends strongly on ``a``, weakly on ``b`` and not on the mostly null ``c``."""
    rng = np.random.default_rng(0)
    a, b, noise = rng.normal(size=(3, 1500))
    actual = (2 * a + b + noise > 0).astype(int).tolist()
    c = [None if key % 3 else f"c{key}" for key in range(1500)]
    return table(
        "key long, a double, b double, c string, actual int",
        zip(range(1500), a, b, c, actual),
    )


def test_holdout_permutation_importance_ranks_all_predictors_per_model(
    spark, sample_data
):
    report = classifiers.holdout_permutation_importance(spark, sample_data).toPandas()
    assert set(report.model) == set(MODEL_KINDS)
    for _, ranking in report.sort_values("importance_rank").groupby("model"):
        assert (
            sorted(ranking.feature) == sorted(study.PREDICTORS)
            and ranking.importance.is_monotonic_decreasing
        )
        assert (
            ranking.auc.nunique() == 1
            and ranking.importance.iloc[0] > 0.01
            and ranking.importance.iloc[-1] > -0.01
        )


def test_boosting_improves_holdout_auc_without_overfitting(spark, sample_data):
    curves = (
        classifiers.boosting_learning_curves(spark, sample_data)
        .toPandas()
        .sort_values("round_no")
    )
    assert curves.groupby("model").round_no.max().to_dict() == {
        "adaboost": 20,
        "boosted_trees": 12,
    }
    for _, curve in curves.groupby("model"):
        assert (
            curve.test_auc.iloc[-1] > curve.test_auc.iloc[0] + 0.02
            and curve.gap.abs().max() < 0.06
        )
