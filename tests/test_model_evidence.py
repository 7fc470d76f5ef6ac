"""Tests for AUC differences, conformal prediction sets and effect curves against brute force and holdout data."""

import math

import numpy as np
import pytest

from cohortlab import study
from cohortlab.learning.conformal import ConformalCalibrator
from cohortlab.learning.trees import MODEL_KINDS
from cohortlab.queries import classifiers
from cohortlab.sources.tables import read_table
from tests.helpers import to_indexed_pandas, load, physical_plan, values

SCORE_SCHEMA = "`my.model` string, patient long, actual int, score double"
PROBABILITY_SCHEMA = "label int, chances array<double>"


def test_conformal_thresholds_are_exact_and_give_per_class_holdout_coverage(
    table, either_size
):
    rng = np.random.default_rng(0)
    probs = rng.dirichlet([6, 2, 1], 40_000).round(2)
    labels = (rng.random((40_000, 1)) > probs.cumsum(axis=1)[:, :2]).sum(axis=1)
    rows = [
        (label, [*row_probs, 0.0])
        for label, row_probs in zip(labels.tolist(), probs.tolist())
    ]
    edge_cases = [
        (None, [1.0] * 4),
        (0, None),
        (7, [1.0] * 4),
        *[(3, [0.0, 0.0, 0.0, 1.0])] * 8,
    ]
    calibrator = ConformalCalibrator(4).fit(
        table(PROBABILITY_SCHEMA, rows[:20_000] + edge_cases)
    )

    sorted_probs = [
        np.sort(probs[:20_000][labels[:20_000] == label, label]) for label in range(3)
    ]
    assert calibrator.thresholds == [
        *(
            class_probs[(len(class_probs) + 1) // 10 - 1]
            for class_probs in sorted_probs
        ),
        0.0,
    ]
    holdout_df = calibrator.transform(table(PROBABILITY_SCHEMA, rows[20_000:]))
    covered = np.array([row.label in row.plausible for row in holdout_df.collect()])
    assert all(
        0.86 < covered[labels[20_000:] == label].mean() < 0.95 for label in range(3)
    )
    assert "Exchange" not in physical_plan(holdout_df)


def test_nine_calibration_rows_suffice_for_90_percent_coverage(table):
    calibrator = ConformalCalibrator(1).fit(
        table(PROBABILITY_SCHEMA, [(0, [n / 10]) for n in range(1, 10)])
    )
    assert values(
        calibrator.transform(
            table(PROBABILITY_SCHEMA, [(0, [0.1]), (0, [0.09]), (0, None)])
        ),
        "plausible",
    ) == [[0], [], []]


def test_scores_decrease_with_peak_heart_rate_for_all_models(spark, sample_data):
    curves = to_indexed_pandas(classifiers.feature_effect_curves(spark, sample_data))
    total_effects = curves.groupby(["feature", "model"])["rise"].sum()
    assert len(total_effects) == len(study.MEASURES) * len(MODEL_KINDS)
    assert (total_effects["thalch"] < 0).all() and (total_effects["oldpeak"] > 0).all()
    assert (
        curves.query("feature == 'chol'")["lower"].min() >= study.LOWER_BOUNDS["chol"]
    )


def test_paired_auc_difference_has_lower_standard_error_than_individual_auc(
    spark, sample_data
):
    report = to_indexed_pandas(
        classifiers.classifier_auc_differences(spark, sample_data)
    )
    challengers = report.drop("random_forest")
    assert (
        len(challengers) == 2
        and (challengers["difference_error"] < challengers["standard_error"]).all()
    )
    np.testing.assert_allclose(
        challengers["difference"], challengers["auc"] - report["auc"]["random_forest"]
    )
    assert set(report["n_shared"]) == {
        load(sample_data, "holdout_exams")["num"].count()
    }
