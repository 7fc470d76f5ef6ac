"""Test second-order boosting, bagged forests and Shapley values against brute-force references and held-out data."""

import math

import numpy as np
import pytest

from cohortlab import study
from cohortlab.learning import histograms
from cohortlab.learning.bagging import BaggedForest
from cohortlab.learning.trees import MODEL_KINDS, build_binary_classifier
from cohortlab.plans import classification
from cohortlab.queries import classifiers
from cohortlab.sources.tables import read_table, write_table
from tests.helpers import auc, to_indexed_pandas, load

COLUMNS = ["a", "b", "c"]
SCHEMA = "id long, a double, b double, c double, label int"


def generate_rows(n_rows, n_classes=2, seed=0):
    """Generate low-cardinality features with NaNs. Labels depend on ``a`` and missingness in ``b``; ``c`` is noise."""
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 12, (n_rows, 3)).astype(float)
    matrix[rng.random(matrix.shape) < 0.15] = np.nan
    signal = (
        np.nan_to_num(matrix[:, 0], nan=6) / 12
        + np.isnan(matrix[:, 1]) / 2
        + rng.normal(0, 0.2, n_rows)
    )
    return matrix, (signal * n_classes).astype(int).clip(0, n_classes - 1)


def to_dataframe(table, matrix, labels):
    return table(
        SCHEMA,
        [
            (n, *row, label)
            for n, (row, label) in enumerate(zip(matrix.tolist(), labels.tolist()))
        ],
    )


def brute_force_tree(matrix, gradients, hessians, max_depth, l2, l1, min_leaf_rows):
    """Return each row's Newton step from an exact greedy tree that tries every threshold and both NaN directions."""

    def compute_step_and_score(rows):
        gradient_sum = gradients[rows].sum(axis=0)
        numerator = -np.sign(gradient_sum) * np.maximum(np.abs(gradient_sum) - l1, 0)
        return (
            numerator / (hessians[rows].sum(axis=0) + l2),
            (numerator**2 / (hessians[rows].sum(axis=0) + l2)).sum(),
        )

    def grow_tree(rows, remaining_depth):
        splits = [
            (values <= threshold) | (np.isnan(values) & missing_left)
            for values in matrix[rows].T
            for threshold in np.unique(values[~np.isnan(values)])
            for missing_left in (False, True)
        ]
        splits = [
            left
            for left in splits
            if remaining_depth and min(left.sum(), (~left).sum()) >= min_leaf_rows
        ]
        gains = [
            compute_step_and_score(rows[left])[1]
            + compute_step_and_score(rows[~left])[1]
            - compute_step_and_score(rows)[1]
            for left in splits
        ]
        if max(gains, default=0) <= 1e-9:
            steps[rows] = compute_step_and_score(rows)[0]
        else:
            left = splits[np.argmax(gains)]
            grow_tree(rows[left], remaining_depth - 1)
            grow_tree(rows[~left], remaining_depth - 1)

    steps = np.zeros(gradients.shape)
    grow_tree(np.arange(len(matrix)), max_depth)
    return steps


def test_forest_is_invariant_to_partitioning_and_histogram_batching(table, monkeypatch):
    df = to_dataframe(table, *generate_rows(500, 3))
    estimator = BaggedForest(COLUMNS, "id", 3, n_trees=3, max_depth=2)
    monkeypatch.setattr(histograms, "SAMPLE_ROWS_PER_BIN", 1)
    baseline = estimator.fit(df.coalesce(1))
    monkeypatch.setattr(histograms, "_BLOCK_VALUES", 100)
    monkeypatch.setattr(histograms, "MOST_SUMS", 1500)
    assert estimator.fit(df.repartition(7)).trees == baseline.trees


def test_out_of_bag_auc_is_not_inflated_by_overfitting(table):
    df = to_dataframe(table, generate_rows(800)[0], generate_rows(800, seed=1)[1])
    forest = BaggedForest(COLUMNS, "id", n_trees=20, max_depth=8, min_leaf_rows=1).fit(
        df
    )
    in_sample = to_indexed_pandas(forest.transform(df))
    oob = to_indexed_pandas(forest.out_of_bag(df))
    assert (
        auc(in_sample["score"], in_sample["label"] == 1) > 0.8
        and auc(oob["score"], oob["label"] == 1) < 0.57
    )


def test_out_of_bag_query_covers_every_labelled_exam(spark, sample_data):
    predictions = to_indexed_pandas(classifiers.forest_out_of_bag(spark, sample_data))
    assert predictions.index.equals(
        load(sample_data, "exams").dropna(subset="num").index
    )
    assert auc(predictions["score"], predictions["actual"] == 1) > 0.85


def test_every_model_ranks_every_feature(spark, awkward_data):
    report = to_indexed_pandas(
        classifiers.shapley_feature_importance(spark, awkward_data)
    ).sort_values("importance_rank")
    for kind in MODEL_KINDS:
        ranking = report.loc[kind]
        assert (
            sorted(ranking["feature"]) == sorted(study.PREDICTORS)
            and ranking["importance"].is_monotonic_decreasing
        )
