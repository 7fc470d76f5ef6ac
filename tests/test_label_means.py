"""Tests for target mean encoding and the cross-fitting that prevents target leakage."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from cohortlab.learning.label_means import TargetMeanEncoder
from tests.helpers import to_indexed_pandas, rows, values


@pytest.fixture(scope="module")
def made_up() -> pd.DataFrame:
    """Generate skewed data: one category with a third of the rows, many rare ones, nulls and a few missing labels."""
    rng = np.random.default_rng(0)
    categories = np.where(
        rng.random(600) < 1 / 3, "hot", rng.integers(200, size=600).astype(str)
    )
    df = pd.DataFrame(
        {
            "key": range(600),
            "c.1": categories,
            "same": "x",
            "label": rng.integers(2, size=600) * 1.0,
        }
    )
    df.loc[::50, "c.1"], df.loc[::70, "label"] = None, None
    return df.assign(
        fold=[
            int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) % 5
            for key in df.key
        ]
    )


def cross_fitted(spark, df: pd.DataFrame) -> pd.DataFrame:
    spark_df = spark.createDataFrame(df).replace(float("nan"), None)
    return to_indexed_pandas(
        TargetMeanEncoder(["c.1", "same"], prior_rows=3).cross_fit(spark_df, "key")[1]
    )


def test_category_means_are_smoothed_toward_global_mean(table, either_size):
    train_df = table(
        "c string, label double",
        [("a", 1.0), ("a", 1.0), ("b", 0.0), ("b", 1.0), ("rare", 0.0)],
    )
    test_df = table("i int, c string", enumerate(["a", "b", "rare", "new", None]))
    encoder = TargetMeanEncoder(["c"], prior_rows=2)
    for fitted in (encoder.fit(train_df), encoder.cross_fit(train_df, "label")[0]):
        assert values(fitted.transform(test_df).orderBy("i"), "c") == pytest.approx(
            [0.8, 0.55, 0.4, 0.6, 0.6]
        )


def test_training_rows_are_encoded_with_out_of_fold_means(spark, made_up, either_size):
    def expected_encoding(row):
        out_of_fold = made_up[made_up.fold != row.fold].dropna(subset="label")
        category_labels = out_of_fold.label[out_of_fold["c.1"] == row["c.1"]]
        return made_up.label.mean() + (
            category_labels - out_of_fold.label.mean()
        ).sum() / (len(category_labels) + 3)

    result = cross_fitted(spark, made_up)
    np.testing.assert_allclose(
        result["c.1"], made_up.apply(expected_encoding, axis=1), rtol=1e-12
    )
    assert result.same.nunique() == 1 and list(result.columns) == list(
        made_up.columns[1:]
    )


def test_permuting_labels_within_fold_only_changes_encodings_of_other_folds(
    spark, made_up
):
    permuted = made_up.copy()
    in_fold = made_up.fold == 2
    permuted.loc[in_fold, "label"] = made_up.label[in_fold].to_numpy()[::-1]
    unchanged = (
        cross_fitted(spark, made_up)["c.1"] == cross_fitted(spark, permuted)["c.1"]
    )
    assert unchanged[in_fold].all() and not unchanged[~in_fold].all()


def test_labels_do_not_leak_between_rows_with_same_key(table):
    df = table(
        "patient string, c string, label int",
        [("p", "a", 1)] * 5 + [(None, "b", 0)] * 5,
    )
    assert set(
        values(TargetMeanEncoder(["c"], prior_rows=0).cross_fit(df, "patient")[1], "c")
    ) == {0.5}


def test_leakage_auc_is_null_for_all_null_column_or_single_class(table):
    df = table(
        "key int, c string, empty string, label int",
        [(1, "a", None, 1), (2, "b", None, 1)],
    )
    report = TargetMeanEncoder(["c", "empty"]).leakage(df, "key")
    assert rows(report) == [("c", 2, None, None, None), ("empty", 0, None, None, None)]


def test_rejects_too_few_folds_and_unlabelled_data(table):
    with pytest.raises(ValueError, match="n_folds"):
        TargetMeanEncoder(["c"], n_folds=1)
    with pytest.raises(ValueError, match="no labelled rows"):
        TargetMeanEncoder(["c"]).fit(table("c string, label double", [("a", None)]))
