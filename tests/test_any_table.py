"""Tests for the schema-agnostic classification job."""

import math
from datetime import date

import numpy as np
import pytest

from cohortlab.learning.trees import MODEL_KINDS
from cohortlab.plans import any_table
from cohortlab.queries import classifiers
from cohortlab.sources.tables import read_table, table_path, write_table
from tests.helpers import auc, to_indexed_pandas, load

# Includes column names that collide with the job's internal columns, and one that needs quoting.
SCHEMA = (
    "name string, unit int, score double, label string, features boolean, `a.b` decimal(5,1), "
    "x0 double, probability date, secret string, outcome string"
)


@pytest.fixture(scope="module")
def visits(table):
    """Return synthetic visits for 400 patients. ``secret`` leaks the target, and ``label`` identifies the patient."""
    rng = np.random.default_rng(0)
    is_ill = rng.random(400) < 0.4

    def make_visit(visit_id):
        patient_id = visit_id % 400
        outcome = "ill" if is_ill[patient_id] else "well"
        score = rng.choice(
            [rng.normal(2 * is_ill[patient_id]), math.nan, math.inf, None],
            p=[0.91, 0.03, 0.03, 0.03],
        )
        flag = bool(rng.random() < 0.3 + 0.4 * is_ill[patient_id])
        target = outcome if patient_id % 10 else None
        return (
            f"v{visit_id}",
            patient_id,
            score,
            f"p{patient_id}",
            flag,
            None,
            1.0,
            date(2020, 1, 1),
            outcome,
            target,
        )

    records = [make_visit(visit_id) for visit_id in range(1600)]
    return table(SCHEMA, records + records[:1] * 800)


@pytest.fixture(scope="module")
def fitted(spark, visits, tmp_path_factory):
    """Run the job and return its output directory and predictions."""
    output_dir = tmp_path_factory.mktemp("any_table")
    write_table(visits, output_dir, "visits")
    options = {
        "ignore": ["secret", "absent"],
        "key": "name",
        "group": "unit",
        "positive": "ill",
    }
    return (
        output_dir,
        any_table.classify(
            spark, table_path(output_dir, "visits"), "outcome", output_dir, **options
        ).toPandas(),
    )


def test_scores_each_row_once_and_keeps_each_patient_in_one_split(visits, fitted):
    result = fitted[1].join(
        to_indexed_pandas(visits.distinct())[["unit", "outcome"]], "row_id"
    )
    assert (
        result.groupby("model").row_id.agg(["nunique", "size"]).values.tolist()
        == [[1600, 1600]] * 3
    )
    assert result.actual.equals(result.outcome.map({"ill": 1.0, "well": 0.0}))
    assert (result.split == "unlabelled").equals(result.outcome.isna())
    assert result.groupby("unit").split.nunique().max() == 1
    assert (
        result.probability.between(0, 1).all()
        and (result.predicted == (result.probability >= 0.5)).all()
    )


def test_saved_metrics_match_test_split_without_leakage(spark, fitted):
    output_dir, result = fitted
    comparison = to_indexed_pandas(read_table(spark, output_dir, "comparison"))
    for kind, test_rows in result[result.split == "test"].groupby("model"):
        metrics = comparison.loc[kind]
        assert (metrics.n_test, metrics.n_train) == (
            len(test_rows),
            1440 - len(test_rows),
        )
        assert metrics.accuracy == pytest.approx(
            (test_rows.predicted == test_rows.actual).mean()
        )
        assert (
            0.85
            < metrics.auc
            == pytest.approx(auc(test_rows.probability, test_rows.actual == 1))
            and metrics.auc < 0.97
        )
    assert read_table(spark, output_dir, "confusion_matrices").count() == 12
    assert read_table(spark, output_dir, "roc_curves").where("point = 0").count() == 3


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_saved_model_reproduces_scores_without_target_column(
    spark, visits, fitted, tmp_path, kind
):
    output_dir, result = fitted
    unlabelled_df = write_table(visits.drop("outcome").distinct(), tmp_path, "later")
    scored = any_table.score_table(
        spark, table_path(tmp_path, "later"), output_dir / kind, tmp_path
    )
    assert scored.columns == [
        *unlabelled_df.drop("probability").columns,
        "probability",
        "predicted",
    ]
    assert to_indexed_pandas(scored).label.equals(
        to_indexed_pandas(unlabelled_df).label
    )
    assert (
        to_indexed_pandas(scored).probability.to_dict()
        == result[result.model == kind].set_index("row_id").probability.to_dict()
    )


def test_classifies_csv_without_key_and_defaults_to_greater_label_as_positive(
    spark, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "x,y\n" + "".join(f"{x % 10},{x % 10 > 6}\n" for x in range(200))
    )
    result = any_table.classify(
        spark, str(tmp_path / "in.csv"), "y", tmp_path
    ).toPandas()
    assert (
        len(result) == 600
        and result.actual.sum() == 180
        and result.predicted.equals(result.actual)
    )


@pytest.mark.parametrize(
    "options, reason",
    [
        ({"target": "label"}, "more than two classes"),
        ({"target": "x0"}, "fewer than two classes"),
        ({"target": "absent"}, "lacks"),
        ({"target": "outcome", "positive": "unwell"}, "ill and well"),
        ({"target": "outcome", "test_share": 1}, "test_share"),
        (
            {
                "target": "outcome",
                "ignore": "name unit score label features a.b x0 secret".split(),
            },
            "no numeric",
        ),
    ],
)
def test_rejects_invalid_targets_and_options(visits, tmp_path, options, reason):
    with pytest.raises(ValueError, match=reason):
        any_table.classify_table(visits, output=tmp_path, **options)


def test_panel_and_score_models_match_best_single_feature_auc(spark, sample_data):
    result = classifiers.classify_any_table(spark, sample_data).toPandas()
    severity = load(sample_data, "exams").num
    for name, best_feature in (("lab_panels", "troponin"), ("risk_scores", "score")):
        source = load(sample_data, name).groupby(level=0).head(1)
        for kind in MODEL_KINDS:
            predictions = (
                result[(result.table_name == name) & (result.model == kind)]
                .set_index("row_id")
                .sort_index()
            )
            assert predictions.index.equals(source.index) and predictions.actual.equals(
                source.id.map(severity).clip(upper=1)
            )
            exam_splits = (
                predictions.split[predictions.actual.notna()]
                .groupby(source.id)
                .unique()
                .map(tuple)
            )
            assert (
                abs((exam_splits == ("test",)).mean() - 0.25)
                <= 2 / math.sqrt(len(exam_splits))
                and exam_splits.map(len).max() == 1
            )
            test_rows = predictions[predictions.split == "test"]
            baseline_auc = auc(
                source[best_feature][test_rows.index], test_rows.actual == 1
            )
            assert auc(
                test_rows.probability, test_rows.actual == 1
            ) >= baseline_auc - 0.02 - 2 / math.sqrt(len(test_rows))
