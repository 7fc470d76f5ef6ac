"""Tests for AdaBoost against a brute-force reference and for the holdout accuracy of each model job."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql.functions import concat, expr, lit, pmod, xxhash64

from cohortlab import study
from cohortlab.learning import boosting
from cohortlab.learning.boosting import AdaBoost
from cohortlab.learning.trees import MODEL_KINDS
from cohortlab.operators.stage import save_state
from cohortlab.plans import classification
from cohortlab.queries import classifiers, streams
from cohortlab.sources.tables import read_table, table_path, write_table
from cohortlab.streaming import serving
from tests.helpers import auc, to_indexed_pandas, load, rows, values


def best_single_feature_auc(exams: pd.DataFrame) -> float:
    """Return the highest ROC AUC of any single raw numeric feature, in either direction."""
    labelled = exams[exams.num.notna()]
    return max(
        0.5 + abs(auc(labelled[name], labelled.num > 0) - 0.5)
        for name in study.MEASURES
    )


def assert_good_predictions(result: pd.DataFrame, cohort: pd.DataFrame) -> None:
    has_label = cohort.num.notna()
    labels = cohort.num[has_label] > 0
    assert result.index.equals(cohort.index) and result.score.between(0, 1).all()
    assert (result.predicted == (result.score >= 0.5)).all()
    assert (result.actual[has_label] == labels).all() and result.actual[
        ~has_label
    ].isna().all()
    assert (result.predicted[has_label] == labels).mean() > max(
        labels.mean(), 1 - labels.mean()
    )
    assert (
        auc(result.score[has_label], labels) >= best_single_feature_auc(cohort) + 0.15
    )


def brute_force_stumps(exams: pd.DataFrame, n_rounds: int) -> list[tuple]:
    complete = exams[[*study.MEASURES, "num"]].dropna()
    labels = (complete.num > 0).to_numpy()
    weights = np.ones(len(complete))
    stumps = [
        (name, t, above)
        for name in study.MEASURES
        for t in np.unique(complete[name])
        for above in (True, False)
    ]
    misclassified = np.array(
        [
            ((complete[name].to_numpy() > t) == above) != labels
            for name, t, above in stumps
        ],
        dtype=float,
    )
    rounds = []
    for round_no in range(1, n_rounds + 1):
        errors = misclassified @ weights / weights.sum()
        best = np.argmax(errors <= errors.min() + 1e-10)
        alpha = math.log((1 - errors[best]) / errors[best])
        rounds.append(
            (
                round_no,
                *stumps[best],
                pytest.approx(errors[best], rel=1e-9),
                pytest.approx(alpha, rel=1e-9),
            )
        )
        weights = weights * np.exp(alpha * misclassified[best])
    return rounds


def test_stumps_match_brute_force_search(spark, data):
    assert classifiers.adaboost_stump_rounds(
        spark, data
    ).collect() == brute_force_stumps(load(data, "exams"), 20)


def test_distributed_threshold_search_matches_brute_force(
    spark, awkward_data, as_if_large, monkeypatch
):
    monkeypatch.setattr(boosting, "LOCAL_THRESHOLDS", 10)
    exams = read_table(spark, awkward_data, "exams").withColumn(
        "label", study.has_disease()
    )
    scorecard = AdaBoost(study.MEASURES, n_rounds=3).fit(exams).scorecard(spark)
    assert scorecard.collect() == brute_force_stumps(load(awkward_data, "exams"), 3)


def test_boosting_stops_early_on_perfect_or_chance_level_stump(table):
    separable_df = table(
        "`x.1` double, label int", [(1.0, 1), (2.0, 1), (3.0, 0), (None, 0)]
    )
    model = AdaBoost(["x.1"]).fit(separable_df)
    assert (model.stumps, values(model.transform(separable_df), "score")[:3]) == (
        [],
        [1, 1, 0],
    )
    for uninformative_rows in ([(1.0, 0), (1.0, 1)], []):
        chance_model = AdaBoost(["x.1"]).fit(
            table(separable_df.schema, uninformative_rows)
        )
        assert values(chance_model.transform(separable_df), "score") == [0.5] * 4


def test_quantile_thresholds_give_near_optimal_error_on_full_dataset(spark, table):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(5000, 2))
    label = x[:, 1] + rng.normal(size=5000) > 0.3
    df = table(
        "a double, b double, label int", zip(*x.T.tolist(), label.astype(int).tolist())
    )
    (stump,) = AdaBoost(["a", "b"], n_rounds=1, max_thresholds=31).fit(df).stumps
    (exact_stump,) = AdaBoost(["a", "b"], n_rounds=1).fit(df).stumps
    assert stump["weighted_error"] == pytest.approx(
        ((x[:, 1] > stump["threshold"]) != label).mean()
    )
    assert 0 <= stump["weighted_error"] - exact_stump["weighted_error"] < 0.01
    assert AdaBoost(["a"], max_thresholds=31).fit(df.limit(0)).stumps == []


@pytest.fixture(scope="module")
def noise_sites(spark, sample_data, tmp_path_factory) -> str:
    """Hash the sample exams into 4,000 synthetic sites in three networks, so site has no predictive signal."""
    data_dir = tmp_path_factory.mktemp("noise_sites")
    site = expr("concat('s', pmod(xxhash64(id), 4000))")
    for name in ("exams", "holdout_exams"):
        write_table(
            read_table(spark, sample_data, name).withColumn("dataset", site),
            data_dir,
            name,
        )
    write_table(
        spark.range(4000).selectExpr(
            "'s' || id AS dataset", "'n' || id % 3 AS network"
        ),
        data_dir,
        "sites",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        classifiers.random_forest_disease,
        classifiers.adaboost_disease,
        classifiers.boosted_trees_disease,
    ],
)
def test_models_are_robust_to_high_cardinality_noise(spark, noise_sites, query):
    assert_good_predictions(
        to_indexed_pandas(query(spark, noise_sites)), load(noise_sites, "holdout_exams")
    )


def test_noise_sites_have_low_importance_and_are_reported_as_leakage(
    spark, noise_sites
):
    site = to_indexed_pandas(
        classifiers.forest_feature_importance(spark, noise_sites)
    ).loc["dataset"]
    assert site.importance_rank > 6 and site.importance < 0.03
    audit = to_indexed_pandas(classifiers.category_leakage_audit(spark, noise_sites))
    assert audit.own_auc["dataset"] > 0.9 and audit.cross_fitted_auc[
        "dataset"
    ] == pytest.approx(0.5, abs=0.04)
    assert audit.leakage.drop("dataset").abs().max() < 0.03


@pytest.fixture(scope="module")
def many_sites(spark, sample_data, tmp_path_factory) -> str:
    """Write a synthetic study of 800 small sites in which the site fully determines the label."""
    data_dir = tmp_path_factory.mktemp("many_sites")
    site = pmod(xxhash64("id"), lit(800))
    for name in ("exams", "holdout_exams", "exam_feed"):
        overrides = {"dataset": concat(lit("s"), site), "num": site % 2}
        write_table(
            read_table(spark, sample_data, name).withColumns(overrides), data_dir, name
        )
    return str(data_dir)


def test_forest_learns_from_many_small_sites(spark, many_sites):
    assert (
        to_indexed_pandas(
            classifiers.forest_feature_importance(spark, many_sites)
        ).importance_rank["dataset"]
        == 1
    )
    predictions = to_indexed_pandas(
        classifiers.random_forest_disease(spark, many_sites)
    )
    assert (predictions.predicted == predictions.actual).mean() > 0.95


def test_stream_scoring_with_saved_vocabulary_too_large_to_broadcast(
    spark, many_sites, as_if_large, tmp_path
):
    model = classification.train_disease_model(
        read_table(spark, many_sites, "exams"), columns=["age", "dataset"]
    )
    save_state(spark, model, tmp_path / classification.MODEL_STATE)
    assert list(tmp_path.glob(f"{classification.MODEL_STATE}/table-*"))
    scores = to_indexed_pandas(
        serving.score_feed(
            spark, "not read", table_path(many_sites, "exam_feed"), str(tmp_path)
        )
    )
    feed = load(many_sites, "exam_feed").groupby("message_id").head(1)
    assert (scores.predicted == feed.num).mean() > 0.95


def test_scores_are_independent_of_parallelism(spark, awkward_data, monkeypatch):
    def compute_scores(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        return to_indexed_pandas(
            classifiers.random_forest_disease(spark, awkward_data)
        ).score

    assert compute_scores(2).equals(compute_scores(4))


def test_exceeding_max_classes_raises(spark, awkward_data, tmp_path):
    with pytest.raises(ValueError, match="max_classes"):
        classification.predict_severity(
            spark,
            table_path(awkward_data, "exams"),
            "not read",
            tmp_path,
            max_classes=2,
        )


@pytest.mark.parametrize(
    "query",
    [
        classifiers.random_forest_disease,
        classifiers.adaboost_disease,
        classifiers.boosted_trees_disease,
    ],
)
def test_disease_models_outperform_single_feature_baseline(spark, sample_data, query):
    assert_good_predictions(
        to_indexed_pandas(query(spark, sample_data)), load(sample_data, "holdout_exams")
    )


def test_feed_scores_outperform_single_feature_baseline(spark, sample_data):
    feed = load(sample_data, "exam_feed").groupby("message_id").head(1)
    unseen = feed[feed.num.notna() & ~feed.id.isin(load(sample_data, "exams").index)]
    result = to_indexed_pandas(streams.stream_score_feed(spark, sample_data))
    assert result.id.equals(feed.id)
    assert (
        auc(result.probability[unseen.index], unseen.num > 0)
        >= best_single_feature_auc(unseen) + 0.1
    )


def test_severity_model_outperforms_majority_class_baseline(spark, data):
    def macro_f1(actual, predicted):
        correct = actual[actual == predicted]
        return np.mean(
            [
                2
                * (correct == c).sum()
                / ((actual == c).sum() + (predicted == c).sum())
                for c in set(actual)
            ]
        )

    exams = load(data, "exams")
    result = to_indexed_pandas(classifiers.random_forest_severity(spark, data))
    assert (
        result.actual.equals(load(data, "holdout_exams").num)
        and result.predicted.isin(exams.num).all()
    )
    assert result.confidence.between(1 / exams.num.nunique(), 1).all()
    labelled = result.dropna().assign(usual=exams.num.mode()[0])
    assert (labelled.predicted == labelled.actual).mean() >= (
        labelled.usual == labelled.actual
    ).mean() + 0.03
    assert (
        macro_f1(labelled.actual, labelled.predicted)
        >= macro_f1(labelled.actual, labelled.usual) + 0.1
    )


def test_comparison_matches_saved_models_and_scores_ignore_cohort_labels(
    spark, awkward_data, tmp_path
):
    study_path = table_path(awkward_data, "exams")
    cohort_path = table_path(awkward_data, "holdout_exams")
    cohort = load(awkward_data, "holdout_exams").dropna(subset="num")
    comparison = to_indexed_pandas(
        classification.compare_classifiers(spark, study_path, cohort_path, tmp_path)
    )
    write_table(
        spark.read.parquet(cohort_path).withColumn("num", lit(0)),
        tmp_path,
        "relabelled",
    )
    assert set(comparison.n_train) == {load(awkward_data, "exams").num.count()}

    for kind in MODEL_KINDS:
        predictions = to_indexed_pandas(
            read_table(spark, tmp_path / kind, "predictions")
        )
        metrics = comparison.loc[kind]
        assert_good_predictions(predictions, cohort)
        assert (metrics.n_test, metrics.tp) == (
            len(predictions),
            (predictions.actual & predictions.predicted).sum(),
        )
        assert metrics.auc == pytest.approx(
            auc(predictions.score, predictions.actual == 1)
        )
        rescored_df = classification.score_cohort(
            spark, table_path(tmp_path, "relabelled"), tmp_path / kind, tmp_path
        )
        assert (
            to_indexed_pandas(rescored_df)
            .score[predictions.index]
            .equals(predictions.score)
        )
    assert read_table(spark, tmp_path, "confusion_matrices").count() == 12
    assert read_table(spark, tmp_path, "roc_curves").where("point = 0").count() == 3


def test_importances_sum_to_one_and_rank_best_split_feature_in_top_three(
    spark, sample_data
):
    exams = load(sample_data, "exams").dropna(subset="num")
    labels = exams.num > 0

    def best_split_gain(name):
        x = exams[name]
        split_masks = [
            x == value if name in study.CATEGORIES else x < value
            for value in x.dropna().unique()
        ]
        return max(
            (labels[m].mean() - labels[~m].mean()) ** 2 * m.mean() * (~m).mean()
            for m in split_masks
            if m.any()
        )

    result = to_indexed_pandas(
        classifiers.forest_feature_importance(spark, sample_data)
    )
    assert result.importance.sum() == pytest.approx(1) and set(result.n_train) == {
        len(exams)
    }
    assert result.sort_values("importance").importance_rank.tolist() == list(
        range(12, 0, -1)
    )
    assert result.importance_rank[max(result.index, key=best_split_gain)] <= 3
