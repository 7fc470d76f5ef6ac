"""Queries that train, apply and validate classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlab import study
from cohortlab.learning.boosting import AdaBoost
from cohortlab.learning.features import LABEL
from cohortlab.learning.label_means import TargetMeanEncoder
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.reshape import spread
from cohortlab.plans import any_table, classification, tree_models, validation
from cohortlab.session import run_concurrently
from cohortlab.sources.scratch import new_scratch_path
from cohortlab.sources.tables import read_table, table_path


def random_forest_disease(spark: SparkSession, data: str) -> DataFrame:
    """Predict disease in the holdout cohort with a random forest."""
    return classification.predict_disease(
        spark, *_get_paths(spark, data, "random_forest_disease"), "random_forest"
    )


def adaboost_disease(spark: SparkSession, data: str) -> DataFrame:
    """Predict disease in the holdout cohort with AdaBoost."""
    return classification.predict_disease(
        spark, *_get_paths(spark, data, "adaboost_disease"), "adaboost"
    )


def boosted_trees_disease(spark: SparkSession, data: str) -> DataFrame:
    """Predict disease in the holdout cohort with gradient-boosted trees."""
    return classification.predict_disease(
        spark, *_get_paths(spark, data, "boosted_trees_disease"), "boosted_trees"
    )


def random_forest_severity(spark: SparkSession, data: str) -> DataFrame:
    """Predict the severity class of each holdout exam with a random forest."""
    return classification.predict_severity(
        spark, *_get_paths(spark, data, "random_forest_severity")
    )


def train_and_compare_classifiers(spark: SparkSession, data: str) -> DataFrame:
    """Train the three disease classifiers and compare their performance on the holdout cohort."""
    return classification.compare_classifiers(
        spark, *_get_paths(spark, data, "compare_classifiers")
    )


def classify_any_table(spark: SparkSession, data: str) -> DataFrame:
    """Predict disease for every lab panel and external risk score, training three models separately on each table.

    Rows from the same exam share a label, so the train/test split is grouped by exam.
    """
    outcomes = read_table(spark, data, "exams").select(
        study.KEY, study.has_disease().alias("disease")
    )
    key_by_table = {"lab_panels": "panel_id", "risk_scores": "score_id"}

    def classify(table_name: str) -> DataFrame:
        labelled = join_lookup(
            read_table(spark, data, table_name), outcomes, [study.KEY]
        )
        output_path = new_scratch_path(spark, f"classify_{table_name}")
        scored = any_table.classify_table(
            labelled,
            "disease",
            output_path,
            key=key_by_table[table_name],
            group=study.KEY,
        )
        return scored.select(lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.union, run_concurrently(spark, classify, key_by_table))


def encode_label_means(spark: SparkSession, data: str) -> DataFrame:
    """Target-encode categories as disease rates: cross-fitted for the study table, from the full fit for the holdout."""
    encoder, encoded_study = TargetMeanEncoder(study.CATEGORIES).cross_fit(
        _read_labelled_categories(spark, data), study.KEY
    )
    encoded_holdout = encoder.transform(read_table(spark, data, "holdout_exams"))
    cohorts = {"study": encoded_study, "holdout": encoded_holdout}
    cohort_dfs = (
        df.select(lit(name).alias("cohort"), study.KEY, *study.CATEGORIES)
        for name, df in cohorts.items()
    )
    return reduce(DataFrame.union, cohort_dfs)


def category_leakage_audit(spark: SparkSession, data: str) -> DataFrame:
    """Measure target leakage per categorical column by comparing the AUC of in-sample and cross-fitted encodings."""
    return TargetMeanEncoder(study.CATEGORIES).leakage(
        _read_labelled_categories(spark, data), study.KEY
    )


def holdout_permutation_importance(spark: SparkSession, data: str) -> DataFrame:
    """Rank features for each model type by permutation importance (the drop in holdout ROC AUC)."""
    return classification.explain_classifiers(
        spark, *_get_paths(spark, data, "explain_classifiers")
    )


def boosting_learning_curves(spark: SparkSession, data: str) -> DataFrame:
    """Compute ROC AUC after each round of AdaBoost and boosted trees, on the study table and the holdout cohort."""
    return classification.trace_boosting(
        spark, *_get_paths(spark, data, "trace_boosting")
    )


def newton_boosting_disease(spark: SparkSession, data: str) -> DataFrame:
    """Predict disease in the holdout cohort with regularized second-order boosting on unimputed measures."""
    return tree_models.boost_disease(
        spark, *_get_paths(spark, data, "newton_boosting_disease")
    )


def newton_boosting_severity(spark: SparkSession, data: str) -> DataFrame:
    """Predict the most likely and the expected severity of each holdout exam with multiclass boosting."""
    return tree_models.boost_severity(
        spark, *_get_paths(spark, data, "newton_boosting_severity")
    )


def monotone_boosting_disease(spark: SparkSession, data: str) -> DataFrame:
    """Predict disease in the holdout cohort with monotonic boosted trees, so a worse measure never lowers the score."""
    return tree_models.boost_monotone(
        spark, *_get_paths(spark, data, "monotone_boosting_disease")
    )


def boosting_continued_on_feed(spark: SparkSession, data: str) -> DataFrame:
    """Predict disease in the holdout cohort before and after warm-starting saved boosted trees on new feed exams."""
    exams_path, holdout_path, output_path = _get_paths(
        spark, data, "boosting_continued_on_feed"
    )
    model_path = new_scratch_path(spark, "newton_boosting_disease")
    tree_models.boost_disease(spark, exams_path, holdout_path, model_path)
    return tree_models.continue_boosting(
        spark,
        exams_path,
        table_path(data, "exam_feed"),
        holdout_path,
        model_path,
        output_path,
    )


def adaboost_severity(spark: SparkSession, data: str) -> DataFrame:
    """Predict the most likely and the expected severity of each holdout exam with AdaBoost over shallow trees."""
    return tree_models.adaboost_severity(
        spark, *_get_paths(spark, data, "adaboost_severity")
    )


def forest_severity_sets(spark: SparkSession, data: str) -> DataFrame:
    """Build a severity prediction set for each holdout exam, targeting 90% coverage within every class."""
    return tree_models.predict_severity_sets(
        spark, *_get_paths(spark, data, "forest_severity_sets")
    )


def feature_effect_curves(spark: SparkSession, data: str) -> DataFrame:
    """Compute each model type's feature effect curves over the deciles of each measure in the holdout cohort."""
    return classification.trace_effects(
        spark, *_get_paths(spark, data, "feature_effect_curves")
    )


def classifier_auc_differences(spark: SparkSession, data: str) -> DataFrame:
    """Test whether AdaBoost and boosted trees have a significantly higher holdout AUC than the random forest."""
    return classification.weigh_differences(
        spark, *_get_paths(spark, data, "classifier_auc_differences")
    )


def forest_out_of_bag(spark: SparkSession, data: str) -> DataFrame:
    """Compute a random forest's out-of-bag disease probability for each labelled exam."""
    return tree_models.validate_out_of_bag(
        spark, table_path(data, "exams"), new_scratch_path(spark, "forest_out_of_bag")
    )


def prediction_reasons(spark: SparkSession, data: str) -> DataFrame:
    """Compute each feature's contribution to the boosted trees' log odds of disease for every holdout exam."""
    exams_path, holdout_path, output_path = _get_paths(
        spark, data, "prediction_reasons"
    )
    classification.predict_disease(
        spark, exams_path, holdout_path, output_path, "boosted_trees"
    )
    return tree_models.give_reasons(
        spark, exams_path, holdout_path, output_path, output_path
    )


def shapley_feature_importance(spark: SparkSession, data: str) -> DataFrame:
    """Rank features for each model type by the magnitude of their Shapley values on the holdout cohort."""
    return tree_models.compare_reasons(
        spark, *_get_paths(spark, data, "shapley_feature_importance")
    )


def adaboost_calibrated(spark: SparkSession, data: str) -> DataFrame:
    """Convert AdaBoost's vote share for each holdout exam to a probability, calibrating on half of the holdout."""
    exams_path, holdout_path, output_path = _get_paths(
        spark, data, "adaboost_calibrated"
    )
    model_path = new_scratch_path(spark, "adaboost")
    classification.predict_disease(
        spark, exams_path, holdout_path, model_path, "adaboost"
    )
    return tree_models.calibrate(spark, holdout_path, model_path, output_path)


def adaboost_stump_rounds(spark: SparkSession, data: str) -> DataFrame:
    """Build an interpretable risk scorecard: twenty boosted decision stumps on the raw measures, with their weights."""
    exams = read_table(spark, data, "exams").select(
        study.KEY, *study.MEASURES, study.has_disease().alias(LABEL)
    )
    model = AdaBoost(study.MEASURES, n_rounds=20).fit(spread(exams, study.KEY))
    return model.scorecard(spark).withColumnRenamed("positive_above", "disease_above")


def forest_feature_importance(spark: SparkSession, data: str) -> DataFrame:
    """Rank features by their importance in a random forest."""
    return classification.feature_importance(read_table(spark, data, "exams"))


def cross_validate_by_network(spark: SparkSession, data: str) -> DataFrame:
    """Compute a random forest's out-of-fold disease probability for each exam, with folds grouped by site network."""
    output_path = new_scratch_path(spark, "cross_validate_by_network")
    return validation.cross_validate_networks(
        spark, table_path(data, "exams"), table_path(data, "sites"), output_path
    )


def tune_boosted_trees(spark: SparkSession, data: str) -> DataFrame:
    """Return the cross-validated ROC AUC of each boosted-tree hyperparameter setting, and refit and save the best."""
    return validation.tune_boosting(
        spark, table_path(data, "exams"), new_scratch_path(spark, "tune_boosted_trees")
    )


def _read_labelled_categories(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "exams").select(
        study.KEY, *study.CATEGORIES, study.has_disease().alias(LABEL)
    )


def _get_paths(
    spark: SparkSession, data: str, output_name: str
) -> tuple[str, str, str]:
    """Return the paths of the study table, the holdout table and a new output directory."""
    return (
        table_path(data, "exams"),
        table_path(data, "holdout_exams"),
        new_scratch_path(spark, output_name),
    )
