"""Queries that evaluate external triage tools against the outcomes of the exams they scored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlab import study
from cohortlab.operators import metrics
from cohortlab.operators.calibration import IsotonicCalibrator, reliability_table
from cohortlab.operators.comparison import compare_areas
from cohortlab.operators.roc import RocAnalysis, approximate_roc_curve
from cohortlab.plans.validation import scores_with_outcomes
from cohortlab.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Compute each tool's confusion matrix of predicted versus actual severity."""
    return metrics.confusion_matrix(_read_grade_predictions(spark, data), ["scorer"])


def per_class_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute precision, recall and F1 per tool and severity class, with macro and weighted F1 averages."""
    return metrics.per_class_metrics(_read_grade_predictions(spark, data), ["scorer"])


def classification_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each tool's disease predictions."""
    predictions = _scores(spark, data).withColumn(
        "predicted", metrics.apply_threshold(col("score"))
    )
    return metrics.binary_metrics(predictions, ["scorer"])


def metrics_by_site(spark: SparkSession, data: str) -> DataFrame:
    """Compute classification metrics and ROC AUC per tool and site, to find where each tool underperforms."""
    return RocAnalysis(
        study.with_site(_scores(spark, data, keep=[study.SITE])), ["scorer", "site"]
    ).metrics()


def roc_curve(spark: SparkSession, data: str) -> DataFrame:
    """Compute each tool's full ROC curve, with a point at every distinct score."""
    return RocAnalysis(_scores(spark, data), ["scorer"]).curve()


def roc_auc(spark: SparkSession, data: str) -> DataFrame:
    """Compute each tool's exact ROC AUC."""
    return RocAnalysis(_scores(spark, data), ["scorer"]).area()


def approx_roc_curve(spark: SparkSession, data: str) -> DataFrame:
    """Approximate each tool's ROC curve and AUC using 101 points, with bounded error."""
    return approximate_roc_curve(_scores(spark, data), ["scorer"])


def best_f1_threshold(spark: SparkSession, data: str) -> DataFrame:
    """Find the decision threshold that maximizes each tool's F1."""
    return RocAnalysis(_scores(spark, data), ["scorer"]).best_f1()


def roc_auc_interval(spark: SparkSession, data: str) -> DataFrame:
    """Compute each tool's ROC AUC with a 95% confidence interval, to distinguish real differences from noise."""
    return RocAnalysis(_scores(spark, data), ["scorer"]).area_interval()


def tool_auc_differences(spark: SparkSession, data: str) -> DataFrame:
    """Compare each tool's AUC with the most used tool's, clustering standard errors by exam to handle repeat scores."""
    exams = read_table(spark, data, "exams").withColumn("exam", col(study.KEY))
    labelled_scores = scores_with_outcomes(
        read_table(spark, data, "risk_scores"), exams, "score", ["exam"]
    )
    return compare_areas(
        labelled_scores.withColumn("actual", study.has_disease()), "scorer", "exam"
    )


def reliability_curve(spark: SparkSession, data: str) -> DataFrame:
    """Compute each tool's observed disease rate in ten equal-width score bins, Brier score and calibration error."""
    return reliability_table(_scores(spark, data), ["scorer"])


def calibrate_tool_scores(spark: SparkSession, data: str) -> DataFrame:
    """Calibrate scores to observed disease rates with per-tool isotonic regression, skipping rows with no scorer."""
    scores = (
        read_table(spark, data, "risk_scores")
        .select("score_id", "scorer", "score")
        .dropna()
        .distinct()
    )
    return IsotonicCalibrator(["scorer"]).fit(_scores(spark, data)).transform(scores)


def _read_grade_predictions(spark: SparkSession, data: str) -> DataFrame:
    labelled_grades = scores_with_outcomes(
        read_table(spark, data, "risk_scores"),
        read_table(spark, data, "exams"),
        "grade",
    )
    return labelled_grades.withColumnsRenamed(
        {study.OUTCOME: "actual", "grade": "predicted"}
    )


def _scores(spark: SparkSession, data: str, keep: Sequence[str] = ()) -> DataFrame:
    scores = read_table(spark, data, "risk_scores")
    exams = read_table(spark, data, "exams")
    labelled_scores = scores_with_outcomes(scores, exams, "score", keep)
    return labelled_scores.withColumn("actual", study.has_disease())
