"""Queries that run a streaming job over all available messages and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab import study
from cohortlab.functions.columns import conform_to_schema
from cohortlab.plans.preprocessing import compact_features
from cohortlab.queries.cleaning import CLEANED_PREDICTORS_SCHEMA
from cohortlab.sources.scratch import new_scratch_path
from cohortlab.sources.tables import table_path
from cohortlab.streaming import monitoring, serving


def stream_preprocess_feed(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate the feed messages, then encode and scale them with parameters fitted on the study table."""
    output_path = new_scratch_path(spark, "stream_preprocess_feed")
    features = serving.preprocess_feed(
        spark, table_path(data, "exams"), table_path(data, "exam_feed"), output_path
    )
    return compact_features(features, output_path, leading=[study.MESSAGE_KEY])


def stream_clean_and_upsert(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest version of each exam in the feed, cleaned with parameters fitted on the study table."""
    output_path = new_scratch_path(spark, "stream_clean_and_upsert")
    cleaned = serving.clean_feed(
        spark, table_path(data, "exams"), table_path(data, "exam_feed"), output_path
    )
    return conform_to_schema(
        cleaned,
        f"id bigint, message_id bigint, {CLEANED_PREDICTORS_SCHEMA}, num bigint",
    )


def stream_score_feed(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate the feed messages and score them for disease with a model trained on the study table."""
    output_path = new_scratch_path(spark, "stream_score_feed")
    return serving.score_feed(
        spark, table_path(data, "exams"), table_path(data, "exam_feed"), output_path
    )


def stream_class_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute the class distribution over the latest version of each exam in the feed."""
    output_path = new_scratch_path(spark, "stream_class_distribution")
    return monitoring.class_balance(spark, table_path(data, "exam_feed"), output_path)


def stream_running_moments(spark: SparkSession, data: str) -> DataFrame:
    """Compute summary statistics of the valid measures, using the latest version of each exam in the feed."""
    return monitoring.running_moments(
        spark,
        table_path(data, "exam_feed"),
        new_scratch_path(spark, "stream_running_moments"),
    )


def stream_daily_quality(spark: SparkSession, data: str) -> DataFrame:
    """Count missing and invalid values in the feed per exam date and column."""
    return monitoring.daily_quality(
        spark,
        table_path(data, "exam_feed"),
        new_scratch_path(spark, "stream_daily_quality"),
    )


def stream_daily_confusion(spark: SparkSession, data: str) -> DataFrame:
    """Compute the daily confusion matrix and accuracy for each external scorer."""
    output_path = new_scratch_path(spark, "stream_daily_confusion")
    return monitoring.daily_confusion(
        spark, table_path(data, "exams"), table_path(data, "risk_scores"), output_path
    )
