"""Streaming jobs that apply pipelines fitted on the study table to incoming exams.

Each job fits its model on the first run and saves it in the output folder. Later runs
load that model, so messages are processed consistently even if the study table has changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlab import study
from cohortlab.operators.metrics import apply_threshold
from cohortlab.operators.stage import has_state, load_state, save_state
from cohortlab.plans.classification import MODEL_STATE, train_disease_model
from cohortlab.plans.cleaning import CLEANING_STATE, cleaning_pipeline
from cohortlab.plans.preprocessing import PREPROCESSING_STATE, preprocessing_pipeline
from cohortlab.sources import files
from cohortlab.sources.inputs import read_source
from cohortlab.sources.keyed import KeyedTable
from cohortlab.sources.tables import create_local_table
from cohortlab.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_to_table,
    deduplicate_stream,
    for_each_batch,
    read_stream,
)


def preprocess_feed(
    spark: SparkSession,
    source: str,
    feed: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Encode and scale incoming exams, appending each message exactly once to the ``features`` table."""
    model = _load_or_fit_model(
        spark,
        source,
        files.join(output, PREPROCESSING_STATE),
        preprocessing_pipeline().fit,
    )
    messages = deduplicate_stream(
        read_stream(spark, feed, study.FEED_SCHEMA, pace), study.MESSAGE_KEY
    )
    return append_to_table(model.transform(messages), output, "features", pace)


def score_feed(
    spark: SparkSession,
    source: str,
    feed: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming exams for disease with a random forest, appending each message exactly once to ``scores``."""
    model = _load_or_fit_model(
        spark, source, files.join(output, MODEL_STATE), train_disease_model
    )
    messages = deduplicate_stream(
        read_stream(spark, feed, study.FEED_SCHEMA, pace), study.MESSAGE_KEY
    )
    scores = model.transform(messages).select(
        study.MESSAGE_KEY,
        study.KEY,
        col("score").alias("probability"),
        apply_threshold(col("score")).alias("predicted"),
    )
    return append_to_table(scores, output, "scores", pace)


def clean_feed(
    spark: SparkSession,
    source: str,
    feed: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Clean incoming exams and upsert the latest version of each into the ``cleaned`` table.

    The outcome column is left unchanged. A late-arriving older version never overwrites a newer one.
    """
    pipeline = cleaning_pipeline(untouched=[study.OUTCOME])
    model = _load_or_fit_model(
        spark, source, files.join(output, CLEANING_STATE), pipeline.fit
    )
    cleaned = model.transform(read_stream(spark, feed, study.FEED_SCHEMA, pace))
    table = build_latest_exams_table(cleaned, files.join(output, "cleaned"))
    for_each_batch(
        cleaned, lambda batch, _: table.upsert(batch), output, "cleaned", pace
    )
    return table.read()


def build_latest_exams_table(
    messages: DataFrame, folder: str, log_changes: bool = False
) -> KeyedTable:
    """Return the keyed table in ``folder`` holding the latest message per exam, creating it empty if missing."""
    table = KeyedTable(
        messages.sparkSession,
        folder,
        study.KEY,
        study.MESSAGE_ORDER,
        log_changes=log_changes,
    )
    if not table.exists():
        table.create(create_local_table(messages.sparkSession, [], messages.schema))
    return table


def _load_or_fit_model(
    spark: SparkSession,
    source: str,
    model_dir: str,
    fit: Callable[[DataFrame], PipelineModel],
) -> PipelineModel:
    if not has_state(spark, model_dir):
        exams = read_source(spark, source)
        study.validate_exams(exams)
        save_state(spark, fit(exams.select(*study.EXAM_SCHEMA.names)), model_dir)
    return load_state(spark, model_dir)
