"""Monitoring reports updated incrementally from a feed. Each micro-batch adds its counts without recounting history."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, when

from cohortlab import study
from cohortlab.functions.columns import is_missing
from cohortlab.functions.numeric import percentage
from cohortlab.operators.cleaning import NullBelowBounds
from cohortlab.operators.metrics import binary_counts, binary_scores, apply_threshold
from cohortlab.operators.moments import weighted_statistics
from cohortlab.operators.reshape import (
    melt,
    melt_numbers,
    melt_text,
    fill_missing_features,
)
from cohortlab.sources import files
from cohortlab.sources.inputs import read_source
from cohortlab.sources.keyed import KeyedTable
from cohortlab.sources.scratch import cached
from cohortlab.sources.versions import VersionLog
from cohortlab.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    RunningTotals,
    deduplicate_stream,
    for_each_batch,
    read_stream,
)
from cohortlab.streaming.serving import build_latest_exams_table


def daily_quality(
    spark: SparkSession, feed: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update the ``daily_quality`` report with missing and invalid value counts per exam date and column.

    Messages are deduplicated, and the sent date is used when the exam date is null.
    Late-arriving messages update past dates.
    """
    keys = ["exam_date", "feature"]
    too_sparse = col("n_missing") / col("n_messages") > study.NULL_THRESHOLD
    report = RunningTotals(
        spark,
        files.join(output, "daily_quality"),
        keys,
        lambda totals: totals.withColumn("too_sparse", too_sparse),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each flag is null for a missing value, true for an invalid value and false otherwise.
        flags = {
            name: when(~is_missing(batch_df, name), study.is_impossible(name))
            for name in study.FINDINGS
        }
        dated_df = batch_df.withColumn(
            "exam_date", coalesce("examined_at", "sent_at").cast("date")
        )
        grouped = melt(dated_df, flags, ["exam_date"]).groupBy(*keys)
        report.add(
            grouped.agg(
                count("*").alias("n_messages"),
                count_if(col("value").isNull()).alias("n_missing"),
                count_if("value").alias("n_invalid"),
            ),
            batch_id,
        )

    messages = deduplicate_stream(
        read_stream(spark, feed, study.FEED_SCHEMA, pace), study.MESSAGE_KEY
    )
    for_each_batch(messages, process_batch, output, "daily_quality", pace)
    return report.read()


def daily_confusion(
    spark: SparkSession,
    source: str,
    scores: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the ``daily_confusion`` report by evaluating streamed scores from external tools against exam outcomes.

    The report holds confusion matrix counts and accuracy per scorer and date. Scores are deduplicated,
    and late-arriving scores update past dates. The first run stores the outcomes range-partitioned by exam key,
    so a micro-batch reads only the ranges containing its scored exams and shuffles only those exams.
    """
    keys = ["scorer", "score_date"]
    outcomes = KeyedTable(spark, files.join(output, "outcomes"), study.KEY)
    if not outcomes.exists():
        exams_df = study.filter_labelled(read_source(spark, source))
        outcomes.create(exams_df.select(study.KEY, study.has_disease().alias("actual")))
    report = RunningTotals(
        spark,
        files.join(output, "daily_confusion"),
        keys,
        lambda totals: totals.select(*keys, *binary_scores()).select(
            *totals.columns, "accuracy"
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per exam so that frequently scored exams do not skew the join.
        with cached(
            batch_df.groupBy(*keys, study.KEY, "predicted").count()
        ) as exam_counts_df:
            labelled_df = exam_counts_df.join(
                outcomes.lookup(exam_counts_df), study.KEY
            )
            report.add(binary_counts(labelled_df, keys, weight="count"), batch_id)

    scores_df = read_stream(spark, scores, study.SCORE_SCHEMA, pace)
    valid_df = scores_df.dropna(subset=[study.KEY, "scorer", "score", "scored_at"])
    predictions_df = valid_df.select(
        "score_id",
        study.KEY,
        "scorer",
        col("scored_at").cast("date").alias("score_date"),
        apply_threshold(col("score")).alias("predicted"),
    )
    for_each_batch(
        deduplicate_stream(predictions_df, "score_id"),
        process_batch,
        output,
        "daily_confusion",
        pace,
    )
    return report.read()


def class_balance(
    spark: SparkSession, feed: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update the ``class_balance`` report with the class distribution of each categorical column and the outcome.

    Only the latest version of each exam is counted.
    """
    columns = [*study.CATEGORIES, study.OUTCOME]

    def add_percentages(totals: DataFrame) -> DataFrame:
        class_counts_df = totals.filter("instances > 0")
        # Broadcast the totals, which have only one row per feature.
        feature_totals_df = broadcast(
            class_counts_df.groupBy("feature").agg(F.sum("instances").alias("total"))
        )
        class_pct = percentage(col("instances"), col("total"))
        return class_counts_df.join(feature_totals_df, "feature").select(
            *totals.columns, class_pct.alias("percentage")
        )

    def compute_increments(changes_df: DataFrame) -> DataFrame:
        melted_df = melt_text(changes_df, columns, ["sign"]).dropna()
        return melted_df.selectExpr(
            "feature", "value AS class_label", "sign AS instances"
        )

    report = RunningTotals(
        spark,
        files.join(output, "class_balance"),
        ["feature", "class_label"],
        add_percentages,
    )
    _aggregate_latest_versions(
        spark, feed, output, "class_balance", pace, columns, report, compute_increments
    )
    return report.read()


def running_moments(
    spark: SparkSession, feed: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Update the ``running_moments`` report with the mean, standard deviation, min, max and skewness of valid measures.

    Only the latest version of each exam is counted. A replaced value can be retracted from a sum but not from a
    min or max, so the job maintains a count per distinct value and derives the statistics from those counts.
    """
    counts = RunningTotals(
        spark,
        files.join(output, "measure_counts"),
        ["feature", "value"],
        lambda totals: totals.filter("n > 0"),
    )
    report = VersionLog(spark, files.join(output, "running_moments"))

    def to_counts(changes_df: DataFrame) -> DataFrame:
        valid_df = NullBelowBounds(study.LOWER_BOUNDS).transform(changes_df)
        return (
            melt_numbers(valid_df, study.MEASURES, ["sign"])
            .dropna()
            .selectExpr("feature", "value", "sign AS n")
        )

    def publish(version: int) -> None:
        report.publish(
            fill_missing_features(
                weighted_statistics(counts.read()), study.MEASURES, ["n"]
            ),
            version,
        )

    _aggregate_latest_versions(
        spark,
        feed,
        output,
        "running_moments",
        pace,
        study.MEASURES,
        counts,
        to_counts,
        publish,
    )
    return report.read()


def _aggregate_latest_versions(
    spark: SparkSession,
    feed: str,
    output: str,
    name: str,
    pace: TriggerConfig,
    columns: Sequence[str],
    totals: RunningTotals,
    compute_increments: Callable[[DataFrame], DataFrame],
    on_update: Callable[[int], None] | None = None,
) -> None:
    """Maintain ``totals`` over the latest version of each exam, adding corrections and retracting replaced rows.

    The totals record which exams table version they cover, so they catch up if the job stops between the two commits.
    """
    messages = read_stream(spark, feed, study.FEED_SCHEMA, pace).select(
        study.KEY, *study.MESSAGE_ORDER, *columns
    )
    latest_exams = build_latest_exams_table(
        messages, files.join(output, f"{name}_exams"), log_changes=True
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_exams.upsert(batch_df)
        totals.add(
            compute_increments(latest_exams.changes_since(max(totals.last_added(), 0))),
            latest_exams.version(),
        )
        if on_update:
            on_update(latest_exams.version())

    for_each_batch(messages, process_batch, output, name, pace)
