"""Queries that ingest raw records from the study sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlab import study
from cohortlab.functions.columns import count_true
from cohortlab.operators.cleaning import ParseNumbers
from cohortlab.plans import ingestion
from cohortlab.sources.scratch import new_scratch_path
from cohortlab.sources.tables import read_table, table_path


def ingest_exam_exports(spark: SparkSession, data: str) -> DataFrame:
    """Parse each line of the sites' CSV exports into a typed exam record, or report its quarantine reason."""
    return ingestion.ingest_exports(
        spark,
        table_path(data, "export_lines"),
        new_scratch_path(spark, "ingest_exam_exports"),
    )


def parse_numeric_text(spark: SparkSession, data: str) -> DataFrame:
    """Parse each form's manually entered measures as numbers and count the values that fail to parse."""
    non_null_count = count_true(col(name).isNotNull() for name in study.FORM_MEASURES)
    forms = read_table(spark, data, "paper_forms").withColumn("n_typed", non_null_count)
    parsed = ParseNumbers(study.FORM_MEASURES).transform(forms)
    return parsed.select(
        "form_id",
        *study.FORM_MEASURES,
        (col("n_typed") - non_null_count).alias("n_unreadable"),
    )


def harmonize_paper_forms(spark: SparkSession, data: str) -> DataFrame:
    """Convert each form's measures to the study's units and set invalid values to null."""
    output_path = new_scratch_path(spark, "harmonize_paper_forms")
    return ingestion.harmonize_forms(
        spark, table_path(data, "paper_forms"), table_path(data, "sites"), output_path
    )


def merge_feed_into_exams(spark: SparkSession, data: str) -> DataFrame:
    """Return the study table with new and corrected exams upserted from the feed."""
    output_path = new_scratch_path(spark, "merge_feed_into_exams")
    return ingestion.merge_feed(
        spark, table_path(data, "exams"), table_path(data, "exam_feed"), output_path
    )
