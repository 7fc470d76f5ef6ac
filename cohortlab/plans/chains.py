"""Custom pipelines, fitted and saved as standard MLlib pipeline models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, isnotnull

from cohortlab import study
from cohortlab.functions.columns import column, require_columns
from cohortlab.operators.domain import NOVELTIES_COL, DomainValidator
from cohortlab.operators.tracing import step_changes
from cohortlab.sources import files
from cohortlab.sources.inputs import read_source
from cohortlab.sources.tables import write_table
from cohortlab.sources.versions import VersionLog


def run_pipeline(
    stages: Sequence[Estimator | Transformer], df: DataFrame, output: str
) -> DataFrame:
    """Fit and save a pipeline, transform ``df`` with the saved model, and write the result as ``features``.

    Stages can be cohortlab, MLlib or user-defined stages. Each run saves a new version under ``chain``.
    """
    return write_table(
        fit_pipeline(stages, df, output).transform(df), output, "features"
    )


def fit_pipeline(
    stages: Sequence[Estimator | Transformer], df: DataFrame, output: str
) -> PipelineModel:
    """Fit ``stages`` in order, save the model as the next version under ``chain``, and return the reloaded model."""
    version_log = VersionLog(df.sparkSession, files.join(output, "chain"))
    version = version_log.latest() + 1
    model_name = version_log.new_name(version)
    Pipeline(stages=list(stages)).fit(df).save(version_log.path(model_name))
    version_log.commit(version, {"model": model_name})
    return load_pipeline(df.sparkSession, output)


def load_pipeline(spark: SparkSession, fitted: str) -> PipelineModel:
    """Load the latest model from ``fitted``, an output directory of :func:`run_pipeline`."""
    version_log = VersionLog(spark, files.join(fitted, "chain"))
    return PipelineModel.load(
        version_log.path(version_log.entry(version_log.latest())["model"])
    )


def apply_chain(
    spark: SparkSession, source: str, fitted: str, output: str
) -> DataFrame:
    """Apply a saved pipeline to another table and write the result as ``features``."""
    return write_table(
        load_pipeline(spark, fitted).transform(read_source(spark, source)),
        output,
        "features",
    )


def trace_chain(
    spark: SparkSession, source: str, fitted: str, output: str
) -> DataFrame:
    """Count the values each stage of a saved pipeline changes per column, and write them as ``step_changes``."""
    return write_table(
        step_changes(load_pipeline(spark, fitted), read_source(spark, source)),
        output,
        "step_changes",
    )


def find_novelties(
    spark: SparkSession, source: str, cohort: str, output: str, key: str = study.KEY
) -> DataFrame:
    """Flag cohort values outside the domain learned from ``source``, and write ``novelties`` with a ``reason`` each.

    The fitted validator is saved as a pipeline so it can be reused on other cohorts.
    """
    reference_df = read_source(spark, source)
    validator = fit_pipeline(
        [DomainValidator(require_columns(reference_df, [key]))], reference_df, output
    )
    entries = explode_outer(NOVELTIES_COL).alias("feature", "reason")
    novelties = (
        validator.transform(read_source(spark, cohort))
        .select(column(key), entries)
        .filter(isnotnull("reason"))
    )
    return write_table(novelties, output, "novelties")
