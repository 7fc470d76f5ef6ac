"""Resumable cleaning and preprocessing job that turns raw exams into features with no missing values."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlab import study
from cohortlab.operators.encoding import MAX_CATEGORIES
from cohortlab.operators.stage import save_state
from cohortlab.plans.cleaning import CLEANING_STATE, cleaning_pipeline
from cohortlab.plans.preprocessing import fit_preprocessing, write_features
from cohortlab.sources import files
from cohortlab.sources.inputs import read_source
from cohortlab.sources.tables import read_table, table_path, write_table

log = logging.getLogger(__name__)


def prepare(
    spark: SparkSession,
    source: str,
    output: str,
    null_threshold: float = study.NULL_THRESHOLD,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Transform raw exams into features with no missing values, leaving the ID and outcome unchanged.

    Writes the ``cleaned`` and ``features`` tables and the fitted state of both stages. A rerun with
    the same input and threshold skips completed stages and runs the remaining ones.
    """
    exams = read_source(spark, source)
    study.validate_exams(exams)
    settings = {
        "source": files.fingerprint(spark, source),
        "null_threshold": null_threshold,
    }

    def clean() -> None:
        model = cleaning_pipeline(null_threshold, untouched=[study.OUTCOME]).fit(exams)
        save_state(spark, model, files.join(output, CLEANING_STATE))
        write_table(model.transform(exams), output, "cleaned")

    def preprocess() -> None:
        cleaned = read_table(spark, output, "cleaned")
        dropped_cols = [name for name in exams.columns if name not in cleaned.columns]
        write_features(
            fit_preprocessing(cleaned, output, dropped_cols, max_categories),
            cleaned,
            output,
        )

    _build_if_stale(spark, output, "cleaned", settings, clean)
    _build_if_stale(spark, output, "features", settings, preprocess)
    return read_table(spark, output, "features")


def _build_if_stale(
    spark: SparkSession,
    output: str,
    table: str,
    settings: dict,
    build: Callable[[], None],
) -> None:
    """Run ``build`` unless the completion marker matches ``settings`` and the current fingerprint of ``table``."""
    marker_path = files.join(output, "_finished", f"{table}.json")

    def serialize_marker() -> str:
        return json.dumps(
            {**settings, "table": files.fingerprint(spark, table_path(output, table))},
            indent=2,
        )

    if files.exists(spark, marker_path):
        if files.read_text(spark, marker_path) == serialize_marker():
            log.info("Reusing the finished table %s in %s", table, output)
            return
        # Invalidate the marker first, or an interrupted build could leave state from other settings marked as valid.
        files.write_text(spark, marker_path, "{}")
    build()
    files.write_text(spark, marker_path, serialize_marker())
