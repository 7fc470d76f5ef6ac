"""Profiling queries: column statistics, data quality, drift and association with the outcome."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlab import study
from cohortlab.functions.numeric import percentage
from cohortlab.operators import audit, drift, information, profiling
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.profiling import ValueProfile
from cohortlab.plans import exploration
from cohortlab.queries.cleaning import read_analytes
from cohortlab.sources import files
from cohortlab.sources.scratch import materialize, new_scratch_path
from cohortlab.sources.tables import read_table, table_path

SELECTED_ANALYTES = 5


def explore_exams_report(spark: SparkSession, data: str) -> DataFrame:
    """Write all profiling reports for the study table and return a per-column summary."""
    exams = read_table(spark, data, "exams")
    output_path = new_scratch_path(spark, "explore_exams")
    summary = exploration.explore_table(
        exams, study.OUTCOME, output_path, order=study.KEY, hue=study.has_disease()
    )
    return summary.drop(*exploration.RANKING_COLUMNS)


def explore_any_table(spark: SparkSession, data: str) -> DataFrame:
    """Profile the risk scores against their grade and the lab panels against the outcome, and rank their columns."""
    outcomes = read_table(spark, data, "exams").select(study.KEY, study.OUTCOME)
    tables_with_targets = {
        "risk_scores": (read_table(spark, data, "risk_scores"), "grade"),
        "lab_panels": (
            join_lookup(read_table(spark, data, "lab_panels"), outcomes, [study.KEY]),
            study.OUTCOME,
        ),
    }

    def profile_table(name: str) -> DataFrame:
        output_path = new_scratch_path(spark, f"explore_{name}")
        summary = exploration.explore_table(
            *tables_with_targets[name],
            output_path,
            ignore=["panel_id", "score_id", study.KEY],
        )
        summary_columns = (
            "feature",
            "n_missing",
            "n_unique",
            "is_categorical",
            *exploration.RANKING_COLUMNS,
        )
        return summary.select(lit(name).alias("table_name"), *summary_columns)

    return reduce(DataFrame.unionByName, map(profile_table, tables_with_targets))


def export_data_dictionary(spark: SparkSession, data: str) -> DataFrame:
    """Write the study table's data dictionary to a CSV file and return it."""
    output_path = files.join(
        new_scratch_path(spark, "data_dictionary"), "dictionary.csv"
    )
    return exploration.export_dictionary(spark, table_path(data, "exams"), output_path)


def data_dictionary_by_site(spark: SparkSession, data: str) -> DataFrame:
    """Report null rates and distinct counts per site and column, flagging columns that per-site cleaning would drop."""
    exams = study.with_site(read_table(spark, data, "exams")).drop(
        study.KEY, study.SITE
    )
    n_missing = col("n_missing")
    n_rows = col("n_rows")
    return (
        ValueProfile(exams, by=["site"])
        .summary()
        .select(
            "site",
            col("feature").alias("column_name"),
            n_rows,
            percentage(n_missing, n_rows).alias("pct_missing"),
            col("n_unique").alias("unique_values"),
            (n_missing / n_rows > study.NULL_THRESHOLD).alias("too_sparse"),
        )
    )


def approx_data_dictionary(spark: SparkSession, data: str) -> DataFrame:
    """Build a data dictionary with approximate distinct counts for the high-cardinality tables."""
    return _union_table_reports(
        spark,
        data,
        ["lab_panels", "paper_forms"],
        profiling.approximate_data_dictionary,
    )


def detect_categorical(spark: SparkSession, data: str) -> DataFrame:
    """Return the distinct count and a categorical flag for each column of the exams, forms and lab panels."""
    table_names = ["exams", "paper_forms", "lab_panels"]
    summaries = _union_table_reports(
        spark, data, table_names, lambda df: ValueProfile(df).summary()
    )
    return summaries.select("table_name", "feature", "n_unique", "is_categorical")


def unique_values(spark: SparkSession, data: str) -> DataFrame:
    """List the distinct values of each non-key exam column to help find invalid codes and inconsistent spellings."""
    exams = read_table(spark, data, "exams")
    return ValueProfile(
        exams, exams.drop(study.KEY).columns, order=study.KEY
    ).unique_values()


def class_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Return the class distribution of each categorical column in the study table, including the outcome."""
    return profiling.class_distribution(read_table(spark, data, "exams"))


def skewness_report(spark: SparkSession, data: str) -> DataFrame:
    """Rank the lab measures by skewness to show which need robust scaling."""
    return profiling.skewness_report(*read_analytes(spark, data))


def skewness_after_capping(spark: SparkSession, data: str) -> DataFrame:
    """Report the number of capped outliers and the skewness before and after capping for each lab measure."""
    return audit.capping_effect(*read_analytes(spark, data))


def null_threshold_sweep(spark: SparkSession, data: str) -> DataFrame:
    """Report how much of the lab data is retained at each null threshold from 0% to 100%."""
    return audit.null_threshold_sweep(*read_analytes(spark, data))


def cleaning_audit_by_site(spark: SparkSession, data: str) -> DataFrame:
    """Count missing, invalid, outlier and in-range values per site and measure."""
    exams = study.with_site(read_table(spark, data, "exams"))
    return audit.cleaning_audit(exams, study.MEASURES, study.LOWER_BOUNDS, by=["site"])


def holdout_category_shift(spark: SparkSession, data: str) -> DataFrame:
    """Compare class proportions in the study table and the holdout cohort, flagging categories found in only one."""
    exams = read_table(spark, data, "exams")
    holdout = read_table(spark, data, "holdout_exams")
    return drift.category_shift(exams, holdout, study.CATEGORIES)


def holdout_numeric_shift(spark: SparkSession, data: str) -> DataFrame:
    """Measure drift in the holdout cohort against the scalers and outlier bounds fitted on the study table."""
    measures = [*study.MEASURES, "ca"]
    return drift.numeric_shift(
        read_table(spark, data, "exams"),
        read_table(spark, data, "holdout_exams"),
        measures,
    )


def mutual_information(spark: SparkSession, data: str) -> DataFrame:
    """Rank the measures by mutual information with the outcome class."""
    return information.mutual_information(
        read_table(spark, data, "exams"), study.OUTCOME, study.KEY, study.MEASURES
    )


def select_informative_analytes(spark: SparkSession, data: str) -> DataFrame:
    """Rank the routine analytes by mutual information with the outcome and mark the top five as selected."""
    panels = (
        read_table(spark, data, "lab_panels")
        .select("panel_id", study.KEY, *study.ROUTINE_ANALYTES)
        .dropna()
    )
    outcomes = study.filter_labelled(read_table(spark, data, "exams")).select(
        study.KEY, study.OUTCOME
    )
    # The estimator reads its input several times, so materialize the join to avoid recomputing it.
    labelled_panels = materialize(join_lookup(panels, outcomes, [study.KEY], "inner"))
    ranking = information.mutual_information(
        labelled_panels, study.OUTCOME, "panel_id", study.ROUTINE_ANALYTES
    )
    return ranking.withColumn("selected", col("mi_rank") <= SELECTED_ANALYTES)


def _union_table_reports(
    spark: SparkSession,
    data: str,
    table_names: Sequence[str],
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = (
        build_report(read_table(spark, data, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in table_names
    )
    return reduce(DataFrame.unionByName, reports)
