"""Exploratory data analysis job that writes all profiling reports for a table to one directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when

from cohortlab import study
from cohortlab.functions.columns import (
    column,
    numeric_columns,
    observed,
    require_columns,
)
from cohortlab.functions.numeric import percentage
from cohortlab.operators.distributions import (
    NumericProfile,
    index_profile,
    pair_bin_counts,
)
from cohortlab.operators.information import mutual_information
from cohortlab.operators.profiling import ValueProfile, skewness_report
from cohortlab.session import run_concurrently
from cohortlab.sources import files
from cohortlab.sources.inputs import read_source
from cohortlab.sources.scratch import materialize_adaptively, materialize
from cohortlab.sources.tables import create_local_table, write_csv_file, write_table

# CSV header for each data dictionary column.
DICTIONARY_HEADINGS = {
    "column_name": "Column",
    "data_type": "Data Type",
    "pct_missing": "% Missing",
    "unique_values": "Unique Values",
}

# Summary columns taken from the mutual information ranking.
RANKING_COLUMNS = ("n", "mutual_information", "mi_rank")


def export_dictionary(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Save the data dictionary of any table to the CSV file ``target``, overwriting any existing file."""
    return _save_dictionary(ValueProfile(read_source(spark, source)), target)


def with_disease_hue(exams: DataFrame) -> DataFrame:
    """Return the labelled exams without their key, replacing the outcome with ``hue`` (1 = diseased, 0 = healthy)."""
    return (
        study.filter_labelled(exams)
        .withColumn("hue", study.has_disease())
        .drop(study.KEY, study.OUTCOME)
    )


def explore(
    spark: SparkSession,
    source: str,
    output: str,
    target_column: str = study.OUTCOME,
    ignore: Sequence[str] = (study.KEY,),
    order: str = "",
) -> DataFrame:
    """Profile any raw table against a numeric target, write all reports, and return a per-column summary."""
    return explore_table(
        read_source(spark, source), target_column, output, ignore, order or None
    )


def explore_table(
    df: DataFrame,
    target: str,
    output: str,
    ignore: Sequence[str] = (),
    order: str | None = None,
    hue: Column | None = None,
) -> DataFrame:
    """Write all profiling reports and a ``summary`` with one row per column, and return the summary.

    Non-empty numeric columns are ranked by their mutual information with the classes of ``target``.
    Value counts are computed once and shared by all count-based reports. Reports are written
    concurrently and overwritten on rerun.

    Args:
        ignore: columns to exclude, such as IDs; names not in the table are skipped.
        order: a unique, non-null numeric column that defines the entry order. It is not profiled.
            If omitted, the table is materialized with row IDs generated in Spark's read order.
        hue: the class to group pair plots by; defaults to ``target``.
    """
    if require_columns(df, [target])[0] not in numeric_columns(df):
        raise ValueError(
            f"The target {target} is {dict(df.dtypes)[target]}, not a number"
        )
    columns = [
        name for name in df.columns if name == target or name not in (*ignore, order)
    ]
    if order is None:
        order = _unique_column_name(df, "row")
        df = materialize(
            df.select(*map(column, columns), monotonically_increasing_id().alias(order))
        )
    value_profile = ValueProfile(df, columns, order=order, shared=True)
    counts = materialize_adaptively(value_profile.summary())
    non_empty_cols = {row["feature"] for row in counts.filter("n_unique > 0").collect()}

    numeric_cols = [name for name in numeric_columns(df) if name in columns]
    feature_cols = [
        name for name in numeric_cols if name != target and name in non_empty_cols
    ]
    numeric_profile = NumericProfile(df, numeric_cols, counted=value_profile.numbers())
    hue_col = _unique_column_name(df, "hue")
    labelled_df = df.withColumn(
        hue_col, observed(df, target) if hue is None else hue
    ).dropna(subset=hue_col)

    reports = {
        "mutual_information": lambda: mutual_information(
            df, target, order, feature_cols
        ),
        "violins": numeric_profile.violins,
        "index_profile": lambda: index_profile(df, order, numeric_cols),
        "class_densities": lambda: NumericProfile(
            labelled_df, feature_cols, by=[hue_col]
        ).density(),
        "pair_bin_counts": lambda: pair_bin_counts(labelled_df, hue_col, feature_cols),
        "unique_values": value_profile.unique_values,
        "class_distribution": value_profile.class_distribution,
        "data_dictionary": lambda: _save_dictionary(
            value_profile, files.join(output, "data_dictionary.csv")
        ),
        "skewness": lambda: skewness_report(df, numeric_cols),
        "histograms": numeric_profile.histogram,
        "densities": numeric_profile.density,
    }
    report_dfs = run_concurrently(
        df.sparkSession,
        lambda name: write_table(reports[name](), output, name),
        reports,
    )
    tables = dict(zip(reports, report_dfs))

    summary = counts
    for stats_df in (
        numeric_profile.boxes,
        tables["skewness"].drop("n"),
        tables["mutual_information"],
    ):
        summary = summary.join(stats_df, "feature", "left")
    n_present = col("n_rows") - col("n_missing")
    summary = summary.select(
        "feature",
        n_present.alias("n_present"),
        "n_missing",
        "n_unique",
        "is_categorical",
        when(col("is_categorical"), percentage(col("top_count"), n_present)).alias(
            "top_percentage"
        ),
        *(
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
            "skewness",
            "skew_type",
            *RANKING_COLUMNS,
        ),
    )
    return write_table(summary, output, "summary")


def _unique_column_name(df: DataFrame, name: str) -> str:
    return (
        _unique_column_name(df, f"{name}_")
        if name in map(str.lower, df.columns)
        else name
    )


def _save_dictionary(profile: ValueProfile, target: str) -> DataFrame:
    dictionary = profile.data_dictionary()
    rows = dictionary.collect()
    csv_rows = [[row[name] for name in DICTIONARY_HEADINGS] for row in rows]
    write_csv_file(
        dictionary.sparkSession, target, list(DICTIONARY_HEADINGS.values()), csv_rows
    )
    return create_local_table(dictionary.sparkSession, rows, dictionary.schema)
