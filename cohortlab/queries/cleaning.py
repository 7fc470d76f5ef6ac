"""Data cleaning queries: the full pipeline and its individual steps."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cohortlab import study
from cohortlab.functions.columns import (
    conform_to_schema,
    count_true,
    floating_columns,
    is_missing,
)
from cohortlab.operators import audit
from cohortlab.operators.cleaning import (
    DropColumns,
    NullBelowBounds,
    OutlierCapper,
    SparseColumnDropper,
    complete_cases,
    select_categorical,
    select_numeric,
)
from cohortlab.operators.grouped import cap_outliers_by_group
from cohortlab.operators.imputation import ConstantImputer, ModeImputer, NormalImputer
from cohortlab.operators.stage import save_state
from cohortlab.plans import cleaning
from cohortlab.sources import files
from cohortlab.sources.scratch import new_scratch_path
from cohortlab.sources.tables import read_table, table_path, write_table

# Schema of the cleaned predictors, excluding the outcome. Dropped columns are reported as null.
CLEANED_PREDICTORS_SCHEMA = (
    "age double, sex string, dataset string, cp string, trestbps double, chol double, fbs string, restecg string, "
    "thalch double, exang string, oldpeak double, slope string, ca double, thal string"
)
_CLEANED_EXAM_SCHEMA = f"id bigint, {CLEANED_PREDICTORS_SCHEMA}, num double"


def read_analytes(spark: SparkSession, data: str) -> tuple[DataFrame, list[str]]:
    """Return the lab panels with only their ID and analyte columns, along with the analyte column names."""
    panels = read_table(spark, data, "lab_panels")
    analyte_cols = floating_columns(panels)
    return panels.select("panel_id", *analyte_cols), analyte_cols


def clean_exams(spark: SparkSession, data: str) -> DataFrame:
    """Run the full cleaning pipeline on the study table."""
    return conform_to_schema(
        cleaning.clean(
            spark, table_path(data, "exams"), new_scratch_path(spark, "clean_exams")
        ),
        _CLEANED_EXAM_SCHEMA,
    )


def fit_cleaning_state(spark: SparkSession, data: str) -> DataFrame:
    """Fit the cleaning pipeline on the study table, save it, and return the fitted state for each column."""
    return cleaning.fit_cleaning(
        spark, table_path(data, "exams"), new_scratch_path(spark, "fit_cleaning_state")
    )


def clean_holdout_with_saved_state(spark: SparkSession, data: str) -> DataFrame:
    """Clean the holdout cohort using saved state fitted on the study table."""
    output_path = new_scratch_path(spark, "clean_holdout")
    cleaning.fit_cleaning(spark, table_path(data, "exams"), output_path)
    return conform_to_schema(
        cleaning.apply_cleaning(
            spark, table_path(data, "holdout_exams"), output_path, output_path
        ),
        _CLEANED_EXAM_SCHEMA,
    )


def drop_named_columns(spark: SparkSession, data: str) -> DataFrame:
    """Drop the free-text columns that could contain PII from the paper forms."""
    forms = read_table(spark, data, "paper_forms")
    return DropColumns(["referrer", "reviewer", "remark", "signature"]).transform(forms)


def drop_sparse_columns(spark: SparkSession, data: str) -> DataFrame:
    """Write the lab panels without identifiers and sparse columns, and report which columns were kept or dropped."""
    panels = read_table(spark, data, "lab_panels")
    output_path = new_scratch_path(spark, "drop_sparse_columns")
    id_dropper = DropColumns(["id", "barcode"])
    sparse_dropper = SparseColumnDropper(study.NULL_THRESHOLD).fit(panels)
    model = PipelineModel([id_dropper, sparse_dropper])
    save_state(spark, model, files.join(output_path, "dropped_columns"))
    write_table(model.transform(panels), output_path, "narrowed")
    return audit.column_drop_report(spark, sparse_dropper, id_dropper.columns)


def null_invalid_values(spark: SparkSession, data: str) -> DataFrame:
    """Return each exam's bounded measures with physiologically impossible values set to null."""
    exams = read_table(spark, data, "exams").select(study.KEY, *study.LOWER_BOUNDS)
    return NullBelowBounds(study.LOWER_BOUNDS).transform(exams)


def impute_random_normal(spark: SparkSession, data: str) -> DataFrame:
    """Impute missing analytes with seeded draws from a normal distribution, and count the imputed values per panel."""
    analyte_cols = [*study.ROUTINE_ANALYTES, *study.RARE_ANALYTES]
    panels = read_table(spark, data, "lab_panels").select("panel_id", *analyte_cols)
    imputer = NormalImputer(analyte_cols, key=["panel_id"], seed=study.SEED).fit(panels)
    return imputer.transform(
        panels.withColumn(
            "n_filled", count_true(is_missing(panels, name) for name in analyte_cols)
        )
    )


def impute_mode(spark: SparkSession, data: str) -> DataFrame:
    """Impute missing values in the forms' categorical columns with each column's mode."""
    categorical_cols = [
        "dataset",
        "activity",
        "pain_grade",
        "smoker",
        "dx_code",
        "referrer",
        "reviewer",
    ]
    forms = read_table(spark, data, "paper_forms").select("form_id", *categorical_cols)
    return ModeImputer().fit(forms).transform(forms)


def impute_constant(spark: SparkSession, data: str) -> DataFrame:
    """Fill missing values in the paper forms' string and boolean columns with ``Missing``."""
    forms = read_table(spark, data, "paper_forms")
    return ConstantImputer().fit(forms).transform(forms)


def impute_missing_category(spark: SparkSession, data: str) -> DataFrame:
    """Select the exams' categorical columns by data type and treat missing values as a separate category."""
    categorical_df = select_categorical(
        read_table(spark, data, "exams"), keep=[study.KEY]
    )
    return ConstantImputer().fit(categorical_df).transform(categorical_df)


def cap_outliers_iqr(spark: SparkSession, data: str) -> DataFrame:
    """Clip lab panel values to IQR bounds computed from each column's exact quartiles."""
    panels, analyte_cols = read_analytes(spark, data)
    return OutlierCapper(analyte_cols).fit(panels).transform(panels)


def approx_outlier_fences(spark: SparkSession, data: str) -> DataFrame:
    """Write the lab panels clipped to IQR bounds from approximate quartiles, and report those bounds."""
    panels = read_table(spark, data, "lab_panels")
    capper = OutlierCapper(floating_columns(panels), rank_error=0.0005).fit(panels)
    write_table(
        capper.transform(panels),
        new_scratch_path(spark, "approx_outlier_fences"),
        "capped",
    )
    return audit.outlier_bounds_report(panels, capper)


def cap_outliers_by_site(spark: SparkSession, data: str) -> DataFrame:
    """Set invalid exam measures to null and clip the rest to per-site IQR bounds."""
    exams = study.with_site(read_table(spark, data, "exams")).select(
        study.KEY, "site", *study.MEASURES
    )
    return cap_outliers_by_group(
        NullBelowBounds(study.LOWER_BOUNDS).transform(exams), study.MEASURES, "site"
    )


def numeric_complete_cases(spark: SparkSession, data: str) -> DataFrame:
    """Select the exams' numeric columns and drop rows with any missing value."""
    return complete_cases(select_numeric(read_table(spark, data, "exams")))
