"""Feature encoding and scaling queries: the full preprocessing pipeline and its individual steps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, lit

from cohortlab import study
from cohortlab.functions.columns import column, constant
from cohortlab.operators.cleaning import (
    DropColumns,
    NullBelowBounds,
    OutlierCapper,
    ParseNumbers,
)
from cohortlab.operators.encoding import (
    LabelEncoder,
    MappingEncoder,
    OneHotEncoder,
    OrdinalEncoder,
)
from cohortlab.operators.grouped import scale_leaving_group_out, scale_robust_by_group
from cohortlab.operators.imputation import ModeImputer
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.scaling import (
    RangeScaler,
    RobustScaler,
    UnitConverter,
    ZScoreScaler,
)
from cohortlab.operators.stage import Step, load_state, save_state
from cohortlab.plans import chains, model_table, preprocessing
from cohortlab.plans.cleaning import cleaning_pipeline
from cohortlab.plans.ingestion import SITE_UNIT_FACTORS
from cohortlab.queries.cleaning import read_analytes
from cohortlab.sources.scratch import new_scratch_path
from cohortlab.sources.tables import read_table, table_path

# Category order for the paper forms' ordinal columns, from lowest to highest.
FORM_CATEGORY_ORDERS = {
    "activity": ["none", "light", "moderate", "vigorous"],
    "pain_grade": ["I", "II", "III", "IV"],
}

# Conversion factors from SI to conventional units (mg/dL, g/dL), and from days to years.
CONVENTIONAL_UNIT_FACTORS = {
    "ldl": 38.67,
    "hdl": 38.67,
    "triglyceride": 88.57,
    "glucose": 18.0,
    "creatinine": 1 / 88.4,
    "hemoglobin": 0.1,
    "age_days": study.YEARS_PER_DAY,
}


def preprocess_exams(spark: SparkSession, data: str) -> DataFrame:
    """Run the full preprocessing pipeline on the study table, reporting one-hot columns as slot indices."""
    output_path = new_scratch_path(spark, "preprocess_exams")
    preprocessing.preprocess(spark, table_path(data, "exams"), output_path)
    return preprocessing.compact_exams(read_table(spark, data, "exams"), output_path)


def preprocess_holdout_with_saved_state(spark: SparkSession, data: str) -> DataFrame:
    """Encode and scale the holdout cohort using saved state fitted on the study table."""
    output_path = new_scratch_path(spark, "preprocess_holdout")
    preprocessing.fit_preprocessing(read_table(spark, data, "exams"), output_path)
    preprocessing.apply_preprocessing(
        spark, table_path(data, "holdout_exams"), output_path, output_path
    )
    return preprocessing.compact_exams(
        read_table(spark, data, "holdout_exams"), output_path
    )


def prepare_model_table(spark: SparkSession, data: str) -> DataFrame:
    """Clean and preprocess the study table into model-ready features with no missing values."""
    output_path = new_scratch_path(spark, "prepare_model_table")
    model_table.prepare(spark, table_path(data, "exams"), output_path)
    return preprocessing.compact_exams(
        read_table(spark, output_path, "cleaned"), output_path
    )


@dataclass
class SiteUnitConverter(Step):
    """Example custom transformer that converts measures using per-site factors from the ``sites`` lookup table.

    ``factors`` maps each measure to its factor column in ``sites``. Values with no site or factor are left unchanged.
    """

    sites: DataFrame
    factors: dict[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        joined = join_lookup(
            df, self.sites.select(study.SITE, *self.factors.values()), [study.SITE]
        )
        converted = {
            name: col(name) * coalesce(factor_col, lit(1.0))
            for name, factor_col in self.factors.items()
        }
        return joined.withColumns(converted).drop(*self.factors.values())


def prepare_forms_with_saved_chain(spark: SparkSession, data: str) -> DataFrame:
    """Build features from the paper forms with a pipeline that is fitted, saved and loaded as one MLlib model."""
    label_encoded_cols = ["dx_code", "referrer"]
    forms = read_table(spark, data, "paper_forms")
    forms = forms.select(
        "form_id", study.SITE, *study.FORM_MEASURES, "activity", *label_encoded_cols
    )
    stages = [
        ParseNumbers(study.FORM_MEASURES),
        SiteUnitConverter(read_table(spark, data, "sites"), SITE_UNIT_FACTORS),
        DropColumns([study.SITE]),
        NullBelowBounds(study.LOWER_BOUNDS),
        OutlierCapper(study.FORM_MEASURES),
        RangeScaler(study.FORM_MEASURES),
        ModeImputer(["activity"]),
        OrdinalEncoder({"activity": FORM_CATEGORY_ORDERS["activity"]}),
        LabelEncoder(label_encoded_cols),
    ]
    return chains.run_pipeline(stages, forms, new_scratch_path(spark, "form_chain"))


def holdout_step_changes(spark: SparkSession, data: str) -> DataFrame:
    """Report how each stage of the saved cleaning and preprocessing pipeline changes each holdout column."""
    exams = read_table(spark, data, "exams")
    output_path = new_scratch_path(spark, "holdout_step_changes")
    cleaning_model = cleaning_pipeline(untouched=[study.OUTCOME]).fit(exams)
    dropped_cols = sorted(
        set(exams.columns) - set(cleaning_model.transform(exams).columns)
    )
    chains.fit_pipeline(
        [cleaning_model, preprocessing.preprocessing_pipeline(dropped_cols)],
        exams,
        output_path,
    )
    return chains.trace_chain(
        spark, table_path(data, "holdout_exams"), output_path, output_path
    )


def holdout_novel_values(spark: SparkSession, data: str) -> DataFrame:
    """Find holdout values unseen when fitting on the study table: new categories, out-of-range or missing values."""
    output_path = new_scratch_path(spark, "holdout_novel_values")
    return chains.find_novelties(
        spark, table_path(data, "exams"), table_path(data, "holdout_exams"), output_path
    )


def encode_label(spark: SparkSession, data: str) -> DataFrame:
    """Label-encode the holdout cohort's categorical columns with integer codes fitted on the study table."""
    encoder = LabelEncoder(study.CATEGORIES).fit(read_table(spark, data, "exams"))
    return encoder.transform(
        read_table(spark, data, "holdout_exams").select(study.KEY, *study.CATEGORIES)
    )


def encode_label_large_vocabulary(spark: SparkSession, data: str) -> DataFrame:
    """Encode each form's referrer and diagnosis as dense, ordered codes, using vocabularies saved as tables."""
    forms = read_table(spark, data, "paper_forms").select(
        "form_id", "referrer", "dx_code"
    )
    vocabulary_path = new_scratch_path(spark, "vocabularies")
    save_state(spark, LabelEncoder(["referrer", "dx_code"]).fit(forms), vocabulary_path)
    return (
        load_state(spark, vocabulary_path)
        .transform(forms)
        .toDF("form_id", "referrer_label", "dx_label")
    )


def encode_ordinal(spark: SparkSession, data: str) -> DataFrame:
    """Ordinal-encode each form's activity level and pain grade in their natural order."""
    return (
        OrdinalEncoder(FORM_CATEGORY_ORDERS)
        .transform(read_table(spark, data, "paper_forms"))
        .select("form_id", *FORM_CATEGORY_ORDERS)
    )


def encode_one_hot(spark: SparkSession, data: str) -> DataFrame:
    """One-hot encode the holdout cohort using the study table's categories, and list each row's active indicators."""
    categorical_cols = ["cp", "fbs", "restecg", "slope", "thal"]
    encoder = OneHotEncoder(categorical_cols).fit(read_table(spark, data, "exams"))
    labels = constant(encoder.labels, "array<string>")
    encoded = encoder.transform(read_table(spark, data, "holdout_exams"))
    return encoded.select(
        study.KEY,
        array(*map(column, encoder.indicator_names))
        .cast("array<double>")
        .alias("indicators"),
        array_compact(
            array(*(labels[encoder.slot(encoded, name)] for name in categorical_cols))
        ).alias("hot_names"),
    )


def encode_fixed_mapping(spark: SparkSession, data: str) -> DataFrame:
    """Map each form's diagnosis code to its group via a lookup table, and encode smoking status as 0 or 1."""
    dx_lookup = read_table(spark, data, "dx_codes").select("dx_code", "dx_group")
    encoder = MappingEncoder({"dx_code": dx_lookup, "smoker": {"False": 0, "True": 1}})
    forms = read_table(spark, data, "paper_forms").select(
        "form_id", "dx_code", "smoker"
    )
    return encoder.transform(forms).withColumnRenamed("dx_code", "dx_group")


def convert_units(spark: SparkSession, data: str) -> DataFrame:
    """Convert analytes to conventional units, keeping only those that have a conversion factor."""
    converted = UnitConverter(CONVENTIONAL_UNIT_FACTORS).transform(
        read_table(spark, data, "lab_panels")
    )
    return converted.select(
        "panel_id",
        *(name for name in converted.columns if name in CONVENTIONAL_UNIT_FACTORS),
    )


def scale_zscore(spark: SparkSession, data: str) -> DataFrame:
    """Standardize each lab analyte to mean 0 and standard deviation 1."""
    panels, analyte_cols = read_analytes(spark, data)
    return ZScoreScaler(analyte_cols).fit(panels).transform(panels)


def scale_minmax(spark: SparkSession, data: str) -> DataFrame:
    """Min-max scale the holdout cohort's measures using ranges fitted on the study table."""
    measure_cols = [*study.MEASURES, "ca"]
    scaler = RangeScaler(measure_cols).fit(read_table(spark, data, "exams"))
    return scaler.transform(
        read_table(spark, data, "holdout_exams").select(study.KEY, *measure_cols)
    )


def scale_range_0_10(spark: SparkSession, data: str) -> DataFrame:
    """Min-max scale each lab analyte to the range [0, 10]."""
    panels, analyte_cols = read_analytes(spark, data)
    return RangeScaler(analyte_cols, top=10.0).fit(panels).transform(panels)


def scale_robust(spark: SparkSession, data: str) -> DataFrame:
    """Scale each lab analyte using its exact median and interquartile range."""
    panels, analyte_cols = read_analytes(spark, data)
    return RobustScaler(analyte_cols).fit(panels).transform(panels)


def scale_robust_by_site(spark: SparkSession, data: str) -> DataFrame:
    """Apply robust scaling to manually entered measures per site, making them comparable regardless of site units."""
    measure_cols = ["trestbps", "chol", "thalch", "oldpeak"]
    forms = study.with_site(read_table(spark, data, "paper_forms")).select(
        "form_id", "site", *measure_cols
    )
    return scale_robust_by_group(forms, measure_cols, "site")


def scale_leaving_site_out(spark: SparkSession, data: str) -> DataFrame:
    """Compute z-scores of each exam's measures from all other sites' statistics, for leave-one-site-out validation."""
    exams = study.with_site(read_table(spark, data, "exams")).select(
        study.KEY, "site", *study.MEASURES
    )
    return scale_leaving_group_out(exams, study.MEASURES, "site")
