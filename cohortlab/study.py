"""Table schemas and clinical rules for the heart study.

Operators are column-agnostic. Jobs get the study-specific column names from this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cohortlab.functions.columns import MISSING_CATEGORY


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_FINDING_TYPES = {
    "age": LongType(),
    "sex": StringType(),
    "dataset": StringType(),
    "cp": StringType(),
    "trestbps": DoubleType(),
    "chol": DoubleType(),
    "fbs": BooleanType(),
    "restecg": StringType(),
    "thalch": DoubleType(),
    "exang": BooleanType(),
    "oldpeak": DoubleType(),
    "slope": StringType(),
    "ca": DoubleType(),
    "thal": StringType(),
    "num": LongType(),
}

EXAM_SCHEMA = _build_schema(id=LongType(), **_FINDING_TYPES)
FEED_SCHEMA = _build_schema(
    message_id=LongType(),
    id=LongType(),
    examined_at=TimestampNTZType(),
    sent_at=TimestampNTZType(),
    **_FINDING_TYPES,
)
SCORE_SCHEMA = _build_schema(
    score_id=LongType(),
    id=LongType(),
    scorer=StringType(),
    score=DoubleType(),
    grade=LongType(),
    scored_at=TimestampNTZType(),
)

KEY = "id"
OUTCOME = "num"
SITE = "dataset"
MESSAGE_KEY = "message_id"
# When an exam has several messages, the one that sorts last by these columns is the latest version.
MESSAGE_ORDER = ["sent_at", "message_id"]

FINDINGS = list(_FINDING_TYPES)
PREDICTORS = [name for name in FINDINGS if name != OUTCOME]
MEASURES = ["age", "trestbps", "chol", "thalch", "oldpeak"]
CATEGORIES = ["sex", "dataset", "cp", "fbs", "restecg", "exang", "slope", "thal"]
FORM_MEASURES = ["age_days", "trestbps", "chol", "thalch", "oldpeak"]
ROUTINE_ANALYTES = [
    "ldl",
    "hdl",
    "triglyceride",
    "glucose",
    "hba1c",
    "creatinine",
    "urea",
    "sodium",
    "potassium",
    "hemoglobin",
    "platelets",
    "albumin",
    "crp",
    "troponin",
    "bnp",
    "spo2",
]
RARE_ANALYTES = ["d_dimer", "ferritin", "lpa"]

# Cleaning rules: the maximum null fraction per column, the physiological lower bounds,
# the number of decimal places each measure is recorded with, and the random seed.
NULL_THRESHOLD = 0.4
LOWER_BOUNDS = {"chol": 40.0, "oldpeak": 0.0}
DECIMALS = {"trestbps": 0, "chol": 0, "thalch": 0, "oldpeak": 1}
SEED = 42

# Preprocessing rules: fixed label encodings, then the columns to one-hot encode and to scale.
FIXED_CODES = {
    "sex": {"Female": 0, "Male": 1},
    "fbs": {"False": 0, "True": 1, "Missing": 2},
    "exang": {"False": 0, "True": 1, "Missing": 2},
}
ONE_HOT = ["dataset", "cp", "restecg", "slope"]
Z_SCORED = ["age", "trestbps", "chol", "thalch"]
ROBUST_SCALED = ["oldpeak"]

# Modelling rules: whether disease risk is known to increase (1) or decrease (-1) with each measure.
RISK_DIRECTIONS = {
    "age": 1,
    "trestbps": 1,
    "chol": 1,
    "thalch": -1,
    "oldpeak": 1,
    "ca": 1,
}

YEARS_PER_DAY = 1 / 365


def has_disease() -> Column:
    """Return the binary label: 1 for any severity above 0, 0 for a healthy exam, null if the outcome is unknown."""
    return (col(OUTCOME) > 0).cast("int")


def is_impossible(name: str) -> Column:
    """Return whether a finding is below its physiological lower bound; always false if it has no bound."""
    return col(name) < LOWER_BOUNDS[name] if name in LOWER_BOUNDS else lit(False)


def filter_labelled(exams: DataFrame) -> DataFrame:
    """Return the exams with a non-null outcome."""
    return exams.filter(col(OUTCOME).isNotNull())


def with_site(df: DataFrame) -> DataFrame:
    """Add a ``site`` column, grouping rows with a null site under ``MISSING_CATEGORY``."""
    return df.withColumn("site", coalesce(col(SITE), lit(MISSING_CATEGORY)))


def validate_exams(df: DataFrame) -> None:
    """Validate ``df`` against the exam schema, raising ``ValueError`` with every missing column and type mismatch.

    Numeric types are interchangeable, and extra columns are allowed.
    """
    errors = []
    for field in EXAM_SCHEMA:
        if field.name not in df.columns:
            errors.append(f"{field.name} is absent")
            continue
        actual_type = df.schema[field.name].dataType
        both_numeric = isinstance(actual_type, NumericType) and isinstance(
            field.dataType, NumericType
        )
        if actual_type != field.dataType and not both_numeric:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise ValueError("Not an exam table: " + "; ".join(errors))
