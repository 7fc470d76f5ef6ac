"""DuckDB reference SQL for the profiling queries with exact results."""

from cohortlab.queries.shared_sql import (
    CLIPPED,
    STDDEV,
    IQR_BOUNDS,
    IS_INVALID,
    LAB_MEASURES,
    MEAN,
    AS_NUMBER,
    QUARTILES,
    SITE,
    SKEW_TYPE,
    SKEWNESS,
    AS_TEXT,
    unpivot_sql,
)
from cohortlab.study import CATEGORIES, EXAM_SCHEMA, FINDINGS, FORM_MEASURES, MEASURES

_NUMERIC_FINDINGS = [*MEASURES, "ca", "num"]
_PANEL_COLUMNS = ["panel_id", "id", "dataset", *LAB_MEASURES]
_FORM_ANSWERS = [
    "activity",
    "pain_grade",
    "smoker",
    "dx_code",
    "referrer",
    "reviewer",
    "remark",
]
_FORM_TEXT_COLUMNS = ["dataset", *FORM_MEASURES, *_FORM_ANSWERS]
_EXAM_TYPES = {field.name: field.dataType.simpleString() for field in EXAM_SCHEMA}
# Cast any value to a string, normalizing NaN to null and -0.0 to 0.0.
_NORMALIZED_VALUE = f"if(typeof({{0}}) = 'DOUBLE', ({AS_NUMBER.format('try_cast({0} AS DOUBLE)')} + 0.0)::VARCHAR, {AS_TEXT})"

EXAM_COLUMN_SUMMARY = f"""
WITH counted AS (
    SELECT feature, v, count(*) AS n FROM {unpivot_sql("exams", FINDINGS, read=_NORMALIZED_VALUE)} GROUP BY feature, v
), described AS (
    SELECT feature, coalesce(sum(n) FILTER (v IS NOT NULL), 0)::BIGINT AS n_present,
           (sum(n) - n_present)::BIGINT AS n_missing,
           count(v) AS n_unique, feature IN {CATEGORIES} OR n_unique <= 20 AS is_categorical,
           CASE WHEN is_categorical THEN 100 * max(n) FILTER (v IS NOT NULL) / n_present END AS top_percentage
    FROM counted GROUP BY feature
), shapes AS (
    SELECT feature, min(v) AS min_value, {QUARTILES}, max(v) AS max_value, {SKEWNESS.format("v")} AS skewness
    FROM {unpivot_sql("exams", _NUMERIC_FINDINGS)} GROUP BY feature
)
SELECT * FROM described LEFT JOIN (SELECT *, {SKEW_TYPE.format("skewness")} AS skew_type FROM shapes) USING (feature)
"""

EXAM_DICTIONARY = f"""
WITH counted AS (
    SELECT feature, count(*) AS n, (n - count(v)) * 1000000 AS scaled, count(DISTINCT v) AS unique_values
    FROM {unpivot_sql("exams", EXAM_SCHEMA.names, read=_NORMALIZED_VALUE)} GROUP BY feature
)
SELECT feature AS column_name, (MAP {_EXAM_TYPES})[feature] AS data_type,
       (scaled // n + (2 * (scaled % n) + scaled // n % 2 > n)::INT) / 10000 AS pct_missing,
       unique_values, row_number() OVER (ORDER BY feature)::INT AS row_no
FROM counted
"""

DICTIONARY_BY_SITE = f"""
SELECT site, feature AS column_name, count(*) AS n_rows, 100 * (n_rows - count(v)) / n_rows AS pct_missing,
       count(DISTINCT v) AS unique_values, 5 * (n_rows - count(v)) > 2 * n_rows AS too_sparse
FROM {unpivot_sql("exams", FINDINGS, SITE, _NORMALIZED_VALUE)} WHERE feature <> 'dataset' GROUP BY site, feature
"""

CATEGORICAL_COLUMNS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, feature, count(DISTINCT v) AS n_unique,
       feature IN {non_numeric_columns} OR n_unique <= 20 AS is_categorical
FROM {unpivot_sql(table, columns, read=_NORMALIZED_VALUE)} GROUP BY feature
"""
    for table, columns, non_numeric_columns in [
        ("exams", EXAM_SCHEMA.names, CATEGORIES),
        ("paper_forms", ["form_id", *_FORM_TEXT_COLUMNS], _FORM_TEXT_COLUMNS),
        ("lab_panels", _PANEL_COLUMNS, ["dataset"]),
    ]
)

EXAM_UNIQUE_VALUES = f"""
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY number_value, first_id) AS value_no,
       number_value, text_value, count(*) OVER (PARTITION BY feature) AS n_unique
FROM (
    SELECT DISTINCT feature, v AS number_value FROM {unpivot_sql("exams", _NUMERIC_FINDINGS)} WHERE v IS NOT NULL
    UNION ALL BY NAME
    SELECT feature, v AS text_value, min(id) AS first_id FROM {unpivot_sql("exams", CATEGORIES, "id", AS_TEXT)}
    WHERE v IS NOT NULL GROUP BY feature, v
)
"""

EXAM_CLASS_DISTRIBUTION = f"""
SELECT feature, v AS class_label, count(*) AS instances, 100 * count(*) / sum(count(*)) OVER classes AS percentage,
       row_number() OVER (PARTITION BY feature ORDER BY v)::INT AS class_no
FROM {unpivot_sql("exams", EXAM_SCHEMA.names, read=_NORMALIZED_VALUE)} WHERE v IS NOT NULL GROUP BY feature, v
WINDOW classes AS (PARTITION BY feature)
QUALIFY feature IN {CATEGORIES} OR count(*) OVER classes <= 20
"""

LAB_SKEWNESS = f"""
SELECT *, {SKEW_TYPE.format("skewness")} AS skew_type,
       row_number() OVER (ORDER BY abs(skewness) DESC NULLS LAST, feature)::INT AS skew_rank
FROM (
    SELECT feature, count(v) AS n, {SKEWNESS.format("v")} AS skewness
    FROM (SELECT feature, v - min(v) OVER (PARTITION BY feature) AS v FROM {unpivot_sql("lab_panels", LAB_MEASURES)})
    GROUP BY feature
)
"""

LAB_CAPPING_EFFECT = f"""
WITH cells AS {unpivot_sql("lab_panels", LAB_MEASURES)},
fences AS (SELECT feature, {IQR_BOUNDS} FROM cells GROUP BY feature),
measured AS (
    SELECT feature, count(v) AS n, count(*) FILTER (abs(v - capped) > 1e-9) AS n_capped,
           {SKEWNESS.format("v - median")} AS skew_before, {SKEWNESS.format("capped - median")} AS skew_after
    FROM (SELECT *, {CLIPPED} AS capped FROM cells JOIN fences USING (feature)) GROUP BY feature
)
SELECT *, {SKEW_TYPE.format("skew_before")} AS type_before, {SKEW_TYPE.format("skew_after")} AS type_after FROM measured
"""

NULL_THRESHOLD_SWEEP = f"""
WITH cells AS {unpivot_sql("lab_panels", LAB_MEASURES, "panel_id")},
verdicts AS (
    SELECT threshold_pct, feature, gaps, 100 * gaps <= threshold_pct * n AS kept
    FROM (SELECT feature, count(*) AS n, n - count(v) AS gaps, unnest(range(0, 101, 10))::INT AS threshold_pct
          FROM cells GROUP BY feature)
), incomplete AS (
    SELECT threshold_pct, count(DISTINCT panel_id) AS n_incomplete
    FROM cells JOIN verdicts USING (feature) WHERE kept AND v IS NULL GROUP BY threshold_pct
)
SELECT threshold_pct, count(*) FILTER (kept)::INT AS n_kept,
       coalesce(string_agg(feature, ',' ORDER BY feature) FILTER (NOT kept), '') AS dropped_columns,
       coalesce(sum(gaps) FILTER (kept), 0)::BIGINT AS n_gaps,
       (SELECT count(*) FROM lab_panels) - coalesce(max(n_incomplete), 0) AS n_complete
FROM verdicts LEFT JOIN incomplete USING (threshold_pct) GROUP BY threshold_pct
"""

CLEANING_AUDIT_BY_SITE = f"""
WITH cells AS (SELECT *, {IS_INVALID} AS invalid FROM {unpivot_sql("exams", MEASURES, SITE)}),
fences AS (SELECT feature, {IQR_BOUNDS} FROM cells WHERE NOT invalid GROUP BY feature)
SELECT site, feature, count(*) - count(v) AS n_missing, count(*) FILTER (invalid) AS n_invalid,
       count(*) FILTER (NOT invalid AND v < lower - 1e-9) AS n_below,
       count(*) FILTER (NOT invalid AND v > upper + 1e-9) AS n_above,
       count(v) - n_invalid - n_below - n_above AS n_inside
FROM cells LEFT JOIN fences USING (feature) GROUP BY site, feature
"""

HOLDOUT_CATEGORY_SHIFT = f"""
SELECT feature, coalesce(v, 'Missing') AS category,
       count(*) FILTER (NOT later) AS n_fit, count(*) FILTER (later) AS n_new,
       100 * n_fit / (SELECT nullif(count(*), 0) FROM exams) AS pct_fit,
       100 * n_new / (SELECT nullif(count(*), 0) FROM holdout_exams) AS pct_new,
       CASE WHEN n_fit = 0 THEN 'unseen' WHEN n_new = 0 THEN 'gone' ELSE 'shared' END AS status
FROM ({unpivot_sql("exams", CATEGORIES, "false AS later", AS_TEXT)}
      UNION ALL {unpivot_sql("holdout_exams", CATEGORIES, "true AS later", AS_TEXT)})
GROUP BY feature, category
"""

HOLDOUT_NUMERIC_SHIFT = f"""
WITH fitted AS (
    SELECT feature, {MEAN} AS mean, greatest({STDDEV}, 1e-12) AS divisor, min(v) AS lo, max(v) AS hi, {IQR_BOUNDS}
    FROM {unpivot_sql("exams", [*MEASURES, "ca"])} GROUP BY feature
)
SELECT feature, count(v) AS n_present, count(*) - count(v) AS n_missing, avg((v - mean) / divisor) AS mean_z,
       stddev_pop((v - mean) / divisor) AS std_z, count(*) FILTER (v < lo OR v > hi) AS n_outside_range,
       count(*) FILTER (v < lower - 1e-9 OR v > upper + 1e-9) AS n_beyond_fences
FROM {unpivot_sql("holdout_exams", [*MEASURES, "ca"])} LEFT JOIN fitted USING (feature) GROUP BY feature
"""
