"""DuckDB reference SQL for the encoding and scaling queries."""

from cohortlab.queries.shared_sql import (
    STDDEV,
    LAB_MEASURES,
    MEAN,
    AS_NUMBER,
    QUARTILES,
    SITE,
    AS_TEXT,
    PARSE_NUMBER,
    build_select_list,
    unpivot_sql,
    pivot_sql,
)
from cohortlab.study import CATEGORIES, MEASURES, ONE_HOT

_LABEL_TEXT = f"coalesce({AS_TEXT}, '<MISSING>')"
_ONE_HOT_COLUMNS = ["cp", "fbs", "restecg", "slope", "thal"]
_FORM_MEASURES = ["trestbps", "chol", "thalch", "oldpeak"]
_MOMENTS = f"{MEAN} AS mean, {STDDEV} AS deviation"
_Z_SCORE = "(v - mean) / greatest(deviation, 1e-12)"
_ROBUST_SCORE = "(v - median) / greatest(q3 - q1, 1e-12)"


def build_preprocessing_sql(table: str, key_columns: str) -> str:
    """Build SQL that applies the preprocessing fitted on the exams to ``table``, with ``key_columns`` first."""
    boolean_template = "CASE {0} WHEN false THEN 0 WHEN true THEN 1 ELSE 2 END::BIGINT"
    scaling_template = (
        f"(SELECT ({AS_NUMBER} - if(feature = 'oldpeak', median, mean)) "
        "/ greatest(if(feature = 'oldpeak', q3 - q1, deviation), 1e-12) FROM fitted WHERE feature = '{0}')"
    )
    one_hot_indices = ", ".join(
        f"(SELECT slot FROM slots WHERE feature = '{name}' AND v = coalesce({name}, 'Missing')) AS {name}_slot"
        for name in ONE_HOT
    )
    return f"""
WITH fitted AS (SELECT feature, {_MOMENTS}, {QUARTILES} FROM {unpivot_sql("exams", MEASURES)} GROUP BY feature),
slots AS (
    SELECT *, (row_number() OVER (ORDER BY list_position({ONE_HOT}, feature), v) - 1)::INT AS slot
    FROM (SELECT DISTINCT feature, coalesce(v, 'Missing') AS v FROM {unpivot_sql("exams", ONE_HOT, read=AS_TEXT)})
)
SELECT {key_columns}, {build_select_list(scaling_template, ["age"])}, CASE sex WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 ELSE -1 END::BIGINT AS sex,
       {build_select_list(scaling_template, ["trestbps", "chol"])}, {build_select_list(boolean_template, ["fbs"])}, {build_select_list(scaling_template, ["thalch"])}, {build_select_list(boolean_template, ["exang"])},
       {build_select_list(scaling_template, ["oldpeak"])}, num, {one_hot_indices}, (SELECT count(*) FROM slots)::INT AS n_indicators
FROM {table}
"""


def _build_scaled_panels_sql(statistics: str, scaling_expr: str) -> str:
    return f"""
WITH cells AS {unpivot_sql("lab_panels", LAB_MEASURES, "panel_id")},
fitted AS (SELECT feature, {statistics} FROM cells GROUP BY feature)
SELECT panel_id, {pivot_sql(scaling_expr, LAB_MEASURES)} FROM cells JOIN fitted USING (feature) GROUP BY panel_id
"""


PREPROCESSED_EXAMS = build_preprocessing_sql("exams", "id")

PREPROCESSED_HOLDOUT = build_preprocessing_sql("holdout_exams", "id")

HOLDOUT_LABEL_CODES = f"""
WITH codes AS (
    SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS code
    FROM {unpivot_sql("exams", CATEGORIES, read=_LABEL_TEXT)} GROUP BY feature, v
)
SELECT id, {pivot_sql("coalesce(code, -1)", CATEGORIES)}
FROM {unpivot_sql("holdout_exams", CATEGORIES, "id", _LABEL_TEXT)} LEFT JOIN codes USING (feature, v) GROUP BY id
"""

FORM_LABEL_CODES = """
SELECT form_id, dense_rank() OVER (ORDER BY coalesce(referrer, '<MISSING>')) - 1 AS referrer_label,
       dense_rank() OVER (ORDER BY coalesce(dx_code, '<MISSING>')) - 1 AS dx_label
FROM paper_forms
"""

FORM_ORDINAL_CODES = """
SELECT form_id,
       coalesce(list_position(['none', 'light', 'moderate', 'vigorous'], activity) - 1, -1)::BIGINT AS activity,
       coalesce(list_position(['I', 'II', 'III', 'IV'], pain_grade) - 1, -1)::BIGINT AS pain_grade
FROM paper_forms
"""

HOLDOUT_ONE_HOT = f"""
WITH categories AS (
    SELECT feature, v AS category, feature || '_' || coalesce(v, 'nan') AS name,
           row_number() OVER (ORDER BY list_position({_ONE_HOT_COLUMNS}, feature), v NULLS LAST) AS slot
    FROM {unpivot_sql("exams", _ONE_HOT_COLUMNS, read=AS_TEXT)} GROUP BY feature, v
)
SELECT id, list((v IS NOT DISTINCT FROM category)::DOUBLE ORDER BY slot) AS indicators,
       coalesce(list(name ORDER BY slot) FILTER (v IS NOT DISTINCT FROM category), []) AS hot_names
FROM {unpivot_sql("holdout_exams", _ONE_HOT_COLUMNS, "id", AS_TEXT)} JOIN categories USING (feature) GROUP BY id
"""

FORM_FIXED_CODES = """
SELECT form_id, coalesce(dx_group, -1) AS dx_group, coalesce(smoker::BIGINT, -1) AS smoker
FROM paper_forms LEFT JOIN dx_codes USING (dx_code)
"""

PANELS_IN_CONVENTIONAL_UNITS = f"""
SELECT panel_id, ldl * 38.67 AS ldl, hdl * 38.67 AS hdl, triglyceride * 88.57 AS triglyceride, glucose * 18 AS glucose,
       creatinine * (1 / 88.4) AS creatinine, hemoglobin * 0.1 AS hemoglobin
FROM (SELECT panel_id, {build_select_list(AS_NUMBER, LAB_MEASURES)} FROM lab_panels)
"""

Z_SCORED_PANELS = _build_scaled_panels_sql(_MOMENTS, _Z_SCORE)

PANELS_FROM_0_TO_10 = _build_scaled_panels_sql(
    "min(v) AS lo, max(v) AS hi", "10 * (v - lo) / greatest(hi - lo, 1e-12)"
)

ROBUST_SCALED_PANELS = _build_scaled_panels_sql(QUARTILES, _ROBUST_SCORE)

RANGE_SCALED_HOLDOUT = f"""
WITH fitted AS (
    SELECT feature, min(v) AS lo, max(v) AS hi FROM {unpivot_sql("exams", [*MEASURES, "ca"])} GROUP BY feature
)
SELECT id, {pivot_sql("(v - lo) / greatest(hi - lo, 1e-12)", [*MEASURES, "ca"])}
FROM {unpivot_sql("holdout_exams", [*MEASURES, "ca"], "id")} LEFT JOIN fitted USING (feature) GROUP BY id
"""

FORMS_ROBUST_SCALED_BY_SITE = f"""
WITH cells AS {unpivot_sql("paper_forms", _FORM_MEASURES, f"form_id, {SITE}", PARSE_NUMBER)},
fitted AS (SELECT site, feature, {QUARTILES} FROM cells GROUP BY site, feature)
SELECT form_id, site, {pivot_sql(_ROBUST_SCORE, _FORM_MEASURES)}
FROM cells JOIN fitted USING (site, feature) GROUP BY form_id, site
"""

MEASURES_SCALED_BY_OTHER_SITES = f"""
WITH cells AS {unpivot_sql("exams", MEASURES, f"id, {SITE}")},
fitted AS (
    SELECT own.site, feature, {_MOMENTS}
    FROM (SELECT DISTINCT site FROM cells) AS own JOIN cells ON cells.site <> own.site GROUP BY own.site, feature
)
SELECT id, site, {pivot_sql(_Z_SCORE, MEASURES)} FROM cells LEFT JOIN fitted USING (site, feature) GROUP BY id, site
"""

_EXAM_NUMERIC_COLUMNS = [*MEASURES, "ca", "num"]

NOVEL_HOLDOUT_VALUES = f"""
WITH ranges AS (
    SELECT feature, min(v) AS lowest, max(v) AS highest, bool_or(v IS NULL) AS had_gaps
    FROM {unpivot_sql("exams", _EXAM_NUMERIC_COLUMNS)} GROUP BY feature
),
numbers AS (
    SELECT id, feature, CASE WHEN v IS NULL THEN if(had_gaps, NULL, 'gap') WHEN lowest IS NULL THEN 'unseen'
                             WHEN v < lowest THEN 'below' WHEN v > highest THEN 'above' END AS reason
    FROM {unpivot_sql("holdout_exams", _EXAM_NUMERIC_COLUMNS, "id")} LEFT JOIN ranges USING (feature)
)
SELECT * FROM numbers WHERE reason IS NOT NULL
UNION ALL
SELECT id, feature, if(v IS NULL, 'gap', 'unseen')
FROM {unpivot_sql("holdout_exams", CATEGORIES, "id", AS_TEXT)} later
ANTI JOIN (SELECT DISTINCT * FROM {unpivot_sql("exams", CATEGORIES, read=AS_TEXT)}) known
ON later.feature = known.feature AND later.v IS NOT DISTINCT FROM known.v
"""
