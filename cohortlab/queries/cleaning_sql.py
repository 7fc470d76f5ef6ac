"""DuckDB SQL reference queries for the cleaning queries that use no random sampling."""

from cohortlab.queries.shared_sql import (
    CLIPPED,
    IQR_BOUNDS,
    IS_INVALID,
    LAB_MEASURES,
    AS_NUMBER,
    SITE,
    AS_TEXT,
    build_select_list,
    unpivot_sql,
    pivot_sql,
)
from cohortlab.study import CATEGORIES, FORM_MEASURES, MEASURES

_PANEL_COLUMNS = ["panel_id", "id", "dataset", *LAB_MEASURES]
_FORM_CATEGORIES = [
    "activity",
    "pain_grade",
    "smoker",
    "dx_code",
    "referrer",
    "reviewer",
]
_FILL_MISSING = f"coalesce({AS_TEXT}, 'Missing')"
_IS_MISSING = (
    "({0} IS NULL OR typeof({0}) = 'DOUBLE' AND isnan(try_cast({0} AS DOUBLE)))"
)

FORMS_WITHOUT_FREE_TEXT = (
    "SELECT * EXCLUDE (referrer, reviewer, remark) FROM paper_forms"
)

COLUMN_DROP_REPORT = f"""
WITH judged AS (
    SELECT feature AS column_name, count(*) FILTER (v) AS n_missing, n_missing / count(*) AS missing_share,
           CASE WHEN feature = 'id' THEN 'named' WHEN missing_share > 0.4 THEN 'sparse' ELSE 'kept' END AS verdict
    FROM {unpivot_sql("lab_panels", _PANEL_COLUMNS, read=_IS_MISSING)}
    GROUP BY feature
)
SELECT *, CASE WHEN verdict = 'kept' THEN
              row_number() OVER (PARTITION BY verdict ORDER BY list_position({_PANEL_COLUMNS}, column_name)) - 1
          END::INT AS new_position
FROM judged
"""

VALID_BOUNDED_MEASURES = f"""
SELECT id, CASE WHEN {AS_NUMBER.format("chol")} >= 40 THEN chol END AS chol,
       CASE WHEN {AS_NUMBER.format("oldpeak")} >= 0 THEN oldpeak END AS oldpeak
FROM exams
"""

FORMS_FILLED_WITH_MODES = f"""
WITH cells AS {unpivot_sql("paper_forms", ["dataset", *_FORM_CATEGORIES], "form_id", AS_TEXT)},
modes AS (
    SELECT feature, v AS most_frequent FROM cells WHERE v IS NOT NULL GROUP BY feature, v
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, v) = 1
)
SELECT form_id, {pivot_sql("coalesce(v, most_frequent, 'Missing')", ["dataset", *_FORM_CATEGORIES])}
FROM cells LEFT JOIN modes USING (feature) GROUP BY form_id
"""

FORMS_FILLED_WITH_CONSTANT = f"""
SELECT form_id, {build_select_list(_FILL_MISSING, ["dataset", *FORM_MEASURES, *_FORM_CATEGORIES, "remark"])} FROM paper_forms
"""

EXAM_CATEGORIES_FILLED = (
    f"SELECT id, {build_select_list(_FILL_MISSING, CATEGORIES)} FROM exams"
)

CAPPED_PANELS = f"""
WITH cells AS {unpivot_sql("lab_panels", LAB_MEASURES, "panel_id")},
fences AS (SELECT feature, {IQR_BOUNDS} FROM cells GROUP BY feature)
SELECT panel_id, {pivot_sql(CLIPPED, LAB_MEASURES)} FROM cells JOIN fences USING (feature) GROUP BY panel_id
"""

MEASURES_CAPPED_BY_SITE = f"""
WITH cells AS (SELECT * REPLACE (if({IS_INVALID}, NULL, v) AS v) FROM {unpivot_sql("exams", MEASURES, f"id, {SITE}")}),
fences AS (SELECT site, feature, {IQR_BOUNDS} FROM cells GROUP BY site, feature)
SELECT id, site, {pivot_sql(CLIPPED, MEASURES)} FROM cells JOIN fences USING (site, feature) GROUP BY id, site
"""

NUMERIC_COMPLETE_CASES = """
SELECT * FROM (SELECT id, age, trestbps, chol, thalch, oldpeak, ca, num FROM exams) WHERE NOT isnan(COLUMNS(*)::DOUBLE)
"""
