"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Sequence

from cohortlab.study import RARE_ANALYTES, ROUTINE_ANALYTES

LAB_MEASURES = [
    *ROUTINE_ANALYTES,
    *RARE_ANALYTES,
    "hemolysed",
    "dilution",
    "homocysteine",
]

AS_NUMBER = "CASE WHEN NOT isnan({0}::DOUBLE) THEN {0}::DOUBLE END"
AS_TEXT = "CASE WHEN typeof({0}) = 'BOOLEAN' THEN upper({0}::VARCHAR)[1] || ({0}::VARCHAR)[2:] ELSE {0}::VARCHAR END"
PARSE_NUMBER = (
    r"list_filter([try_cast(regexp_extract({0}, "
    r"'^[\s\x0B]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\x0B]*$', 1) AS DOUBLE)], "
    r"lambda n: isfinite(n))[1]"
)
SITE = "coalesce(dataset, 'Missing') AS site"
IS_INVALID = (
    "coalesce(feature = 'chol' AND v < 40 OR feature = 'oldpeak' AND v < 0, false)"
)
QUARTILES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"
IQR_BOUNDS = (
    f"{QUARTILES}, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper"
)
CLIPPED = "CASE WHEN v < lower THEN lower WHEN v > upper THEN upper ELSE v END"
MEAN = "CASE WHEN min(v) = max(v) THEN min(v) ELSE avg(v) END"
STDDEV = "CASE WHEN min(v) = max(v) THEN 0 ELSE stddev_pop(v) END"
SKEWNESS = "CASE WHEN count({0}) < 3 THEN NULL WHEN min({0}) = max({0}) THEN 0 ELSE skewness({0}) END"
SKEW_TYPE = "CASE WHEN {0} > 0.5 THEN 'Right-skewed' WHEN {0} < -0.5 THEN 'Left-skewed' ELSE 'Approximately symmetric' END"
LATEST_MESSAGES = "(SELECT * FROM exam_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, message_id DESC) = 1)"


def build_select_list(template: str, columns: Sequence[str]) -> str:
    """Build a select list that applies ``template`` to each column, preserving the column names."""
    return ", ".join(f"{template.format(name)} AS {name}" for name in columns)


def unpivot_sql(
    table: str, columns: Sequence[str], id_exprs: str = "", read: str = AS_NUMBER
) -> str:
    """Build a subquery that unpivots ``columns`` into rows of ``id_exprs``, ``feature`` and the value ``v``."""
    select_prefix = f"{id_exprs}, " if id_exprs else ""
    selects = (
        f"SELECT {select_prefix}'{name}' AS feature, {read.format(name)} AS v FROM {table}"
        for name in columns
    )
    return "(" + " UNION ALL ".join(selects) + ")"


def pivot_sql(value_expr: str, columns: Sequence[str]) -> str:
    """Build the aggregates that pivot ``value_expr`` from long format into one column per feature."""
    return ", ".join(
        f"max({value_expr}) FILTER (feature = '{name}') AS {name}" for name in columns
    )
