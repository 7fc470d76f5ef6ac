"""DuckDB reference SQL for the ingestion queries."""

from cohortlab.queries.shared_sql import (
    LATEST_MESSAGES,
    AS_NUMBER,
    PARSE_NUMBER,
    build_select_list,
)
from cohortlab.study import EXAM_SCHEMA, FORM_MEASURES

_CSV_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_CSV_LINE = "^" + ",".join([_CSV_FIELD] * len(EXAM_SCHEMA)) + "$"
_UNQUOTED = """nullif(CASE WHEN f.{0} LIKE '"%' THEN replace(f.{0}[2:-2], '""', '"') ELSE f.{0} END, '')"""
_FIELD_PARSERS = {
    "string": "{0}",
    "double": f"CASE WHEN NOT regexp_matches({{0}}, '[\\t-\\r]') THEN {PARSE_NUMBER} END",
    "bigint": "try_cast(regexp_extract({0}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)",
    "boolean": "CASE lower(trim({0}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END",
}

INGESTED_LINES = f"""
WITH lines AS (
    SELECT DISTINCT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM export_lines WHERE line_no <> 1
), split AS (
    SELECT *, regexp_matches(line, '{_CSV_LINE}') AS fits, regexp_extract(line, '{_CSV_LINE}', {EXAM_SCHEMA.names}) AS f
    FROM lines WHERE line <> ''
), unquoted AS (
    SELECT file_name, line_no, fits, {build_select_list(_UNQUOTED, EXAM_SCHEMA.names)} FROM split
), typed AS (
    SELECT file_name, line_no, fits,
           {", ".join(build_select_list(_FIELD_PARSERS[field.dataType.simpleString()], [field.name]) for field in EXAM_SCHEMA)}
    FROM unquoted
)
SELECT file_name, line_no, CASE WHEN NOT fits THEN 'bad_shape' WHEN id IS NULL THEN 'bad_id' ELSE 'ok' END AS status,
       {build_select_list("CASE WHEN fits AND id IS NOT NULL THEN {0} END", EXAM_SCHEMA.names)}
FROM typed
"""

PARSED_FORM_MEASURES = f"""
SELECT form_id, {build_select_list(PARSE_NUMBER, FORM_MEASURES)},
       ({" + ".join(f"({name} IS NOT NULL AND {PARSE_NUMBER.format(name)} IS NULL)::INT" for name in FORM_MEASURES)})
           AS n_unreadable
FROM paper_forms
"""

HARMONIZED_FORMS = f"""
WITH converted AS (
    SELECT form_id, sites.dataset IS NOT NULL AS site_known, age_days * (1 / 365) AS age,
           trestbps * coalesce(bp_factor, 1) AS trestbps, chol * coalesce(chol_factor, 1) AS chol, thalch, oldpeak
    FROM (SELECT form_id, dataset, {build_select_list(PARSE_NUMBER, FORM_MEASURES)} FROM paper_forms) AS forms
    LEFT JOIN sites ON forms.dataset = sites.dataset
)
SELECT * REPLACE (CASE WHEN chol >= 40 THEN chol END AS chol, CASE WHEN oldpeak >= 0 THEN oldpeak END AS oldpeak),
       coalesce(chol < 40, false)::INT + coalesce(oldpeak < 0, false)::INT AS n_invalid
FROM converted
"""

MERGED_EXAMS = f"""
SELECT * REPLACE ({build_select_list(AS_NUMBER, ["trestbps", "chol", "thalch", "oldpeak", "ca"])})
FROM (
    SELECT *, 'kept' AS change_type, NULL::BIGINT AS message_id FROM exams ANTI JOIN exam_feed USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (examined_at, sent_at), if(id IN (SELECT id FROM exams), 'updated', 'inserted') AS change_type
    FROM {LATEST_MESSAGES}
)
"""
