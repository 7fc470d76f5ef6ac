"""DuckDB reference SQL for the streaming queries with exact results, after all messages are processed."""

from cohortlab.queries.evaluation_sql import CONFUSION_COUNTS, SCORED
from cohortlab.queries.features_sql import build_preprocessing_sql
from cohortlab.queries.shared_sql import (
    STDDEV,
    IS_INVALID,
    LATEST_MESSAGES,
    MEAN,
    SKEWNESS,
    AS_TEXT,
    unpivot_sql,
)
from cohortlab.study import CATEGORIES, MEASURES

_DEDUPLICATED_MESSAGES = "(SELECT DISTINCT * FROM exam_feed)"
_EXAM_DATE = "coalesce(examined_at, sent_at)::DATE AS exam_date"

PREPROCESSED_MESSAGES = build_preprocessing_sql(
    _DEDUPLICATED_MESSAGES, "message_id, id"
)

LATEST_CLASS_BALANCE = f"""
WITH latest AS {LATEST_MESSAGES}
SELECT feature, v AS class_label, count(*) AS instances,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS percentage
FROM {unpivot_sql("latest", [*CATEGORIES, "num"], read=AS_TEXT)} WHERE v IS NOT NULL GROUP BY feature, v
"""

LATEST_MOMENTS = f"""
WITH latest AS {LATEST_MESSAGES}
SELECT feature, count(v) AS n, {MEAN} AS mean_value, {STDDEV} AS std_value, min(v) AS min_value, max(v) AS max_value,
       {SKEWNESS.format("v")} AS skewness
FROM (SELECT feature, if({IS_INVALID}, NULL, v) AS v FROM {unpivot_sql("latest", MEASURES)}) GROUP BY feature
"""

DAILY_QUALITY = f"""
WITH messages AS {_DEDUPLICATED_MESSAGES}
SELECT exam_date, feature, count(*) AS n_messages, count(*) - count(v) AS n_missing,
       count(*) FILTER ({IS_INVALID}) AS n_invalid, 5 * n_missing > 2 * n_messages AS too_sparse
FROM ({unpivot_sql("messages", [*MEASURES, "ca", "num"], _EXAM_DATE)}
      UNION ALL {unpivot_sql("messages", CATEGORIES, _EXAM_DATE, "length({0}::VARCHAR)")})
GROUP BY exam_date, feature
"""

DAILY_CONFUSION = f"""
SELECT scorer, scored_at::DATE AS score_date, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy
FROM {SCORED} WHERE scored_at IS NOT NULL GROUP BY scorer, score_date
"""
