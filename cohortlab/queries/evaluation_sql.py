"""DuckDB SQL reference queries for the exact evaluation queries."""

from cohortlab.queries.shared_sql import SITE

_SCORES_JOIN_EXAMS = "(SELECT DISTINCT * FROM risk_scores) JOIN exams USING (id) WHERE num IS NOT NULL AND scorer IS NOT NULL"
_GRADED = f"(SELECT scorer, num AS actual, grade AS predicted FROM {_SCORES_JOIN_EXAMS} AND grade IS NOT NULL)"
_LABELS = "(SELECT DISTINCT scorer, unnest([actual, predicted]) AS label FROM graded)"
SCORED = f"(SELECT scorer, {SITE}, score, scored_at, num > 0 AS sick FROM {_SCORES_JOIN_EXAMS} AND NOT isnan(score))"
CONFUSION_COUNTS = """
count(*) FILTER (sick AND score >= 0.5) AS tp, count(*) FILTER (NOT sick AND score >= 0.5) AS fp,
count(*) FILTER (NOT sick AND score < 0.5) AS tn, count(*) FILTER (sick AND score < 0.5) AS fn
"""
_BINARY_METRICS = """
(tp + tn) / n AS accuracy, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
"""
# Compute AUC from the Mann-Whitney statistic, using the average rank for tied scores.
_MID_RANK = """
rank() OVER (PARTITION BY {0} ORDER BY score) + (count(*) OVER (PARTITION BY {0}, score) - 1) / 2 AS mid_rank
"""
_AUC = "(avg(mid_rank) FILTER (sick) - (count(*) FILTER (sick) + 1) / 2) / nullif(count(*) FILTER (NOT sick), 0) AS auc"
_ROC_POINTS = f"""(
    SELECT scorer, row_number() OVER down AS point, score AS threshold,
           (sum(count(*) FILTER (sick)) OVER down)::BIGINT AS tp,
           (sum(count(*) FILTER (NOT sick)) OVER down)::BIGINT AS fp
    FROM {SCORED} GROUP BY scorer, score WINDOW down AS (PARTITION BY scorer ORDER BY score DESC)
)"""

CONFUSION_MATRICES = f"""
WITH graded AS {_GRADED}, labels AS {_LABELS},
cells AS (SELECT *, count(*) AS found FROM graded GROUP BY ALL),
grid AS (SELECT scorer, a.label AS actual, p.label AS predicted FROM labels AS a JOIN labels AS p USING (scorer))
SELECT scorer, actual, predicted, coalesce(found, 0) AS n,
       coalesce(found, 0) / sum(found) OVER (PARTITION BY scorer, actual) AS share_of_actual
FROM grid LEFT JOIN cells USING (scorer, actual, predicted)
"""

PER_CLASS_METRICS = f"""
WITH graded AS {_GRADED}, labels AS {_LABELS},
classes AS (
    SELECT scorer, label, count(*) FILTER (actual = label) AS support,
           count(*) FILTER (predicted = label) AS n_predicted,
           count(*) FILTER (actual = label AND predicted = label) AS n_correct,
           n_correct / nullif(n_predicted, 0) AS "precision", n_correct / nullif(support, 0) AS recall,
           2 * n_correct / (support + n_predicted) AS f1
    FROM graded JOIN labels USING (scorer) GROUP BY scorer, label
)
SELECT *, avg(f1) OVER tool AS macro_f1, sum(f1 * support) OVER tool / sum(support) OVER tool AS weighted_f1
FROM classes WINDOW tool AS (PARTITION BY scorer)
"""

METRICS_BY_TOOL = f"SELECT scorer, count(*) AS n, {CONFUSION_COUNTS}, {_BINARY_METRICS} FROM {SCORED} GROUP BY scorer"

METRICS_BY_TOOL_AND_SITE = f"""
SELECT scorer, site, count(*) AS n, {CONFUSION_COUNTS}, {_BINARY_METRICS}, {_AUC}
FROM (SELECT *, {_MID_RANK.format("scorer, site")} FROM {SCORED}) GROUP BY scorer, site
"""

ROC_CURVES = f"""
WITH steps AS {_ROC_POINTS}
SELECT *, tp / nullif(max(tp) OVER tool, 0) AS tpr, fp / nullif(max(fp) OVER tool, 0) AS fpr
FROM (SELECT * FROM steps UNION ALL SELECT DISTINCT scorer, 0, NULL, 0, 0 FROM steps)
WINDOW tool AS (PARTITION BY scorer)
"""

ROC_AREAS = f"""
SELECT scorer, count(*) FILTER (sick) AS n_positive, count(*) FILTER (NOT sick) AS n_negative, {_AUC}
FROM (SELECT *, {_MID_RANK.format("scorer")} FROM {SCORED}) GROUP BY scorer
"""

BEST_F1_THRESHOLDS = f"""
WITH candidates AS (
    SELECT scorer, threshold, max(tp + fp) OVER tool AS n, tp, fp,
           max(fp) OVER tool - fp AS tn, max(tp) OVER tool - tp AS fn
    FROM {_ROC_POINTS} WINDOW tool AS (PARTITION BY scorer)
)
SELECT *, {_BINARY_METRICS} FROM candidates QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, threshold DESC) = 1
"""

_PLACEMENT_CTES = f"""
scored AS (SELECT scorer, id, score, num > 0 AS sick FROM {_SCORES_JOIN_EXAMS} AND NOT isnan(score)),
own AS (SELECT *, {_MID_RANK.format("scorer, sick")} FROM scored),
ranked AS (SELECT * RENAME (mid_rank AS class_rank), {_MID_RANK.format("scorer")} FROM own),
placed AS (
    SELECT *, (mid_rank - class_rank)
              / nullif(count(*) OVER (PARTITION BY scorer) - count(*) OVER (PARTITION BY scorer, sick), 0) AS beaten
    FROM ranked
)
"""

ROC_AREA_INTERVALS = f"""
WITH {_PLACEMENT_CTES}
SELECT scorer, {_AUC},
       sqrt(var_samp(beaten) FILTER (sick) / count(*) FILTER (sick)
            + var_samp(beaten) FILTER (NOT sick) / count(*) FILTER (NOT sick)) AS standard_error,
       if(standard_error IS NULL, NULL, greatest(auc - 1.959963984540054 * standard_error, 0)) AS "lower",
       if(standard_error IS NULL, NULL, least(auc + 1.959963984540054 * standard_error, 1)) AS "upper"
FROM placed GROUP BY scorer
"""

ROC_AREA_DIFFERENCES = f"""
WITH {_PLACEMENT_CTES},
influences AS (
    SELECT scorer, id, count(*) OVER class AS size,
           if(sick, 1, -1) * (beaten - avg(beaten) OVER class) / nullif(sqrt(size * (size - 1)), 0) AS influence
    FROM placed WINDOW class AS (PARTITION BY scorer, sick)
),
units AS (SELECT scorer, id, sum(influence) AS pull FROM influences GROUP BY ALL),
areas AS (
    SELECT scorer, {_AUC}, least(count(*) FILTER (sick), count(*) FILTER (NOT sick)) >= 2 AS has_error,
           first(scorer) OVER most_used AS baseline, first(auc) OVER most_used AS base_auc,
           first(has_error) OVER most_used AS base_has_error
    FROM placed GROUP BY scorer WINDOW most_used AS (ORDER BY count(*) DESC, scorer)
),
base AS (SELECT id, pull AS base_pull, true AS is_shared FROM units JOIN areas USING (scorer) WHERE scorer = baseline),
sums AS (
    SELECT scorer, count(*) AS n_units, count(is_shared) AS n_shared, sum(pull ** 2) AS variance,
           sum((pull - coalesce(base_pull, 0)) ** 2) - coalesce(sum(base_pull ** 2), 0)
           + (SELECT sum(base_pull ** 2) FROM base) AS difference_variance
    FROM units LEFT JOIN base USING (id) GROUP BY scorer
)
SELECT scorer, n_units, auc, if(has_error, sqrt(variance), NULL) AS standard_error, baseline, n_shared,
       if(scorer = baseline, NULL, auc - base_auc) AS difference,
       if(scorer <> baseline AND has_error AND base_has_error, sqrt(greatest(difference_variance, 0)), NULL)
       AS difference_error,
       difference - 1.959963984540054 * difference_error AS "lower",
       difference + 1.959963984540054 * difference_error AS "upper"
FROM sums JOIN areas USING (scorer)
"""

_CLIPPED_SCORE = "least(greatest(score, 0), 1)"

RELIABILITY_CURVES = f"""
WITH bins AS (
    SELECT scorer, least(floor({_CLIPPED_SCORE} * 10), 9)::INT AS bin, count(*) AS n, avg({_CLIPPED_SCORE}) AS mean_score,
           avg(sick::INT) AS positive_rate, avg(({_CLIPPED_SCORE} - sick::INT) ** 2) AS squared
    FROM {SCORED} GROUP BY ALL
)
SELECT * EXCLUDE (squared), sum(n * squared) OVER tool / sum(n) OVER tool AS brier,
       sum(n * abs(mean_score - positive_rate)) OVER tool / sum(n) OVER tool AS calibration_error
FROM bins WINDOW tool AS (PARTITION BY scorer)
"""

# Isotonic regression (max-min formula): among intervals containing a bin, take the max over starts of the min rate over ends.
CALIBRATED_SCORES = f"""
WITH cells AS (
    SELECT scorer, least(floor({_CLIPPED_SCORE} * 1000), 999) AS cell, sum(sick::INT) AS positives, count(*) AS n
    FROM {SCORED} GROUP BY ALL
), runs AS (
    SELECT scorer, a.cell AS opening, b.cell, sum(b.positives) OVER run / sum(b.n) OVER run AS rate
    FROM cells AS a JOIN cells AS b USING (scorer) WHERE a.cell <= b.cell
    WINDOW run AS (PARTITION BY scorer, a.cell ORDER BY b.cell)
), fitted AS (
    SELECT scorer, cell, max(lowest) AS chance
    FROM (SELECT *, min(rate) OVER (PARTITION BY scorer, opening ORDER BY cell DESC) AS lowest FROM runs) GROUP BY ALL
), given AS (
    SELECT DISTINCT score_id, scorer, score AS raw_score, least(floor({_CLIPPED_SCORE} * 1000), 999) AS cell
    FROM risk_scores WHERE scorer IS NOT NULL AND NOT isnan(score)
)
SELECT score_id, scorer, coalesce(chance, first_chance) AS score, raw_score
FROM given ASOF LEFT JOIN fitted USING (scorer, cell)
LEFT JOIN (SELECT scorer, min(chance) AS first_chance FROM fitted GROUP BY scorer) USING (scorer)
"""
