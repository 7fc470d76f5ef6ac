"""DuckDB SQL reference queries for the classifiers' target encoding queries."""

from cohortlab.queries.shared_sql import AS_TEXT, unpivot_sql, pivot_sql
from cohortlab.study import CATEGORIES

_FOLD_AND_LABEL = (
    "id, ('0x' || md5(id::VARCHAR)[:8])::BIGINT % 5 AS fold, (num > 0)::DOUBLE AS y"
)
# Window aggregate of the labels, excluding the current row's fold.
_OUT_OF_FOLD_AGG = "(coalesce({0}(y) OVER (PARTITION BY {1}), 0) - coalesce({0}(y) OVER (PARTITION BY {1}, fold), 0))"
_ALL_FOLDS_AGG = "coalesce({0}(y) OVER (PARTITION BY {1}), 0)"


def _target_mean_sql(agg_template: str) -> str:
    category_count, category_sum, total_count, total_sum = (
        agg_template.format(agg_func, partition_by)
        for partition_by in ("feature, v", "feature")
        for agg_func in ("count", "sum")
    )
    smoothed_deviation = f"({category_sum} * {total_count} - {category_count} * {total_sum}) / nullif(({category_count} + 20) * {total_count}, 0)"
    global_mean = f"{_ALL_FOLDS_AGG.format('sum', 'feature')} / {_ALL_FOLDS_AGG.format('count', 'feature')}"
    return f"coalesce(CASE WHEN v IS NOT NULL THEN {smoothed_deviation} END, 0) + {global_mean}"


_TARGET_ENCODINGS = f"""(
    SELECT *, {_target_mean_sql(_ALL_FOLDS_AGG)} AS own, {_target_mean_sql(_OUT_OF_FOLD_AGG)} AS cross_fitted FROM (
        SELECT 'study' AS cohort, * FROM {unpivot_sql("exams", CATEGORIES, _FOLD_AND_LABEL, AS_TEXT)}
        UNION ALL
        SELECT 'holdout', * FROM {unpivot_sql("holdout_exams", CATEGORIES, "id, NULL AS fold, NULL AS y", AS_TEXT)}
    )
)"""
# Compute AUC from the Mann-Whitney statistic, using the average rank for tied encodings.
_MID_RANK = "rank() OVER (PARTITION BY feature ORDER BY {0}) + (count(*) OVER (PARTITION BY feature, {0}) - 1) / 2"
_AUC = "(avg({0}) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(count(*) - sum(y), 0)"

CATEGORY_DISEASE_RATES = f"SELECT cohort, id, {pivot_sql('cross_fitted', CATEGORIES)} FROM {_TARGET_ENCODINGS} GROUP BY ALL"

CATEGORY_LEAKAGE = f"""
SELECT feature, count(DISTINCT v) AS n_categories, {_AUC.format("own_rank")} AS own_auc,
       {_AUC.format("cross_fitted_rank")} AS cross_fitted_auc, own_auc - cross_fitted_auc AS leakage
FROM (
    SELECT *, {_MID_RANK.format("own")} AS own_rank, {_MID_RANK.format("cross_fitted")} AS cross_fitted_rank
    FROM {_TARGET_ENCODINGS} WHERE y IS NOT NULL AND v IS NOT NULL
)
RIGHT JOIN (SELECT unnest({CATEGORIES}) AS feature) USING (feature)
GROUP BY feature
"""
