"""ROC curves and related metrics computed across all decision thresholds.

Inputs have a 0/1 ``actual`` and a numeric ``score`` column; rows in which either is missing are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
)

from cohortlab.functions.numeric import clip, fraction_sort_key, sum_if
from cohortlab.operators.metrics import DECISION_THRESHOLD, binary_scores
from cohortlab.operators.reshape import merge_shard_key
from cohortlab.operators.running import running_totals

# Each class's scores are approximated by this many quantiles, with a relative rank error of 1 / _SKETCH_ACCURACY.
# This bounds the error at 0.001 for TPR and FPR, and at 0.002 for AUC.
_SKETCH_QUANTILES = 1000
_SKETCH_ACCURACY = 2500


class RocAnalysis:
    """True and false positive counts at each distinct score, computed once and reused across reports.

    Rows are aggregated by score before sorting, and groups can be of any size.
    Each row counts once unless ``weight`` names a column of frequency weights.
    """

    def __init__(
        self, df: DataFrame, by: Sequence[str] = (), weight: str | None = None
    ) -> None:
        self._by = list(by)
        self._steps = running_totals(
            _score_counts(df, by, lit(1) if weight is None else col(weight)),
            by,
            [desc("score")],
            {"point": lit(1), "tp": col("positives"), "fp": col("negatives")},
        )

    def curve(self) -> DataFrame:
        """Return one ROC point per distinct score, numbered by descending ``threshold``, plus point 0 at the origin."""
        curve_point = struct("point", col("score").alias("threshold"), "tp", "fp")
        origin = expr("struct(0L AS point, NULL AS threshold, 0L AS tp, 0L AS fp)")
        points = when(col("point") == 1, array(origin, curve_point)).otherwise(
            array(curve_point)
        )
        return (
            self._steps.select(*self._by, inline(points), "tp_total", "fp_total")
            .withColumns(
                {
                    "tpr": try_divide("tp", "tp_total"),
                    "fpr": try_divide("fp", "fp_total"),
                }
            )
            .drop("tp_total", "fp_total")
        )

    def area(self) -> DataFrame:
        """Return the class sizes and exact ``auc``. Ties count as half, and the AUC is null if a class is absent."""
        return self._steps.groupBy(*self._by).agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.sum(_trapezoid_area()).alias("auc"),
        )

    def area_interval(self, confidence: float = 0.95) -> DataFrame:
        """Return ``auc``, its ``standard_error`` and ``lower`` and ``upper`` confidence bounds (DeLong et al., 1988).

        The AUC is the mean placement value of either class (see :meth:`placements`). The standard error is
        derived from the variances of those values, without resampling. It assumes independent rows and
        is null unless both classes have at least two rows.
        """
        placements = _placement_values()

        def variance_of_mean(weight: str) -> Column:
            n, total, sum_squares = (
                F.sum(col(weight) * placements[weight] ** power) for power in range(3)
            )
            return try_divide(sum_squares - try_divide(total * total, n), n * (n - 1))

        standard_error = sqrt(
            clip(sum(map(variance_of_mean, placements)), 0.0, None)
        ).alias("standard_error")
        auc_df = self._steps.groupBy(*self._by).agg(
            F.sum(_trapezoid_area()).alias("auc"), standard_error
        )
        auc = col("auc")
        margin = col("standard_error") * NormalDist().inv_cdf((1 + confidence) / 2)
        return auc_df.withColumns(
            {
                "lower": clip(auc - margin, 0.0, 1.0),
                "upper": clip(auc + margin, 0.0, 1.0),
            }
        )

    def placements(self) -> DataFrame:
        """Return the ``placement`` and ``class_size`` for each observed pair of ``score`` and ``actual``.

        A row's placement value is the fraction of the opposite class that it is correctly ranked against.
        """
        placements = _placement_values()
        positive_row = lit(1), "positives", placements["positives"], "tp_total"
        negative_row = lit(0), "negatives", placements["negatives"], "fp_total"
        stacked = stack(lit(2), *positive_row, *negative_row).alias(
            "actual", "n", "placement", "class_size"
        )
        return self._steps.select(*self._by, "score", stacked).filter("n > 0").drop("n")

    def metrics(self, threshold: float = DECISION_THRESHOLD) -> DataFrame:
        """Return the confusion matrix, classification metrics and ``auc``, predicting positive if ``score >= threshold``."""
        predicted_positive = col("score") >= threshold
        positives = col("positives")
        negatives = col("negatives")
        counts_df = self._steps.groupBy(*self._by).agg(
            sum_if(predicted_positive, positives).alias("tp"),
            sum_if(predicted_positive, negatives).alias("fp"),
            sum_if(~predicted_positive, negatives).alias("tn"),
            sum_if(~predicted_positive, positives).alias("fn"),
            F.sum(_trapezoid_area()).alias("auc"),
        )
        return counts_df.select(*self._by, *binary_scores(), "auc")

    def best_f1(self) -> DataFrame:
        """Return the highest ``threshold`` that maximizes F1, with its confusion matrix and classification metrics."""
        tp, fp = col("tp"), col("fp")
        candidate = struct(
            fraction_sort_key(tp * 2, tp + fp + col("tp_total")).alias("f1_key"),
            col("score").alias("threshold"),
            tp,
            fp,
            (col("fp_total") - fp).alias("tn"),
            (col("tp_total") - tp).alias("fn"),
        )
        # Lowering the threshold can only improve F1 if it adds a true positive.
        candidates_df = self._steps.filter((col("positives") > 0) | (col("point") == 1))
        best_df = (
            candidates_df.groupBy(*self._by)
            .agg(F.max(candidate).alias("best"))
            .select(*self._by, "best.*")
        )
        return best_df.select(*self._by, "threshold", *binary_scores())


def approximate_roc_curve(
    df: DataFrame, by: Sequence[str] = (), steps: int = 100
) -> DataFrame:
    """Approximate the ROC curve at ``steps + 1`` evenly spaced false positive rates, and its AUC, in one scan.

    Only quantile sketches are shuffled. Groups missing either class are omitted.
    """
    levels = ", ".join(
        f"{(i + 0.5) / _SKETCH_QUANTILES}D" for i in range(_SKETCH_QUANTILES)
    )
    quantiles = percentile_approx("score", expr(f"array({levels})"), _SKETCH_ACCURACY)
    shards = df.dropna(subset=["actual", "score"]).groupBy(
        *by, "actual", merge_shard_key()
    )
    sketches_df = shards.agg(quantiles.alias("scores"), count("*").alias("weight"))
    weighted_scores_df = sketches_df.select(
        *by, "actual", "weight", explode("scores").alias("score")
    )

    # Each group now has only _SKETCH_QUANTILES rows per class and shard, so ordinary window functions are safe.
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("score"))
    count_exprs = {"tp": F.sum("positives"), "fp": F.sum("negatives")}
    segments_df = (
        _score_counts(weighted_scores_df, by, col("weight"))
        .withColumns(
            {name: total.over(cumulative_window) for name, total in count_exprs.items()}
        )
        .withColumns(
            {
                f"{name}_total": total.over(group_window)
                for name, total in count_exprs.items()
            }
        )
        .withColumn("auc", F.sum(_trapezoid_area()).over(group_window))
        .filter(col("auc").isNotNull())
    )

    # Distances along the false positive axis are scaled by ``steps`` so that they remain integers.
    def distance_to_end(point: Column) -> Column:
        return col("fp") * steps - point * col("fp_total")

    segment_width = col("negatives") * steps
    grid_points = F.filter(
        sequence(lit(0), lit(steps)),
        lambda point: distance_to_end(point).between(0, segment_width),
    )
    remaining_fraction = coalesce(
        try_divide(distance_to_end(col("point")), segment_width), lit(0.0)
    )
    tpr = (col("tp") - col("positives") * remaining_fraction) / col("tp_total")
    return (
        segments_df.withColumn("point", explode(grid_points))
        .groupBy(*by, "point", "auc")
        .agg(F.max(tpr).alias("tpr"))
        .select(*by, "point", (col("point") / steps).alias("fpr"), "tpr", "auc")
    )


def _score_counts(df: DataFrame, by: Sequence[str], weight: Column) -> DataFrame:
    is_positive = col("actual") == 1
    # A predicate on the score alone would be pushed down to the scan, duplicating the model's scoring expression.
    return (
        df.dropna(subset="actual")
        .groupBy(*by, "score")
        .agg(
            sum_if(is_positive, weight).alias("positives"),
            sum_if(~is_positive, weight).alias("negatives"),
        )
        .dropna(subset=["score", "positives"])
    )


def _placement_values() -> dict[str, Column]:
    return {
        "positives": 1 - try_divide(col("fp") - col("negatives") / 2, col("fp_total")),
        "negatives": try_divide(col("tp") - col("positives") / 2, col("tp_total")),
    }


def _trapezoid_area() -> Column:
    """Return the trapezoidal area under the ROC segment that ends at the current row."""
    height = try_divide(col("tp") - col("positives") / 2, col("tp_total"))
    return height * try_divide("negatives", "fp_total")
