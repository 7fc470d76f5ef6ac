"""Prediction sets with a coverage guarantee, using label-conditional conformal prediction (Vovk, 2012).

A class is in a row's prediction set unless its probability is lower than for nearly all calibration rows of that class.
Each class has its own threshold, so rare and common classes get the same coverage, however poor the predicted
probabilities are. The guarantee holds for rows distributed like the calibration set, and weakens as a cohort drifts.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, get, lit

from cohortlab.functions.columns import as_double, constant, require_columns
from cohortlab.functions.numeric import clip
from cohortlab.learning.features import LABEL
from cohortlab.operators.running import running_totals
from cohortlab.operators.stage import Learner, Step
from cohortlab.sources.scratch import materialize_adaptively, materialize

# Probabilities are first counted in this many equal-width buckets. Only buckets containing a threshold are then ranked.
_N_BUCKETS = 4096


@dataclass
class ConformalCalibrator(Learner):
    """Compute thresholds as exact quantiles from rows with ``chances`` and a ``label`` from 0 to ``n_classes`` - 1.

    The probabilities must be out-of-sample, such as out-of-bag predictions. Rows missing either value are
    ignored. A class with too few rows to guarantee the ``coverage`` is included in every prediction set.
    """

    n_classes: int
    coverage: float = 0.9

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.n_classes < 1 or not 0 < self.coverage < 1:
            raise ValueError(
                "There must be a class, and coverage must lie between 0 and 1"
            )

    def _fit(self, df: DataFrame) -> ConformalModel:
        require_columns(df, [LABEL, "chances"])
        label = as_double(df, LABEL).try_cast("int")
        scores_df = df.filter(label.between(0, self.n_classes - 1)).select(
            label, get("chances", label)
        )
        # Materialize the true-class probabilities before filtering and ranking, so the model is evaluated only once.
        scores_df = materialize(scores_df.toDF(LABEL, "chance")).dropna()
        scores_df = scores_df.withColumn(
            "cell", floor(clip(col("chance"), 0.0, 1.0) * _N_BUCKETS)
        )
        class_window = Window.partitionBy(LABEL)
        # Use decimal arithmetic: in floating point, 10 * (1 - 0.9) is just under 1 and would floor to 0.
        target_rank = floor(
            (F.sum("count").over(class_window) + 1)
            * lit(1 - Decimal(str(self.coverage)))
        )
        offset = F.sum("count").over(class_window.orderBy("cell")) - col("count")
        buckets_df = (
            scores_df.groupBy(LABEL, "cell")
            .count()
            .withColumn("wanted", target_rank.cast("bigint") - offset)
        )
        targets_df = materialize_adaptively(
            buckets_df.filter("wanted BETWEEN 1 AND count").drop("count")
        )

        counts_df = (
            scores_df.join(broadcast(targets_df), [LABEL, "cell"])
            .groupBy(LABEL, "wanted", "chance")
            .count()
        )
        ranked_df = running_totals(
            counts_df, [LABEL], ["chance"], {"rank": col("count")}
        )
        thresholds_df = ranked_df.filter("wanted BETWEEN rank - count + 1 AND rank")
        threshold_by_class = dict(thresholds_df.select(LABEL, "chance").collect())
        return ConformalModel(
            [
                threshold_by_class.get(class_index, 0.0)
                for class_index in range(self.n_classes)
            ]
        )


@dataclass
class ConformalModel(Step):
    """Add ``plausible``: the sorted, possibly empty set of classes whose ``chances`` reach their ``thresholds``."""

    thresholds: list[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, ["chances"])
        thresholds = constant(self.thresholds, "array<double>")
        classes = constant(list(range(len(self.thresholds))), "array<int>")
        return df.withColumn(
            "plausible",
            F.filter(classes, lambda label: get("chances", label) >= thresholds[label]),
        )
