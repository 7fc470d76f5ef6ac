"""Probability calibration: reliability metrics and isotonic regression.

Inputs have a 0/1 ``actual`` column and a numeric ``score`` column. Scores are clipped to [0, 1].
Rows are pre-aggregated into score bins, so the number of rows per group is bounded regardless of its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from cohortlab.functions.columns import as_double, column
from cohortlab.functions.numeric import clip
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.stage import Learner, Step
from cohortlab.sources.scratch import materialize

_ISOTONIC_STEPS_TYPE = pa.list_(
    pa.struct({"first_cell": pa.int32(), "chance": pa.float64()})
)


def reliability_table(
    df: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the row count ``n``, ``mean_score`` and ``positive_rate`` per group and non-empty score ``bin``.

    Each row also has its group's ``brier`` score (mean squared error) and ``calibration_error`` (mean absolute
    difference between mean score and positive rate, weighted by bin size). Rows missing a label or score are ignored.
    """
    bins_df = _aggregate_score_bins(df, by, n_bins)
    window = Window.partitionBy(*map(column, by))
    n_rows = F.sum("n").over(window)
    return bins_df.select(
        *map(column, by),
        col("cell").alias("bin"),
        "n",
        (col("expected") / col("n")).alias("mean_score"),
        (col("positives") / col("n")).alias("positive_rate"),
        (F.sum("squared_error").over(window) / n_rows).alias("brier"),
        (F.sum(F.abs(col("expected") - col("positives"))).over(window) / n_rows).alias(
            "calibration_error"
        ),
    )


@dataclass
class IsotonicCalibrator(Learner):
    """Fit an isotonic regression (a non-decreasing step function) of labels on scores for each group.

    Steps start at multiples of 1 / ``n_cells``. Fit on held-out rows that the scoring model was not trained on.
    """

    by: Sequence[str] = ()
    n_cells: int = 1000

    def _fit(self, df: DataFrame) -> IsotonicCalibratorModel:
        @arrow_udf("array<struct<first_cell int, chance double>>")
        def fit_isotonic(groups: pa.Array) -> pa.Array:
            return pa.array(
                [
                    pool_adjacent_violators(map(dict.values, bins))
                    for bins in groups.to_pylist()
                ],
                _ISOTONIC_STEPS_TYPE,
            )

        sorted_bins = sort_array(collect_list(struct("cell", "positives", "n"))).alias(
            "cells"
        )
        grouped_df = (
            _aggregate_score_bins(df, self.by, self.n_cells)
            .groupBy(_group(self.by).alias("_group"))
            .agg(sorted_bins)
        )
        steps_df = grouped_df.select("_group", fit_isotonic("cells").alias("_levels"))
        return IsotonicCalibratorModel(
            list(self.by), self.n_cells, materialize(steps_df)
        )


@dataclass
class IsotonicCalibratorModel(Step):
    """Replace ``score`` with its calibrated probability and keep the original as ``raw_score``.

    Each score maps to the last step at or below it, falling back to the first step.
    The result is null if the score is missing or its group was not seen during fitting.
    """

    by: Sequence[str]
    n_cells: int
    levels: DataFrame

    def _transform(self, df: DataFrame) -> DataFrame:
        binned_df = df.withColumns(
            {"_group": _group(self.by), "_cell": _cell(df, self.n_cells)}
        )
        joined_df = join_lookup(binned_df, self.levels, ["_group"])
        step_number = size(
            F.filter("_levels", lambda step: step["first_cell"] <= col("_cell"))
        )
        prob = when(
            isnotnull("_cell"),
            get("_levels", greatest(step_number - 1, lit(0)))["chance"],
        )
        return joined_df.withColumns({"raw_score": col("score"), "score": prob}).drop(
            "_group", "_cell", "_levels"
        )


def pool_adjacent_violators(bins: Iterable[Iterable[int]]) -> list[tuple[int, float]]:
    """Pool sorted (bin, positives, count) entries until rates increase, and return (first bin, rate) per pool."""
    pools: list[tuple[int, int, int]] = []
    for first_bin, positives, n in bins:
        while pools and pools[-1][1] * n >= positives * pools[-1][2]:
            first_bin, prev_positives, prev_n = pools.pop()
            positives, n = positives + prev_positives, n + prev_n
        pools.append((first_bin, positives, n))
    return [(first_bin, positives / n) for first_bin, positives, n in pools]


def _group(by: Sequence[str]) -> Column:
    """Build a null-safe composite join key from zero or more columns."""
    return struct(
        lit(0).alias("all"),
        *(column(name).alias(f"c{position}") for position, name in enumerate(by)),
    )


def _clipped_score(df: DataFrame) -> Column:
    return clip(as_double(df, "score"), 0.0, 1.0)


def _cell(df: DataFrame, n_bins: int) -> Column:
    if n_bins < 1:
        raise ValueError("The score needs at least one cell")
    return clip(floor(_clipped_score(df) * n_bins), None, n_bins - 1).cast("int")


def _aggregate_score_bins(df: DataFrame, by: Sequence[str], n_bins: int) -> DataFrame:
    score = _clipped_score(df)
    label = (col("actual") == 1).cast("int")
    grouped = df.dropna(subset=["actual", "score"]).groupBy(
        *map(column, by), _cell(df, n_bins).alias("cell")
    )
    return grouped.agg(
        count("*").alias("n"),
        F.sum(label).alias("positives"),
        F.sum(score).alias("expected"),
        F.sum((score - label) * (score - label)).alias("squared_error"),
    )
