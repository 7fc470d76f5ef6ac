"""AdaBoost with decision stumps, which MLlib does not provide.

Implements the binary case of SAMME (Zhu et al., "Multi-class AdaBoost", 2009). Sample weights
are recomputed from the fitted stumps, so no weight table is persisted between boosting rounds.
Each round runs one aggregation that sums the weights by feature and value. Rows are cached in
dictionary-encoded blocks, so aggregating within a block requires no hashing or sorting.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, when

from cohortlab.functions.columns import as_double, require_columns
from cohortlab.learning.features import LABEL
from cohortlab.operators.blocks import batch_to_matrix, pack_arrays, unpack_arrays
from cohortlab.operators.running import running_totals
from cohortlab.operators.stage import Learner, Step
from cohortlab.sources.scratch import cached, collect_if_small
from cohortlab.sources.tables import create_local_table

# Errors within this tolerance of the minimum are ties, so summation order cannot affect stump selection.
TIE_TOLERANCE = 1e-10
# Maximum number of candidate thresholds to evaluate on the driver; larger sets are evaluated in Spark.
LOCAL_THRESHOLDS = 50_000
# Approximate number of rows to sample per quantile threshold.
SAMPLE_ROWS_PER_THRESHOLD = 40

_BATCHES_PER_BLOCK = 10
_WEIGHT_COLUMNS = ["position", "value", "positive", "negative"]


class _Split(NamedTuple):
    position: int
    threshold: float
    error_if_above: float
    least_error: float


@dataclass
class AdaBoost(Learner):
    """Fit boosted decision stumps to the 0/1 ``label`` column. Rows with missing values are dropped.

    Ties between stumps are broken by column order, then by lowest threshold. Training stops
    early if the best stump has zero error or is no better than chance.

    Attributes:
        max_thresholds: If set, evaluate at most this many sample quantiles per column instead of every value.
            All rows are still used, but each round shuffles one histogram per task instead of all distinct values.
    """

    columns: Sequence[str]
    n_rounds: int = 20
    max_thresholds: int | None = None

    def _fit(self, df: DataFrame) -> AdaBoostModel:
        columns = require_columns(df, self.columns)
        numeric_df = df.select(
            (col(LABEL) > 0).cast("double"), *(as_double(df, name) for name in columns)
        )
        training_df = numeric_df.toDF(
            *(f"c{position}" for position in range(1 + len(columns)))
        ).dropna()
        stumps: list[dict] = []
        run_locally = True
        thresholds = (
            None
            if self.max_thresholds is None
            else _compute_quantile_thresholds(training_df, self.max_thresholds)
        )
        with cached(
            training_df.mapInArrow(
                partial(_encode_blocks, thresholds=thresholds), "block binary"
            )
        ) as blocks:
            while len(stumps) < self.n_rounds:
                weights = _aggregate_weights_by_value(blocks, columns, stumps)
                local_weights = (
                    collect_if_small(weights, LOCAL_THRESHOLDS) if run_locally else None
                )
                run_locally = local_weights is not None
                if local_weights == []:
                    break
                split = (
                    _find_best_split_local(local_weights)
                    if run_locally
                    else _find_best_split_distributed(weights)
                )

                positive_above = (
                    split.error_if_above <= split.least_error + TIE_TOLERANCE
                )
                error = (
                    split.error_if_above if positive_above else 1 - split.error_if_above
                )
                stump = {
                    "feature": columns[split.position],
                    "threshold": split.threshold,
                    "positive_above": positive_above,
                }
                if split.least_error == 0:
                    return AdaBoostModel(stumps, perfect=stump)
                if error >= 0.5 - 1e-13:
                    break
                stumps.append(
                    {
                        **stump,
                        "weighted_error": error,
                        "alpha": math.log((1 - error) / error),
                    }
                )
        return AdaBoostModel(stumps)


@dataclass
class AdaBoostModel(Step):
    """Add a ``score`` column: the ``alpha``-weighted fraction of stumps that predict the positive class.

    A ``perfect`` (zero-error) stump would have infinite alpha, so it is stored separately and used as the sole predictor.
    """

    stumps: list[dict]
    perfect: dict | None = None

    def scorecard(self, spark: SparkSession) -> DataFrame:
        """Return the stumps in training order, with their errors and weights."""
        fields = ("feature", "threshold", "positive_above", "weighted_error", "alpha")
        return create_local_table(
            spark,
            [
                (round_no, *(stump[field] for field in fields))
                for round_no, stump in enumerate(self.stumps, start=1)
            ],
            "round_no int, feature string, threshold double, positive_above boolean, "
            "weighted_error double, alpha double",
        )

    def votes_by_round(self, df: DataFrame) -> Column:
        """Return an array column with the cumulative ``alpha`` of positive votes after each round."""
        return array(*accumulate(self._votes(df))).cast("array<double>")

    def _transform(self, df: DataFrame) -> DataFrame:
        if not self.voters:
            return df.withColumn("score", lit(0.5))
        score = sum(self._votes(df)) / sum(stump["alpha"] for stump in self.voters)
        return df.withColumn("score", least(score, lit(1.0)))

    @property
    def voters(self) -> list[dict]:
        """The stumps used for scoring."""
        return [{**self.perfect, "alpha": 1.0}] if self.perfect else self.stumps

    def _votes(self, df: DataFrame) -> Iterator[Column]:
        require_columns(df, [stump["feature"] for stump in self.voters])
        for stump in self.voters:
            is_above = as_double(df, stump["feature"]) > stump["threshold"]
            yield when(is_above == stump["positive_above"], stump["alpha"]).otherwise(
                0.0
            )


def _compute_quantile_thresholds(
    rows: DataFrame, max_thresholds: int
) -> list[np.ndarray]:
    """Return each feature's distinct sampled values, or up to ``max_thresholds`` quantiles if there are more."""
    sample_fraction = min(
        SAMPLE_ROWS_PER_THRESHOLD * max_thresholds / max(rows.count(), 1), 1.0
    )
    _, *features = batch_to_matrix(rows.sample(sample_fraction, seed=0).toArrow()).T

    def compute_feature_thresholds(values: np.ndarray) -> np.ndarray:
        distinct = np.unique(values)
        levels = np.arange(1, max_thresholds + 1) / (max_thresholds + 1)
        return (
            distinct
            if len(distinct) <= max_thresholds
            else np.unique(np.quantile(values, levels, method="lower"))
        )

    return list(map(compute_feature_thresholds, features))


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], thresholds: list[np.ndarray] | None
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into blocks of labels and dictionary-encoded features (distinct values and per-row codes).

    If ``thresholds`` is given, each value is rounded up to the nearest threshold, which preserves every split outcome.
    """
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        labels, *features = batch_to_matrix(pa.Table.from_batches(block_batches)).T
        arrays = [labels > 0]
        for position, feature in enumerate(features):
            if thresholds is None:
                values, codes = np.unique(feature, return_inverse=True)
            else:
                values = np.append(thresholds[position], sys.float_info.max)
                codes = np.searchsorted(thresholds[position], feature)
            arrays += [values, codes.astype(np.min_scalar_type(len(values)))]
        yield pa.record_batch({"block": [pack_arrays(*arrays)]})


def _aggregate_weights_by_value(
    blocks: DataFrame, columns: list[str], stumps: list[dict]
) -> DataFrame:
    """Sum the sample weights of the ``positive`` and ``negative`` classes by feature ``position`` and ``value``."""

    def aggregate_block_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["block"]):
            is_positive, *arrays = unpack_arrays(block)
            features = list(zip(arrays[::2], arrays[1::2]))
            log_weights = np.zeros(len(is_positive))
            for stump in stumps:
                values, codes = features[columns.index(stump["feature"])]
                is_above = codes >= int(
                    np.searchsorted(values, stump["threshold"], side="right")
                )
                log_weights += (
                    (is_above == stump["positive_above"]) != is_positive
                ) * stump["alpha"]
            weights = np.exp(log_weights)
            for position, (values, codes) in enumerate(features):
                weight_sums = np.bincount(
                    codes + len(values) * is_positive, weights, 2 * len(values)
                )
                negative, positive = np.split(weight_sums, 2)
                yield pa.record_batch(
                    [np.full(len(values), position), values, positive, negative],
                    _WEIGHT_COLUMNS,
                )

    block_weights_df = blocks.mapInArrow(
        aggregate_block_weights,
        "position bigint, value double, positive double, negative double",
    )
    return (
        block_weights_df.groupBy("position", "value")
        .sum("positive", "negative")
        .toDF(*_WEIGHT_COLUMNS)
    )


def _compute_split_errors(table: DataFrame | pd.DataFrame) -> tuple:
    """Use cumulative weights to compute the errors of predicting positive above each value, and at or below it."""
    cum_positive = table["positive_so_far"]
    cum_negative = table["negative_so_far"]
    total_positive = table["positive_so_far_total"]
    total_negative = table["negative_so_far_total"]
    total_weight = total_positive + total_negative
    return (cum_positive + (total_negative - cum_negative)) / total_weight, (
        cum_negative + (total_positive - cum_positive)
    ) / total_weight


def _find_best_split_local(weights: list[Row]) -> _Split:
    table = pd.DataFrame(sorted(weights), columns=_WEIGHT_COLUMNS)
    for name in ("positive", "negative"):
        table[f"{name}_so_far"] = table.groupby("position")[name].cumsum()
        table[f"{name}_so_far_total"] = table.groupby("position")[
            f"{name}_so_far"
        ].transform("last")
    error_above, error_below = _compute_split_errors(table)
    min_error = min(error_above.min(), error_below.min())
    best_idx = (
        error_above.clip(upper=error_below) <= min_error + TIE_TOLERANCE
    ).idxmax()
    return _Split(
        int(table["position"][best_idx]),
        float(table["value"][best_idx]),
        float(error_above[best_idx]),
        float(min_error),
    )


def _find_best_split_distributed(weights: DataFrame) -> _Split:
    weight_exprs = {f"{name}_so_far": col(name) for name in ("positive", "negative")}
    table = running_totals(weights, ["position"], ["value"], weight_exprs)
    error_above, error_below = _compute_split_errors(table)
    splits = table.select(
        "position",
        "value",
        error_above.alias("above"),
        least(error_above, error_below).alias("error"),
    )
    with cached(splits):
        min_error = splits.agg(F.min("error")).first()[0]
        best_row = (
            splits.where(col("error") <= min_error + TIE_TOLERANCE)
            .orderBy("position", "value")
            .first()
        )
    return _Split(
        best_row["position"], best_row["value"], best_row["above"], max(min_error, 0.0)
    )
