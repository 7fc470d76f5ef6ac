"""Feature preprocessing and three tree-ensemble binary classifiers for tabular data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlab.functions.columns import categorical_columns, require_columns
from cohortlab.learning.boosting import AdaBoost
from cohortlab.learning.features import FeatureAssembler, PositiveScoreExtractor
from cohortlab.learning.label_means import TargetMeanEncoder
from cohortlab.operators.cleaning import NullBelowBounds
from cohortlab.operators.imputation import ConstantImputer
from cohortlab.operators.reshape import repartition_deterministically
from cohortlab.operators.scaling import ZScoreScaler
from cohortlab.session import Item, Result, run_concurrently

MODEL_KINDS = ("random_forest", "adaboost", "boosted_trees")
SEED = 42
TRAINING_ROWS_PER_PARTITION = 1_000_000
# MLlib keeps a few hundred bytes of objects per row in memory during a fit, and is much slower once they spill.
# Limit both the number of concurrent fits and the total rows they hold per core.
CONCURRENT_FITS, HELD_ROWS_PER_CORE = 3, 1_500_000
# Capping the thresholds per feature keeps the shuffle in each AdaBoost round negligible.
STUMP_THRESHOLDS = 255
# Checkpointing writes one object per row, so it only pays off once the boosting lineage is long.
ROUNDS_PER_CHECKPOINT = 20


class PreparedFeatures(NamedTuple):
    """The fitted ``preparation`` pipeline for new data, and the preprocessed ``training`` set."""

    preparation: PipelineModel
    training: DataFrame


def fit_features(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    lower_bounds: Mapping[str, float] | None = None,
    skip_scaling: bool = False,
    fold: str | None = None,
) -> PreparedFeatures:
    """Clean, encode and scale the features of labelled rows, keeping rows with missing values or unseen categories.

    String and boolean columns are target-encoded, cross-fitted over folds of ``key``. Always train on the returned
    training set: applying the fitted pipeline to the same rows would leak their labels. Trees need neither outlier
    capping nor random imputation. Missing values get the column mean, which a tree can isolate, so sparse columns
    are kept. With ``skip_scaling``, numeric columns keep their units and missing values, for trees that handle
    missing values natively. See :meth:`.label_means.TargetMeanEncoder.cross_fit` for ``fold``.
    """
    categorical_cols = [
        name
        for name in require_columns(rows, columns)
        if name in categorical_columns(rows)
    ]
    cols_to_scale = (
        []
        if skip_scaling
        else [name for name in columns if name not in categorical_cols]
    )
    scaler = ZScoreScaler(cols_to_scale, gaps_to_zero=True)
    cleaner = PipelineModel(
        [
            NullBelowBounds(dict(lower_bounds or {})),
            ConstantImputer(categorical_cols).fit(rows),
        ]
    )
    clean_df = cleaner.transform(rows)
    fits = (
        lambda: TargetMeanEncoder(categorical_cols).cross_fit(clean_df, key, fold),
        lambda: scaler.fit(clean_df),
    )
    (encoder, encoded_df), scaler_model = run_concurrently(
        rows.sparkSession, lambda fit: fit(), fits
    )
    return PreparedFeatures(
        PipelineModel([*cleaner.stages, encoder, scaler_model]),
        scaler_model.transform(encoded_df),
    )


def split_preprocessing(pipeline: PipelineModel) -> tuple[PipelineModel, PipelineModel]:
    """Split the pipeline from :func:`fit_features` into independent categorical and numeric pipelines."""
    bounds, imputer, encoder, scaler = pipeline.stages
    return PipelineModel([imputer, encoder]), PipelineModel([bounds, scaler])


def repartition_for_training(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition deterministically, based only on the unique ``key`` and the row count.

    MLlib samples per partition, so this makes the model independent of the file layout and the core count.
    Partition size grows with the square root of the row count, up to ``TRAINING_ROWS_PER_PARTITION``.
    """
    rows_per_partition = min(80 * math.sqrt(n_rows + 1), TRAINING_ROWS_PER_PARTITION)
    return repartition_deterministically(
        rows, key, int(n_rows / rows_per_partition) + 1
    )


def run_fits(
    rows: DataFrame, fit: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``fit``, which trains on the cached ``rows``, for each item. Concurrency drops as the row count grows."""
    spark = rows.sparkSession
    max_fits = (
        spark.sparkContext.defaultParallelism
        * HELD_ROWS_PER_CORE
        // max(rows.count(), 1)
    )
    return run_concurrently(spark, fit, items, min(max(max_fits, 1), CONCURRENT_FITS))


def random_forest() -> RandomForestClassifier:
    """Create a random forest classifier with this library's defaults."""
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=SEED)


def boosted_trees(max_depth: int = 4, n_rounds: int = 12) -> GBTClassifier:
    """Create a gradient-boosted tree classifier with this library's defaults."""
    classifier = GBTClassifier(
        maxDepth=max_depth, maxIter=n_rounds, stepSize=0.3, seed=SEED
    )
    return classifier.setCheckpointInterval(ROUNDS_PER_CHECKPOINT)


def build_binary_classifier(kind: str, columns: Sequence[str]) -> Pipeline:
    """Build a pipeline for one of ``MODEL_KINDS`` that adds a ``score`` to the output of :func:`fit_features`."""
    if kind == "random_forest":
        return Pipeline(
            stages=[
                FeatureAssembler(columns),
                random_forest(),
                PositiveScoreExtractor(),
            ]
        )
    if kind == "boosted_trees":
        return Pipeline(
            stages=[
                FeatureAssembler(columns),
                boosted_trees(),
                PositiveScoreExtractor(),
            ]
        )
    if kind == "adaboost":
        return Pipeline(stages=[AdaBoost(columns, max_thresholds=STUMP_THRESHOLDS)])
    raise ValueError(
        f"Unknown kind of model: {kind}. Choose from {', '.join(MODEL_KINDS)}"
    )


def with_margin(
    rows: DataFrame, name: str, ensemble: GBTClassificationModel, n_trees: int
) -> DataFrame:
    """Add column ``name`` with the positive-class margin from the first ``n_trees`` trees of the ensemble."""
    # MLlib only exposes the model constructor on the JVM.
    jvm = rows.sparkSession._jvm
    java_model = ensemble._java_obj
    ctor = jvm.org.apache.spark.ml.classification.GBTClassificationModel
    model = GBTClassificationModel(
        ctor(
            java_model.uid(),
            java_model.trees()[:n_trees],
            java_model.treeWeights()[:n_trees],
        )
    )
    scored_df = (
        model.setPredictionCol("")
        .setProbabilityCol("")
        .setRawPredictionCol(name)
        .transform(rows)
    )
    return scored_df.withColumn(name, vector_to_array(col(name))[1])
