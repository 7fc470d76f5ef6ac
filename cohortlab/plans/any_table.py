"""End-to-end classification for any schema: split the data, train and evaluate three classifiers, score every row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from cohortlab.functions import draws
from cohortlab.functions.columns import (
    as_text,
    categorical_columns,
    column,
    numeric_columns,
    observed,
    require_columns,
)
from cohortlab.learning.features import PositionalFeatureRenamer, class_label
from cohortlab.learning.trees import (
    MODEL_KINDS,
    SEED,
    repartition_for_training,
    fit_features,
    run_fits,
    build_binary_classifier,
)
from cohortlab.operators.metrics import apply_threshold
from cohortlab.operators.stage import load_state, save_state
from cohortlab.plans.classification import MODEL_STATE, write_evaluation
from cohortlab.sources import files
from cohortlab.sources.inputs import read_source
from cohortlab.sources.scratch import cached, materialize, collect_if_small
from cohortlab.sources.tables import write_table

TEST_FRACTION = 0.25


def classify(
    spark: SparkSession,
    source: str,
    target_column: str,
    output: str,
    ignore: Sequence[str] = (),
    key: str = "",
    group: str = "",
    positive: str = "",
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Train, evaluate and apply a random forest, AdaBoost and boosted trees for a binary target in any table."""
    df = read_source(spark, source)
    return classify_table(
        df,
        target_column,
        output,
        ignore,
        key or None,
        group or None,
        positive or None,
        test_share,
    )


def classify_table(
    df: DataFrame,
    target: str,
    output: str,
    ignore: Sequence[str] = (),
    key: str | None = None,
    group: str | None = None,
    positive: Any = None,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Train all three model types to predict ``target`` from the other numeric, boolean and string columns.

    Each row is assigned a ``split``: ``unlabelled`` if its target is missing, otherwise randomly ``test`` or ``train``.
    Preprocessing and models are fitted on the train split only. Each model is saved in its own subdirectory with its
    ``predictions``. The ``comparison``, ``roc_curves`` and ``confusion_matrices`` tables use the test split.

    Args:
        ignore: additional columns to exclude from the features; names not in the table are skipped.
        key: the row ID column. Rows are deduplicated on this column and all other columns used.
            If omitted, IDs are generated in Spark's read order.
        group: a column that groups related rows, such as a patient ID. Rows in a group share the same train/test split
            and are excluded from each other's target encoding. A row with a missing group forms its own group.
        positive: the positive class, or its string representation; defaults to the greater of the two classes.

    Returns:
        One row per ``model`` and ``row_id``, with ``split``, ``actual`` (0/1), ``probability`` and ``predicted``.
    """
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    reserved_cols = require_columns(
        df, [name for name in (target, key, group) if name is not None]
    )
    feature_cols = {*numeric_columns(df), *categorical_columns(df)} - {
        *reserved_cols,
        *ignore,
    }
    renamer = PositionalFeatureRenamer(
        [name for name in df.columns if name in feature_cols]
    )
    if not renamer.columns:
        raise ValueError(
            "The table has no numeric, boolean or text column to learn from"
        )
    split_df = _assign_splits(
        df, renamer, _binarize_target(df, target, positive), key, group, test_share
    )

    train = split_df.filter("split = 'train'").select(
        "row_id", "unit", *renamer.names, class_label(col("actual"), 2)
    )
    n_train = train.count()
    preprocessor, features_df = fit_features(train, renamer.names, "unit")
    with cached(
        repartition_for_training(features_df, "row_id", n_train), on_disk=True
    ) as partitioned:

        def train_and_score(kind: str) -> DataFrame:
            model = PipelineModel(
                [
                    preprocessor,
                    *build_binary_classifier(kind, renamer.names)
                    .fit(partitioned)
                    .stages,
                ]
            )
            save_state(
                df.sparkSession,
                PipelineModel([renamer, model]),
                files.join(output, kind, MODEL_STATE),
            )
            scored = model.transform(split_df).select(
                lit(kind).alias("model"),
                "row_id",
                "split",
                "actual",
                *_prediction_columns(),
            )
            return write_table(scored, files.join(output, kind), "predictions")

        predictions = reduce(
            DataFrame.union, run_fits(partitioned, train_and_score, MODEL_KINDS)
        )
    write_evaluation(
        predictions.filter("split = 'test'").withColumnRenamed("probability", "score"),
        n_train,
        output,
    )
    return predictions


def score_table(
    spark: SparkSession, source: str, fitted: str, output: str
) -> DataFrame:
    """Score a table with a saved model and write it as ``scored``, adding ``probability`` and ``predicted`` columns.

    Existing columns with those names are replaced. ``fitted`` is a model subdirectory written by ``classify``.
    """
    df = read_source(spark, source)
    scored = load_state(spark, files.join(fitted, MODEL_STATE)).transform(df)
    input_cols = [
        col("row")[name].alias(name)
        for name in df.drop("probability", "predicted").columns
    ]
    return write_table(
        scored.select(*input_cols, *_prediction_columns()), output, "scored"
    )


def _binarize_target(df: DataFrame, target: str, positive: Any) -> Column:
    """Encode ``target`` as 1 for the positive class, 0 for the negative class, and null if missing."""
    classes = collect_if_small(
        df.select(observed(df, target), as_text(df, target))
        .toDF("a", "b")
        .dropna()
        .distinct(),
        2,
    )
    if classes is None or len(classes) < 2:
        raise ValueError(
            f"The target {target} has {'more' if classes is None else 'fewer'} than two classes"
        )
    class_names = [name for _, name in sorted(classes)]
    positive_class = class_names[-1] if positive is None else str(positive)
    if positive_class not in class_names:
        raise ValueError(
            f"The classes of {target} are {class_names[0]} and {class_names[1]}, not {positive_class}"
        )
    return (as_text(df, target) == positive_class).cast("int")


def _assign_splits(
    df: DataFrame,
    renamer: PositionalFeatureRenamer,
    label: Column,
    key: str | None,
    group: str | None,
    test_share: float,
) -> DataFrame:
    """Materialize each row's features, ``row_id``, ``actual``, ``split`` and ``unit`` (the split's grouping key)."""
    row_id = monotonically_increasing_id() if key is None else column(key)
    group_key = lit(None).cast("string") if group is None else as_text(df, group)
    rows = df.select(
        row_id.alias("row_id"),
        group_key.alias("unit"),
        label.alias("actual"),
        *renamer.features(df),
    )
    rows = rows if key is None else rows.distinct()
    rows = rows.withColumn(
        "unit", expr("coalesce('group ' || unit, 'row ' || row_id, '')")
    )
    is_test = draws.uniform(col("unit"), SEED, "test") < test_share
    split = (
        when(isnull("actual"), "unlabelled").when(is_test, "test").otherwise("train")
    )
    return materialize(rows.withColumn("split", split))


def _prediction_columns() -> list[Column]:
    return [
        col("score").alias("probability"),
        apply_threshold(col("score")).alias("predicted"),
    ]
