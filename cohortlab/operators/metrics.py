"""Confusion matrices and classification metrics, computed per group of predictions.

Inputs have an ``actual`` and a ``predicted`` column; rows in which either is null are ignored.
A metric is null if its denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
)

from cohortlab.functions.numeric import sum_if

DECISION_THRESHOLD = 0.5


def apply_threshold(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 where ``score`` is at least ``threshold``, otherwise 0."""
    return (score >= threshold).cast("int")


def binary_counts(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` for 0/1 predictions, optionally weighted by the ``weight`` column."""
    actual = col("actual") == 1
    predicted = col("predicted") == 1
    cells = {
        "tp": actual & predicted,
        "fp": ~actual & predicted,
        "tn": ~actual & ~predicted,
        "fn": actual & ~predicted,
    }
    row_weight = lit(1) if weight is None else col(weight)
    return (
        _drop_null_labels(df)
        .groupBy(*by)
        .agg(*(sum_if(cell, row_weight).alias(name) for name, cell in cells.items()))
    )


def binary_scores() -> list[Column]:
    """Return the total ``n``, the input counts ``tp``, ``fp``, ``tn`` and ``fn``, and accuracy, precision, recall and F1."""
    tp, fp, tn, fn = map(col, ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    return [
        n.alias("n"),
        tp,
        fp,
        tn,
        fn,
        try_divide(tp + tn, n).alias("accuracy"),
        try_divide(tp, tp + fp).alias("precision"),
        try_divide(tp, tp + fn).alias("recall"),
        try_divide(tp * 2, tp * 2 + fp + fn).alias("f1"),
    ]


def binary_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion counts, accuracy, precision, recall and F1 of 0/1 predictions."""
    return binary_counts(df, by).select(*by, *binary_scores())


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the full confusion matrix over each group's labels, including zero counts and row-normalized shares."""
    counts_df = _cells(df, by)
    # From here on, data size depends on the number of labels rather than the number of input rows.
    labels_df = counts_df.select(
        "group", explode(array("actual", "predicted")).alias("label")
    ).distinct()
    label_pairs_df = labels_df.toDF("group", "actual").join(
        labels_df.toDF("group", "predicted"), "group"
    )
    matrix_df = label_pairs_df.join(
        counts_df, ["group", "actual", "predicted"], "left"
    ).fillna({"n": 0})
    share = try_divide(col("n"), F.sum("n").over(Window.partitionBy("group", "actual")))
    return matrix_df.select(
        "group.*", "actual", "predicted", "n", share.alias("share_of_actual")
    )


def per_class_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 per label, along with each group's macro and support-weighted F1."""
    label, support, n_predicted, n_correct = map(
        col, ("label", "support", "n_predicted", "n_correct")
    )
    is_actual = col("actual") == label
    is_predicted = col("predicted") == label
    class_counts_df = (
        _cells(df, by)
        .withColumn("label", explode(array_distinct(array("actual", "predicted"))))
        .groupBy("group", "label")
        .agg(
            sum_if(is_actual, col("n")).alias("support"),
            sum_if(is_predicted, col("n")).alias("n_predicted"),
            sum_if(is_actual & is_predicted, col("n")).alias("n_correct"),
        )
    )
    f1 = n_correct * 2 / (support + n_predicted)
    group_window = Window.partitionBy("group")
    return class_counts_df.select(
        "group.*",
        label,
        support,
        n_predicted,
        n_correct,
        try_divide(n_correct, n_predicted).alias("precision"),
        try_divide(n_correct, support).alias("recall"),
        f1.alias("f1"),
        avg(f1).over(group_window).alias("macro_f1"),
        (
            F.sum(f1 * support).over(group_window) / F.sum(support).over(group_window)
        ).alias("weighted_f1"),
    )


def _drop_null_labels(df: DataFrame) -> DataFrame:
    return df.filter(col("actual").isNotNull() & col("predicted").isNotNull())


def _cells(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows per non-empty confusion matrix cell, packing the ``by`` columns into a struct for null-safe joins."""
    counts_df = (
        _drop_null_labels(df)
        .groupBy(*by, "actual", "predicted")
        .agg(count("*").alias("n"))
    )
    return counts_df.select(struct(*by).alias("group"), "actual", "predicted", "n")
