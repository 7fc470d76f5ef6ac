"""Target mean encoding for categorical columns, cross-fitted so that no row is encoded with its own label.

In binary classification, the optimal categorical tree split is a threshold on the category means (Breiman
et al., "Classification and regression trees", 1984), so one column replaces many one-hot indicators. However,
the mean of a rare category leaks the labels it was computed from, and a model trained on it will overfit.
Training rows are therefore split into folds, and each fold is encoded using only the other folds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    try_divide,
)

from cohortlab.functions import draws
from cohortlab.functions.columns import as_text, column, require_columns
from cohortlab.functions.numeric import sum_if
from cohortlab.learning.features import LABEL
from cohortlab.operators.encoding import MappingEncoder
from cohortlab.operators.reshape import lookup_by_feature, fill_missing_features
from cohortlab.operators.roc import RocAnalysis
from cohortlab.operators.stage import Learner
from cohortlab.sources.scratch import (
    materialize_adaptively,
    materialize,
    collect_if_small,
)


@dataclass
class TargetMeanEncoder(Learner):
    """Replace each category with the mean ``label`` of its rows.

    Every category is kept, and its mean is smoothed towards the global mean with a prior weight of ``prior_rows``
    rows. Nulls and unseen categories get the global mean. Large vocabularies are stored as tables.

    ``fit`` returns an encoder for new data. Use :meth:`cross_fit` to encode training data.
    """

    columns: Sequence[str]
    prior_rows: float = 20.0
    n_folds: int = 5

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.n_folds < 2 or self.prior_rows < 0:
            raise ValueError("n_folds must be at least 2, and prior_rows at least 0")

    def fold_of(self, key: str) -> Column:
        """Return the fold that :meth:`cross_fit` assigns to each row."""
        return draws.fold(column(key), self.n_folds)

    def cross_fit(
        self, df: DataFrame, key: str, fold: str | None = None
    ) -> tuple[MappingEncoder, DataFrame]:
        """Return an encoder for new data, and ``df`` encoded with out-of-fold means.

        Folds are derived from ``key``, so rows that share a label, such as those of one patient, should share a key.
        All folds are computed in one aggregation. A column with a single category stays constant.
        To reuse fold assignments across fits, precompute :meth:`fold_of` and pass the column name as ``fold``.
        """
        stats = _FoldStats(
            self, df, self.fold_of(key) if fold is None else column(fold)
        )
        vocabularies = stats.vocabularies()
        fold_encoder = _build_encoder(
            vocabularies, "fold_means", [stats.overall] * self.n_folds, "array<double>"
        )
        encoded_df = fold_encoder.transform(df).withColumns(
            {name: column(name)[stats.fold] for name in self.columns}
        )
        return _build_encoder(vocabularies, "mean", stats.overall, "double"), encoded_df

    def leakage(self, df: DataFrame, key: str) -> DataFrame:
        """Measure how much of each column's apparent predictive power for a 0/1 ``label`` is target leakage.

        Returns one row per ``feature`` with ``n_categories``, ``own_auc`` (in-sample ROC AUC of the plain means),
        ``cross_fitted_auc`` (ROC AUC of the :meth:`cross_fit` encoding) and their difference, ``leakage``.
        Nulls are excluded. AUCs are computed from per-category counts, without encoding individual rows.
        """
        stats = _FoldStats(self, df, self.fold_of(key))
        stats_df = materialize(stats.table)
        folds_df = stats_df.select(
            "feature", "mean", inline(arrays_zip("fold_means", "sizes", "sums"))
        )
        outcomes = explode(expr("map(1, sums, 0, sizes - sums)")).alias("actual", "n")
        scores = explode(
            expr("map('own_auc', mean, 'cross_fitted_auc', fold_means)")
        ).alias("code", "score")
        auc_df = RocAnalysis(
            folds_df.select("*", outcomes).select("*", scores),
            ["feature", "code"],
            weight="n",
        ).area()
        auc_df = (
            auc_df.groupBy("feature")
            .pivot("code", ["own_auc", "cross_fitted_auc"])
            .max("auc")
        )
        report_df = (
            stats_df.groupBy("feature")
            .agg(count("*").alias("n_categories"))
            .join(auc_df, "feature")
        )
        report_df = report_df.withColumn(
            "leakage", col("own_auc") - col("cross_fitted_auc")
        )
        return fill_missing_features(report_df, self.columns, ["n_categories"])

    def _fit(self, df: DataFrame) -> MappingEncoder:
        stats = _FoldStats(self, df, lit(0))
        return _build_encoder(stats.vocabularies(), "mean", stats.overall, "double")


class _FoldStats:
    """Label statistics: the ``overall`` mean, and a ``table`` with one row per ``feature`` and ``value``.

    Each row holds a category's per-fold ``sizes`` and label ``sums``, its ``mean``, and its out-of-fold ``fold_means``.
    """

    def __init__(self, encoder: TargetMeanEncoder, df: DataFrame, fold: Column) -> None:
        self.fold = fold
        self._columns = require_columns(df, encoder.columns)
        # Append a constant column to compute per-fold totals in the same scan.
        values = array(*(as_text(df, name) for name in self._columns), lit(""))
        labelled_df = df.filter(isnotnull(LABEL)).withColumn("_fold", fold)
        long_df = labelled_df.select(
            "_fold", LABEL, posexplode(values).alias("position", "value")
        ).dropna(subset="value")
        counts_df = long_df.groupBy("position", "value", "_fold").agg(
            count("*").alias("size"), F.sum(col(LABEL).cast("double")).alias("sum")
        )
        fold_conditions = [col("_fold") == i for i in range(encoder.n_folds)]
        categories_df = materialize_adaptively(
            counts_df.groupBy("position", "value").agg(
                array(
                    *(sum_if(condition, col("size")) for condition in fold_conditions)
                ).alias("sizes"),
                array(
                    *(sum_if(condition, col("sum")) for condition in fold_conditions)
                ).alias("sums"),
            )
        )
        is_total = col("position") == len(self._columns)
        sizes, sums = categories_df.filter(is_total).select(
            "sizes", "sums"
        ).first() or ([], [])
        if not sum(sizes):
            raise ValueError("There are no labelled rows to learn from")
        self.overall = sum(sums) / sum(sizes)

        def compute_mean(held_out_fold: int | None) -> Column:
            train_folds = [i for i in range(encoder.n_folds) if i != held_out_fold]
            size, label_sum = (
                sum(col(name)[i] for i in train_folds) for name in ("sizes", "sums")
            )
            train_size, train_sum = (
                float(sum(totals[i] for i in train_folds)) for totals in (sizes, sums)
            )
            # Use the deviation from the mean of the same folds so the encoding does not reveal a row's fold.
            offset = try_divide(
                label_sum * train_size - size * train_sum,
                (size + encoder.prior_rows) * train_size,
            )
            return coalesce(offset, lit(0.0)) + self.overall

        stats_df = categories_df.filter(~is_total).withColumn(
            "feature", lookup_by_feature([*self._columns, None], "string")
        )
        means = {
            "mean": compute_mean(None),
            "fold_means": array(*map(compute_mean, range(encoder.n_folds))),
        }
        self.table = stats_df.drop("position").withColumns(means)

    def vocabularies(self) -> dict[str, list[Row] | DataFrame]:
        """Return each column's category means, as collected rows if small and as a materialized DataFrame otherwise."""
        means_df = self.table.select("feature", "value", "mean", "fold_means")
        entries = collect_if_small(means_df)
        if entries is not None:
            return {
                name: [entry for entry in entries if entry["feature"] == name]
                for name in self._columns
            }
        materialized_df = materialize(means_df)
        tables = {
            name: materialized_df.filter(col("feature") == name)
            for name in self._columns
        }
        return {
            name: table if (rows := collect_if_small(table)) is None else rows
            for name, table in tables.items()
        }


def _build_encoder(
    vocabularies: dict[str, list[Row] | DataFrame],
    code_column: str,
    fallback: float | list[float],
    code_type: str,
) -> MappingEncoder:
    def build_mapping(entries: list[Row] | DataFrame) -> dict | DataFrame:
        if isinstance(entries, DataFrame):
            return entries.select("value", code_column)
        return {entry["value"]: entry[code_column] for entry in sorted(entries)}

    mappings = {name: build_mapping(entries) for name, entries in vocabularies.items()}
    return MappingEncoder(mappings, fallback, code_type=code_type)
