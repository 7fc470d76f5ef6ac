"""Random forest with out-of-bag predictions (Breiman, "Random forests", 2001).

Each row's bootstrap count for a tree is a Poisson(1) sample derived from the row's key. No bootstrap sample is stored,
since any task can recompute whether a row is out of bag for a tree. For those trees, over a third of the forest, the
row is unseen data. A single fit can therefore replace cross-validation, which MLlib's random forest does not support.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cohortlab.learning.ensembles import (
    Tree,
    TreeEnsemble,
    feature_array,
    feature_matrix,
    shares,
)
from cohortlab.learning.histograms import (
    FIXED_POINT_SCALE,
    Block,
    GrowthParams,
    HistogramSpec,
    bin_rows,
    make_feature_sampler,
    grow_trees,
    key_hash,
    prepare_labelled_rows,
    uniform_draws,
)
from cohortlab.operators.blocks import matrix_to_list_array
from cohortlab.operators.stage import Learner

_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(16)])


@dataclass
class BaggedForest(Learner):
    """Fit a random forest by Gini impurity, for a ``label`` from 0 to ``n_classes`` - 1. Trees share a scan per level.

    Unlabelled rows are dropped, and missing values need no imputation. Rows with the same ``key`` are sampled together.
    Each node considers ``features_per_node`` random features, by default the square root of the feature count.
    """

    columns: Sequence[str]
    key: str
    n_classes: int = 2
    n_trees: int = 40
    max_depth: int = 6
    min_leaf_rows: int = 5
    features_per_node: int | None = None
    n_bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.n_trees < 1 or (
            self.features_per_node is not None and self.features_per_node < 1
        ):
            raise ValueError("n_trees and features_per_node must be at least 1")

    def _fit(self, df: DataFrame) -> BaggedForestModel:
        params = GrowthParams(
            self.max_depth, 1 / self.n_trees, min_leaf_rows=self.min_leaf_rows
        )
        seed = self.seed
        labelled_df, class_counts = prepare_labelled_rows(
            df, self.columns, self.key, self.n_classes
        )
        priors = (class_counts / class_counts.sum()).tolist()[
            1 if self.n_classes == 2 else 0 :
        ]
        n_features = len(self.columns)
        sampler = make_feature_sampler(
            n_features, self.features_per_node or math.ceil(math.sqrt(n_features)), seed
        )

        def compute_bootstrap_weights(
            block: Block, tree_index: int
        ) -> list[np.ndarray]:
            return [bootstrap_counts(block.hashes, seed, tree_index).astype(float)]

        # Gini impurity is the squared error of the one-hot labels, and a Newton step on it gives the class proportions.
        def compute_gradient_stats(sums: np.ndarray) -> np.ndarray:
            n_rows = sums.sum(axis=-1)
            n_in_class = sums[..., 0, -len(priors) :]
            grad_neg, grad_pos = (
                np.rint((np.array(priors) - target) * FIXED_POINT_SCALE).astype(
                    np.int64
                )
                for target in (0, 1)
            )
            gradients = (n_rows - n_in_class) * grad_neg + n_in_class * grad_pos
            return np.concatenate(
                [
                    n_rows * FIXED_POINT_SCALE,
                    gradients,
                    np.broadcast_to(n_rows * FIXED_POINT_SCALE, gradients.shape),
                ],
                axis=-1,
            )

        binned_rows = bin_rows(
            labelled_df, int(class_counts.sum()), self.n_bins, base=[]
        )
        histogram_spec = HistogramSpec(
            compute_bootstrap_weights,
            1,
            self.n_classes,
            compute_gradient_stats,
            len(priors),
        )
        with binned_rows.held():
            trees = grow_trees(
                binned_rows, histogram_spec, params, sampler, self.n_trees
            )
        return BaggedForestModel(
            list(self.columns), trees, priors, False, self.key, seed
        )


@dataclass
class BaggedForestModel(TreeEnsemble):
    """A fitted random forest. ``transform`` uses all trees and is intended for unseen data."""

    key: str
    seed: int

    def out_of_bag(self, df: DataFrame) -> DataFrame:
        """Add out-of-bag ``chances`` and ``score`` to the training rows, with the number of trees used as ``n_trees``.

        No shuffle is required. A row that is in every tree's bootstrap sample falls back to the class priors.
        """
        trees = list(map(Tree, self.trees))
        priors = self.base
        seed = self.seed

        @arrow_udf("chances array<double>, n_trees int")
        def predict_oob(features: pa.Array, hashes: pa.Array) -> pa.Array:
            matrix = feature_matrix(features)
            prediction_sums = np.zeros((len(matrix), len(priors)))
            n_oob_trees = np.zeros(len(matrix), np.int32)
            for tree_index, tree in enumerate(trees):
                is_oob = (
                    uniform_draws(hashes.to_numpy(), seed, tree_index)
                    <= _POISSON_CDF[0]
                )
                oob_indices = np.flatnonzero(is_oob)
                # Index through the transpose to keep the column-major layout, since trees read by column.
                prediction_sums[oob_indices] += tree.predict(
                    matrix.T.take(oob_indices, axis=1).T
                )
                n_oob_trees += is_oob
            probs = shares(
                priors
                + prediction_sums * len(trees) / np.maximum(n_oob_trees, 1)[:, None]
            )
            return pa.StructArray.from_arrays(
                [matrix_to_list_array(probs), pa.array(n_oob_trees)],
                ["chances", "n_trees"],
            )

        predictions = predict_oob(feature_array(df, self.columns), key_hash(self.key))
        predictions_df = df.withColumns(
            {name: predictions[name] for name in ("chances", "n_trees")}
        )
        return predictions_df.withColumn("score", 1 - col("chances")[0])


def bootstrap_counts(hashes: np.ndarray, seed: int, tree_index: int) -> np.ndarray:
    """Return how many times each row appears in a tree's bootstrap sample, given the rows' key ``hashes``."""
    uniform_samples = uniform_draws(hashes, seed, tree_index)
    counts = np.zeros(len(hashes), np.uint8)
    for cumulative_prob in _POISSON_CDF[_POISSON_CDF < uniform_samples.max(initial=0)]:
        counts += (uniform_samples > cumulative_prob).view(np.uint8)
    return counts.astype(int)
