"""Divisive (top-down) hierarchical clustering by repeatedly bisecting clusters.

Agglomerative clustering needs all pairwise distances and does not scale. MLlib's ``BisectingKMeans``
is also divisive, but does not expose its tree, so it cannot be cut at multiple levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cohortlab.functions.columns import require_columns
from cohortlab.functions.numeric import squared_distance
from cohortlab.learning.kmeans import (
    ClusteringState,
    find_nearest_centres,
    points_and_sample,
    run_lloyd,
    init_centres,
)
from cohortlab.operators.stage import Learner, Step


@dataclass
class DivisiveClustering(Learner):
    """Bisect clusters with 2-means, level by level, until each cluster count in ``cuts`` is reached.

    All clusters at a level are fitted in the same passes over the data. If only some can be split, those
    with the largest gain are chosen. Identical rows always share a cluster. ``key`` is the row ID column.
    """

    columns: Sequence[str]
    key: str
    cuts: Sequence[int] = (2, 4, 8)
    seed: int = 0

    def _fit(self, df: DataFrame) -> DivisiveClusteringModel:
        columns = require_columns(df, self.columns)
        cuts = sorted(self.cuts)
        rng = np.random.default_rng(self.seed)
        splits: list[dict] = []
        with points_and_sample(df, columns, self.key, self.seed) as (points, sample):
            for cut in cuts if len(sample) else []:
                while len(splits) < cut - 1 and (
                    candidates := _propose_splits(points, sample, splits, rng)
                ):
                    splits = [*splits, *candidates][: cut - 1]
        return DivisiveClusteringModel(columns, splits, cuts)


@dataclass
class DivisiveClusteringModel(Step):
    """Add a ``cluster_<n>`` column for each cut into n clusters.

    Split i reassigns the rows of its ``parent`` cluster that are closer to the second of its ``centres``
    to the new cluster i + 1. A cut into n clusters therefore applies the first n - 1 splits.
    """

    columns: list[str]
    splits: list[dict]
    cuts: list[int]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        df = df.withColumn("_cluster", lit(0))
        cluster = col("_cluster")
        for prev_cut, cut in zip([1, *self.cuts], self.cuts):
            for child_id, split in enumerate(
                self.splits[prev_cut - 1 : cut - 1], start=prev_cut
            ):
                left_sq_dist, right_sq_dist = (
                    squared_distance(self.columns, centre)
                    for centre in split["centres"]
                )
                should_reassign = (cluster == split["parent"]) & (
                    right_sq_dist < left_sq_dist
                )
                df = df.withColumn(
                    "_cluster", when(should_reassign, child_id).otherwise(cluster)
                )
            df = df.withColumn(f"cluster_{cut}", cluster)
        return df.drop("_cluster")


def _assign_clusters(splits: list[dict], rows: np.ndarray) -> np.ndarray:
    assignments = np.zeros(len(rows), dtype=np.int64)
    for child_id, split in enumerate(splits, start=1):
        member_indices = np.flatnonzero(assignments == split["parent"])
        nearest, _ = find_nearest_centres(
            rows[member_indices], np.array(split["centres"])
        )
        assignments[member_indices[nearest == 1]] = child_id
    return assignments


def _propose_splits(
    points: DataFrame, sample: np.ndarray, splits: list[dict], rng: np.random.Generator
) -> list[dict]:
    """Return a candidate split for each current cluster with distinct rows, largest inertia reduction first."""
    sample_assignments = _assign_clusters(splits, sample)
    init_states = {}
    for cluster in range(len(splits) + 1):
        members = sample[sample_assignments == cluster]
        # Initialize a cluster with no sampled rows from an arbitrary point; the full passes then fit it to its rows.
        init_states[cluster] = ClusteringState(
            2, init_centres(members if len(members) else sample[:1], 2, rng)
        )
    bisections = run_lloyd(points, init_states, partial(_assign_clusters, splits))

    def compute_gain(cluster: int) -> float:
        (left_mean, right_mean), sizes = bisections[cluster].means, bisections[
            cluster
        ].sizes.astype(float)
        return ((left_mean - right_mean) ** 2).sum() * sizes.prod() / sizes.sum()

    splittable = [
        cluster for cluster, state in bisections.items() if len(state.centres) == 2
    ]
    splittable.sort(key=compute_gain, reverse=True)
    return [
        {"parent": cluster, "centres": bisections[cluster].centres.tolist()}
        for cluster in splittable
    ]
