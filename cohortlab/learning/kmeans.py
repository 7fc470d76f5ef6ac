"""K-means clustering for one or several values of k at once.

Every pass of Lloyd's algorithm scans all rows, so the number of passes dominates the cost. Two
optimizations that MLlib's ``KMeans`` lacks keep it low: several clusterings share each pass, and
centres are initialized close to convergence from a small sample. A clustering is accepted only
after a pass confirms that its assignments are stable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, desc, sqrt

from cohortlab.functions.columns import require_columns
from cohortlab.functions.numeric import squared_distance
from cohortlab.operators.blocks import (
    iter_matrices,
    pack_rows,
    select_with_positional_names,
    sum_blocks,
)
from cohortlab.operators.reshape import spread
from cohortlab.operators.sampling import sample_matrix
from cohortlab.operators.stage import Learner, Step
from cohortlab.sources.scratch import cached

MAX_PASSES = 200
# Convergence thresholds: the maximum distance from a centre to its cluster mean, relative to the
# RMS distance from rows to their centres, and the maximum fraction of rows that change cluster.
CENTRE_SHIFT_TOLERANCE = 0.015
REASSIGNMENT_TOLERANCE = 0.008

# Restarts use the minimum sample size. The best result is refined on 10% of the rows, clamped to these limits.
_SMALLEST_SAMPLE, _LARGEST_SAMPLE = 2000, 30_000
_N_RESTARTS = 4
_MAX_LOCAL_ITERATIONS = 60
# Below this mean squared distance, rows are treated as identical to their centres.
_MIN_VARIANCE = 1e-20


@dataclass
class KMeans(Learner):
    """Fit ``k`` clusters on numeric columns with no missing values, or fewer if there are fewer distinct rows.

    ``key`` is the row ID column, used to make initialization independent of row order.
    """

    columns: Sequence[str]
    key: str
    k: int
    seed: int = 0

    def _fit(self, df: DataFrame) -> KMeansModel:
        return fit_for_each_k(df, self.columns, self.key, [self.k], self.seed)[self.k]


@dataclass
class KMeansModel(Step):
    """Add ``cluster_no``, the index of the nearest centre, and the ``distance`` to that cluster's mean.

    ``means``, ``sizes`` and ``inertias`` (sums of squared distances to the centre) describe the training data.
    """

    columns: list[str]
    centres: list[list[float]]
    means: list[list[float]]
    sizes: list[int]
    inertias: list[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        centre_sq_dists, mean_sq_dists = (
            array(*(squared_distance(self.columns, point) for point in points)).cast(
                "array<double>"
            )
            for points in (self.centres, self.means)
        )
        nearest = array_position("_distances", array_min("_distances")) - 1
        assigned_df = df.withColumn("_distances", centre_sq_dists).withColumn(
            "cluster_no", nearest.cast("int")
        )
        return assigned_df.withColumn(
            "distance", sqrt(mean_sq_dists[col("cluster_no")])
        ).drop("_distances")


@dataclass
class ClusteringState:
    """The state of one clustering in :func:`run_lloyd`. Statistics describe the rows assigned to each centre."""

    k: int
    centres: np.ndarray
    means: np.ndarray | None = None
    sizes: np.ndarray | None = None
    inertias: np.ndarray | None = None


def fit_for_each_k(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    k_values: Sequence[int],
    seed: int = 0,
) -> dict[int, KMeansModel]:
    """Fit a model for each of ``k_values``, sharing passes over the data. Inertia is non-increasing in ``k``."""
    columns, k_values = require_columns(df, columns), sorted(k_values)
    rng = np.random.default_rng(seed)
    with points_and_sample(df, columns, key, seed) as (points, sample):
        if not len(sample):
            return {k: KMeansModel(columns, [], [], [], []) for k in k_values}
        fitted = run_lloyd(
            points,
            {k: ClusteringState(k, init_centres(sample, k, rng)) for k in k_values},
        )
        for prev_k, k in zip(k_values, k_values[1:]):
            if fitted[k].inertias.sum() > fitted[prev_k].inertias.sum():
                fitted |= run_lloyd(
                    points, {k: ClusteringState(k, fitted[prev_k].centres)}
                )
    return {
        k: KMeansModel(
            columns,
            *(
                arr.tolist()
                for arr in (state.centres, state.means, state.sizes, state.inertias)
            ),
        )
        for k, state in fitted.items()
    }


@contextmanager
def points_and_sample(
    df: DataFrame, columns: Sequence[str], key: str, seed: int
) -> Iterator[tuple[DataFrame, np.ndarray]]:
    """Yield the points to cluster, cached for repeated passes, and a bounded sample for initialization."""
    n_rows = df.count()
    sample = sample_matrix(
        df,
        columns,
        key,
        min(max(n_rows // 10, _SMALLEST_SAMPLE), _LARGEST_SAMPLE),
        n_rows,
        seed,
    )
    with cached(
        pack_rows(select_with_positional_names(spread(df, key), columns))
    ) as points:
        yield points, sample


def find_nearest_centres(
    rows: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre and the squared distance to it. Ties go to the lowest index."""
    nearest = np.zeros(len(rows), np.int64)
    min_sq_dists = np.full(len(rows), np.inf)
    coordinates = np.ascontiguousarray(rows.T)
    for i, centre in enumerate(centres):
        offsets = coordinates - centre[:, None]
        sq_dists = np.einsum("ij,ij->j", offsets, offsets)
        np.maximum(nearest, (sq_dists < min_sq_dists) * i, out=nearest)
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    return nearest, min_sq_dists


def init_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Compute up to ``k`` initial centres from a sample by refining the best of several k-means++ restarts."""
    subset = sample[:_SMALLEST_SAMPLE]
    candidates = [
        _run_lloyd_local(subset, _kmeans_plus_plus(subset, k, rng))
        for _ in range(_N_RESTARTS)
    ]
    return _run_lloyd_local(
        sample,
        min(
            candidates,
            key=lambda centres: find_nearest_centres(subset, centres)[1].sum(),
        ),
    )


def _kmeans_plus_plus(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Choose initial centres with k-means++ seeding (Arthur and Vassilvitskii, 2007)."""
    centres = rows[[rng.integers(len(rows))]]
    while (
        len(centres) < k and (sq_dists := find_nearest_centres(rows, centres)[1]).any()
    ):
        centres = np.vstack([centres, rng.choice(rows, p=sq_dists / sq_dists.sum())])
    return centres


def _run_lloyd_local(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    labels = None
    for _ in range(_MAX_LOCAL_ITERATIONS):
        prev_labels = labels
        labels = find_nearest_centres(rows, centres)[0]
        if np.mean(labels != prev_labels) < REASSIGNMENT_TOLERANCE / 4:
            break
        membership = labels == np.unique(labels)[:, None]
        centres = membership @ rows / membership.sum(axis=1, keepdims=True)
    return centres


def run_lloyd(
    points: DataFrame,
    init_states: dict[int, ClusteringState],
    router: Callable[[np.ndarray], np.ndarray] | None = None,
) -> dict[int, ClusteringState]:
    """Run Lloyd's algorithm over all ``points`` for several clusterings at once, until each converges.

    By default every clustering uses all rows. If given, ``router`` maps each row of a block to a
    run ID, and each clustering uses only the rows whose ID matches its key in ``init_states``.
    """
    results: dict[int, ClusteringState] = {}
    candidates = {run_id: state.centres for run_id, state in init_states.items()}
    for _ in range(MAX_PASSES):
        prev_centres = {
            run_id: results[run_id].centres
            for run_id in candidates
            if run_id in results
        }
        for run_id, stats in _compute_cluster_stats(
            points, candidates, prev_centres, router
        ).items():
            centres = candidates.pop(run_id)
            k = init_states[run_id].k
            if run_id in prev_centres and _has_converged(
                results[run_id], n_moved=stats[:, 2].sum()
            ):
                continue
            nonempty = stats[:, 0] > 0
            sizes = stats[nonempty, 0]
            inertias = stats[nonempty, 1]
            sums = stats[nonempty, 3:]
            results[run_id] = ClusteringState(
                k,
                centres[nonempty],
                sums / sizes[:, None],
                sizes.astype(np.int64),
                inertias,
            )
            candidates[run_id] = results[run_id].means
            if _needs_more_clusters(results[run_id]):
                candidates[run_id] = np.vstack(
                    [
                        candidates[run_id],
                        *_find_furthest_row(points, candidates[run_id], router, run_id),
                    ]
                )
        if not candidates:
            return results
    raise RuntimeError(f"K-means has not settled after {MAX_PASSES} passes")


def _needs_more_clusters(state: ClusteringState) -> bool:
    return (
        len(state.centres) < state.k
        and state.inertias.sum() > _MIN_VARIANCE * state.sizes.sum()
    )


def _has_converged(state: ClusteringState, n_moved: float) -> bool:
    variance = max(state.inertias.sum() / state.sizes.sum(), _MIN_VARIANCE)
    centres_stable = ((state.means - state.centres) ** 2).sum(
        axis=1
    ).max() <= CENTRE_SHIFT_TOLERANCE**2 * variance
    return (
        centres_stable
        and n_moved <= REASSIGNMENT_TOLERANCE * state.sizes.sum()
        and not _needs_more_clusters(state)
    )


def _compute_cluster_stats(
    points: DataFrame,
    candidates: dict[int, np.ndarray],
    prev_centres: dict[int, np.ndarray],
    router: Callable | None,
) -> dict[int, np.ndarray]:
    """Compute each candidate centre's row count, inertia, reassigned row count and coordinate sums in one pass."""
    candidates = dict(candidates)
    max_centres, n_columns = max(centres.shape for centres in candidates.values())
    shape = (len(candidates), max_centres, 3 + n_columns)

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        block_stats = np.zeros(shape)
        run_ids = router(block) if router else None
        for stats, (run_id, centres) in zip(block_stats, candidates.items()):
            rows = block[run_ids == run_id] if router else block
            labels, sq_dists = find_nearest_centres(rows, centres)
            prev_labels = (
                find_nearest_centres(rows, prev_centres[run_id])[0]
                if run_id in prev_centres
                else labels
            )
            for i, weights in enumerate(
                [None, sq_dists, labels != prev_labels, *rows.T]
            ):
                stats[:, i] = np.bincount(labels, weights, minlength=shape[1])
        return block_stats

    sums = sum_blocks(points, aggregate_block, shape)
    return {
        run_id: stats[: len(centres)]
        for stats, (run_id, centres) in zip(sums, candidates.items())
    }


def _find_furthest_row(
    points: DataFrame, centres: np.ndarray, router: Callable | None, run_id: int
) -> list[list[float]]:
    """Find the row furthest from its nearest centre to seed a new cluster. Empty if every row matches a centre."""

    def find_furthest_per_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_matrices(batches):
            rows = block[router(block) == run_id] if router else block
            if len(rows):
                sq_dists = find_nearest_centres(rows, centres)[1]
                yield pa.record_batch(
                    {
                        "square": [sq_dists.max()],
                        "row": [rows[sq_dists.argmax()].tolist()],
                    }
                )

    furthest_df = points.mapInArrow(
        find_furthest_per_block, "square double, row array<double>"
    ).filter(col("square") > _MIN_VARIANCE)
    return [
        record["row"] for record in furthest_df.orderBy(desc("square"), "row").take(1)
    ]
