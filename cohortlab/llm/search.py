"""Exact top-k inner product search using a table of pivot distances (LAESA; Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between two vectors is at least the largest difference between their
distances to any pivot. Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this gives an upper bound on their inner product.
Each query scores candidates in descending order of that bound, and stops once the next bound is below its k-th score.

The table is materialized once and never shuffled. Queries run against it in size-bounded batches (:mod:`.ranking`)
and carry their k-th score from one candidate block to the next. A whole block is skipped if its min/max pivot
distances rule out a better score. Pruning effectiveness depends on the data: most candidates are
pruned if the vectors have low intrinsic dimensionality, and few if it is high.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    forall,
    isnotnull,
    lit,
    size,
    xxhash64,
)

from cohortlab.functions.columns import column
from cohortlab.llm.ranking import TopK, rank_candidates
from cohortlab.llm.vectors import to_padded_matrix
from cohortlab.operators.blocks import list_array_to_matrix, matrix_to_list_array
from cohortlab.sources.scratch import working_tables

# Number of candidates sampled for pivot selection. The choice of pivots affects speed, never results.
PIVOT_SAMPLE_SIZE = 512

_QUANTIZATION_STEPS = np.iinfo(np.int16).max
# Integer inner products below each limit are exact in the corresponding dtype. The narrowest dtype is the fastest.
_EXACT_DTYPE_BY_LIMIT = {2**24: np.float32, 2**53: np.float64, 2**63: np.int64}
# Upper bounds are inflated by this fraction of their squared terms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own_id: bool = True,
    n_pivots: int = 32,
    candidate_block: int = 10_000,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors are integer arrays; shorter ones are padded with trailing zeros. Ties go to the smaller ``vec_id``.
    Rows with a null id, vector or component are dropped, and rows with the same id and vector are deduplicated.
    Raises ``OverflowError`` if vector norms are large enough for a score to exceed 64 bits. Other columns are
    ignored, and the result is empty if either input is empty.

    Args:
        skip_own_id: whether to exclude the candidate with the same id as the query.
        candidate_block: the maximum number of candidates that a task holds at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        _select_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    n_candidates, n_dims = candidates.agg(count("*"), F.max(size("vector"))).first()
    n_dims = max(n_dims or 1, queries.agg(F.max(size("vector"))).first()[0] or 1)
    is_sampled = xxhash64("id") % (n_candidates // (2 * PIVOT_SAMPLE_SIZE) + 1) == 0
    sample = candidates.filter(is_sampled).orderBy("id").limit(PIVOT_SAMPLE_SIZE)
    pivots = choose_pivots(
        to_padded_matrix(sample.toArrow()["vector"], n_dims), n_pivots
    )

    @arrow_udf("array<double>")
    def pivot_distances_udf(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            pivot_distances(to_padded_matrix(vectors, n_dims), pivots)
        )

    def search(
        query_batch: pa.Table,
        top_ks: list[TopK],
        candidate_batches: Iterator[pa.RecordBatch],
    ) -> None:
        vectors = to_padded_matrix(query_batch["vector"], n_dims)
        query_states = list(
            zip(
                vectors,
                pivot_distances(vectors, pivots),
                top_ks,
                query_batch["query_id"].to_pylist(),
            )
        )
        for batch in candidate_batches:
            for block in (
                batch[start : start + candidate_block]
                for start in range(0, len(batch), candidate_block)
            ):
                matrix = to_padded_matrix(block["vector"], n_dims)
                table = PivotTable(
                    block["id"].to_numpy(),
                    matrix,
                    list_array_to_matrix(block["distances"]),
                )
                for vector, distances, top_k, query_id in query_states:
                    table.search(
                        vector, distances, top_k, query_id if skip_own_id else None
                    )

    unique_queries = queries.groupBy(col("id").alias("query_id")).agg(
        F.min("vector").alias("vector")
    )
    with working_tables(candidates.sparkSession) as materialize:
        indexed = materialize(
            candidates.withColumn("distances", pivot_distances_udf("vector"))
        )
        ranked = rank_candidates(
            unique_queries, lit(8 * (2 * n_dims + n_pivots)), indexed, search, k
        )
    return ranked.withColumnRenamed("id", "vec_id")


class PivotTable:
    """One block of candidates with their distances to the pivots.

    Distances and upper bounds are quantized to 16 bits with conservative rounding, so that
    the table fits in the CPU cache and candidates can be ordered with a radix sort.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._step = max(distances.max(), 1) / _QUANTIZATION_STEPS
        self._distances = np.ascontiguousarray(self._in_steps(distances).T)
        self._nearest = distances.min(axis=0)
        self._farthest = distances.max(axis=0)
        self._squares = np.square(vectors, dtype=float).sum(axis=1)
        self._largest_square = self._squares.max()
        self._vectors = {
            limit: vectors.astype(dtype)
            for limit, dtype in _EXACT_DTYPE_BY_LIMIT.items()
        }
        self._gaps = np.empty_like(self._distances)

    def search(
        self,
        vector: np.ndarray,
        distances: np.ndarray,
        top_k: TopK,
        exclude_id: int | None = None,
    ) -> None:
        """Update ``top_k`` with this block's candidates, given a query vector and its pivot distances."""
        squared_norm = np.square(vector, dtype=float).sum()
        min_distance = np.maximum(
            self._nearest - distances, distances - self._farthest
        ).max(initial=0)
        if (
            _score_upper_bound(squared_norm + self._largest_square, min_distance)
            < top_k.to_beat
        ):
            return
        max_score = np.sqrt(squared_norm * self._largest_square)
        vectors = next(
            (matrix for limit, matrix in self._vectors.items() if max_score < limit),
            None,
        )
        if vectors is None:
            raise OverflowError(
                "The vectors are too long for their inner products to fit in 64 bits"
            )
        vector = vector.astype(vectors.dtype)
        upper_bounds, order = self._caps(squared_norm, distances)
        if exclude_id is not None:
            order = order[self._ids[order] != exclude_id]
        top_k.scan(
            self._ids,
            upper_bounds,
            order,
            lambda idx: (vectors.take(idx, axis=0) @ vector).astype(np.int64),
        )

    def _in_steps(self, distances: np.ndarray) -> np.ndarray:
        return np.minimum(distances / self._step, _QUANTIZATION_STEPS).astype(np.int16)

    def _caps(
        self, squared_norm: float, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an upper bound on each candidate's score, and the candidate indices sorted by descending bound."""
        diffs = np.subtract(
            self._distances, self._in_steps(distances)[:, None], out=self._gaps
        )
        min_distances = (
            np.maximum(np.abs(diffs, out=diffs).max(axis=0) - 1, 0) * self._step
        )
        upper_bounds = _score_upper_bound(squared_norm + self._squares, min_distances)
        max_bound = upper_bounds.max()
        step = max(max_bound - upper_bounds.min(), 1) / _QUANTIZATION_STEPS
        steps_below_max = ((max_bound - upper_bounds) / step).astype(np.int16)
        return max_bound - steps_below_max * step, steps_below_max.argsort(stable=True)


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting at the origin, which gives the Cauchy-Schwarz bound."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()].astype(float))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from every vector to every pivot."""
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    return df.filter(isnotnull("id") & forall("vector", lambda x: x.isNotNull()))


def _score_upper_bound(
    squared_norm_sums: np.ndarray, min_distances: np.ndarray
) -> np.ndarray:
    """Bound two vectors' inner product, given the sum of their squared norms and a lower bound on their distance."""
    return squared_norm_sums * (0.5 + _ROUNDING_TOLERANCE) - np.square(
        min_distances
    ) * (0.5 - _ROUNDING_TOLERANCE)
