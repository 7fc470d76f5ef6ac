"""Shared utilities for exact search: size-bounded query batching and per-query top-k tracking."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from cohortlab.llm.buffers import MEGABYTE
from cohortlab.operators.running import running_totals
from cohortlab.sources.scratch import new_scratch_path, working_tables

# Size limit for a query batch plus its partial results, which every task holds in memory.
BATCH_BYTES = 32 * MEGABYTE
# Each task emits only its local top-k, so fewer, larger tasks shuffle less data and prune more candidates.
TASKS_PER_CORE = 4

_INITIAL_SCORING_BATCH = 64
_QUERY_BYTES, _RESULT_BYTES = 512, 16


class TopK:
    """Running top ``k`` distinct ``ids`` for one query, ordered by integer ``scores`` descending, then by id.

    ``to_beat`` is the minimum score that can still qualify, and ``n_scored`` counts the candidates scored exactly.
    """

    def __init__(self, k: int, least_score: float = -np.inf):
        self._k = k
        self.to_beat = least_score
        self.n_scored = 0
        self.ids, self.scores = np.empty((2, 0), np.int64)

    def scan(
        self,
        ids: np.ndarray,
        upper_bounds: np.ndarray,
        order: np.ndarray,
        score: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        """Score a block's candidates in ``order`` (descending ``upper_bounds``) until a bound is below ``to_beat``.

        ``score`` returns the exact scores for the given block indices. It is called on batches that double in size.
        """
        start = 0
        while start < len(order) and upper_bounds[order[start]] >= self.to_beat:
            indices = order[start : 2 * start + _INITIAL_SCORING_BATCH]
            start += len(indices)
            indices = indices[upper_bounds[indices] >= self.to_beat]
            self._offer(ids[indices], score(indices))

    def _offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        self.n_scored += len(ids)
        qualifies = scores >= self.to_beat
        if not qualifies.any():
            return
        ids = np.concatenate([self.ids, ids[qualifies]])
        scores = np.concatenate([self.scores, scores[qualifies]])
        order = np.lexsort((ids, -scores))
        top_indices = order[
            np.sort(np.unique(ids[order], return_index=True)[1])[: self._k]
        ]
        self.ids, self.scores = ids[top_indices], scores[top_indices]
        if len(top_indices) == self._k:
            self.to_beat = self.scores[-1]


# Searches one partition's candidates for a batch of queries, updating each query's TopK in place.
SearchFn = Callable[[pa.Table, list[TopK], Iterator[pa.RecordBatch]], None]


def rank_candidates(
    queries: DataFrame,
    size: Column,
    candidates: DataFrame,
    search_fn: SearchFn,
    k: int,
    least_score: float = -np.inf,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id``, ``rank``, ``id`` and ``score``.

    Candidates are scanned once per query batch without being shuffled. Only each task's local top-k is shuffled.

    Args:
        queries: one row per integer ``query_id``.
        size: the size of a query row in bytes.
    """
    spark = queries.sparkSession
    candidates = candidates.coalesce(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )

    def search_partition(
        batch: pa.Table, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        top_ks = [TopK(k, least_score) for _ in range(len(batch))]
        if top_ks:
            search_fn(batch, top_ks, blocks)
            ids, scores = np.concatenate(
                [(top_k.ids, top_k.scores) for top_k in top_ks], axis=1
            )
            query_ids = (
                batch["query_id"]
                .to_numpy()
                .repeat([len(top_k.ids) for top_k in top_ks])
            )
            yield pa.record_batch({"query_id": query_ids, "id": ids, "score": scores})

    output_path = new_scratch_path(spark, "ranking")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    with working_tables(spark) as materialize:
        sized_queries = materialize(
            queries.withColumn(
                "bytes", size.cast("long") + (_QUERY_BYTES + k * _RESULT_BYTES)
            )
        )
        for batch in _iter_query_batches(sized_queries, materialize):
            hits = candidates.mapInArrow(
                partial(search_partition, batch), "query_id long, id long, score long"
            )
            deduplicated = (
                hits.repartition("query_id")
                .groupBy("query_id", "id")
                .agg(F.max("score").alias("score"))
            )
            ranked = deduplicated.select(
                "query_id", rank.alias("rank"), "id", "score"
            ).filter(col("rank") <= k)
            ranked.write.parquet(output_path, mode="append")
    return spark.read.schema(ranked.schema).parquet(output_path)


def _iter_query_batches(
    queries: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> Iterator[pa.Table]:
    """Yield at least one Arrow table of queries. No batch exceeds ``BATCH_BYTES`` by more than one query."""
    total_bytes = queries.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= BATCH_BYTES:
        yield queries.toArrow()
        return
    with_offsets = materialize(
        running_totals(queries, [], ["query_id"], {"end": col("bytes")})
    )
    for start in range(0, total_bytes, BATCH_BYTES):
        yield with_offsets.filter(
            col("end").between(start + 1, start + BATCH_BYTES)
        ).toArrow()
