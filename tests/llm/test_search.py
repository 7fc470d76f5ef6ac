"""Tests for top-k inner product search against a brute-force reference that scores every pair."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cohortlab.llm import ranking
from cohortlab.llm.ranking import TopK
from cohortlab.llm.search import (
    PivotTable,
    choose_pivots,
    pivot_distances,
    top_inner_products,
)
from cohortlab.llm.vectors import quantize
from tests.helpers import rows, values

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-int(np.dot(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        )


@pytest.mark.parametrize(
    "width, largest", [(2, 3), (3, 10**8), (32, 40)], ids=["ties", "huge", "wide"]
)
def test_search_matches_brute_force(table, monkeypatch, width, largest):
    monkeypatch.setattr(ranking, "BATCH_BYTES", 20_000)
    rng = np.random.default_rng(0)
    matrix = rng.integers(-largest, largest + 1, (900, width))
    matrix[::3], matrix[1] = matrix[0], 0
    vectors = list(zip(rng.permutation(900).tolist(), matrix.tolist()))
    queries = vectors[:40]
    hits = top_inner_products(
        table(VECTOR_SCHEMA, queries),
        table(VECTOR_SCHEMA, vectors),
        7,
        candidate_block=100,
    )
    assert rows(hits) == sorted(brute_force_top_k(queries, vectors, 7), key=repr)


def test_pivots_prune_most_candidates_for_low_rank_data():
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(5000, 3)) @ rng.normal(size=(3, 24)) * 100).astype(
        np.int64
    )
    distances = pivot_distances(vectors, choose_pivots(vectors[:300], 32))
    index = PivotTable(np.arange(5000), vectors, distances)
    top_k_by_query = [TopK(5) for _ in range(20)]
    for query_id, top_k in enumerate(top_k_by_query):
        index.search(vectors[query_id], distances[query_id], top_k)
        assert (
            top_k.scores.tolist()
            == sorted(vectors @ vectors[query_id], reverse=True)[:5]
        )
    assert sum(top_k.n_scored for top_k in top_k_by_query) < 0.05 * 20 * 5000


def test_prunes_distant_block_without_computing_candidate_bounds(monkeypatch):
    near_vectors = np.random.default_rng(0).integers(90, 110, (100, 8))
    pivots = choose_pivots(np.vstack([near_vectors, -near_vectors]), 4)
    top_k = TopK(5)
    (distances,) = pivot_distances(near_vectors[:1], pivots)
    PivotTable(
        np.arange(100), near_vectors, pivot_distances(near_vectors, pivots)
    ).search(near_vectors[0], distances, top_k)
    monkeypatch.delattr(PivotTable, "_caps")
    PivotTable(
        np.arange(100, 200), -near_vectors, pivot_distances(-near_vectors, pivots)
    ).search(near_vectors[0], distances, top_k)
    assert (
        top_k.scores.tolist()
        == sorted(near_vectors @ near_vectors[0], reverse=True)[:5]
    )


def test_handles_invalid_short_and_duplicate_vectors_and_column_name_collisions(table):
    edge_cases = [
        (1, [2, 1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    vectors = table(VECTOR_SCHEMA, edge_cases).withColumns(
        {"score": lit("x"), "id": lit(0)}
    )
    hits = top_inner_products(vectors.filter("vec_id != 3"), vectors, k=5)
    assert rows(hits) == [(1, 1, 2, 6), (1, 2, 3, 0), (2, 1, 1, 6), (2, 2, 3, 0)]
    assert rows(
        top_inner_products(vectors.limit(1), vectors.limit(1), k=5, skip_own_id=False)
    ) == [(1, 1, 1, 5)]


def test_returns_no_hits_without_queries_or_eligible_candidates(table):
    empty_df = table(VECTOR_SCHEMA, [])
    single_row_df = table(VECTOR_SCHEMA, [(1, [1])])
    for queries, candidates in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert rows(top_inner_products(queries, candidates, k=3)) == []


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(table):
    edge_cases = [
        [0.5, -0.01, -0.0],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    quantized = table("x array<float>", [(x,) for x in edge_cases]).select(
        quantize(col("x"), 64).alias("q")
    )
    assert values(quantized, "q") == [[32, -1, 0], [], None, None, None, None]
