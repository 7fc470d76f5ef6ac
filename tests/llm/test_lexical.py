"""Tests for BM25 search against a brute-force reference that scores every document for every query."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cohortlab.llm import ranking
from cohortlab.llm.buffers import split_words
from cohortlab.llm.lexical import (
    Bm25,
    SketchBlock,
    SketchIndex,
    index_block,
    index_documents,
    hash_terms_to_cells,
)
from cohortlab.llm.ranking import TopK
from tests.helpers import rows
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_TEXTS, generate_text

QUERY_SCHEMA = "query_id long, text string"


def tokenize_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_top_k(docs, queries, k):
    doc_terms = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in docs
        if tokenize_terms(text)
    ]
    n = len(doc_terms)
    total_terms = sum(doc_tf.total() for _, doc_tf in doc_terms)
    doc_freq = Counter(term for _, doc_tf in doc_terms for term in doc_tf)

    def score(query_tf, doc_tf):
        length_norm = 25 + 75 * doc_tf.total() * n // total_terms
        idf = {
            term: math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freq[term] + 1)))
            for term in query_tf & doc_tf
        }
        return sum(
            query_tf[t]
            * w
            * (10**9 * doc_tf[t] // (1000 * doc_tf[t] + 8 * length_norm))
            for t, w in idf.items()
        )

    for query_id, text in queries:
        query_tf = Counter(tokenize_terms(text))
        ranked = sorted(
            {(-score(query_tf, doc_tf), doc_id) for doc_id, doc_tf in doc_terms}
        )[:k]
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, start=1)
            if neg_score
        )


@pytest.mark.parametrize(
    "n_cells, batch_bytes", [(2048, ranking.BATCH_BYTES), (3, 25_000)]
)
def test_search_matches_brute_force_across_sketch_and_batch_sizes(
    table, monkeypatch, n_cells, batch_bytes
):
    monkeypatch.setattr(ranking, "BATCH_BYTES", batch_bytes)
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(400)),
        *["che gli, CHE!"] * 200,
    ]
    texts.append(f"{generate_text(rng, 200_000)} last_word")
    docs = list(zip(rng.sample(range(-(2**60), 2**60), len(texts)), texts))
    query_texts = [
        *EDGE_CASE_TEXTS,
        "che",
        "che che gli",
        "unknown",
        "word",
        texts[-1],
        *(generate_text(rng, 9) for _ in range(20)),
    ]
    hits = index_documents(table(DOC_SCHEMA, docs), n_cells=n_cells).search(
        table(QUERY_SCHEMA, enumerate(query_texts)), k=7
    )
    assert sorted(rows(hits)) == list(
        brute_force_top_k(docs, enumerate(query_texts), 7)
    )


def test_score_upper_bounds_hold_and_prune_most_documents():
    rng = Random(0)
    texts = [
        " ".join(f"t{rng.randrange(5000)}" for _ in range(100)) for _ in range(3000)
    ]
    indexed = index_block(
        pa.array(range(3000)),
        split_words(pa.array(texts)),
        Bm25(3000, 300_000, 8, 75),
        2048,
    )
    terms = pa.array(set(tokenize_terms(texts[0])[:30]))
    block = SketchBlock(indexed, terms, hash_terms_to_cells(terms, 2048))
    term_indices = np.arange(len(terms))
    top_10, top_all = TopK(10), TopK(3000)
    for top_k in (top_10, top_all):
        block.search(term_indices, term_indices + 1, top_k)
    assert (
        block.caps(term_indices, term_indices + 1)[top_all.ids] >= top_all.scores
    ).all() and top_all.n_scored == 3000
    assert top_10.ids.tolist() == top_all.ids[:10].tolist() and top_10.n_scored < 100


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(table):
    docs = [(1, "a b"), (1, "a b"), (2, "a"), (3, "c")]
    colliding_cols = dict.fromkeys(
        ["doc_id", "text", "terms", "score", "rank"], lit("x")
    )
    index = index_documents(
        table("key int, body string", [*docs, (None, "a")]).withColumns(colliding_cols),
        "key",
        "body",
    )
    queries = table(
        "key int, body string", [(7, "a"), (7, "a"), (7, "b"), (None, "c")]
    ).withColumns(colliding_cols)
    assert rows(index.search(queries, 5, "key", "body")) == list(
        brute_force_top_k(docs, [(7, "a b")], 5)
    )
    assert rows(index.search(queries.limit(0), 5, "key", "body")) == []


def test_corpus_without_terms_returns_no_hits(table):
    for docs in ([], [(1, None), (2, "?!")]):
        assert (
            rows(
                index_documents(table(DOC_SCHEMA, docs)).search(
                    table(QUERY_SCHEMA, [(1, "a")])
                )
            )
            == []
        )


def test_reloaded_index_returns_same_hits_and_explains_term_contributions(
    spark, table, tmp_path
):
    rng = Random(1)
    docs = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 30) for _ in range(60))])
    )
    query_rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 8) for _ in range(5))])
    )
    index_documents(table(DOC_SCHEMA, docs + docs[-3:]), n_cells=64).save(str(tmp_path))
    index = SketchIndex.load(spark, str(tmp_path))
    queries = table(QUERY_SCHEMA, query_rows)
    hits = index.search(queries, k=3)
    expected = list(brute_force_top_k(docs + docs[-3:], query_rows, 3))
    assert sorted(rows(hits)) == expected

    explanations = index.explain(hits, queries).collect()
    for query_id, _, doc_id, score in expected:
        term_rows = [row for row in explanations if row[:2] == (query_id, doc_id)]
        assert sum(row.contribution for row in term_rows) == score
        assert {row.term.encode() for row in term_rows} == {
            *tokenize_terms(query_rows[query_id][1])
        } & {*tokenize_terms(docs[doc_id][1])}
    assert index.explain(hits.limit(0), queries).isEmpty()


def test_upserted_index_matches_brute_force_on_updated_corpus(table, either_size):
    rng = Random(2)
    docs = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "che " * 5000,
                *(generate_text(rng, 30) for _ in range(60)),
            ]
        )
    )
    changes = {
        40: None,
        41: "",
        42: generate_text(rng, 20_000),
        200: "che gli",
        201: None,
    }
    index = index_documents(table(DOC_SCHEMA, docs.items()), n_cells=64)
    queries = [(1, "che gli"), (2, docs[60])]
    updated_index = index.upserted(
        table(DOC_SCHEMA, [*changes.items(), (60, None), (None, "che")])
    )
    updated_docs = list((docs | changes | {60: None}).items())
    assert sorted(
        rows(updated_index.search(table(QUERY_SCHEMA, queries), k=5))
    ) == list(brute_force_top_k(updated_docs, queries, 5))
    assert rows(index.upserted(table(DOC_SCHEMA, [])).documents) == rows(
        index.documents
    )
    assert (
        rows(index.upserted(table(DOC_SCHEMA, dict.fromkeys(docs).items())).dictionary)
        == []
    )
