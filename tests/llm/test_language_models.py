"""Tests for the PPM model and the unigram baseline, against textbook reference implementations."""

import math
from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from cohortlab.llm.ppm import fit_ppm_model, build_ppm_model
from cohortlab.llm.scoring import score_documents
from cohortlab.llm.unigram import fit_unigram_model
from tests.helpers import SimulatedCrash, collect_by_key, rows
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_TEXTS, generate_text, tokenize_words


def symbols_with_contexts(text, order):
    """Return each byte of the normalized text with its contexts, longest first."""
    data = b"\r" * order + b" ".join(tokenize_words(text)) + b"\n"
    return [
        (data[pos], [data[start:pos] for start in range(pos - order, pos + 1)])
        for pos in range(order, len(data))
    ]


def ppm_probability(context_counts, symbol, contexts):
    escape_prob, excluded = 1.0, set()
    for context in filter(context_counts.get, contexts):
        counts = context_counts[context]
        total = sum(
            n for candidate, n in counts.items() if candidate not in excluded
        ) + len(counts)
        if symbol in counts:
            return escape_prob * counts[symbol] / total
        escape_prob *= len(counts) / total
        excluded |= set(counts)
    return escape_prob / (256 - len(excluded))


@pytest.fixture(scope="module")
def corpus():
    rng = Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS[:5],
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(60)),
        *["hot hot"] * 30,
    ]
    return train_texts, [
        *EDGE_CASE_TEXTS,
        train_texts[9],
        generate_text(rng, 50),
        generate_text(rng, 50, "el"),
        generate_text(rng, 5000),
    ]


@pytest.mark.parametrize("order", [0, 4, 6])
def test_ppm_scores_match_reference_with_escapes_and_exclusions(table, corpus, order):
    train_texts, eval_texts = corpus
    context_counts = defaultdict(Counter)
    for symbol, contexts in (
        entry for text in train_texts for entry in symbols_with_contexts(text, order)
    ):
        for context in contexts:
            context_counts[context][symbol] += 1
    assert sum(
        ppm_probability(context_counts, byte, contexts) for byte in range(256)
    ) == pytest.approx(1)

    model = fit_ppm_model(table("text string", train_texts), order)
    results = collect_by_key(
        score_documents(
            table(DOC_SCHEMA, enumerate(eval_texts)), [model], block_bytes=2000
        ),
        "doc_id",
    )
    for doc_id, text in enumerate(eval_texts):
        probs = [
            ppm_probability(context_counts, *entry)
            for entry in symbols_with_contexts(text, order)
        ]
        assert results[doc_id].score == pytest.approx(
            sum(map(math.log10, probs)), rel=1e-9
        )
        assert results[doc_id].bits_per_byte == pytest.approx(
            -sum(map(math.log2, probs)) / len(probs)
        )


def test_text_longer_than_block_is_not_truncated(table, corpus):
    # Every repetition after the first has the same contexts, so each adds the same amount to both scores.
    passage = generate_text(Random(1), 1000)
    train_df = table("text string", corpus[0])
    docs = table(
        DOC_SCHEMA,
        [(n_repeats, f"{passage} " * n_repeats) for n_repeats in (1, 2, 400)],
    )
    scored = score_documents(
        docs,
        [fit_unigram_model(train_df), fit_ppm_model(train_df)],
        block_bytes=1_000_000,
    )
    single_row, double_row, long_row = scored.orderBy("doc_id").collect()
    for name in ("n_tokens", "base_score", "score"):
        assert long_row[name] == pytest.approx(
            single_row[name] + 399 * (double_row[name] - single_row[name]), rel=1e-9
        )


def test_unigram_scores_match_smoothed_counts(table, corpus):
    train_texts, eval_texts = corpus
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )
    model = fit_unigram_model(table("text string", train_texts))
    results = collect_by_key(
        score_documents(table(DOC_SCHEMA, enumerate(eval_texts)), [model]), "doc_id"
    )
    for doc_id, text in enumerate(eval_texts):
        freqs = [counts[token] for token in [*tokenize_words(text), None]]
        score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1)) for n in freqs
        )
        assert results[doc_id][1:] == (
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
            pytest.approx(score, rel=1e-9),
        )


def test_handles_untrained_models_edge_case_rows_and_empty_input(table):
    empty_df = table(DOC_SCHEMA, [])
    models = [fit_unigram_model(empty_df), fit_ppm_model(empty_df)]
    docs = table(
        "key int, body string, block int, score string",
        [(1, "ab c", 0, "x")] * 2 + [(None,) * 4],
    )
    scored = score_documents(docs, models, "key", "body").drop("score")
    assert rows(scored) == [
        pytest.approx(row) for row in [(1, 3, 0, 0, 0, 8)] * 2 + [(None, 1, 0, 0, 0, 8)]
    ]
    assert rows(score_documents(empty_df, models)) == []


def test_reloaded_trie_matches_original_and_scores_training_language_better(
    spark, table, corpus, tmp_path
):
    model = fit_ppm_model(table("text string", corpus[0]))
    model.table.write.parquet(str(tmp_path / "trie"))
    docs = table(
        DOC_SCHEMA,
        [(0, generate_text(Random(5), 200)), (1, generate_text(Random(5), 200, "da"))],
    )
    same_lang, other_lang = rows(
        score_documents(
            docs, [build_ppm_model(spark.read.parquet(str(tmp_path / "trie")), order=4)]
        )
    )
    assert [same_lang, other_lang] == rows(
        score_documents(docs, [model])
    ) and same_lang[2] < 2 < 6 < other_lang[2]


@pytest.mark.parametrize("fit", [fit_unigram_model, fit_ppm_model])
def test_counting_releases_memory_after_each_slice_and_on_completion(
    table, monkeypatch, fit
):
    docs, pool = table(DOC_SCHEMA, []), Mock()
    monkeypatch.setattr(type(docs), "mapInArrow", Mock(side_effect=SimulatedCrash))
    with pytest.raises(SimulatedCrash):
        fit(docs)
    count_partition, _ = docs.mapInArrow.call_args.args
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    counts = pa.Table.from_batches(
        count_partition([pa.record_batch({"text": ["word " * 300_000] * 3})])
    )
    assert max(counts["n"].to_pylist()) in (3 * 300_000, 3 * 299_999)
    assert pool.release_unused.call_count == 3 + 1
