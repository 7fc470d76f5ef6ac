"""Tests for exact deduplication, against a pure-Python reference that groups normalized texts."""

import hashlib
import re

import pytest
from pyspark.sql.functions import greatest, lit, sha2

from cohortlab.llm import exact
from cohortlab.llm.exact import (
    MAX_FILTER_WORDS,
    drop_exact_duplicates,
    find_exact_duplicates,
    split_duplicate_candidates,
)
from tests.helpers import physical_plan, rows, values
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_TEXTS


def expected_groups(docs):
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in docs
    ]
    for doc_id, text in normalized:
        ids = [other_id for other_id, other_text in normalized if other_text == text]
        yield doc_id, min(ids), len(ids), doc_id == min(ids), hashlib.sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize("most_words", [1, 7, MAX_FILTER_WORDS])
def test_duplicate_groups_are_exact_for_any_filter_size(table, most_words):
    variants = [
        "a b",
        "a\t\n b",
        "a b ",
        " a b",
        "A b",
        "a b",
        "long " * 200_000,
        "long\n" * 200_000,
    ]
    texts = [*EDGE_CASE_TEXTS, " ", *variants, *["hot"] * 300, *map(str, range(600))]
    docs = [(2**40 - i, text) for i, text in enumerate(texts)]
    result = find_exact_duplicates(table(DOC_SCHEMA, docs), most_words=most_words)
    assert rows(result) == sorted(expected_groups(docs), key=repr)


def test_most_unique_rows_skip_shuffle_and_python_udfs(spark):
    digests = spark.range(20_000).select(
        sha2(greatest("id", lit(999)).cast("string"), 256).alias("digest")
    )
    unique, candidates = split_duplicate_candidates(digests)
    assert (
        1000 <= candidates.count() < 1400
        and unique.count() + candidates.count() == 20_000
    )
    assert not re.search("hashpartitioning|Python|Arrow", physical_plan(unique))


def test_first_pass_shuffles_few_locally_deduplicated_shards(spark):
    digests = spark.range(30_000).select(
        sha2(greatest("id", lit(9999)).cast("string"), 256).alias("digest")
    )
    shards = values(exact._shard_filter_codes(digests, 7500), "codes")
    n_tasks = spark.sparkContext.defaultParallelism
    assert (
        len(shards) <= n_tasks**2
        and 20_002 <= sum(map(len, shards)) <= 20_000 + 2 * n_tasks
    )


def test_handles_null_ids_duplicate_rows_and_column_collisions(table):
    docs = table(
        "key long, body string, digest int, row string",
        [
            (None, "x", 1, "a"),
            (5, "x", 2, "b"),
            (5, "x", 2, "b"),
            (None, "y", 3, None),
            (9, None, None, "d"),
        ],
    )
    result = find_exact_duplicates(docs, "key", "body").drop("text_sha256")
    assert rows(result) == [(5, 5, 3, True)] * 2 + [
        (9, 9, 1, True),
        (None, 5, 3, False),
        (None, None, 1, True),
    ]
    deduped = drop_exact_duplicates(docs, "key", "body")
    assert rows(deduped) == [
        (5, "x", 2, "b"),
        (9, None, None, "d"),
        (None, "y", 3, None),
    ]


def test_empty_table(table):
    assert (
        rows(find_exact_duplicates(table(DOC_SCHEMA, [])))
        == rows(drop_exact_duplicates(table(DOC_SCHEMA, [])))
        == []
    )
