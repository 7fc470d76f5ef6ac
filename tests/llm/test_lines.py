"""Tests for line deduplication against a brute-force reference that compares each line with all earlier lines."""

import re
from fractions import Fraction
from itertools import chain
from random import Random
from zlib import crc32

import pytest

from cohortlab.llm import lines as line_join
from cohortlab.llm.lines import remove_repeated_lines
from tests.helpers import to_indexed_pandas, physical_plan, rows
from tests.llm.texts import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    jaccard,
    generate_text,
    build_shingles,
    tokenize_words,
)


def expected_texts(docs, threshold, width):
    seen = set()
    for doc_id, text in sorted(docs):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            shingles = build_shingles(tokenize_words(line.lower()), width)
            # Check for an exact match first, so that 20,000 duplicates do not each need a full scan.
            candidates = chain(seen & {shingles}, seen)
            if not any(
                jaccard(shingles, candidate) >= Fraction(str(threshold))
                for candidate in candidates
            ):
                retained_lines.append(line)
            seen.add(shingles)
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    "threshold, width, first_tries", [(0.75, 5, 4), (0.8, 1, 1), (0.5, 2, 1)]
)
def test_line_deduplication_matches_brute_force(
    table, monkeypatch, threshold, width, first_tries
):
    monkeypatch.setattr(line_join, "_FIRST_TRIES", first_tries)
    rng = Random(1)
    templates = [generate_text(rng, length) for length in (4, 6, 9, 12, 20, 40, 40, 80)]
    line_pool = [
        apply_random_edits(rng, rng.choice(templates), rng.randint(0, 3))
        for _ in range(400)
    ]
    line_pool += [
        "",
        "  ",
        "Home | About",
        "HOME  |\tabout\r",
        *(generate_text(rng, 15) for _ in range(100)),
    ]
    long_line = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_line,
        apply_random_edits(rng, long_line, 50),
        "again\n" * 20_000,
    ]
    texts += [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(150)
    ]
    docs = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result = remove_repeated_lines(table(DOC_SCHEMA, docs), threshold, width)
    assert sorted(rows(result)) == list(expected_texts(docs, threshold, width))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))


@pytest.mark.parametrize("seed", [0, 1])
def test_finds_all_matches_with_hot_tokens_small_batches_and_small_tiles(
    table, monkeypatch, seed
):
    overrides = {
        "_SAMPLED_ONE_IN": 1,
        "_HOT_TOKENS": 40 * 100**seed,
        "_FIRST_TRIES": 1,
        "_TILE": 2,
    }
    overrides |= {"_PAIRS_PER_ENTRY": 1, "_PAIRS_PER_TASK": 0}
    for name, value in overrides.items():
        monkeypatch.setattr(line_join, name, value)
    rng = Random(seed)
    threshold, width = (0.75, 5) if seed else (0.6, 2)
    templates = [generate_text(rng, rng.choice([9, 12, 30, 70, 300])) for _ in range(8)]
    docs = list(
        enumerate(
            apply_random_edits(rng, rng.choice(templates), rng.randint(0, 2) ** 3)
            for _ in range(300)
        )
    )
    result = remove_repeated_lines(table(DOC_SCHEMA, docs), threshold, width)
    assert sorted(rows(result)) == list(expected_texts(docs, threshold, width))


def test_candidate_count_grows_roughly_linearly_for_templated_lines(table, monkeypatch):
    rng = Random(0)
    original_verified = line_join._verified
    counts = []
    monkeypatch.setattr(
        line_join,
        "_verified",
        lambda *args: counts.append(args[0].count()) or original_verified(*args),
    )

    def count_candidates(n_lines):
        """Deduplicate templated lines, check the result and return the number of candidate pairs.

        The template has 60 words, including 4 slots with 12 possible values each. Two lines match if and only if
        they differ in at most one slot.
        """
        slot_values = [[rng.randrange(12) for _ in range(4)] for _ in range(n_lines)]
        texts = (
            " ".join(
                f"w{n}-{values[n // 15] if n % 15 == 7 else ''}" for n in range(60)
            )
            for values in slot_values
        )
        seen, expected = set(), []
        for values in slot_values:
            leave_one_out_keys = {
                (slot, *values[:slot], *values[slot + 1 :]) for slot in range(4)
            }
            expected.append(int(not seen.isdisjoint(leave_one_out_keys)))
            seen |= leave_one_out_keys
        counts.clear()
        assert (
            to_indexed_pandas(
                remove_repeated_lines(table(DOC_SCHEMA, enumerate(texts)))
            ).n_removed.tolist()
            == expected
        )
        return sum(counts)

    small_count = count_candidates(2000)
    large_count = count_candidates(20_000)
    assert small_count < 10 * 2000 and large_count < 15 * small_count


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(table):
    docs = table(
        "key int, body string, kept string, n_removed string, lines int",
        [(1, "a\nb\na", "x", "old", 7)] * 2
        + [(2, "b", None, None, None), (None, "a\na", "z", "old", 9)],
    )
    result = remove_repeated_lines(docs, id_col="key", text_col="body")
    assert result.columns == ["key", "body", "kept", "lines", "n_lines", "n_removed"]
    assert rows(result) == [(1, "a\nb", "x", 7, 3, 1)] * 2 + [
        (2, "", None, None, 1, 1),
        (None, "a\na", "z", 9, 2, 0),
    ]


def test_ignores_whitespace_and_case_but_distinguishes_checksum_collisions(table):
    assert crc32(b"plumless") == crc32(b"buckeroo")
    docs = [(1, "plumless\nOne  two"), (2, "buckeroo\n\tONE\v\ftwo \r\n one two")]
    assert rows(remove_repeated_lines(table(DOC_SCHEMA, docs))) == [
        (1, "plumless\nOne  two", 2, 0),
        (2, "buckeroo", 3, 2),
    ]


def test_empty_table(table):
    assert rows(remove_repeated_lines(table(DOC_SCHEMA, []))) == []


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_rejects_out_of_range_thresholds(table, threshold):
    with pytest.raises(ValueError, match="threshold"):
        remove_repeated_lines(table(DOC_SCHEMA, []), threshold)


def test_finds_first_occurrences_without_sorting_for_extreme_ids(table):
    docs = table(
        DOC_SCHEMA, [(2**63 - 1, "a\nb\nc\nc"), (-1, "\nb\nA"), (-(2**63), " \n\na")]
    )
    lines = line_join._distinct_lines(docs)
    assert sorted(lines.collect()) == [
        ("a", (-(2**63), 2), 3),
        ("b", (-1, 1), 2),
        ("c", (2**63 - 1, 2), 2),
    ]
    assert "Sort" not in physical_plan(lines)
