"""Tests for BPE and sequence packing against public tokenizer libraries and the sum-of-squares packing rule."""

import base64
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cohortlab.llm.bpe import BytePairCodec
from cohortlab.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
    pack_sum_of_squares,
)
from cohortlab.llm.pretokens import SPLIT_PATTERN, resolve_tokenizer_path
from cohortlab.llm.queries import RANK_FILE, TOKENIZER_FILE
from tests.helpers import rows, values
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def texts():
    """Return edge-case texts, long runs with overlapping merges, and random strings that exercise the split pattern."""
    rng = Random(0)
    fragments = [
        *"aZsé日7٣.'!   \n\t\x1c\x85\xa0   　«…あ😀́",
        "'ll",
        "'re",
        " the",
        "ing",
    ]
    runs = [
        unit * count
        for unit in ("a", "ab", " ", "=", "0", "\n", "ÃÂ")
        for count in (2, 3, 7, 64, 3001)
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)
    ]
    return [*EDGE_CASE_TEXTS, *runs, *random_texts, generate_text(rng, 200_000)]


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(table, texts, name):
    fields = Path(resolve_tokenizer_path(name)).read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    vocabulary = [token.decode(errors="ignore") for token in ranks]
    rng = Random(0)
    texts = [
        *texts,
        *vocabulary,
        *("".join(rng.choices(vocabulary, k=9)).replace(" ", "") for _ in range(3000)),
    ]

    result = BytePairCodec.from_rank_file(resolve_tokenizer_path(name)).round_trip(
        table(DOC_SCHEMA, enumerate(texts))
    )
    result = result.toArrow().sort_by("doc_id")
    assert result["ids"].to_pylist() == [
        encoding.encode_ordinary(text or "") for text in texts
    ]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_small_vocabulary_merges_in_rank_order_and_handles_edge_cases(table):
    codec = BytePairCodec(
        [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"aa"]
    )
    docs = table(
        "key int, body string, ids int",
        [(1, "abc", 0), (1, "abc", 0), (None, "aaab", 0), (2, None, None)],
    )
    encoded = codec.encode(docs, "key", "body")
    assert rows(encoded) == [
        (1, [97, 256]),
        (1, [97, 256]),
        (2, []),
        (None, [258, 257]),
    ]
    ids = table("ids array<int>", [([258, 257],), ([],), (None,), ([97, None],)])
    assert values(ids.select(codec.decode("ids").alias("bytes")), "bytes") == [
        b"aaab",
        b"",
        None,
        None,
    ]
    assert rows(codec.round_trip(table(DOC_SCHEMA, []))) == []
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec([b"a"])


def test_chunks_match_tokenizers_library_and_pack_contiguously(table, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    chunks = tokenize_and_chunk(
        table(DOC_SCHEMA, enumerate(texts)),
        resolve_tokenizer_path(TOKENIZER_FILE),
        capacity=64,
        end_id=2,
    )
    packed = pack_pieces(chunks, capacity=64, shard_pieces=4000)
    result = packed.toPandas().sort_values(["doc_id", "piece"])

    for text, (_, doc_chunks) in zip(texts, result.groupby("doc_id"), strict=True):
        ids = np.frombuffer(b"".join(doc_chunks.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert (
        result.length.equals(result.ids.map(len) // 4)
        and (result.length[result.piece > 0] == 64).all()
    )
    assert result.piece.tolist() == result.groupby("doc_id").cumcount().tolist()
    assert result.start.equals(result.groupby("doc_id").length.cumsum() - result.length)

    sequences = result.sort_values("offset").groupby("sequence_id")
    assert (
        result.offset - sequences.length.cumsum() + result.length == 0
    ).all() and sequences.length.sum().max() == 64
    assert len(sequences) <= 1.005 * result.length.sum() / 64
    assembled = dict(rows(assemble_sequences(packed).select("sequence_id", "ids")))
    assert assembled == {
        sequence_id: b"".join(id_buffers) for sequence_id, id_buffers in sequences.ids
    }


def test_each_bin_assignment_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    lengths, gaps = np.random.default_rng(0).integers(1, 21, 400), []
    for length, bin_index, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        candidates = [
            [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        if not candidates or len(gaps) * 20 < lengths.sum():
            candidates.append([*gaps, 20 - length])
        gaps += [20] * int(bin_index == len(gaps))
        assert offset == 20 - gaps[bin_index]
        gaps[bin_index] -= length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_packing_handles_edge_cases_and_is_independent_of_partitioning(table):
    docs = table(
        f"{DOC_SCHEMA}, length string",
        [(1, "a b", "x"), (1, "a b", "x"), (None, "a b c d", None), (2, None, "y")],
    )
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), capacity=4, end_id=2
    ).drop("ids")
    assert rows(chunks) == [
        (1, 0, 0, 3),
        (1, 0, 0, 3),
        (2, 0, 0, 1),
        (None, 0, 0, 1),
        (None, 1, 1, 4),
    ]
    colliding_df = chunks.withColumns({"key": lit("k"), "offset": lit("old")})
    packed = pack_pieces(colliding_df, capacity=4)
    assert rows(packed) == rows(pack_pieces(colliding_df.repartition(3), capacity=4))
    assert rows(packed.groupBy("sequence_id", "key").sum("length")) == [
        (sequence_id, "k", 4) for sequence_id in range(3)
    ]
    assert (
        rows(
            pack_pieces(
                tokenize_and_chunk(
                    docs.limit(0), resolve_tokenizer_path(TOKENIZER_FILE), 4, 2
                ),
                4,
            )
        )
        == []
    )


def test_assemble_sequences_preserves_null_and_duplicate_doc_ids_and_handles_empty_input(
    table,
):
    chunks = [(0, 2, 7, b"c", "x"), (0, 0, None, b"a", "x"), (0, 1, 7, b"b", None)]
    packed = table(
        "sequence_id long, offset long, doc_id long, ids binary, offsets string", chunks
    )
    assert rows(assemble_sequences(packed)) == [(0, b"abc", [None, 7, 7], [0, 1, 2])]
    assert rows(assemble_sequences(packed.limit(0))) == []


def test_rejects_unsupported_tokenizers_and_invalid_lengths(table):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_chunk(
            table(DOC_SCHEMA, []), resolve_tokenizer_path("word_bpe_49k.json"), 4, 2
        )
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack_sum_of_squares(np.array([5]), 4)
