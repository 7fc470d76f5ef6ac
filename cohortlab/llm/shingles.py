"""Build word shingles from full texts and count the shingles that are exclusive to each document."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cohortlab.llm.buffers import (
    MEGABYTE,
    to_list_array,
    combine_hashes,
    hash_words,
    offsets,
    segment_ids,
    iter_text_slices,
    split_words,
)
from cohortlab.llm.corpus import estimate_num_blocks
from cohortlab.llm.similarity import JaccardThreshold

# Bytes of input text per shard of hashes. A task holds at most one shard in memory.
SHARD_TEXT_BYTES = 8 * MEGABYTE
_SLICE_BYTES = 4 * MEGABYTE


def count_exclusive_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Count the shingles of each ``doc_id`` that appear in no other row, as ``n_private``. Zero counts are omitted.

    This is the only step that shuffles every shingle, so hashes are truncated to four bytes and packed into
    arrays. A hash collision can only lower a count. A shingle that repeats within a slice of texts is emitted
    once with a null id, so frequent shingles and large duplicate groups do not skew the shards.
    """
    n_shards = estimate_num_blocks(texts, SHARD_TEXT_BYTES)

    def shard_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, doc_offsets in _iter_shingled_batches(batches, shingle_size):
            distinct, counts = np.unique(hashes, return_counts=True)
            duplicates = distinct[counts > 1]
            is_unique = ~pc.is_in(hashes, pa.array(duplicates)).to_numpy(False)
            ids = pa.concat_arrays(
                [
                    batch["doc_id"].take(segment_ids(doc_offsets)[is_unique]),
                    pa.nulls(len(duplicates), pa.int64()),
                ]
            )
            hashes = np.concatenate([hashes[is_unique], duplicates])
            shards = ((hashes >> np.uint64(32)) % np.uint64(n_shards)).astype(
                np.min_scalar_type(n_shards)
            )
            order = shards.argsort(stable=True)
            shard_ids, sizes = np.unique(shards, return_counts=True)
            yield pa.record_batch(
                {
                    "shard": shard_ids.astype(np.int32),
                    "hashes": to_list_array(
                        hashes.astype(np.int32)[order], offsets(sizes)
                    ),
                    "ids": to_list_array(ids.take(order), offsets(sizes)),
                }
            )

    def get_unique_hash_doc_ids(shard: pa.Table) -> pa.Table:
        hashes = pc.list_flatten(shard["hashes"])
        distinct, counts = np.unique(hashes.to_numpy(), return_counts=True)
        is_unique = pc.invert(pc.is_in(hashes, pa.array(distinct[counts > 1])))
        return pa.table(
            {"doc_id": pc.list_flatten(shard["ids"]).filter(is_unique).drop_null()}
        )

    sharded_df = texts.mapInArrow(
        shard_hashes, "shard int, hashes array<int>, ids array<long>"
    )
    exclusive_df = sharded_df.groupBy("shard").applyInArrow(
        get_unique_hash_doc_ids, "doc_id long"
    )
    return exclusive_df.groupBy("doc_id").agg(count("*").alias("n_private"))


def build_shingle_sets(
    texts: DataFrame, shingle_size: int, threshold: JaccardThreshold
) -> DataFrame:
    """Build each row's sorted set of ``shingles`` and its ``size`` from ``doc_id``, ``text`` and ``n_private``.

    The array is left empty for rows that cannot match: those with too many exclusive shingles or a null id.
    """

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, doc_offsets in _iter_shingled_batches(batches, shingle_size):
            sizes = np.diff(doc_offsets)
            may_match = threshold.is_enough(
                sizes - batch["n_private"].to_numpy(), sizes
            )
            may_match &= batch["doc_id"].is_valid().to_numpy(False)
            shingles = to_list_array(
                hashes[np.repeat(may_match, sizes)].view(np.int64),
                offsets(sizes * may_match),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_private": batch["n_private"],
                    "size": sizes,
                    "shingles": shingles,
                }
            )

    return texts.mapInArrow(
        build_sets, "doc_id long, n_private long, size long, shingles array<long>"
    )


def _iter_shingled_batches(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each slice of rows with its distinct 64-bit shingle hashes per text and the offsets that delimit them."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            yield batch[row_slice], *_deduplicate_segments(
                *_hash_shingles(batch["text"][row_slice], shingle_size)
            )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    word_offsets = words.offsets.to_numpy()
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that one with fewer than shingle_size words still produces a single shingle.
    padded = np.insert(
        hash_words(words.values), np.repeat(word_offsets[1:], shingle_size - 1), 0
    )
    hashes = padded
    for shift in range(1, shingle_size):
        hashes = combine_hashes(hashes[:-1], padded[shift:])
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    doc_offsets = offsets(counts)
    return (
        hashes[
            np.arange(doc_offsets[-1])
            + np.repeat(
                (offsets(n_words + shingle_size - 1) - doc_offsets)[:-1], counts
            )
        ],
        doc_offsets,
    )


def _deduplicate_segments(
    hashes: np.ndarray, doc_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(doc_offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[doc_offsets] = True
    return hashes[is_first[:-1]], offsets(is_first[:-1])[doc_offsets]
