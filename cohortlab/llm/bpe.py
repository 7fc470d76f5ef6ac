"""Vectorized byte-level BPE that applies merges to a whole block of the corpus at once.

The distinct words of a block are stored as one linked list of tokens, with an inverted index from each
mergeable pair to its positions. Merges are applied in rank order, each at all of its positions at once,
and only the two pairs adjacent to a merged position are looked up and reindexed. Blocks are independent,
so encoding needs no shuffle and a failed task can simply be retried.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cohortlab.llm.buffers import to_byte_buffer, to_list_array
from cohortlab.llm.corpus import select_id_and_text
from cohortlab.llm.pretokens import encode_blocks

# Sentinel for word boundaries, positions removed by a merge, and pairs that have no merge.
_NONE = -1


class BytePairCodec:
    """Encoder and decoder for a trained BPE vocabulary. A token's id is its rank."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._results = np.array(
            [*merges, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairCodec:
        """Load a file with one base64-encoded token and its rank per line. Only the driver needs the file."""
        fields = Path(path).read_bytes().split()
        tokens = {
            int(rank): base64.b64decode(token)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Tokenize the full text of each row, returning ``doc_id`` and the token ``ids``.

        Null and empty texts produce no ids. Special-token strings are encoded as ordinary text.
        Null ids and duplicate rows are preserved, and other columns are ignored. Empty input gives
        an empty result. A very long text needs about twenty times its size in memory.
        """

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, ids in encode_blocks(batches, self._replay):
                yield pa.record_batch({"doc_id": doc_ids, "ids": ids})

        return select_id_and_text(docs, id_col, text_col).mapInArrow(
            encode_partition, "doc_id long, ids array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token id arrays to bytes. A null array or element gives null; an unknown id raises an error."""

        @arrow_udf("binary")
        def decoded(id_lists: pa.Array) -> pa.Array:
            return self._decode(id_lists)

        return decoded(ids)

    def round_trip(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Encode as in :meth:`encode` and add ``decoded`` in the same task, avoiding a second transfer to Python."""

        def round_trip_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, ids in encode_blocks(batches, self._replay):
                yield pa.record_batch(
                    {"doc_id": doc_ids, "ids": ids, "decoded": self._decode(ids)}
                )

        texts_df = select_id_and_text(docs, id_col, text_col)
        return texts_df.mapInArrow(
            round_trip_partition, "doc_id long, ids array<int>, decoded binary"
        )

    def _decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        joined = pc.binary_join(
            to_list_array(self._tokens.take(ids.values), ids.offsets.to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token id for each pair, or ``_NONE`` if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._results[indices], _NONE
        ).astype(np.int32)

    def _replay(self, words: pa.StringArray) -> pa.ListArray:
        """Apply the merges in rank order and return the token ids of each word."""
        data, bounds = to_byte_buffer(words)
        tokens = np.insert(self._byte_ids[data], bounds, _NONE)
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        merge_ranks = self._merged(tokens, np.roll(tokens, -1))
        index = _PairIndex()
        index.add(merge_ranks, positions)

        for rank, candidates in index.in_rank_order():
            left = _select_non_overlapping(
                np.sort(candidates[merge_ranks[candidates] == rank]), next_pos
            )
            right = next_pos[left]
            tokens[left], tokens[right], merge_ranks[right] = rank, _NONE, _NONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            neighbours = prev_pos[left]
            affected = np.concatenate(
                [left, neighbours[neighbours != np.roll(left, 1)]]
            )
            merge_ranks[affected] = self._merged(
                tokens[affected], tokens[next_pos[affected]]
            )
            index.add(merge_ranks[affected], affected)

        remaining = np.flatnonzero(tokens != _NONE)
        return to_list_array(
            tokens[remaining],
            np.searchsorted(remaining, bounds + np.arange(len(bounds))),
        )


class _PairIndex:
    """Inverted index from merge rank to pair positions. Stale entries are not removed, so callers must skip them."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = ranks != _NONE
        entries = np.sort(
            ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        )
        ranks = (entries >> 32).astype(np.int32)
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=_NONE)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:stop])

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop each rank with its positions, lowest first, including ranks added during iteration."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            yield rank, np.concatenate(self._positions.pop(rank))


def _select_non_overlapping(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Filter sorted pair positions, keeping the first and every other one in overlapping runs such as ``aaaa``."""
    overlaps = next_pos[left[:-1]] == left[1:]
    if not overlaps.any():
        return left
    indices = np.arange(len(left))
    run_starts = np.maximum.accumulate(
        np.where(np.concatenate([[False], overlaps]), 0, indices)
    )
    return left[(indices - run_starts) % 2 == 0]
