"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., JACM 2006).

Only documents longer than a sequence are split. Each piece is then placed to minimize the sum, over all gap
sizes, of the squared number of open sequences with that gap (remaining capacity). This keeps many different
gap sizes available, so later pieces can find an exact fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cohortlab.llm.buffers import from_bytes, offsets, segment_ids
from cohortlab.llm.byte_level import build_word_encoder
from cohortlab.llm.corpus import select_id_and_text
from cohortlab.llm.pretokens import encode_blocks
from cohortlab.sources.scratch import materialize


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Null or empty text yields just ``end_id``, and
    special token strings are encoded as ordinary text. Rows with null ids and duplicate rows are processed normally.
    Empty input gives an empty result. A very long text needs about twenty times its size in memory.

    Args:
        tokenizer_path: path to a byte-level BPE file in ``tokenizers`` format; only read on the driver.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
        ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    build_word_encoder(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids in encode_blocks(
            batches, build_word_encoder(tokenizer_json)
        ):
            bounds = token_ids.offsets.to_numpy().astype(np.int64)
            ids_with_eos = np.insert(
                token_ids.values.to_numpy(), bounds[1:], end_id
            ).astype("<u4")
            n_full, remainder = np.divmod(np.diff(bounds), capacity)
            piece_bounds = offsets(n_full + 1)
            doc_index = segment_ids(piece_bounds)
            piece_index = np.arange(len(doc_index)) - piece_bounds[doc_index]
            first_length = remainder[doc_index] + 1
            length = np.where(piece_index == 0, first_length, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": first_length + piece_index * capacity - length,
                    "length": length,
                    "ids": from_bytes(
                        ids_with_eos.view(np.uint8),
                        offsets(length) * ids_with_eos.itemsize,
                    ),
                }
            )

    texts = select_id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 50_000
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding or replacing the ``sequence_id`` and ``offset`` columns.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; all columns are preserved.
    Pieces are hash-partitioned into shards of about ``shard_pieces``, so each shard has the corpus's length
    distribution and is packed independently. Token ids are not sent to the packing tasks. The layout does not
    depend on the input partitioning, since ties in length are broken by ``doc_id`` and ``piece``. Empty input
    gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = materialize(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("key")
        )
    )
    n_shards = rows.count() // shard_pieces + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "piece", "key")),
            ]
        )
        bin_ids, starts = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
        sequence_ids = bin_ids * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"key": shard["key"], "sequence_id": sequence_ids, "offset": starts}
        )

    lengths = rows.select("key", "row.doc_id", "row.piece", "row.length")
    shards = lengths.withColumn(
        "shard", pmod(xxhash64("doc_id", "piece"), lit(n_shards))
    ).groupBy("shard")
    layout = shards.applyInArrow(pack_shard, "key long, sequence_id long, offset long")
    return rows.join(layout.hint("shuffle_hash"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids``, ``doc_ids`` and ``offsets`` of its pieces.

    Memory per group is bounded by the sequence capacity. Null ids are preserved in ``doc_ids``, and a document is
    listed once per piece in the sequence. Other columns are ignored. Empty input gives an empty result.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins in the given order, and return each item's bin index and offset.

    Ties are broken by best fit. Opening a new bin is an option until the bin count reaches the lower bound
    implied by the total length; after that, a bin is opened only for an item that fits nowhere else.
    """
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Every length must be between 1 and {capacity}")
    min_bins = -(-int(lengths.sum()) // capacity)
    n_bins = 0
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a bin is removed from or added to each gap size. Excludes empty and full bins.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0

    placements = []
    for length in lengths.tolist():
        gap = length + int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        if gap == capacity:
            bins_by_gap[gap].append(n_bins)
            n_bins += 1
            remove_cost[capacity] = 0 if n_bins < min_bins else 4 * len(lengths)
        bin_id = bins_by_gap[gap].pop()
        bins_by_gap[gap - length].append(bin_id)
        placements.append((bin_id, capacity - gap))
        for changed_gap in (gap, gap - length):
            if 0 < changed_gap < capacity:
                count = len(bins_by_gap[changed_gap])
                remove_cost[changed_gap], add_cost[changed_gap] = (
                    1 - 2 * count if count else np.inf
                ), 1 + 2 * count
    bin_ids, starts = np.array(placements, np.int64).reshape(-1, 2).T
    return bin_ids, starts
