"""Document scoring for models whose parameter tables grow with the corpus and cannot be broadcast.

Documents are hash-partitioned into blocks. Each block's distinct keys are joined to the model table, and the
block is scored against the matching rows in a single task. The shuffles therefore carry a block's vocabulary
rather than its tokens, and even the most frequent key appears only once per block.

Spark reuses Python workers across tasks, and Arrow's memory pool retains freed memory. Every step releases it
to the OS; otherwise each idle worker would stay at its peak memory usage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce, wraps
from inspect import signature
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from cohortlab.llm.buffers import MEGABYTE, iter_text_slices
from cohortlab.llm.corpus import estimate_num_blocks, select_id_and_text, text_or_empty

BLOCK_BYTES = 32 * MEGABYTE
_SLICE_BYTES = 2 * MEGABYTE


class TableModel(NamedTuple):
    """A language model whose parameters are stored as rows of a Spark table.

    Attributes:
        table: the parameters. The first column is the join key. Column names must be unique across the models in use.
        keys: returns the lookup keys for a batch of texts.
        score: returns the result columns for a batch of texts, given the table rows that match their keys.
        schema: the names and types of the result columns.
    """

    table: DataFrame
    keys: Callable[[pa.Array], pa.Array]
    score: Callable[[pa.Array, pa.Table], dict[str, np.ndarray]]
    schema: str


def count_keys(
    docs: DataFrame,
    text_col: str,
    key_fn: Callable[[pa.Array], pa.Array],
    key_type: str,
) -> DataFrame:
    """Count the occurrences (``n``) of each ``key`` across all texts, pre-aggregating before the shuffle."""

    @_with_memory_release
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        counts = pa.chunked_array(
            [pc.value_counts(key_fn(texts)) for texts in _iter_slices(batch["text"])]
        )
        totals = (
            pa.Table.from_struct_array(counts)
            .group_by("values", False)
            .aggregate([("counts", "sum")])
        )
        return totals.select(["values", "counts_sum"]).rename_columns(["key", "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_batch(batch).to_batches()

    partial = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        count_partition, f"key {key_type}, n long"
    )
    return partial.groupBy("key").agg(F.sum("n").alias("n"))


def score_documents(
    docs: DataFrame,
    models: Sequence[TableModel],
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score the full text of each row, returning ``doc_id`` and every model's result columns.

    Null text is treated as empty. Null ids and duplicate rows are scored normally, and other columns are ignored.
    Empty input returns an empty result. Texts are never split or truncated, so a very long one uses dozens of times
    its size in memory.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    n_blocks = estimate_num_blocks(texts, block_bytes)
    # Use several partitions per block so that a task rarely gets more than one block.
    n_partitions = max(
        4 * n_blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartition(n_partitions, "block").groupBy("block")

    blocks = group_by_block(
        texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))
    )
    params_by_model = [
        _fetch_block_params(blocks, model.table, model.keys) for model in models
    ]
    all_params = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), params_by_model
    )
    scorers = [(model.table.columns, model.score) for model in models]

    @_with_memory_release
    def score_block(rows: pa.Table, block_params: pa.Table) -> pa.Table:
        result = {"doc_id": rows["doc_id"]}
        for param_cols, score_fn in scorers:
            model_params = (
                block_params.select(param_cols)
                .filter(block_params[param_cols[0]].is_valid())
                .combine_chunks()
            )
            slice_scores = [
                score_fn(texts, model_params) for texts in _iter_slices(rows["text"])
            ]
            result |= {
                name: np.concatenate([scores[name] for scores in slice_scores])
                for name in slice_scores[0]
            }
        return pa.table(result)

    schema = ", ".join(["doc_id long", *(model.schema for model in models)])
    return blocks.cogroup(group_by_block(all_params)).applyInArrow(score_block, schema)


def _fetch_block_params(
    blocks: GroupedData, table: DataFrame, key_fn: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Join the distinct keys of each ``block`` to ``table`` to fetch the parameter rows it needs."""
    key_col, key_type = table.dtypes[0]

    @_with_memory_release
    def extract_keys(rows: pa.Table) -> pa.Table:
        distinct_keys = pc.unique(
            pa.chunked_array(
                [pc.unique(key_fn(texts)) for texts in _iter_slices(rows["text"])]
            )
        )
        return pa.table(
            {
                "block": pa.repeat(rows["block"][0], len(distinct_keys)),
                key_col: distinct_keys,
            }
        )

    return blocks.applyInArrow(extract_keys, f"block long, {key_col} {key_type}").join(
        table.hint("merge"), key_col
    )


def _iter_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    for row_slice in iter_text_slices(texts, _SLICE_BYTES, len(texts)):
        yield texts[row_slice]
        pa.default_memory_pool().release_unused()


def _with_memory_release(work: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap ``work`` to release unused Arrow memory to the OS after each call."""

    @wraps(work)
    def wrapper(*tables: pa.Table | pa.RecordBatch) -> pa.Table:
        result = work(*tables)
        pa.default_memory_pool().release_unused()
        return result

    # Spark counts a function's parameters to decide whether to pass the grouping key.
    wrapper.__signature__ = signature(work)
    return wrapper
