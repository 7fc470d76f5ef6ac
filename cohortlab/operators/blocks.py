"""Helpers for processing row blocks with NumPy inside Spark tasks, for computations that SQL expressions suit poorly."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import quoted

_PACKED_COL = "packed_rows"


def select_with_positional_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and alias them by position, because ``mapInArrow`` cannot handle dots in names."""
    return df.selectExpr(
        *(f"{quoted(name)} AS c{position}" for position, name in enumerate(columns))
    )


def batch_to_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str] | None = None
) -> np.ndarray:
    """Convert numeric columns (all by default) to a matrix of doubles with one row per input row."""
    names = batch.column_names if columns is None else columns
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in names], dtype=float
    ).T


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def group_by_label(
    labels: np.ndarray, items: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group items by label, preserving their order within each group."""
    order = np.argsort(labels, kind="stable")
    unique_labels, offsets = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(items[order], offsets[1:]))


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single binary value, for blocks that tasks process repeatedly."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def unpack_arrays(value: pa.BinaryScalar) -> Iterator[np.ndarray]:
    """Lazily deserialize the arrays written by :func:`pack_arrays`, copying each only once."""
    reader = pa.BufferReader(value.as_buffer())
    while reader.tell() < reader.size():
        np.lib.format.read_magic(reader)
        shape, fortran_order, dtype = np.lib.format.read_array_header_1_0(reader)
        values = np.frombuffer(
            reader.read_buffer(math.prod(shape) * dtype.itemsize), dtype
        )
        yield values.copy().reshape(shape, order="F" if fortran_order else "C")


def pack_rows(df: DataFrame) -> DataFrame:
    """Serialize a numeric DataFrame into matrix blocks. Caching this form avoids per-row conversion to NumPy."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({_PACKED_COL: [pack_arrays(batch_to_matrix(batch))]})
            for batch in batches
        )

    return df.mapInArrow(pack_partition, f"{_PACKED_COL} binary")


def iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a numeric partition's row blocks as matrices, whether or not :func:`pack_rows` has serialized them."""
    for batch in batches:
        if batch.column_names == [_PACKED_COL]:
            yield from (
                matrix
                for packed in batch[_PACKED_COL]
                for matrix in unpack_arrays(packed)
            )
        else:
            yield batch_to_matrix(batch)


def sum_blocks(
    df: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``block_fn`` to each row block of a numeric DataFrame and sum the resulting arrays.

    Each task computes a partial sum and Spark aggregates them, so only one array is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            map(block_fn, iter_matrices(batches)), np.zeros(shape)
        ).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"slot": nonzero_indices, "amount": partial_sum[nonzero_indices]}
        )

    sums_df = (
        df.mapInArrow(sum_partition, "slot bigint, amount double")
        .groupBy("slot")
        .agg(F.sum("amount"))
    )
    result = np.zeros(shape)
    for index, total in sums_df.collect():
        result.flat[index] = total
    return result
