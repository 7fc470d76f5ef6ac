"""Hashed n-gram counts of texts, as sparse rows for linear models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortlab.llm.buffers import (
    MEGABYTE,
    SLICE_ROWS,
    SPACE,
    offsets,
    segment_ids,
    segment_sums,
    iter_text_slices,
)

# The row index within a slice and the feature index are packed into one 32-bit sort key.
MAX_HASH_BITS = 32 - (SLICE_ROWS - 1).bit_length()

# Prepended to every text, so that n-grams of up to four bytes never span two texts.
PADDING = b"   "

# The odd number nearest to 2^32 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)

# Occurrences of one feature type, as parallel arrays of row indices and 32-bit codes.
Occurrences = tuple[np.ndarray, np.ndarray]


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix with uint32 column indices and float32 values."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return segment_sums(weights.take(self.columns) * self.values, self.bounds)

    def unit_length(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same sparsity pattern and ``values`` L2-normalized per row. Zero rows stay zero."""
        norms = np.sqrt(segment_sums(values * values, self.bounds)).astype(np.float32)
        return self._replace(
            values=values
            / np.repeat(np.where(norms > 0, norms, 1), np.diff(self.bounds))
        )

    def select(self, row_mask: np.ndarray) -> SparseRows:
        """Return the rows where ``row_mask`` is true."""
        lengths = np.diff(self.bounds)
        entry_mask = np.repeat(row_mask, lengths)
        return SparseRows(
            offsets(lengths[row_mask]),
            self.columns[entry_mask],
            self.values[entry_mask],
        )


def byte_ngrams(
    data: np.ndarray, bounds: np.ndarray, lengths: Iterable[int]
) -> Iterator[Occurrences]:
    """Extract n-grams of the given lengths (1 to 4 bytes) at every position. Texts must start with ``PADDING``."""
    padded = np.append(data, np.full(len(PADDING), SPACE, np.uint8))
    windows = np.ndarray(len(data), "<u4", padded, strides=1).copy()
    rows = segment_ids(bounds)
    return ((rows, windows & np.uint32(256**length - 1)) for length in lengths)


def count_features(
    feature_groups: Iterable[Occurrences], n_rows: int, bits: int
) -> SparseRows:
    """Hash features into ``2 ** bits`` buckets and count their occurrences in each row of a slice."""
    if not 0 < bits <= MAX_HASH_BITS:
        raise ValueError(f"bits must be between 1 and {MAX_HASH_BITS}")
    keys = []
    for group_id, (rows, codes) in enumerate(feature_groups):
        hashes = codes.astype(np.uint32, copy=False) * _HASH_MULTIPLIER + np.uint32(
            group_id
        )
        hashes ^= hashes >> 15
        hashes *= _HASH_MULTIPLIER
        keys.append(rows.astype(np.uint32) << bits | hashes >> (32 - bits))
    sorted_keys = np.sort(np.concatenate(keys))
    run_bounds = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])
    )
    unique_keys = sorted_keys[run_bounds[:-1]]
    bounds = np.append(
        np.searchsorted(unique_keys, np.arange(n_rows, dtype=np.uint32) << bits),
        len(unique_keys),
    )
    return SparseRows(
        bounds,
        unique_keys & np.uint32(2**bits - 1),
        np.diff(run_bounds).astype(np.float32),
    )


def featurize_slices(
    texts: pa.Array, featurize: Callable[[pa.Array], SparseRows]
) -> Iterator[SparseRows]:
    """Lazily apply ``featurize`` to a training sample in small slices."""
    return (
        featurize(texts[row_slice])
        for row_slice in iter_text_slices(texts, MEGABYTE // 8)
    )


def stack_sparse_rows(matrices: Iterable[SparseRows]) -> SparseRows:
    """Stack sparse matrices vertically. The buffers grow in place to avoid holding two copies of the data."""
    lengths = []
    columns = bytearray()
    values = bytearray()
    for matrix in matrices:
        lengths.append(np.diff(matrix.bounds))
        columns += matrix.columns.data
        values += matrix.values.data
    bounds = offsets(np.concatenate(lengths))
    return SparseRows(
        bounds, np.frombuffer(columns, np.uint32), np.frombuffer(values, np.float32)
    )
