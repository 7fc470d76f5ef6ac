"""Helpers for vectorized processing of Arrow text columns as contiguous byte buffers."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")
MEGABYTE = 1 << 20
SLICE_ROWS = 4096

# Lowercases A-Z and maps ASCII whitespace to a space, the word delimiter.
LOWER_CASE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + "\t\n\v\f\r").encode(),
    (string.ascii_lowercase + " " * 5).encode(),
)

# The odd number nearest to 2^64 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MEGABYTE, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices of ``texts`` that bound task memory. A text larger than ``max_bytes`` gets its own slice."""
    return iter_slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes, max_rows)


def iter_slices_by_size(
    sizes: np.ndarray, max_bytes: int = MEGABYTE, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices as in :func:`iter_text_slices`, for arbitrary rows with the given byte sizes."""
    bounds = offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment as doubles. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=float)
    return sums


def to_byte_buffer(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate non-null texts, each wrapped in ``before`` and ``after``, and return the bytes and offsets."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    wrapped = pc.binary_join_element_wise(
        before, combined.cast(pa.binary()), after, b""
    )
    bounds = offsets(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2], np.uint8, bounds[-1]), bounds


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Wrap the segments of ``data`` in an Arrow binary array without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the segments of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte of ``data`` through the translation ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of space-delimited words. ``data`` must end with a space."""
    edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    return edges[::2], edges[1::2]


def split_words(texts: pa.Array, table: bytes = LOWER_CASE_TABLE) -> pa.ListArray:
    """Apply the byte translation ``table`` to each text, then split it on spaces."""
    data, bounds = to_byte_buffer(texts, after=b" ")
    data = translate(data, table)
    starts, ends = word_spans(data)
    return to_list_array(
        from_bytes(data[data != SPACE], offsets(ends - starts)),
        np.searchsorted(starts, bounds),
    )


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash for each word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of its next item. The result is order-sensitive."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += next_hashes
    return mixed
