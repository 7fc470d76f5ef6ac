"""Pre-tokenization for byte-level BPE: split texts into words so that each distinct word is encoded only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex

from cohortlab.llm.buffers import (
    MEGABYTE,
    to_byte_buffer,
    to_list_array,
    from_bytes,
    iter_text_slices,
    translate,
)

# The split pattern of the GPT-2 family of byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Amount of text whose words are deduplicated and encoded together. Larger blocks repeat less work but use more memory.
BLOCK_BYTES = 12 * MEGABYTE

# Character class flags per byte. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_LETTER = 1
_OTHER_ASCII = 2
_SPACE = 4
_VISIBLE = 8
_BYTE_FLAGS = bytes(
    (0 if byte > 127 else _LETTER if chr(byte).isalpha() else _OTHER_ASCII)
    | _SPACE * (byte == 32)
    | _VISIBLE * (byte > 32 and byte not in b"\xc2\xe1\xe2\xe3")
    for byte in range(256)
)

WordEncoder = Callable[[pa.StringArray], pa.ListArray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_blocks(
    batches: Iterator[pa.RecordBatch], encode_words: WordEncoder
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Tokenize ``text`` with ``encode_words``, yielding the ``doc_id`` values and token ids of each slice of rows."""
    find_words = regex.compile(SPLIT_PATTERN).findall
    for batch in batches:
        for block in (
            batch[row_slice]
            for row_slice in iter_text_slices(batch["text"], BLOCK_BYTES, len(batch))
        ):
            chunks, bounds = _split_into_chunks(block["text"])
            unique_chunks = chunks.dictionary.view(pa.string()).to_numpy(False)
            chunk_words = pa.array(
                map(find_words, unique_chunks),
                pa.list_(pa.string()),
                size=len(unique_chunks),
            )
            words = chunk_words.values.dictionary_encode()
            chunk_token_ids = _gather_and_concat(
                encode_words(words.dictionary),
                words.indices,
                chunk_words.offsets.to_numpy(),
            )
            for row_slice in iter_text_slices(block["text"]):
                yield block["doc_id"][row_slice], _gather_and_concat(
                    chunk_token_ids,
                    chunks.indices,
                    bounds[row_slice.start : row_slice.stop + 1],
                )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries, so that the regex only runs on distinct chunks.

    Boundaries are detected from adjacent bytes: no match continues from an ASCII letter into an ASCII non-letter,
    and a space before a visible character always starts a new match.
    """
    data, bounds = to_byte_buffer(texts)
    flags = translate(data, _BYTE_FLAGS)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (flags[:-1] & _LETTER > 0) & (flags[1:] & _OTHER_ASCII > 0)
    is_boundary[:-2] |= (flags[:-1] & _SPACE > 0) & (flags[1:] & _VISIBLE > 0)
    is_boundary[bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    return from_bytes(data, chunk_bounds).dictionary_encode(), np.searchsorted(
        chunk_bounds, bounds
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` by ``indices`` and concatenate them within each segment delimited by ``bounds``."""
    gathered = lists.take(indices[bounds[0] : bounds[-1]])
    return to_list_array(
        gathered.values, gathered.offsets.to_numpy()[bounds - bounds[0]]
    )
