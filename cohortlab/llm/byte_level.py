"""Per-word encoding with a byte-level vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlab.llm.buffers import to_byte_buffer, to_list_array
from cohortlab.llm.pretokens import WordEncoder

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = np.array(
    [
        256 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
        for b in range(256)
    ],
    "<u2",
)


def build_word_encoder(tokenizer_json: str) -> WordEncoder:
    """Build a function that maps pre-tokenized words to token ids, using the tokenizer in ``tokenizer_json``."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    splitter = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize
    has_standard_split = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    if tokenizer.normalizer is not None or not has_standard_split:
        raise ValueError(
            "The tokenizer must be byte-level with the standard split, no normalizer and no added space"
        )

    def encode(words: pa.StringArray) -> pa.ListArray:
        data, bounds = to_byte_buffer(words)
        mapped_text = BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        word_offsets = bounds.tolist()
        ids, token_offsets = [], [0]
        for start, stop in zip(word_offsets, word_offsets[1:]):
            ids += [token.id for token in tokenize(mapped_text[start:stop])]
            token_offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(token_offsets))

    return encode
