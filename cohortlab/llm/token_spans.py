"""Batch tokenization with code point offsets for every token.

Tokenizers spend most of their time tracking per-character offsets. Plain byte-level tokens cover the text
contiguously, so their offsets are cumulative sums of token lengths and each distinct word only needs to be encoded
once. Other tokenizers fall back to their native offset tracking. Both paths match the tokenizer's own output.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlab.llm.buffers import offsets
from cohortlab.llm.byte_level import BYTE_TO_UNICODE, build_word_encoder
from cohortlab.llm.pretokens import WordEncoder, encode_blocks


class TokenSpans(NamedTuple):
    """Tokens of concatenated texts: token ``ids``, text boundaries (``bounds``) and code point offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def within(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map code point spans to half-open token index ranges, using two binary searches per span."""
        first_token = np.searchsorted(self.ends, starts, side="right")
        return first_token, np.maximum(first_token, np.searchsorted(self.starts, ends))


class SpanEncoder:
    """Encodes texts without adding special tokens. Tasks load the tokenizer lazily from ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.tiles_texts = _is_plain_byte_level(config)
        if self.tiles_texts:
            self._lengths, self._starts_inside = _compute_token_char_stats(
                config["model"]["vocab"], self._added
            )

    def encode(self, texts: Sequence[str]) -> TokenSpans:
        """Tokenize a non-empty batch of texts. A token containing part of a character spans the whole character."""
        return self._by_words(texts) if self.tiles_texts else self._one_by_one(texts)

    def _one_by_one(self, texts: Sequence[str]) -> TokenSpans:
        ids, spans = [], []
        for text, start in zip(texts, offsets(list(map(len, texts)))):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.int32))
            spans.append(np.array(encoding.offsets, np.int64).reshape(-1, 2) + start)
        return TokenSpans(
            np.concatenate(ids), offsets(list(map(len, ids))), *np.concatenate(spans).T
        )

    def _by_words(self, texts: Sequence[str]) -> TokenSpans:
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._added, key=len, reverse=True)))})"
        )
        split_texts = list(map(added_pattern.split, texts))
        # Each plain-text segment is followed by an added token or by the end of the text (sentinel -1).
        segments = pa.array(
            [segment for parts in split_texts for segment in parts[::2]], pa.string()
        )
        next_ids = np.array(
            [
                self._added.get(token, -1)
                for parts in split_texts
                for token in (*parts[1::2], None)
            ]
        )

        batch = pa.record_batch({"doc_id": pa.nulls(len(segments)), "text": segments})
        segment_tokens = pa.concat_arrays(
            [ids for _, ids in encode_blocks(iter([batch]), self._encode_words)]
        )
        segment_ends = segment_tokens.offsets.to_numpy()[1:]
        is_added = next_ids >= 0
        ids = np.insert(
            segment_tokens.flatten().to_numpy(),
            segment_ends[is_added],
            next_ids[is_added],
        )
        bounds = np.append(0, (segment_ends + np.cumsum(is_added))[~is_added])
        char_offsets = offsets(self._lengths[ids])
        return TokenSpans(
            ids, bounds, char_offsets[:-1] - self._starts_inside[ids], char_offsets[1:]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _encode_words(self) -> WordEncoder:
        return build_word_encoder(self._definition)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with the default split regex, no normalization and only exact-match added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and bool(added_tokens)
        and not any(
            token[key]
            for token in added_tokens
            for key in ("lstrip", "rstrip", "single_word", "normalized")
        )
    )


def _compute_token_char_stats(
    vocab: dict[str, int], added_vocab: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per token ID, the number of characters starting in the token and whether it starts mid-character."""
    continuation_bytes = dict.fromkeys(BYTE_TO_UNICODE[0x80:0xC0].tolist())
    lengths, starts_inside = np.zeros(
        (2, max(*vocab.values(), *added_vocab.values()) + 1), np.int32
    )
    lengths[list(vocab.values())] = [
        len(token.translate(continuation_bytes)) for token in vocab
    ]
    starts_inside[list(vocab.values())] = [
        ord(token[0]) in continuation_bytes for token in vocab
    ]
    lengths[list(added_vocab.values())], starts_inside[list(added_vocab.values())] = (
        list(map(len, added_vocab)),
        False,
    )
    return lengths, starts_inside
