"""Conversation tokenization for fine-tuning, with an offset-aligned loss mask.

Each conversation is rendered as one string and encoded once, so its tokens match those seen at inference time.
The encoder returns each token's offsets in that string. Turns and tokens are both sorted, so two binary searches
find the tokens of a turn. Markers are special tokens, so no token crosses a turn boundary.

For the same reason, splitting a conversation between turns does not change its tokens. Conversations that are
too large for one task are split this way into parts that are formatted in parallel.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import AddedToken, Tokenizer

from cohortlab.functions.columns import column
from cohortlab.llm.buffers import (
    MEGABYTE,
    to_list_array,
    offsets,
    segment_ids,
    iter_slices_by_size,
    iter_text_slices,
)
from cohortlab.llm.chat_template import ChatTemplate, Turn
from cohortlab.llm.corpus import text_or_empty
from cohortlab.llm.token_spans import SpanEncoder
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.running import running_totals
from cohortlab.sources.scratch import materialize

# Conversations larger than this are split into parts of roughly this size.
PART_BYTES = MEGABYTE

# Per-turn overhead added to the role and text size, so a byte limit also bounds the number of turns.
_TURN_BYTES = 64
# Size of each encoding batch. Larger batches deduplicate more words but use more memory.
_ENCODED_BYTES = 4 * MEGABYTE

_TURN_ORDER = ["turn", "role", "text", "learned"]
_PART_FIELDS = {"conv_id": pa.int64(), "part": pa.int64(), "is_whole": pa.bool_()}
_SPAN_TYPE = pa.struct(
    {"role": pa.string()}
    | dict.fromkeys(["start", "end", "first_token", "end_token"], pa.int32())
)
_ENCODED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(_SPAN_TYPE),
        "ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_DECODED_SCHEMA = pa.schema(
    {"turns": _TURNS_TYPE, "loss_text": pa.string(), "formatted_chars": pa.int64()}
)
_DIGEST_SCHEMA = pa.schema(
    (name, pa.string() if name.endswith("sha256") else pa.int64())
    for name in (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
)


class ChatFormatter:
    """Renders and tokenizes conversations. The template's markers are appended to the tokenizer's vocabulary.

    Args:
        tokenizer_path: path to a ``tokenizers`` file, needed only on the driver. Its special tokens are escaped
            like the markers. :meth:`read_back` is exact for lossless tokenizers, such as byte-level ones.
        loss_roles: the roles whose text contributes to the loss.
        learn_turn_end: also include the end marker of those turns in the loss.
    """

    def __init__(
        self,
        tokenizer_path: str,
        template: ChatTemplate | None = None,
        loss_roles: Sequence[str] = ("assistant",),
        learn_turn_end: bool = False,
    ):
        tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
        special_tokens = [
            token.content
            for token in tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        template = template or ChatTemplate()
        self.template = replace(
            template, reserved=(*template.reserved, *special_tokens)
        )
        tokenizer.add_special_tokens(
            [AddedToken(marker, normalized=False) for marker in template.markers]
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the post-processor, which may trim the offsets of tokens containing spaces.
        tokenizer.post_processor = None
        self._definition = tokenizer.to_str()
        self._loss_roles = set(loss_roles)
        self._learn_turn_end = learn_turn_end

    def tokenizer(self) -> Tokenizer:
        """Return the tokenizer with the markers added. The trained model must use this tokenizer too."""
        return Tokenizer.from_str(self._definition)

    def format(
        self,
        turns: DataFrame,
        id_col: str = "conv_id",
        turn_col: str = "turn",
        role_col: str = "role",
        text_col: str = "text",
        learn_col: str | None = None,
    ) -> DataFrame:
        """Aggregate turns into one tokenized row per conversation, or per part if it exceeds ``PART_BYTES``.

        Turns are sorted by ``turn_col``, nulls last, with ties broken by role and text. Duplicate rows are kept as
        separate turns. Null roles and texts become empty strings, and rows with a null id form one conversation.
        A single turn is never split, and a very long one needs up to two hundred times its size in memory.
        Other columns are ignored, and empty input gives an empty result.

        Args:
            learn_col: a boolean column. When false, such as for a poorly rated response, the turn is kept as
                context but excluded from the loss. Null is treated as true.

        Returns:
            ``conv_id``; ``part``, which increases within a conversation; ``is_whole``, true if it was not split; the
            rendered ``text``; its token ``ids`` and ``loss_mask``; and ``spans`` with each turn's ``role`` and the
            half-open ranges of its text: ``start`` to ``end`` in code points, and ``first_token`` to ``end_token``.
        """
        encoder = SpanEncoder(self._definition)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in (
                    batch[chunk]
                    for chunk in iter_slices_by_size(
                        batch["bytes"].to_numpy(), _ENCODED_BYTES
                    )
                ):
                    conversations = map(
                        zip, rows["roles"].to_pylist(), rows["texts"].to_pylist()
                    )
                    is_loss_turn = (
                        rows["learned"].flatten().to_numpy(zero_copy_only=False)
                    )
                    encoded = self._encode(
                        encoder, list(map(list, conversations)), is_loss_turn
                    )
                    yield pa.record_batch(
                        {name: rows[name] for name in _PART_FIELDS} | encoded
                    )

        is_loss_enabled = (
            lit(True) if learn_col is None else ~column(learn_col).eqNullSafe(False)
        )
        turns_df = turns.select(
            column(id_col).cast("long").alias("conv_id"),
            struct(
                column(turn_col).isNull().alias("is_last"),
                column(turn_col).alias("number"),
            ).alias("turn"),
            text_or_empty(role_col).alias("role"),
            text_or_empty(text_col).alias("text"),
            (text_or_empty(role_col).isin(self._loss_roles) & is_loss_enabled).alias(
                "learned"
            ),
        )
        sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")
        df = (
            _assign_parts(turns_df)
            .groupBy(*_PART_FIELDS)
            .agg(sorted_turns, F.sum("bytes").alias("bytes"))
        )
        df = df.selectExpr(
            *_PART_FIELDS,
            "bytes",
            "turns.role AS roles",
            "turns.text AS texts",
            "turns.learned",
        )
        return df.mapInArrow(
            encode_partition,
            from_arrow_schema(pa.schema([*_PART_FIELDS.items(), *_ENCODED_SCHEMA])),
        )

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Decode the output of :meth:`format` using only each row's text, token ids and loss mask.

        Returns ``conv_id``, ``part`` and ``is_whole``, the parsed ``turns`` with their ``role`` and ``text``, the
        unescaped ``loss_text`` decoded from the ids the mask selects, and the text length as ``formatted_chars``.
        """

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizer = None
            for batch in batches:
                tokenizer = tokenizer or self.tokenizer()
                for rows in (batch[chunk] for chunk in iter_text_slices(batch["text"])):
                    loss_texts = (
                        self.template.unescape(tokenizer.decode(ids))
                        for ids in _iter_loss_token_ids(rows)
                    )
                    texts = rows["text"].to_pylist()
                    yield _build_output_batch(
                        rows,
                        zip(
                            map(self.template.parse, texts), loss_texts, map(len, texts)
                        ),
                        _DECODED_SCHEMA,
                    )

        df = formatted_df.select(*_PART_FIELDS, "text", "ids", "loss_mask")
        return df.mapInArrow(
            decode_partition,
            from_arrow_schema(pa.schema([*_PART_FIELDS.items(), *_DECODED_SCHEMA])),
        )

    def _encode(
        self,
        encoder: SpanEncoder,
        conversations: list[list[Turn]],
        is_loss_turn: np.ndarray,
    ) -> dict[str, pa.Array]:
        texts, char_spans = zip(*map(self.template.render, conversations))
        tokens = encoder.encode(texts)
        turn_bounds = offsets(list(map(len, conversations)))
        roles = [role for turns in conversations for role, _ in turns]
        conv_indices = segment_ids(turn_bounds)
        char_offsets = np.array([span for spans in char_spans for span in spans]).T
        first_token, end_token = tokens.within(
            *(char_offsets + offsets(list(map(len, texts)))[conv_indices])
        )

        mask = np.zeros(len(tokens.ids), bool)
        for start, stop in zip(
            first_token[is_loss_turn].tolist(), end_token[is_loss_turn].tolist()
        ):
            mask[start : stop + self._learn_turn_end] = True
        span_bounds = np.vstack(
            [char_offsets, (first_token, end_token) - tokens.bounds[conv_indices]]
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [pa.array(roles), *map(pa.array, span_bounds)], fields=list(_SPAN_TYPE)
        )
        return {
            "text": pa.array(texts),
            "spans": to_list_array(spans, turn_bounds),
            "ids": to_list_array(tokens.ids, tokens.bounds),
            "loss_mask": to_list_array(mask, tokens.bounds),
        }


def digest_conversations(decoded_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of :meth:`ChatFormatter.read_back` output, to reconcile with the source.

    Returns ``n_turns``; ``turns_sha256`` over each turn's role and text, each followed by a newline; ``loss_chars``
    (in code points) and ``loss_sha256`` of the loss text; and ``formatted_chars``. Hashing is sequential, so the
    parts of a split conversation are streamed in order through one task, which holds only a few at a time.
    """
    lines = flatten(transform("turns", lambda turn: array(turn["role"], turn["text"])))
    texts = {
        "turns": concat(array_join(lines, "\n"), lit("\n")),
        "loss": col("loss_text"),
    }
    parts_df = materialize(
        decoded_df.select(
            *_PART_FIELDS,
            size("turns").cast("long").alias("n_turns"),
            length("loss_text").cast("long").alias("loss_chars"),
            "formatted_chars",
            *(sha2(text, 256).alias(f"{name}_sha256") for name, text in texts.items()),
            *(when(~col("is_whole"), text).alias(name) for name, text in texts.items()),
        )
    )
    unsplit_df = parts_df.where("is_whole").select(*_DIGEST_SCHEMA.names)
    split_df = (
        parts_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_df.union(
        split_df.mapInArrow(_digest_parts, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = Counter()
        for part in conv_parts:
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss"].encode())
            counts.update(
                {
                    name: part[name]
                    for name in ("n_turns", "loss_chars", "formatted_chars")
                }
            )
        digests = {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }
        yield pa.RecordBatch.from_pylist([digests], _DIGEST_SCHEMA)


def _assign_parts(turns: DataFrame) -> DataFrame:
    """Add ``bytes``, ``part`` and ``is_whole``, splitting long conversations by a range-partitioned running total."""
    turns = turns.withColumn(
        "bytes", octet_length("text").cast("long") + octet_length("role") + _TURN_BYTES
    )
    sizes_df = turns.groupBy("conv_id").agg(F.sum("bytes").alias("bytes"))
    long_ids_df = materialize(
        sizes_df.where(col("bytes") > PART_BYTES).select("conv_id")
    )
    unsplit_cols = {"part": lit(0).cast("long"), "is_whole": lit(True)}
    if not long_ids_df.count():
        return turns.withColumns(unsplit_cols)
    short_df, long_df = (
        join_lookup(turns, long_ids_df, ["conv_id"], how, True)
        for how in ("left_anti", "left_semi")
    )
    # A unique tiebreaker lets duplicate rows be spread across range partitions.
    numbered_df = materialize(long_df.withColumn("copy", monotonically_increasing_id()))
    totals_df = running_totals(
        numbered_df, ["conv_id"], [*_TURN_ORDER, "copy"], {"until": col("bytes")}
    )
    split_df = totals_df.select(
        *turns.columns, expr(f"(until - bytes) div {PART_BYTES}"), lit(False)
    )
    return short_df.withColumns(unsplit_cols).union(split_df)


def _iter_loss_token_ids(rows: pa.RecordBatch) -> Iterator[list[int]]:
    mask = rows["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    bounds = offsets(mask)[offsets(pc.list_value_length(rows["ids"]).to_numpy())]
    return (
        ids.tolist()
        for ids in np.split(rows["ids"].flatten().to_numpy()[mask], bounds[1:-1])
    )


def _build_output_batch(
    rows: pa.RecordBatch, values: Iterable[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    """Combine the ``_PART_FIELDS`` columns of ``rows`` with ``values``, one tuple per row matching ``schema``."""
    new_columns = {
        field.name: pa.array(entries, field.type)
        for field, entries in zip(schema, zip(*values))
    }
    return pa.record_batch({name: rows[name] for name in _PART_FIELDS} | new_columns)
