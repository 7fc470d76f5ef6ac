"""A pretrained byte-level language model: prediction by partial matching, with escape method C (Moffat, 1990).

Each byte is predicted from the longest context seen in training. If that context has T occurrences and D
distinct successors, a successor seen n times has probability n / (T + D), and the remaining D / (T + D) is the
probability of escaping to the next shorter context, where those successors are excluded. Escaping from the
empty context falls back to a uniform distribution over whichever of the 256 bytes are not excluded.

The context trie is a Spark table with one row per node, counted over all training texts without pruning. A
node's key is a leading 1 bit followed by its bytes, so a shift gives its parent and a mask its shorter context.
A context's exclusion set does not depend on the next byte, so each node stores a single factor that combines
its escape probability with the exclusion renormalization.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, log10, shiftright, struct

from cohortlab.llm.buffers import to_byte_buffer, segment_sums, split_words
from cohortlab.llm.scoring import TableModel, count_keys
from cohortlab.sources.scratch import materialize

# A 64-bit key must fit the leading bit, this many context bytes, and the predicted byte.
MAX_ORDER = 6

_ALPHABET_SIZE = 256
# The only whitespace in normalized text is the space, so these two bytes are safe as start and end markers.
_START, _END = b"\r", b"\n"
_START_PADDING = _START * 7


def fit_ppm_model(
    docs: DataFrame, order: int = 4, text_col: str = "text"
) -> TableModel:
    """Fit a PPM model by counting all contexts of up to ``order`` bytes. Duplicate rows are counted each time.

    Texts are normalized by lowercasing ASCII letters, joining words with single spaces and appending an end symbol;
    null text is just the end symbol. With ``score_documents`` the model outputs ``score``, the log10 probability of
    the text, and ``bits_per_byte``, its code length per symbol. With no training data, every symbol costs eight bits.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")

    def suffix_key(length: int) -> Column:
        return col("key").bitwiseAND(256**length - 1).bitwiseOR(256**length)

    ngram_counts = count_keys(
        docs, text_col, lambda texts: _context_windows(texts, order)[0], "long"
    )
    suffixes = array(
        *(
            struct(suffix_key(n + 1).alias("node"), suffix_key(n).alias("shorter"))
            for n in range(order + 1)
        )
    )
    edges = (
        ngram_counts.select(inline(suffixes), "n")
        .groupBy("node", "shorter")
        .agg(F.sum("n").alias("n"))
    )
    context = shiftright("node", 8)
    edges = materialize(
        edges.withColumn("mass", F.sum(col("n") + 1).over(Window.partitionBy(context)))
    )

    lower_order = edges.selectExpr(
        "node AS shorter", "n AS excluded", "mass AS shorter_mass"
    )
    joined = edges.join(lower_order.hint("merge"), "shorter", "left").fillna(
        {"excluded": 1, "shorter_mass": _ALPHABET_SIZE}
    )
    escape_prob = count("*") / F.max("mass")
    exclusion_factor = F.max("shorter_mass") / (
        F.max("shorter_mass") - F.sum("excluded")
    )
    contexts = joined.groupBy(context.alias("node")).agg(
        log10(escape_prob * exclusion_factor).alias("log_escape")
    )
    successors = edges.select("node", log10(col("n") / col("mass")).alias("log_chance"))
    return build_ppm_model(
        materialize(successors.join(contexts, "node", "full")), order
    )


def build_ppm_model(trie: DataFrame, order: int) -> TableModel:
    """Build a model from the ``table`` of a fitted model of the same order, which may be reloaded from storage."""

    def extract_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            _trie_node_keys(
                pc.unique(_context_windows(texts, order)[0]).to_numpy(), order
            ).ravel()
        )

    def score(texts: pa.Array, lookup_table: pa.Table) -> dict[str, np.ndarray]:
        windows, bounds = _context_windows(texts, order)
        encoded = windows.dictionary_encode()
        nodes = _trie_node_keys(encoded.dictionary.to_numpy(), order)
        indices = pc.index_in(nodes.ravel(), lookup_table["node"])
        log_probs = (
            lookup_table["log_chance"]
            .take(indices[: nodes[0].size])
            .to_numpy()
            .reshape(nodes[0].shape)
        )
        log_escapes = (
            lookup_table["log_escape"]
            .take(indices[nodes[0].size :])
            .fill_null(0)
            .to_numpy()
            .reshape(nodes[1].shape)
        )

        window_scores = np.full(len(encoded.dictionary), -np.log10(_ALPHABET_SIZE))
        for log_prob, log_escape in zip(log_probs, log_escapes):
            window_scores = np.where(
                np.isnan(log_prob), log_escape + window_scores, log_prob
            )
        totals = segment_sums(window_scores.take(encoded.indices.to_numpy()), bounds)
        return {
            "score": totals,
            "bits_per_byte": -totals / np.log10(2) / np.diff(bounds),
        }

    table = trie.select("node", "log_chance", "log_escape")
    return TableModel(table, extract_keys, score, "score double, bits_per_byte double")


def _context_windows(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each symbol and its ``order`` preceding bytes into one integer, and return these with per-text offsets."""
    data, bounds = to_byte_buffer(
        pc.binary_join(split_words(texts), b" "), before=_START_PADDING, after=_END
    )
    windows = np.ndarray(len(data) - len(_START_PADDING), ">i8", data, strides=1) & (
        256 ** (order + 1) - 1
    )
    return pa.array(windows[data[len(_START_PADDING) :] != ord(_START)]), bounds - len(
        _START_PADDING
    ) * np.arange(len(bounds))


def _trie_node_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Return the keys of each window's suffixes, shortest first, and their contexts; shape (2, order + 1, windows)."""
    leading_bits = 256 ** np.arange(1, order + 2)[:, None]
    suffixes = windows & (leading_bits - 1) | leading_bits
    return np.stack([suffixes, suffixes >> 8])
