"""A smoothed unigram language model, used as a baseline for stronger models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from cohortlab.llm.buffers import segment_sums, split_words
from cohortlab.llm.scoring import TableModel, count_keys
from cohortlab.sources.scratch import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = b""


def fit_unigram_model(
    docs: DataFrame, smoothing: float = 1.0, text_col: str = "text"
) -> TableModel:
    """Fit a unigram model with additive smoothing on all rows.

    Texts are split on ASCII whitespace, A to Z are lower-cased, and an end-of-text token is appended.
    With ``score_documents`` the model outputs ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (N) and ``base_score``, the sum over tokens of ``log10((count + smoothing) / (N + smoothing * (V + 1)))`` for
    vocabulary size V. Null text yields only the end-of-text token. Rows are not deduplicated.
    """
    counts_df = materialize(
        count_keys(docs, text_col, _tokens, "binary").toDF("word", "word_count")
    )
    vocab_size, total_tokens = counts_df.agg(
        count("*"), coalesce(F.sum("word_count"), lit(0))
    ).first()
    denominator = total_tokens + smoothing * (vocab_size + 1)

    def score(texts: pa.Array, vocab: pa.Table) -> dict[str, np.ndarray]:
        words = split_words(texts)
        bounds = words.offsets.to_numpy().astype(np.int64)
        vocab_indices = pc.index_in(
            pa.concat_arrays([words.values, pa.array([_END_TOKEN])]), vocab["word"]
        )
        counts = vocab["word_count"].take(vocab_indices).fill_null(0).to_numpy()

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return segment_sums(values[:-1], bounds) + values[-1]

        return {
            "n_tokens": np.diff(bounds) + 1,
            "n_known": sum_per_text(counts > 0).astype(np.int64),
            "train_tokens": np.full(len(texts), total_tokens, np.int64),
            "base_score": sum_per_text(np.log10((counts + smoothing) / denominator)),
        }

    return TableModel(
        counts_df,
        _tokens,
        score,
        "n_tokens long, n_known long, train_tokens long, base_score double",
    )


def _tokens(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [split_words(texts).values, pa.repeat(_END_TOKEN, len(texts))]
    )
