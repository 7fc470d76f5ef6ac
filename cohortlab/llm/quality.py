"""A text quality classifier: an SVM on naive Bayes features, or NBSVM (Wang and Manning, ACL 2012).

Each binary n-gram feature is scaled by its log-count ratio between high- and low-quality texts, and a
linear hinge-loss model is fitted to the scaled features. Features are n-grams of bytes, words and word
shapes. Word shapes generalize to languages and kinds of noise that are absent from the labelled data.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.functions.columns import column
from cohortlab.llm.buffers import (
    LOWER_CASE_TABLE,
    MEGABYTE,
    to_byte_buffer,
    combine_hashes,
    hash_words,
    segment_ids,
    split_words,
    translate,
    word_spans,
)
from cohortlab.llm.corpus import text_or_empty, with_scores
from cohortlab.llm.ngrams import (
    PADDING,
    Occurrences,
    SparseRows,
    byte_ngrams,
    count_features,
    featurize_slices,
    stack_sparse_rows,
)
from cohortlab.llm.svm import (
    SVM_FIELDS,
    Hyperplane,
    confidence,
    fit_linear_svm,
    fit_on_sample,
    to_dense,
)

# Maps a byte to its character class: lowercase (including all non-ASCII bytes), uppercase, digit, or the byte itself.
_BYTE_CLASS_TABLE = bytes.maketrans(
    bytes(range(128, 256))
    + (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode(),
    b"a" * (128 + 26) + b"A" * 26 + b"0" * 10,
)
_SHAPE_NGRAMS = 4


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model; see :func:`fit_quality_classifier`."""

    ratios: np.ndarray
    machine: Hyperplane
    bits: int

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score`` (from 0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

        Each row is scored independently on its full text, so duplicate rows get the same score. Empty input gives an
        empty result. Null text is scored as empty text. A very long text needs about fifty times its size in memory.
        """
        return with_scores(docs, text_col, self._predict, "score double, predicted int")

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        features = _featurize(texts, self.bits)
        scores = confidence(
            self.machine.margins(
                features.unit_length(self.ratios.take(features.columns))
            )
        )
        return scores, (scores >= 0.5).astype(np.int32)


def fit_quality_classifier(
    docs: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_bytes: int = 12 * MEGABYTE,
    bits: int = 20,
    cost: float = 10.0,
    smoothing: float = 1.0,
) -> QualityClassifier:
    """Fit a binary classifier on texts labelled 0 or 1. Rows with a null label are ignored.

    If only one class is present, the model always predicts it; with no labelled rows, every text scores 0.5.

    Args:
        sample_bytes: size limit for the labelled training sample; see :func:`.svm.fit_on_sample`.
        bits: number of hash bits; the model has ``2 ** bits`` features.
        cost: the SVM ``C`` parameter, which trades off hinge loss against margin width.
        smoothing: additive smoothing applied to the counts before computing log-count ratios.
    """
    examples = docs.select(
        column(id_col).alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        column(label_col).cast("boolean").alias("label"),
    )
    fields = SVM_FIELDS | {"ratios": pa.list_(pa.float32())}
    fitted = fit_on_sample(
        examples,
        sample_bytes,
        partial(_fit, bits=bits, cost=cost, smoothing=smoothing),
        fields,
    )
    if not fitted:
        zeros = np.zeros(2**bits, np.float32)
        return QualityClassifier(zeros, Hyperplane(zeros, 0.0), bits)
    columns, *sparse_values = (
        fitted[0][name].values.to_numpy() for name in ("columns", "ratios", "weights")
    )
    ratios, weights = (to_dense(columns, values, 2**bits) for values in sparse_values)
    return QualityClassifier(
        ratios, Hyperplane(weights, fitted[0]["intercept"].as_py()), bits
    )


def _fit(
    labels: pa.Array, texts: pa.Array, bits: int, cost: float, smoothing: float
) -> Iterator[dict]:
    """Yield one fitted SVM with the log-count ``ratios`` of the observed features. Negatives must be sorted first."""
    signs = np.where(labels, 1, -1)
    n_features = 2**bits
    if signs[0] == signs[-1]:
        yield {"columns": [], "ratios": [], "weights": [], "intercept": float(signs[0])}
        return

    def iter_feature_batches(subset: pa.Array) -> Iterator[SparseRows]:
        return featurize_slices(subset, partial(_featurize, bits=bits))

    counts = np.zeros((2, n_features), np.int32)
    for class_counts, class_texts in zip(
        counts, (texts[: labels.false_count], texts[labels.false_count :])
    ):
        for batch in iter_feature_batches(class_texts):
            np.add.at(class_counts, batch.columns, np.int32(1))
    seen_columns = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    neg_counts, pos_counts = counts[:, seen_columns] + smoothing
    ratios = to_dense(
        seen_columns,
        np.log(pos_counts / pos_counts.sum() * neg_counts.sum() / neg_counts),
        n_features,
    )

    features = stack_sparse_rows(
        batch.unit_length(ratios.take(batch.columns))
        for batch in iter_feature_batches(texts)
    )
    weights, intercept = fit_linear_svm(features, signs, n_features, cost)
    yield {
        "columns": seen_columns,
        "ratios": ratios[seen_columns],
        "weights": weights[seen_columns],
        "intercept": intercept,
    }


def _featurize(texts: pa.Array, bits: int) -> SparseRows:
    return count_features(_extract_ngrams(texts), len(texts), bits)


def _extract_ngrams(texts: pa.Array) -> Iterator[Occurrences]:
    data, bounds = to_byte_buffer(texts, before=PADDING, after=b" ")
    yield from byte_ngrams(data, bounds, (2, 3))

    words = split_words(texts)
    word_bounds = words.offsets.to_numpy()
    rows = segment_ids(word_bounds)
    hashes = hash_words(words.values)
    yield rows, hashes

    # A word shape encodes the first and last byte's class, the log2 length, and whether the previous word is the same.
    starts, ends = word_spans(translate(data, LOWER_CASE_TABLE))
    byte_classes = translate(data, _BYTE_CLASS_TABLE)
    shapes = (
        np.log2(ends - starts).astype(np.uint64) << 8 | byte_classes[starts]
    ) << 8 | byte_classes[ends - 1]
    shapes[1:] |= ((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])).astype(
        np.uint64
    ) << 24
    yield rows, shapes
    shape_ngrams = shapes
    for offset in range(1, _SHAPE_NGRAMS):
        shape_ngrams = combine_hashes(shape_ngrams[:-1], shapes[offset:])
        same_row = rows[offset:] == rows[: len(shape_ngrams)]
        yield rows[offset:][same_row], shape_ngrams[same_row]

    # Binary n-gram features cannot signal a short text, so add a feature for each power of two above the word count.
    yield np.nonzero(np.diff(word_bounds)[:, None] < 2 ** np.arange(8))
