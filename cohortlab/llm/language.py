"""Hierarchical language identification: predict the language family, then the language within it.

A one-vs-rest linear SVM per family selects the family. One-vs-one SVMs then vote on the language within it.
Each pairwise SVM is trained on only its two languages, so its weights focus on the few spelling differences
that distinguish closely related languages. Features are hashed byte n-grams of length two to four, taken
from the full lowercased text.

Labels with no listed family are clustered by n-gram similarity. Family size is capped, so the number of SVMs
grows linearly with the number of languages, and each SVM stores only its nonzero weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cohortlab.functions.columns import column
from cohortlab.llm.buffers import MEGABYTE, SPACE, to_byte_buffer, translate
from cohortlab.llm.corpus import text_or_empty, with_scores
from cohortlab.llm.ngrams import (
    PADDING,
    SparseRows,
    byte_ngrams,
    count_features,
    featurize_slices,
    stack_sparse_rows,
)
from cohortlab.llm.svm import (
    SVM_FIELDS,
    confidence,
    fit_linear_svm,
    fit_on_sample,
    to_dense,
)

UNDETERMINED = "und"

# Families of closely related languages, by ISO 639-1 code. A label such as pt-BR is matched on its primary subtag.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}
OTHER_FAMILY = "other"
# Families with more languages than this are split into numbered subfamilies of similar languages.
MAX_FAMILY_SIZE = 13

_LETTER_PATTERN = r"\p{L}"
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)
_EXCERPT_WORDS = (2, 4, 8)
_CENTROID_WIDTH = 4096


@dataclass(frozen=True)
class LinearSvm:
    """A sparse linear SVM over ``width`` features, with nonzero ``weights`` at the indices in ``columns``."""

    columns: np.ndarray
    weights: np.ndarray
    intercept: float
    width: int

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return each row's margin. Positive values predict this SVM's family, or the first language of its pair."""
        return (
            rows.dot(to_dense(self.columns, self.weights, self.width)) + self.intercept
        )


@dataclass(frozen=True)
class FamilyClassifier:
    """A family's one-vs-rest SVM (``machine``) and the one-vs-one SVMs for its language pairs (``duels``)."""

    name: str
    languages: list[str]
    machine: LinearSvm
    duels: dict[tuple[int, int], LinearSvm]

    def vote(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes for each row, and its minimum pairwise confidence."""
        shape = (len(self.languages), len(rows.bounds) - 1)
        votes = np.zeros(shape)
        min_confidence = np.ones(shape)
        for (first, second), svm in self.duels.items():
            first_confidence = confidence(svm.margins(rows))
            for language, score in (
                (first, first_confidence),
                (second, 1 - first_confidence),
            ):
                votes[language] += score > 0.5
                min_confidence[language] = np.minimum(min_confidence[language], score)
        winners = (votes + min_confidence / 2).argmax(axis=0)
        return (
            np.array(self.languages, object)[winners],
            min_confidence[winners, np.arange(shape[1])],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted hierarchical SVM classifier; see :func:`fit_language_identifier`."""

    families: list[FamilyClassifier]
    bits: int

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` (0 to 1) and ``family`` columns.

        Each row is classified independently from its full text. Text that is null or has no letters gets ``und``,
        a score of 0 and a null family, as does all text if the model had no training examples. Ties are broken
        alphabetically. Duplicate rows get the same prediction, and empty input yields empty output. A very
        long text needs about fifty times its size in memory.
        """
        return with_scores(
            docs,
            text_col,
            self._predict,
            "lang_pred string, score double, family string",
        )

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        family_names = np.full(len(texts), None)
        scores = np.zeros(len(texts))
        if self.families:
            features = _featurize(texts, self.bits)
            margins = np.array(
                [family.machine.margins(features) for family in self.families]
            )
            family_ids = np.where(
                pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(False),
                margins.argmax(axis=0),
                -1,
            )
            for family_id in np.unique(family_ids[family_ids >= 0]):
                family, mask = self.families[family_id], family_ids == family_id
                languages[mask], language_confidence = family.vote(
                    features.select(mask)
                )
                scores[mask] = (
                    confidence(margins[family_id, mask]) * language_confidence
                )
                family_names[mask] = family.name
        return languages, scores, family_names


def fit_language_identifier(
    docs: DataFrame,
    label_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_bytes: int = 8 * MEGABYTE,
    bits: int = 17,
    cost: float = 1.0,
) -> LanguageIdentifier:
    """Train a language identifier on the labels in ``label_col``. Rows with no label or no letters are ignored.

    Args:
        families: Mapping from family name to its labels. The data may contain any number of unlisted labels.
        sample_bytes: Maximum size of the labelled training sample; see :func:`.svm.fit_on_sample`.
        bits: Number of feature hashing bits, giving ``2 ** bits`` features.
        cost: The SVM's C parameter, which weights the hinge loss against the margin width.
    """
    examples = docs.select(
        column(id_col).alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        column(label_col).cast("string").alias("label"),
    )
    fields = SVM_FIELDS | {"family": pa.string(), "languages": pa.list_(pa.string())}
    fitted = fit_on_sample(
        examples,
        sample_bytes,
        partial(_fit, families=families, bits=bits, cost=cost),
        fields,
    )

    def build_svm(row: pa.StructScalar) -> LinearSvm:
        columns, weights = (
            row[name].values.to_numpy() for name in ("columns", "weights")
        )
        return LinearSvm(columns, weights, row["intercept"].as_py(), 2**bits)

    def build_family(
        name: str, family_row: pa.StructScalar, *pair_rows: pa.StructScalar
    ) -> FamilyClassifier:
        languages = family_row["languages"].as_py()
        pairs = combinations(range(len(languages)), 2)
        return FamilyClassifier(
            name,
            languages,
            build_svm(family_row),
            dict(zip(pairs, map(build_svm, pair_rows), strict=True)),
        )

    by_family = groupby(fitted, lambda row: row["family"].as_py())
    return LanguageIdentifier(
        [build_family(name, *rows) for name, rows in by_family], bits
    )


def has_letter(text_col: str = "text") -> Column:
    """Check whether ``text_col`` contains a letter in any script."""
    return text_or_empty(text_col).rlike(_LETTER_PATTERN)


def _fit(
    labels: pa.Array,
    texts: pa.Array,
    families: Mapping[str, Sequence[str]],
    bits: int,
    cost: float,
) -> Iterator[dict]:
    """Yield each family's one-vs-rest SVM followed by its one-vs-one SVMs, with families in alphabetical order."""
    examples = pa.array(
        (_augment_with_excerpts(text.as_py()) for text in texts),
        pa.list_(pa.string()),
        size=len(texts),
    )
    if not len(examples.values):
        return
    encoded_labels = labels.take(pc.list_parent_indices(examples)).dictionary_encode()
    languages = encoded_labels.dictionary.to_pylist()
    label_ids = encoded_labels.indices.to_numpy()
    features = stack_sparse_rows(
        featurize_slices(examples.values, partial(_featurize, bits=bits))
    )

    def fit_binary_svm(is_positive: np.ndarray, is_negative: np.ndarray) -> dict:
        weights, intercept = fit_linear_svm(
            features, is_positive.astype(int) - is_negative, 2**bits, cost
        )
        columns = np.flatnonzero(weights).astype(np.int32)
        return {"columns": columns, "weights": weights[columns], "intercept": intercept}

    for name, members in sorted(
        _group_into_families(
            languages, _compute_centroids(features, label_ids), families
        )
    ):
        in_family = np.isin(label_ids, members)
        yield fit_binary_svm(in_family, ~in_family) | {
            "family": name,
            "languages": [languages[member] for member in members],
        }
        for first, second in combinations(members, 2):
            yield fit_binary_svm(label_ids == first, label_ids == second) | {
                "family": name
            }


def _compute_centroids(features: SparseRows, label_ids: np.ndarray) -> np.ndarray:
    """Compute a unit-length, reduced-dimension centroid per language. Rows must be sorted by ``label_ids``."""
    bounds = features.bounds[np.searchsorted(label_ids, np.arange(label_ids[-1] + 2))]
    slices = (slice(*span) for span in pairwise(bounds))
    sums = [
        np.bincount(
            features.columns[part] % _CENTROID_WIDTH,
            features.values[part],
            _CENTROID_WIDTH,
        )
        for part in slices
    ]
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _group_into_families(
    languages: list[str], centroids: np.ndarray, families: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, list[int]]]:
    """Yield each family's name and the indices of its languages."""
    family_by_language = {
        language: name for name, codes in families.items() for language in codes
    }
    members: dict[str, list[int]] = {}
    for index, language in enumerate(languages):
        name = family_by_language.get(language) or family_by_language.get(
            re.split("[-_]", language.lower())[0], OTHER_FAMILY
        )
        members.setdefault(name, []).append(index)
    for name, indices in members.items():
        parts = _split_family(np.array(indices), centroids)
        yield from (
            (f"{name}-{number}" if len(parts) > 1 else name, part)
            for number, part in enumerate(parts, 1)
        )


def _split_family(members: np.ndarray, centroids: np.ndarray) -> list[list[int]]:
    """Recursively bisect an oversized family at the widest gap near the middle of its first principal component."""
    if len(members) <= MAX_FAMILY_SIZE:
        return [sorted(members.tolist())]
    centred = centroids[members] - centroids[members].mean(axis=0)
    projection = np.linalg.eigh(centred @ centred.T)[1][:, -1]
    order = projection.argsort(stable=True)
    min_size = max(len(members) // 4, 1)
    split_index = (
        min_size
        + np.diff(projection[order])[min_size - 1 : len(members) - min_size].argmax()
    )
    return sorted(
        part
        for half in np.split(members[order], [split_index])
        for part in _split_family(half, centroids)
    )


def _augment_with_excerpts(text: str) -> list[str]:
    """Return a training text plus short excerpts from its middle, so the model also handles very short texts."""
    words = text.split()
    parts, start = [text], len(words) // 2
    for length in _EXCERPT_WORDS:
        parts.append(" ".join(words[start : start + length]))
        start += length
    return [part for part in parts if any(map(str.isalpha, part))]


def _featurize(texts: pa.Array, bits: int) -> SparseRows:
    data, bounds = to_byte_buffer(pc.utf8_lower(texts), before=PADDING, after=b" ")
    counts = count_features(
        byte_ngrams(translate(data, _LETTERS_ONLY_TABLE), bounds, (2, 3, 4)),
        len(texts),
        bits,
    )
    return counts.unit_length(np.sqrt(counts.values))
