"""Toxicity scoring with a weighted finite-state grammar and an insult lexicon learned from labelled data.

Texts are split into clauses, the lexicon assigns each word a role and weight, and the grammar in
:mod:`cohortlab.llm.abuse_grammar` scores each clause: "you are an idiot" gets a high weight, while "you are not an
idiot" and "she called him an idiot" get low weights. The score is ``1 - exp(-W)``, where W is the total clause weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from cohortlab.functions.columns import column
from cohortlab.llm.abuse_grammar import (
    HARM,
    INSULT,
    MATCH,
    ROLE_WORDS,
    WORD,
    build_abuse_grammar,
)
from cohortlab.llm.buffers import (
    MEGABYTE,
    SPACE,
    to_byte_buffer,
    from_bytes,
    segment_ids,
    segment_sums,
    iter_text_slices,
    split_words,
)
from cohortlab.llm.corpus import text_or_empty, with_scores
from cohortlab.operators.lookup import join_lookup
from cohortlab.sources.scratch import working_tables

# Prior weight of a built-in insult or harmful verb. One such word on its own scores below 0.5.
SEED_WEIGHT = 0.5
# A term is a word or a stem. A stem is a longer word's prefix plus an asterisk, and matches its inflected forms.
STEM_LENGTH = 5

_ROLE_BY_WORD = {
    word: role
    for role, lists in ROLE_WORDS.items()
    for words in lists
    for word in words.split()
}
_SEED_INSULTS = [word for word, role in _ROLE_BY_WORD.items() if role == INSULT]
# These punctuation marks are tokenized as words because they end the scope of a cue.
_PAUSE_PUNCTUATION = b",:"
_WORD_BYTES_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() or b in _PAUSE_PUNCTUATION else SPACE
    for b in range(256)
)
_CLAUSE_END_TABLE = bytes(byte in b".!?;\n" for byte in range(256))
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_MIN_CREDIT = 0.05
_EM_ITERATIONS = 300


class ToxicityScorer:
    """Scores texts using the abuse grammar and ``insults``, a mapping from lower-case words or stems to weights.

    Unlisted built-in insults default to ``SEED_WEIGHT``. Use :func:`fit_toxicity_scorer` to learn the lexicon.
    """

    def __init__(self, insults: Mapping[str, float] | None = None):
        self.insults = dict(insults or {})
        lexicon = {
            word: (role, SEED_WEIGHT * (role in (INSULT, HARM)))
            for word, role in _ROLE_BY_WORD.items()
        }
        lexicon |= {term: (INSULT, weight) for term, weight in self.insults.items()}
        self._terms = pa.array(lexicon)
        self._roles, self._weights = map(np.array, zip(*lexicon.values(), (WORD, 0.0)))
        self._grammar = build_abuse_grammar()

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``n_clauses`` and ``worst_clause``.

        ``n_clauses`` counts the clauses matched by the grammar. ``worst_clause`` is the highest-weighted clause,
        lower-cased, with ties going to the first. Rows are scored independently on their full text, so duplicates
        get the same score. Null and empty texts score 0 and have a null ``worst_clause``. Empty input gives empty
        output. A very long text needs about ten times its size in memory.
        """
        schema = "score double, predicted int, n_clauses long, worst_clause string"
        return with_scores(docs, text_col, self._predict, schema)

    def _predict(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        clauses, clause_bounds = _split_clauses(texts)
        weights = self._weigh(clauses)
        scores = -np.expm1(-segment_sums(weights, clause_bounds))
        worst_indices = np.lexsort((-weights, segment_ids(clause_bounds)))[
            clause_bounds[:-1]
        ]
        worst_clauses = pc.utf8_trim_whitespace(
            clauses.take(pa.array(worst_indices, mask=scores == 0))
        )
        n_matched = segment_sums(weights > 0, clause_bounds).astype(np.int64)
        return scores, (scores >= 0.5).astype(np.int32), n_matched, worst_clauses

    def _weigh(self, clauses: pa.Array) -> np.ndarray:
        """Compute each clause's grammar weight. Clauses without a weighted word cannot match and are skipped."""
        words, bounds = _tokenize_clauses(clauses)
        word_ids, stem_ids = (
            pc.index_in(terms, self._terms)
            for terms in _words_and_stems(words.dictionary)
        )
        term_ids = (
            pc.coalesce(word_ids, stem_ids).fill_null(-1).take(words.indices).to_numpy()
        )
        roles = self._roles[term_ids]
        factors = self._weights[term_ids]

        weights = np.zeros(len(clauses))
        for clause_idx in np.flatnonzero(segment_sums(factors, bounds)):
            span = slice(bounds[clause_idx], bounds[clause_idx + 1])
            weights[clause_idx] = self._grammar.total_weight(
                roles[span].tolist(), MATCH, factors[span].tolist()
            )
        return weights


def fit_toxicity_scorer(
    docs: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    sample_rows: int = 50_000,
) -> ToxicityScorer:
    """Learn insults and their weights from texts labelled 1 (toxic) or 0. Rows with a null label are ignored.

    Terms are counted over all deduplicated labelled texts. Every term significantly associated with toxicity becomes
    a candidate, with no limit on their number. Expectation maximization then prunes candidates that merely co-occur
    with insults. On its own, each remaining term scores the smoothed toxic rate of the texts containing it.
    Falls back to the built-in lexicon unless both labels are present.

    Args:
        sample_rows: approximate maximum number of toxic texts used for pruning. Only their candidates are collected.
    """
    labelled_df = docs.select(
        text_or_empty(text_col).alias("text"),
        column(label_col).cast("boolean").alias("toxic"),
    )
    with working_tables(docs.sparkSession) as store:
        labelled_df = store(labelled_df.filter(isnotnull("toxic")).distinct())
        n_rows, n_toxic = labelled_df.agg(count("*"), count_if("toxic")).first()
        if not 0 < n_toxic < n_rows:
            return ToxicityScorer()
        candidates_df = store(
            _select_candidate_terms(store(_count_terms(labelled_df)), n_toxic / n_rows)
        )
        sample_df = labelled_df.filter(
            col("toxic") & (pmod(xxhash64("text"), lit(n_toxic)) < sample_rows)
        )
        occurrences = join_lookup(
            _explode_terms(sample_df), candidates_df, ["term"], "inner"
        ).toArrow()
        seed_weights = (
            candidates_df.filter(col("term").isin(_SEED_INSULTS))
            .select("term", "weight")
            .collect()
        )
    return ToxicityScorer(dict(seed_weights) | _fit_term_weights(occurrences))


def _count_terms(labelled_df: DataFrame) -> DataFrame:
    """Compute each ``term``'s document frequency, overall (``n``) and in toxic texts (``n_toxic``).

    A single text is insufficient evidence, so terms with ``n`` of 1 are dropped unless they are built-in insults.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, terms, row_ids, term_ids in _iter_term_occurrences(batches):
            toxic_term_ids = term_ids[batch["toxic"].to_numpy(False)[row_ids]]
            n, n_toxic = (
                np.bincount(ids, minlength=len(terms))
                for ids in (term_ids, toxic_term_ids)
            )
            yield pa.record_batch({"term": terms, "n": n, "n_toxic": n_toxic})

    counts = labelled_df.mapInArrow(
        count_partition, "term string, n long, n_toxic long"
    ).groupBy("term")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    return counts.filter((col("n") > 1) | col("term").isin(_SEED_INSULTS))


def _select_candidate_terms(counts: DataFrame, base_rate: float) -> DataFrame:
    """Select built-in insults and mostly toxic terms that are significant after a multiple-testing correction.

    Returns each term with its toxic rate (``share``) and its standalone ``weight``.
    """
    toxic_rate = col("n_toxic") / col("n")
    term = col("term")
    # Chernoff bound: a toxic rate this high occurs by chance with probability at most exp(-evidence).
    non_toxic_kl = when(
        toxic_rate < 1, (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    evidence = col("n") * (toxic_rate * log(toxic_rate / base_rate) + non_toxic_kl)
    is_significant = (toxic_rate >= (1 + base_rate) / 2) & (
        evidence >= math.log1p(counts.count())
    )
    weight = -log((col("n") - col("n_toxic") + math.exp(-SEED_WEIGHT)) / (col("n") + 1))
    candidates_df = counts.filter(
        term.isin(_SEED_INSULTS) | (is_significant & ~term.isin(list(_ROLE_BY_WORD)))
    )
    return candidates_df.select(term, toxic_rate.alias("share"), weight.alias("weight"))


def _explode_terms(labelled_df: DataFrame) -> DataFrame:
    """Explode each text into one row per distinct ``term``, with the text's hash as ``key``."""

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, terms, row_ids, term_ids in _iter_term_occurrences(batches):
            yield pa.record_batch(
                {"key": batch["key"].take(row_ids), "term": terms.take(term_ids)}
            )

    return labelled_df.select("text", xxhash64("text").alias("key")).mapInArrow(
        explode_partition, "key long, term string"
    )


def _fit_term_weights(occurrences: pa.Table) -> dict[str, float]:
    """Return the weights of candidates whose credit (fitted contribution to toxicity) is at least ``_MIN_CREDIT``.

    Credits are fitted by expectation maximization for ``P(toxic) = 1 - exp(-sum of a text's credits)``.
    Non-toxic texts contribute only their count, which is derived from each term's toxic rate.
    """
    occurrences = occurrences.sort_by([("term", "ascending"), ("key", "ascending")])
    row_ids, term_ids = (
        occurrences[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in ("key", "term")
    )
    n_texts = np.bincount(term_ids, 1 / occurrences["share"].to_numpy())
    credits = np.full(len(n_texts), _MIN_CREDIT / 10)
    for _ in range(_EM_ITERATIONS):
        toxic_probs = -np.expm1(-np.bincount(row_ids, credits[term_ids]))
        credits *= np.bincount(term_ids, 1 / toxic_probs[row_ids]) / (n_texts + 1)
    selected_terms = occurrences.take(
        np.searchsorted(term_ids, np.flatnonzero(credits >= _MIN_CREDIT))
    )
    return dict(
        zip(selected_terms["term"].to_pylist(), selected_terms["weight"].to_pylist())
    )


def _split_clauses(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split each text into one or more lower-cased clauses. Return the flattened clauses and per-text offsets."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), "['’]", "")
    data, bounds = to_byte_buffer(
        pc.replace_substring_regex(normalized, _NON_ASCII_SYMBOL_PATTERN, " "),
        after=b"\n",
    )
    split_offsets = np.flatnonzero(
        np.frombuffer(b"\1" + data.tobytes().translate(_CLAUSE_END_TABLE), bool)
    )
    return from_bytes(data, split_offsets).view(pa.string()), np.searchsorted(
        split_offsets, bounds
    )


def _tokenize_clauses(clauses: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    for char in _PAUSE_PUNCTUATION.decode():
        clauses = pc.replace_substring(clauses, char, f" {char} ")
    words = split_words(clauses, _WORD_BYTES_TABLE)
    return words.values.view(pa.string()).dictionary_encode(), words.offsets.to_numpy()


def _words_and_stems(words: pa.StringArray) -> tuple[pa.StringArray, pa.StringArray]:
    """Return the words and their stems. The stem is null for words of at most ``STEM_LENGTH`` characters."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), "*", ""
    )
    return words, pc.if_else(
        pc.greater(pc.utf8_length(words), STEM_LENGTH), stems, None
    )


def _iter_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield batch slices with their distinct terms and sorted, deduplicated (row, term) indices as two arrays."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], 4 * MEGABYTE):
            clauses, clause_bounds = _split_clauses(batch["text"][row_slice])
            words, bounds = _tokenize_clauses(clauses)
            terms = pa.concat_arrays(
                _words_and_stems(words.dictionary)
            ).dictionary_encode()
            term_ids = (
                terms.indices.fill_null(-1)
                .to_numpy()
                .reshape(2, -1)[:, words.indices.to_numpy()]
            )
            pairs = np.sort(
                (segment_ids(bounds[clause_bounds]).astype(np.int64) << 32 | term_ids)[
                    term_ids >= 0
                ]
            )
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            yield batch[row_slice], terms.dictionary, pairs >> 32, pairs.astype(
                np.int32
            )
