"""Exact BM25 search with hashed max-sketches (based on Bruch et al., "Sinnamon", ACM TOIS 2023).

A term's impact is its contribution to a document's score per unit of term weight. Each term is hashed to two cells
of the document's sketch, and each cell stores the maximum impact hashed to it, quantized upward to one byte. The
minimum of a query term's two cells is thus an upper bound on its impact, so a few lookups bound the scores of a
whole block of documents. These are rescored exactly, highest bound first, until the bound is below the k-th score.

Sketches only affect evaluation order. Terms are compared as bytes and scores are integers, so results are exact.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    struct,
)

from cohortlab.llm.buffers import (
    MEGABYTE,
    SPACE,
    to_byte_buffer,
    to_list_array,
    from_bytes,
    hash_words,
    offsets,
    segment_ids,
    iter_text_slices,
    split_words,
    translate,
    word_spans,
)
from cohortlab.llm.corpus import select_id_and_text
from cohortlab.llm.ranking import TopK, rank_candidates
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.stage import load_state, save_state
from cohortlab.sources.scratch import materialize

# Lowercases A-Z and maps non-alphanumeric ASCII to a space, the term delimiter.
_TERM_BYTES_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Default BM25 parameters: term frequency saturation (k1) and document length normalization (b).
K1_TENTHS, B_PERCENT = 8, 75

# Impacts are fixed-point values in millionths, which sketches quantize into 255 steps.
_IMPACT_SCALE = 1_000_000
_SKETCH_STEP = -(-_IMPACT_SCALE // 255)
# Batch sizes: text bytes per indexing slice, stored term bytes per search block, and terms per sketch lookup.
_SLICE_BYTES = 4 * MEGABYTE
_BLOCK_BYTES = 8 * MEGABYTE
_LOOKUP_TERMS = 256

_DOCUMENTS_SCHEMA = "doc_id long, terms binary, impacts binary, sketch binary, occurrences binary, n_terms long"


@dataclass(frozen=True)
class Bm25:
    """Integer BM25 scoring for a corpus of ``n_documents`` with ``n_terms`` total term occurrences."""

    n_documents: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq: Column) -> Column:
        """Return the inverse document frequency (IDF), in thousandths, of a term found in ``doc_freq`` documents."""
        return floor(1000 * log(lit(2.0 * self.n_documents + 2) / (2 * doc_freq + 1)))

    def impacts(
        self, term_freqs: np.ndarray, rows: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute impacts from term frequencies. ``rows`` maps each term to its document in ``doc_lengths``."""
        relative_lengths = [
            self.b_percent * length * self.n_documents // self.n_terms
            for length in doc_lengths.tolist()
        ]
        length_norm = self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )
        return (
            1000 * _IMPACT_SCALE * term_freqs // (1000 * term_freqs + length_norm[rows])
        )


@dataclass(frozen=True)
class SketchIndex:
    """A reusable BM25 search index; see :func:`index_documents`.

    Attributes:
        documents: Per ``doc_id``, the distinct space-delimited ``terms``, their 32-bit ``impacts`` and the ``sketch``.
            Also stores the 32-bit term frequencies (``occurrences``) and their sum (``n_terms``) for :meth:`upserted`.
        dictionary: The IDF ``weight`` of each ``term``.
    """

    documents: DataFrame
    dictionary: DataFrame
    n_cells: int
    k1_tenths: int = K1_TENTHS
    b_percent: int = B_PERCENT

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_col: str = "query_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each query's top ``k`` documents scoring above 0: ``query_id``, ``rank``, ``doc_id`` and ``score``.

        The score is the sum of weight times impact over all query terms, including repeats. Ties go to the smaller
        ``doc_id``. A query with a null id or no indexed terms (such as null or empty text) returns no rows. Rows
        with the same id and text are deduplicated, and different texts with the same id form one query. Other
        columns are ignored. The result is empty if there are no queries or the index is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        n_cells = self.n_cells

        def search_blocks(
            query_batch: pa.Table,
            top_ks: list[TopK],
            documents: Iterator[pa.RecordBatch],
        ) -> None:
            terms = (
                pc.list_flatten(query_batch["terms"])
                .combine_chunks()
                .dictionary_encode()
            )
            term_ids = terms.indices.to_numpy()
            weights = pc.list_flatten(query_batch["weights"]).to_numpy()
            cells = hash_terms_to_cells(terms.dictionary, n_cells)
            bounds = offsets(
                pc.list_value_length(query_batch["terms"]).to_numpy()
            ).tolist()
            for rows in documents:
                for part in iter_text_slices(
                    rows["terms"], _BLOCK_BYTES, _BLOCK_BYTES // n_cells + 1
                ):
                    block = SketchBlock(rows[part], terms.dictionary, cells)
                    for top_k, (start, stop) in zip(top_ks, pairwise(bounds)):
                        block.search(term_ids[start:stop], weights[start:stop], top_k)

        weighted_queries = self._weighted(
            select_id_and_text(queries, id_col, text_col).toDF("query_id", "text")
        )
        query_bytes = aggregate(
            "terms",
            lit(0).cast("long"),
            lambda acc, term: acc + octet_length(term) + 40,
        )
        indexed_docs = self.documents.select("doc_id", "terms", "impacts", "sketch")
        ranked = rank_candidates(
            weighted_queries, query_bytes, indexed_docs, search_blocks, k, least_score=1
        )
        return ranked.withColumnRenamed("id", "doc_id")

    def explain(
        self,
        hits: DataFrame,
        queries: DataFrame,
        id_col: str = "query_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Break down the scores of :meth:`search` ``hits``, with one row per ``term`` shared by a hit and its query.

        Each row has ``query_id``, ``doc_id``, the term's ``weight`` times its query frequency, its ``impact``, and
        their product as ``contribution``. Contributions sum to the score; if different texts share an id, each
        term's maximum impact is used. Only documents in ``hits`` are decoded, and empty ``hits`` yield empty output.
        """
        pairs = hits.select("query_id", "doc_id").distinct()
        indexed_docs = self.documents.select("doc_id", "terms", "impacts")
        hit_docs = join_lookup(
            indexed_docs, pairs.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        postings = hit_docs.mapInArrow(
            _iter_postings, "doc_id long, term binary, impact long"
        ).groupBy("doc_id", "term")
        weighted_queries = self._weighted(
            select_id_and_text(queries, id_col, text_col).toDF("query_id", "text")
        )
        query_terms = weighted_queries.select(
            "query_id", inline(arrays_zip("terms", "weights")).alias("term", "weight")
        )
        hit_terms = pairs.join(query_terms.hint("merge"), "query_id")
        impacts = postings.agg(F.max("impact").alias("impact"))
        matched = join_lookup(
            hit_terms, materialize(impacts), ["doc_id", "term"], "inner"
        )
        term_expr = "CAST(term AS string) AS term"
        return matched.selectExpr(
            "query_id",
            "doc_id",
            term_expr,
            "weight",
            "impact",
            "weight * impact AS contribution",
        )

    def upserted(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> SketchIndex:
        """Return a new index with ``docs`` upserted by id. The current index remains usable.

        Text that is null or has no terms deletes its id, and empty input is a no-op. The result matches a full
        rebuild: impacts of the other documents are recomputed from stored term frequencies, without their texts.
        """
        texts = select_id_and_text(docs, id_col, text_col).dropna()
        existing = self.documents.select("doc_id", "terms", "occurrences", "n_terms")
        retained = join_lookup(
            existing, texts.select("doc_id").distinct(), ["doc_id"], "left_anti"
        )
        bm25 = _build_bm25(
            _compute_corpus_stats(texts).union(retained.select(lit(1), "n_terms")),
            self.k1_tenths,
            self.b_percent,
        )
        reindexed = retained.mapInArrow(
            partial(_index_counts, bm25, self.n_cells), _DOCUMENTS_SCHEMA
        )
        added = texts.mapInArrow(
            partial(_index_texts, bm25, self.n_cells), _DOCUMENTS_SCHEMA
        )
        return _materialize_index(reindexed.union(added), bm25, self.n_cells)

    def save(self, folder: str) -> None:
        """Save the index for later sessions. An interrupted save leaves any previous index in ``folder`` intact."""
        save_state(self.documents.sparkSession, vars(self), folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SketchIndex:
        """Load an index written by :meth:`save`. Searching it does not require the original texts."""
        return cls(**load_state(spark, folder))

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query's distinct positive-weight ``terms`` and their ``weights`` (IDF times query frequency)."""
        lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
        terms = regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0).cast(
            "array<binary>"
        )
        query_terms = (
            queries.dropna().distinct().select("query_id", explode(terms).alias("term"))
        )
        indexed_terms = (
            query_terms.groupBy("query_id", "term")
            .count()
            .join(self.dictionary.hint("merge"), "term")
        )
        entries = collect_list(
            struct("term", (col("weight") * col("count")).alias("weight"))
        )
        by_query = indexed_terms.filter("weight > 0").groupBy("query_id")
        return by_query.agg(
            entries["term"].alias("terms"), entries["weight"].alias("weights")
        )


def index_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    k1_tenths: int = K1_TENTHS,
    b_percent: int = B_PERCENT,
    n_cells: int = 2048,
) -> SketchIndex:
    """Build a BM25 index over the full texts, storing each document's impacts and sketch. No text is shuffled.

    Terms are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. Rows with a null id, null
    text or no terms are skipped. Duplicate rows each count toward the corpus statistics, but a search returns
    each id only once. Indexing a very long text needs up to ten times its size in memory.

    Args:
        k1_tenths, b_percent: BM25's term frequency saturation (k1) and document length normalization (b).
        n_cells: Sketch size in bytes. Too few cells for a document's terms loosen its upper bounds, which only
            affects speed.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100 or n_cells < 1:
        raise ValueError(
            "k1_tenths must be at least 0, b_percent from 0 to 100, and n_cells at least 1"
        )
    texts = select_id_and_text(docs, id_col, text_col).dropna()
    bm25 = _build_bm25(_compute_corpus_stats(texts), k1_tenths, b_percent)
    return _materialize_index(
        texts.mapInArrow(partial(_index_texts, bm25, n_cells), _DOCUMENTS_SCHEMA),
        bm25,
        n_cells,
    )


def index_block(
    ids: pa.Array, words: pa.ListArray, bm25: Bm25, n_cells: int
) -> pa.RecordBatch:
    """Build index rows for a block of tokenized documents, skipping documents with no ``words``."""
    terms = words.values.dictionary_encode()
    word_bounds = words.offsets.to_numpy()
    pairs = segment_ids(word_bounds).astype(np.int64) << 32 | terms.indices.to_numpy()
    pairs, term_freqs = np.unique(pairs, return_counts=True)
    distinct_terms = pa.DictionaryArray.from_arrays(
        pairs.astype(np.int32), terms.dictionary
    )
    return _build_index_batch(
        ids,
        distinct_terms,
        term_freqs,
        np.searchsorted(pairs >> 32, np.arange(len(ids) + 1)),
        bm25,
        n_cells,
    )


def _build_index_batch(
    ids: pa.Array,
    terms: pa.DictionaryArray,
    term_freqs: np.ndarray,
    bounds: np.ndarray,
    bm25: Bm25,
    n_cells: int,
) -> pa.RecordBatch:
    """Like :func:`index_block`, but takes each document's distinct ``terms``, flattened, with offsets in ``bounds``."""
    rows = segment_ids(bounds).astype(np.int64)
    term_ids = terms.indices.to_numpy()
    doc_lengths = np.diff(offsets(term_freqs)[bounds])
    impacts = bm25.impacts(term_freqs, rows, doc_lengths).astype("<i4")

    sketches = np.zeros(len(ids) * n_cells, np.uint8)
    quantized = (-(-impacts // _SKETCH_STEP)).astype(np.uint8)
    for cells in hash_terms_to_cells(terms.dictionary, n_cells):
        np.maximum.at(sketches, rows * n_cells + cells[term_ids], quantized)

    columns = {
        "doc_id": ids,
        "terms": pc.binary_join(
            to_list_array(terms.dictionary.take(term_ids), bounds), b" "
        ),
        "impacts": from_bytes(impacts.view(np.uint8), bounds * impacts.itemsize),
        "sketch": from_bytes(sketches, np.arange(len(ids) + 1) * n_cells),
        "occurrences": from_bytes(
            term_freqs.astype(impacts.dtype).view(np.uint8), bounds * impacts.itemsize
        ),
        "n_terms": doc_lengths,
    }
    return pa.record_batch(columns).filter(np.diff(bounds) > 0)


class SketchBlock:
    """A block of index rows, laid out for searching a query batch with the given distinct ``terms`` and ``cells``."""

    def __init__(self, rows: pa.RecordBatch, terms: pa.Array, cells: np.ndarray):
        self._ids = rows["doc_id"].to_numpy()
        self._cells = cells
        # Transpose to one row per cell, so a single lookup covers all documents.
        self._sketches = np.ascontiguousarray(
            to_byte_buffer(rows["sketch"])[0].reshape(len(rows), -1).T
        )

        doc_terms = pc.split_pattern(rows["terms"], " ")
        term_ids = pc.index_in(doc_terms.values, terms).fill_null(-1).to_numpy()
        matched = np.flatnonzero(term_ids >= 0)
        self._slots = term_ids[matched]
        self._impacts = to_byte_buffer(rows["impacts"])[0].view("<i4")[matched]
        self._bounds = np.searchsorted(matched, doc_terms.offsets.to_numpy())
        self._weight_of_slot = np.zeros(len(terms), np.int64)

    def search(self, term_ids: np.ndarray, weights: np.ndarray, top_k: TopK) -> None:
        """Update ``top_k`` for one query, given its ``term_ids`` (indices into the batch's terms) and ``weights``."""
        upper_bounds = self.caps(term_ids, weights)
        candidates = np.flatnonzero(upper_bounds >= top_k.to_beat)
        self._weight_of_slot[term_ids] = weights
        top_k.scan(
            self._ids,
            upper_bounds,
            candidates[np.argsort(-upper_bounds[candidates])],
            self._scores,
        )
        self._weight_of_slot[term_ids] = 0

    def caps(self, term_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on each document's score for the given query."""
        quantized_bounds = np.zeros(len(self._ids))
        for start in range(0, len(term_ids), _LOOKUP_TERMS):
            chunk = slice(start, start + _LOOKUP_TERMS)
            quantized_bounds += weights[chunk].astype(float) @ np.minimum(
                *self._sketches[self._cells[:, term_ids[chunk]]]
            )
        return quantized_bounds.astype(np.int64) * _SKETCH_STEP

    def _scores(self, doc_indices: np.ndarray) -> np.ndarray:
        starts = self._bounds[doc_indices]
        lengths = self._bounds[doc_indices + 1] - starts
        bounds = offsets(lengths)
        entries = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
        return np.diff(
            offsets(
                self._weight_of_slot[self._slots[entries]] * self._impacts[entries]
            )[bounds]
        )


def hash_terms_to_cells(terms: pa.Array, n_cells: int) -> np.ndarray:
    """Map each term to two sketch cells, one per half of its hash. Return an array of shape ``(2, len(terms))``."""
    return (hash_words(terms).view(np.uint32).reshape(-1, 2).T % n_cells).astype(
        np.int64
    )


def _compute_corpus_stats(texts: DataFrame) -> DataFrame:
    return texts.select("text").mapInArrow(
        _count_terms, "n_documents long, n_terms long"
    )


def _build_bm25(corpus_stats: DataFrame, k1_tenths: int, b_percent: int) -> Bm25:
    return Bm25(
        *(total or 0 for total in corpus_stats.groupBy().sum().first()),
        k1_tenths,
        b_percent,
    )


def _materialize_index(
    indexed_docs: DataFrame, bm25: Bm25, n_cells: int
) -> SketchIndex:
    documents = materialize(indexed_docs)
    doc_freqs = documents.select("terms").mapInArrow(
        _count_document_frequencies, "term binary, n long"
    )
    dictionary = doc_freqs.groupBy("term").agg(bm25.weight(F.sum("n")).alias("weight"))
    return SketchIndex(
        documents, materialize(dictionary), n_cells, bm25.k1_tenths, bm25.b_percent
    )


def _index_texts(
    bm25: Bm25, n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in iter_text_slices(
            batch["text"], _SLICE_BYTES, _BLOCK_BYTES // n_cells + 1
        ):
            words = split_words(batch["text"][part], _TERM_BYTES_TABLE)
            if len(words.values):
                yield index_block(batch["doc_id"][part], words, bm25, n_cells)


def _index_counts(
    bm25: Bm25, n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (
            batch[part]
            for part in iter_text_slices(
                batch["terms"], _SLICE_BYTES, _BLOCK_BYTES // n_cells + 1
            )
        ):
            doc_terms = pc.split_pattern(rows["terms"], " ")
            term_freqs = to_byte_buffer(rows["occurrences"])[0].view("<i4")
            terms = doc_terms.values.dictionary_encode()
            bounds = doc_terms.offsets.to_numpy()
            yield _build_index_batch(
                rows["doc_id"],
                terms,
                term_freqs.astype(np.int64),
                bounds,
                bm25,
                n_cells,
            )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in iter_text_slices(batch["text"]):
            data, bounds = to_byte_buffer(batch["text"][part], after=b" ")
            starts, _ = word_spans(translate(data, _TERM_BYTES_TABLE))
            n_documents = np.count_nonzero(np.diff(np.searchsorted(starts, bounds)))
            yield pa.record_batch(
                {"n_documents": [n_documents], "n_terms": [len(starts)]}
            )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in iter_text_slices(batch["terms"], _BLOCK_BYTES, len(batch)):
            counts = pc.value_counts(pc.split_pattern(batch["terms"][part], " ").values)
            yield pa.record_batch(
                {"term": counts.field("values"), "n": counts.field("counts")}
            )


def _iter_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch[part] for part in iter_text_slices(batch["terms"])):
            terms = pc.split_pattern(rows["terms"], " ")
            impacts = to_byte_buffer(rows["impacts"])[0].view("<i4")
            ids = rows["doc_id"].take(pc.list_parent_indices(terms))
            yield pa.record_batch(
                {
                    "doc_id": ids,
                    "term": terms.values,
                    "impact": impacts.astype(np.int64),
                }
            )
