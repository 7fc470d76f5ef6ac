"""Standard queries for the corpus operators. Each takes a SparkSession and a data directory, and reads full tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) for a subset of the
documents, ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text). Queries that train on labels exclude
one fold of the ids from training and flag it as ``held_out``, so the results show how well the model generalizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from cohortlab.functions.columns import constant
from cohortlab.llm.bpe import BytePairCodec
from cohortlab.llm.chat import ChatFormatter, digest_conversations
from cohortlab.llm.corpus import in_fold
from cohortlab.llm.exact import find_exact_duplicates
from cohortlab.llm.jaccard import near_duplicate_components
from cohortlab.llm.language import fit_language_identifier
from cohortlab.llm.lexical import index_documents
from cohortlab.llm.lines import remove_repeated_lines
from cohortlab.llm.packing import tokenize_and_chunk, pack_pieces
from cohortlab.llm.ppm import fit_ppm_model
from cohortlab.llm.pretokens import resolve_tokenizer_path
from cohortlab.llm.quality import fit_quality_classifier
from cohortlab.llm.scoring import score_documents
from cohortlab.llm.search import top_inner_products
from cohortlab.llm.toxicity import fit_toxicity_scorer
from cohortlab.llm.unigram import fit_unigram_model
from cohortlab.llm.vectors import quantize
from cohortlab.llm.whitening import fit_whitener
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.reshape import spread
from cohortlab.sources.scratch import working_tables
from cohortlab.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_ID = 1024, 2


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` column of three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(2, 4)
    predictions = fit_language_identifier(docs.filter(~held_out)).transform(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, return the top 20 other vectors by inner product, after quantizing to steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded bytes."""
    coded = BytePairCodec.from_rank_file(resolve_tokenizer_path(RANK_FILE)).round_trip(
        read_documents(spark, data_dir)
    )
    return coded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_duplicate_components(read_documents(spark, data_dir))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the id of the copy to keep and the size of its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, learning insult terms from four fifths of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(0, 5)
    scored = fit_toxicity_scorer(
        with_label(docs.filter(~held_out), data_dir, "toxic")
    ).transform(docs)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_clauses"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences, returning each chunk's position and token id checksum."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(1, 3)
    scored = fit_quality_classifier(
        with_label(docs.filter(~held_out), data_dir, "quality")
    ).transform(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under unigram and PPM models trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(2, 7)
    train_docs = docs.filter(~held_out)
    scored = score_documents(
        docs, [fit_unigram_model(train_docs), fit_ppm_model(train_docs)]
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened components of each valid vector, after quantizing to steps of 1/256.

    The whitener is fitted on the ``n`` distinct vectors. ``deviation`` is a vector's squared distance from
    their mean, scaled by ``n`` squared to make it an integer; it is null on 64-bit overflow.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    with working_tables(spark) as materialize:
        distinct_vectors = materialize(vectors.select("vector").distinct())
        whitener = fit_whitener(distinct_vectors, n_components=4)
        identity_error = whitener.identity_error(distinct_vectors)
        sums = (
            distinct_vectors.select(posexplode("vector"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )

    def squared_diff(x: Column, total: Column) -> Column:
        diff = try_subtract(try_multiply(coalesce(x, lit(0)), lit(whitener.n)), total)
        return try_multiply(diff, diff)

    squared_diffs = zip_with(
        "vector",
        constant([total for _, total in sorted(sums)], "array<long>"),
        squared_diff,
    )
    deviation = aggregate(
        squared_diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, x)
    )
    whitened = whitener.transform(vectors).withColumn("deviation", deviation)
    # With a non-outer explode, Spark would add a filter for empty arrays that whitens every vector a second time.
    exploded = whitened.select(
        "vec_id",
        "deviation",
        posexplode_outer("whitened").alias("position", "whitened"),
    )
    return exploded.filter(isnotnull("position")).select(
        "vec_id",
        (col("position") + 1).alias("component"),
        lit(whitener.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        constant(whitener.explained.tolist(), "array<double>")[col("position")].alias(
            "explained"
        ),
        lit(identity_error).alias("identity_error"),
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item, using its full text as the query."""
    index = index_documents(read_documents(spark, data_dir))
    results = index.search(
        read_table(spark, data_dir, "benchmark"), k=10, id_col="item_id"
    )
    return results.withColumnRenamed("query_id", "item_id")


def format_and_read_back(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), parse the output back, and return its counts and digests."""
    formatter = ChatFormatter(resolve_tokenizer_path(TOKENIZER_FILE))
    return digest_conversations(formatter.read_back(formatter.format(turns)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned across all cores even if the source is a single small file."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def with_label(docs: DataFrame, data_dir: str, label_col: str) -> DataFrame:
    """Inner join ``docs`` to the ``labels`` table, returning ``doc_id``, ``text`` and the given label column."""
    labels = read_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", label_col
    )
    return join_lookup(docs.select("doc_id", "text"), labels, ["doc_id"], "inner")


def _is_held_out(fold: int, n_folds: int) -> Column:
    return in_fold(col("doc_id"), fold, n_folds)
