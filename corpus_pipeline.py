"""Build packed training sequences from raw documents: filter, deduplicate, tokenize and pack.

Each stage takes a session, the previous stage's output, and the data folder. All stages except the last
preserve their input columns, and empty input produces empty output. Texts are always loaded
in full, and a very long one can use up to about fifty times its size in task memory.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from cohortlab.llm.corpus import WHITE_SPACE
from cohortlab.llm.jaccard import drop_near_duplicates
from cohortlab.llm.language import fit_language_identifier, has_letter
from cohortlab.llm.lines import remove_repeated_lines
from cohortlab.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from cohortlab.llm.pretokens import resolve_tokenizer_path
from cohortlab.llm.quality import fit_quality_classifier
from cohortlab.llm.queries import (
    END_ID,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    read_documents,
    with_label,
)
from cohortlab.session import build_session
from cohortlab.sources.scratch import materialize, working_tables
from cohortlab.sources.tables import write_table

# Below this score the prediction is ambiguous: a 50/50 split on both family and language scores 0.25.
MIN_LANGUAGE_SCORE = 0.35


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents' labels and keep the documents it accepts.

    Null text is treated as empty, and duplicate rows get the same prediction. With no labels, all documents are kept.
    """
    classifier = fit_quality_classifier(with_label(docs, sf_dir, "quality"))
    return (
        classifier.transform(_wrap_row_in_struct(docs))
        .filter("predicted = 1")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` column and keep the documents recognized as any of its languages.

    Texts that are null or contain no letters are dropped. If no row has a language label, all other documents are kept.
    Duplicate rows are kept or dropped together.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.families:
        return docs.filter(has_letter())
    return (
        identifier.transform(_wrap_row_in_struct(docs))
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence of each, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that had none, or have null text or a null id, are unchanged.
    Rows with the same id and text count as one document, not as duplicates, and all get the same output text.
    """
    is_changed = col("n_removed") > 0
    deduped = remove_repeated_lines(_wrap_row_in_struct(docs)).filter(
        ~is_changed | col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_changed, length("text")).otherwise(col("row.n_chars"))
        )
    return deduped.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, plus all rows with no words or a null id.

    Rows with the same id and text count as one document, and are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack the documents, returning each chunk with its token ids and position in a sequence.

    Null text yields only the end token. Duplicate rows and rows with a null id are packed once per occurrence.
    """
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared folder."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, pack_stage) = STAGES
    with working_tables(spark) as write_scratch:
        for _, stage in filter_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(pack_stage(spark, docs, sf_dir))


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of all columns, so operators cannot overwrite input columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def main() -> None:
    """Run the pipeline and write the ``sequences`` table."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data", help="a folder with the tables documents and labels")
    parser.add_argument("output", help="the folder to write to")
    args = parser.parse_args()
    packed = run(build_session("corpus pipeline"), args.data)
    write_table(assemble_sequences(packed), args.output, "sequences")


if __name__ == "__main__":
    main()
