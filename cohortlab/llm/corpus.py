"""Column expressions and sizing helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    crc32,
    lit,
    octet_length,
    regexp_replace,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortlab.functions.columns import column
from cohortlab.llm.buffers import iter_text_slices

WHITE_SPACE = r"\x20\x09-\x0D"

# Per-row overhead added to the text size, so a byte limit also bounds the row count.
ROW_BYTES = 256


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id and text columns as ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(column(text_col).cast("string"), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, the common case."""
    return regexp_replace(text, rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")


def in_fold(doc_id: Column, fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(doc_id.cast("string")) % n_folds).eqNullSafe(fold)


def estimate_num_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Estimate how many blocks of about ``block_bytes`` the ``text`` column needs, with at least one per core."""
    total_bytes = (
        docs.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // block_bytes),
    )


def with_scores(
    docs: DataFrame, text_col: str, score_fn: Callable[[pa.Array], tuple], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``score_fn`` to slices of the text column, without a shuffle.

    Existing columns with the same names are replaced. All others pass through without leaving the JVM.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def score_slice(texts: pa.Array) -> pa.StructArray:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(score_fn(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(struct_type)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [score_slice(texts[chunk]) for chunk in iter_text_slices(texts)]
            )

    scores = score_batches(text_or_empty(text_col))
    return docs.withColumns({name: scores[name] for name in struct_type.names})
