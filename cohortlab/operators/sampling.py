"""Deterministic sampling. Rows are selected by key, independently of row order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number

from cohortlab.functions import draws
from cohortlab.functions.columns import column, require_columns
from cohortlab.operators.blocks import batch_to_matrix
from cohortlab.operators.lookup import join_lookup
from cohortlab.sources.scratch import materialize_adaptively


def stratified_sample(
    df: DataFrame, by: str, key: str, size: int, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of ``size`` rows from each class of ``by``. Smaller classes are kept in full.

    Adds ``draw_no``, ``class_rows`` (the full class size) and ``weight`` (the inverse sampling fraction).
    Each row gets a random sort key, and the rows with the lowest keys are selected. Rows with a negligible
    chance of selection are filtered out before the shuffle (Meng, "Scalable simple random sampling", 2013).
    """
    require_columns(df, [by, key])
    class_sizes_df = materialize_adaptively(
        df.groupBy(column(by)).agg(count("*").alias("class_rows"))
    )
    random_key = draws.uniform(column(key), seed, "sample")
    candidates_df = join_lookup(df, class_sizes_df, [by], "inner").filter(
        random_key * col("class_rows") < _oversampled_size(size)
    )
    numbered_df = candidates_df.withColumn(
        "draw_no",
        row_number().over(
            Window.partitionBy(column(by)).orderBy(random_key, column(key))
        ),
    )
    weight = col("class_rows") / least("class_rows", lit(size))
    return numbered_df.filter(col("draw_no") <= size).withColumn("weight", weight)


def sample_matrix(
    df: DataFrame, columns: Sequence[str], key: str, size: int, n_rows: int, seed: int
) -> np.ndarray:
    """Collect up to ``size`` random rows out of ``n_rows`` into a matrix, for choosing initial values or split points."""
    random_key = draws.uniform(column(key), seed, "sample")
    candidates_df = df.filter(random_key * n_rows < _oversampled_size(size)).select(
        random_key.alias("_ticket"), *map(column, columns)
    )
    # Duplicate keys get the same random value; the limit prevents a hot key from inflating the collected sample.
    table = candidates_df.limit(2 * math.ceil(_oversampled_size(size))).toArrow()
    return batch_to_matrix(table.sort_by("_ticket").slice(0, size), columns)


def _oversampled_size(size: int) -> float:
    """Return an expected sample size for which the probability of drawing fewer than ``size`` rows is below 1e-21."""
    return size + 50 + math.sqrt(2500 + 100 * size)
