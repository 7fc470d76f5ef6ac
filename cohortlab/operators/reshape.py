"""Utilities for reshaping and repartitioning DataFrames without changing their content."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
)

from cohortlab.functions.columns import as_double, as_text, column, constant
from cohortlab.sources.tables import create_local_table, estimate_source_bytes

MERGE_SHARDS = 128
_SPLITTABLE_BYTES_PER_CORE = 3 * 1024 * 1024


def melt(
    df: DataFrame, values: Mapping[str, Column], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``values`` entry: ``id_columns``, ``position``, ``feature`` and ``value``.

    In long format, one small aggregation handles any number of columns in a single
    scan, whereas a wide aggregation would exceed whole-stage code generation limits.
    """
    value_array = array(*values.values()) if values else constant([], "array<double>")
    exploded_df = df.select(
        *map(column, id_columns), posexplode(value_array).alias("position", "value")
    )
    melted_df = exploded_df.select(
        *map(column, id_columns),
        "position",
        lookup_by_feature(list(values), "string").alias("feature"),
        "value",
    )
    return melted_df if values else melted_df.limit(0)


def lookup_by_feature(entries: Sequence, data_type: str = "double") -> Column:
    """Index ``entries`` by the feature position of each row in a melted DataFrame. This is much cheaper than a join."""
    return constant(list(entries), f"array<{data_type}>")[col("position")]


def melt_numbers(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`melt` with ``columns`` cast to double. Missing values become null."""
    return melt(df, {name: as_double(df, name) for name in columns}, id_columns)


def melt_text(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`melt` with ``columns`` cast to string. Missing values become null."""
    return melt(df, {name: as_text(df, name) for name in columns}, id_columns)


def fill_missing_features(
    report_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str] = ()
) -> DataFrame:
    """Ensure a report has a row for each of ``columns``. Added rows have 0 in ``count_columns`` and null elsewhere."""
    features_df = create_local_table(
        report_df.sparkSession, [(name,) for name in columns], "feature string"
    )
    return features_df.join(report_df, "feature", "left").withColumns(
        {name: coalesce(name, lit(0)) for name in count_columns}
    )


def rank_features(report_df: DataFrame, score: Column, output_column: str) -> DataFrame:
    """Rank the rows of a per-column report by descending ``score``, with nulls last and ties broken by ``feature``.

    The unpartitioned window is safe because there is only one row per column.
    """
    return report_df.withColumn(
        output_column,
        row_number().over(Window.orderBy(score.desc_nulls_last(), "feature")),
    )


def merge_shard_key() -> Column:
    """Return a salt key for sketch aggregation, so that no single task has to merge the sketches from all tasks."""
    return spark_partition_id() % MERGE_SHARDS


def repartition_deterministically(
    df: DataFrame, key: str, n_partitions: int
) -> DataFrame:
    """Hash-partition by ``key`` and sort each partition, so the result is independent of file layout and task retries."""
    return df.repartition(n_partitions, column(key)).sortWithinPartitions(column(key))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores to parallelize expensive per-row work.

    Inputs large enough for Spark to split well are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimate_source_bytes(df) > cores * _SPLITTABLE_BYTES_PER_CORE
        else repartition_deterministically(df, key, cores)
    )
