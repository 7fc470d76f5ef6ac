"""Joins against a lookup table of unknown size, with salting for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cohortlab.functions.columns import column, numeric_columns
from cohortlab.sources.tables import is_local_relation, estimate_source_bytes

# Maximum in-memory size of a lookup table that is broadcast.
BROADCAST_BYTES = 32 * 1024 * 1024

# Only the most frequent keys in a sample are salted; adaptive query execution handles milder skew.
MAX_SALTED_KEYS = 256
KEY_SAMPLE_FRACTION = 0.01
# A stream cannot be sampled ahead of time, so every key is salted across this many buckets.
STREAM_SALT_BUCKETS = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most a few rows per join key (the ``on`` columns).

    A small lookup table is broadcast. Otherwise both sides are shuffled and hot keys are
    salted across many partitions, with their lookup rows replicated for each salt.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: whether to use null-safe equality, so that null keys match each other.
        keys_from: a DataFrame with the same keys as ``df`` that is cheaper to sample.
    """
    use_broadcast = _can_broadcast(lookup_df)
    key_aliases = {name: f"_lookup_key_{position}" for position, name in enumerate(on)}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    key_pairs = [(column(name), col(alias)) for name, alias in key_aliases.items()]
    join_conditions = [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    ]

    if use_broadcast:
        return df.join(broadcast(lookup_df), join_conditions, how).drop(
            *key_aliases.values()
        )
    if df.isStreaming:
        salted_df = df.withColumn(
            "_salt", pmod(xxhash64(*map(column, df.columns)), lit(STREAM_SALT_BUCKETS))
        )
        max_salt = lit(STREAM_SALT_BUCKETS - 1)
    else:
        key_hash = xxhash64(*map(column, on))
        schema = df.schema.toNullable()
        lookup_hash = xxhash64(
            *(
                col(alias).try_cast(schema[name].dataType)
                for name, alias in key_aliases.items()
            )
        )
        hot_keys = _find_hot_keys(df if keys_from is None else keys_from, key_hash)
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Salt by partition id, which unlike a random number is stable across task retries.
        salted_df = df.withColumn(
            "_salt",
            when(key_hash.isin(hot_keys), spark_partition_id() % n_salts).otherwise(0),
        )
        max_salt = when(lookup_hash.isin(hot_keys), n_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "_lookup_salt", explode(sequence(lit(0), max_salt))
    )
    joined_df = salted_df.join(
        replicated_df.hint("merge"),
        [*join_conditions, col("_salt") == col("_lookup_salt")],
        how,
    )
    return joined_df.drop(*key_aliases.values(), "_salt", "_lookup_salt")


def _can_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a lookup table is small enough to broadcast.

    The size is measured because the planner's estimate comes from compressed file sizes and can be many
    times too low. Tables whose sources are too large to be worth scanning are rejected without measuring.
    """
    if estimate_source_bytes(lookup_df) > 2 * BROADCAST_BYTES:
        return False
    if is_local_relation(lookup_df):
        return True
    numeric_cols = numeric_columns(lookup_df)
    byte_lengths = [
        octet_length(column(name).cast("string"))
        for name in lookup_df.columns
        if name not in numeric_cols
    ]
    n_rows, *text_bytes = lookup_df.agg(count("*"), *map(F.sum, byte_lengths)).first()
    return (
        n_rows * 8 * (len(lookup_df.columns) + 1) + sum(filter(None, text_bytes))
        <= BROADCAST_BYTES
    )


def _find_hot_keys(df: DataFrame, value: Column) -> list[int]:
    counts_df = (
        df.select(value.alias("value"))
        .sample(KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("value")
        .count()
    )
    repeated_keys_df = counts_df.filter(col("count") > 1).orderBy(
        desc("count"), "value"
    )
    return [row["value"] for row in repeated_keys_df.take(MAX_SALTED_KEYS)]
