"""Exact quantiles without sorting the data.

Spark's ``percentile`` holds all distinct values of a group in one task. This module
instead builds a histogram in the first scan to locate the bucket containing each
target rank. Later scans split only those buckets, until each contains a single
distinct value. Limited-precision measurements resolve in one scan, and continuous
values in two to four, regardless of table size. Only counts are shuffled, so skew
towards one value or group adds no cost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    count,
    floor,
    lit,
    signum,
    size,
    when,
)

from cohortlab.functions.columns import as_double
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.reshape import melt_numbers
from cohortlab.sources.scratch import materialize_adaptively

# Number of leading bits that determine a value's initial bucket. The bucket count
# per group is therefore bounded by the floating-point format, regardless of the data.
BUCKET_BITS = 10
# Number of sub-buckets that each later scan splits a bucket into.
SLICES = 65_536

QUARTILE_LEVELS = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_FACTOR = 1.5

Number = TypeVar("Number", float, Column)


class Quartiles(NamedTuple):
    """The three quartiles of a column."""

    q1: float
    median: float
    q3: float


def iqr_bounds(
    q1: Number, q3: Number, factor: float = IQR_FACTOR
) -> tuple[Number, Number]:
    """Return Tukey's fences: ``factor`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = (q3 - q1) * factor
    return q1 - margin, q3 + margin


def column_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, Quartiles]:
    """Compute quartiles for each column with non-missing values, interpolating linearly at rank ``p * (n - 1)``.

    If ``rank_error`` is positive, approximate them in a single scan with at most that relative rank error.
    """
    if rank_error > 0 and columns:
        numeric_df = df.select(
            *(
                as_double(df, name).alias(f"c{position}")
                for position, name in enumerate(columns)
            )
        )
        estimates = numeric_df.approxQuantile(
            numeric_df.columns, list(QUARTILE_LEVELS.values()), rank_error
        )
        return {
            name: Quartiles(*quartiles)
            for name, quartiles in zip(columns, estimates)
            if quartiles
        }

    rows = _quartile_order_statistics(df, columns, []).collect()
    counts = {row["feature"]: row["total"] for row in rows}
    values = {
        (row["feature"], rank): row["value"] for row in rows for rank in row["ranks"]
    }

    def interpolate_quantile(name: str, level: float) -> float:
        rank = level * (counts[name] - 1)
        lower = values[name, math.floor(rank)]
        upper = values[name, math.ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    levels = QUARTILE_LEVELS.values()
    return {
        name: Quartiles(*(interpolate_quantile(name, level) for level in levels))
        for name in columns
        if name in counts
    }


def quartile_table(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact ``q1``, ``median`` and ``q3`` per group and non-empty ``feature``, for any number of groups."""

    def get_value_at(rank: Column) -> Column:
        return F.min(when(array_contains("ranks", rank), col("value")))

    def interpolate_quantile(level: float) -> Column:
        rank = (col("total") - 1) * level
        lower = get_value_at(floor(rank))
        upper = get_value_at(ceil(rank))
        return lower + (upper - lower) * (rank % 1)

    grouped = _quartile_order_statistics(df, columns, by).groupBy(
        *by, "feature", "total"
    )
    return grouped.agg(
        *(
            interpolate_quantile(level).alias(name)
            for name, level in QUARTILE_LEVELS.items()
        )
    ).drop("total")


def order_statistics(
    values: DataFrame, keys: Sequence[str], ranks_fn: Callable[[Column], Column]
) -> DataFrame:
    """Find the values at the target ranks in each group.

    Args:
        values: DataFrame with the ``keys`` columns and a double or bigint ``value``. Nulls are ignored.
        ranks_fn: Maps a group's value count to an array of zero-based target ranks.

    Returns:
        A DataFrame with the ``keys``, the group's ``total``, a ``value`` and the target ``ranks`` it occupies.
    """
    value = col("value")
    # Veltkamp's splitting rounds to BUCKET_BITS bits in three operations; scaling down first prevents overflow.
    scaled = value * 2.0 ** (BUCKET_BITS - 54)
    split = scaled * (2.0 ** (53 - BUCKET_BITS) + 1)
    bucketed_values_df = values.filter(value.isNotNull()).withColumn(
        "cell", split - (split - scaled)
    )

    # Count round numbers separately from nearby values, so a spike at one resolves without a second scan.
    buckets_df = bucketed_values_df.groupBy(
        *keys, "cell", signum(scaled - col("cell"))
    ).agg(*_bucket_aggregates())
    total = F.sum("n").over(Window.partitionBy(*keys))
    buckets_df = buckets_df.withColumns({"total": total, "start": lit(0)}).withColumn(
        "ranks", ranks_fn(col("total"))
    )

    targets_df = _filter_buckets_by_rank(buckets_df, keys, keys)
    resolved_df = targets_df.filter("lo = hi")
    while not (unresolved_df := targets_df.filter("lo < hi")).isEmpty():
        targets_df = _filter_buckets_by_rank(
            _split_buckets(bucketed_values_df, unresolved_df, keys),
            keys,
            [*keys, "start"],
        )
        resolved_df = resolved_df.unionByName(targets_df.filter("lo = hi"))
    return resolved_df.select(*keys, "total", col("lo").alias("value"), "ranks")


def _quartile_order_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    def get_quartile_ranks(total: Column) -> Column:
        return array(
            *(
                round_fn((total - 1) * p)
                for p in QUARTILE_LEVELS.values()
                for round_fn in (floor, ceil)
            )
        )

    return order_statistics(
        melt_numbers(df, columns, by), [*by, "feature"], get_quartile_ranks
    )


def _bucket_aggregates() -> list[Column]:
    return [
        count("*").alias("n"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ]


def _filter_buckets_by_rank(
    buckets_df: DataFrame, keys: Sequence[str], parent: Sequence[str]
) -> DataFrame:
    """Keep buckets that contain a target rank, advancing ``start`` from the parent's first rank to the bucket's."""
    rank_offset = F.sum("n").over(Window.partitionBy(*parent).orderBy("lo")) - col("n")
    ranked_df = buckets_df.withColumn("start", col("start") + rank_offset)
    bucket_ranks = F.filter(
        "ranks", lambda rank: (rank >= col("start")) & (rank < col("start") + col("n"))
    )
    candidates_df = ranked_df.select(
        *keys, "cell", "total", "start", "n", "lo", "hi", bucket_ranks.alias("ranks")
    )
    return materialize_adaptively(candidates_df.filter(size("ranks") > 0))


def _split_buckets(
    bucketed_values_df: DataFrame, parents_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split each parent bucket into at most ``SLICES + 1`` sub-buckets and count their values."""
    value = col("value")
    lo = col("lo")
    hi = col("hi")
    matched_df = join_lookup(
        bucketed_values_df, parents_df, [*keys, "cell"], "inner", match_nulls=True
    ).filter(value.between(lo, hi))
    sub_bucket = when(col("n") <= SLICES, value).otherwise(
        floor((value - lo) / (hi - lo) * SLICES)
    )
    sub_buckets_df = matched_df.groupBy(*keys, "start", sub_bucket.alias("part")).agg(
        *_bucket_aggregates()
    )
    return join_lookup(
        sub_buckets_df,
        parents_df.drop("n", "lo", "hi"),
        [*keys, "start"],
        "inner",
        match_nulls=True,
    )
