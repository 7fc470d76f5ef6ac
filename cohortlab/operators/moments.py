"""Counts, means, standard deviations and skewness of many columns in a single scan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    skewness,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cohortlab.functions.columns import observed
from cohortlab.operators.reshape import melt_numbers


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a column's ``n`` non-missing values. The statistics are None if ``n`` is 0."""

    n: int = 0
    n_missing: int = 0
    mean: float | None = None
    variance: float | None = None
    lo: float | None = None
    hi: float | None = None

    @property
    def std(self) -> float | None:
        """The population standard deviation."""
        return math.sqrt(self.variance) if self.n else None

    @property
    def sample_std(self) -> float | None:
        """The sample standard deviation, or None if there are fewer than two values."""
        return math.sqrt(self.variance * self.n / (self.n - 1)) if self.n > 1 else None


def moment_table(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and column, with ``feature`` and the fields of :class:`Moments`.

    A constant column gets its exact value as the mean and a variance of exactly 0. Summation
    introduces rounding error, which a scaler would amplify by dividing by a near-zero value.
    """
    is_constant = F.min("value") == F.max("value")
    return (
        melt_numbers(df, columns, by)
        .groupBy(*by, "feature")
        .agg(
            count("value").alias("n"),
            (count("*") - count("value")).alias("n_missing"),
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
            when(is_constant, 0.0).otherwise(var_pop("value")).alias("variance"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column over the whole DataFrame."""
    moments = {
        name: Moments(*stats) for name, *stats in moment_table(df, columns).collect()
    }
    return {name: moments.get(name, Moments()) for name in columns}


def count_missing(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Return the row count and the number of missing values per column. Supports columns of any type."""
    n_rows, *observed_counts = df.agg(
        count("*"), *(count(observed(df, name)) for name in columns)
    ).first()
    return n_rows, {name: n_rows - n for name, n in zip(columns, observed_counts)}


def adjusted_skewness(
    biased_skewness: Column, n: Column, is_constant: Column
) -> Column:
    """Correct the skewness ``m3 / m2^1.5`` for sample size. Return null if ``n < 3``, or 0 if the values are constant."""
    size = n.cast("double")
    return when(
        n >= 3,
        when(is_constant, 0.0).otherwise(
            biased_skewness * sqrt(size * (size - 1)) / (size - 2)
        ),
    )


def sample_skewness(value: Column) -> Column:
    """Return an aggregate expression for the adjusted Fisher-Pearson skewness of ``value``."""
    return adjusted_skewness(
        skewness(value), count(value), F.min(value) == F.max(value)
    )


def weighted_statistics(counts_df: DataFrame) -> DataFrame:
    """Compute summary statistics from a frequency table of (``feature``, ``value``, ``n``) rows.

    Returns ``feature``, ``n``, ``mean_value``, ``std_value`` (population), ``min_value``,
    ``max_value`` and ``skewness``. Uses central moments for numerical stability.
    """
    value, weight = col("value"), col("n")

    def weighted_mean(expr: Column) -> Column:
        return F.sum(expr * weight) / F.sum(weight)

    # Broadcast the means, which have only one row per feature.
    means_df = broadcast(
        counts_df.groupBy("feature").agg(weighted_mean(value).alias("mean"))
    )
    deviation = value - col("mean")
    m2 = weighted_mean(deviation**2)
    m3 = weighted_mean(deviation**3)
    is_constant = F.min(value) == F.max(value)
    return (
        counts_df.join(means_df, "feature")
        .groupBy("feature")
        .agg(
            F.sum(weight).alias("n"),
            when(is_constant, F.min(value))
            .otherwise(F.min("mean"))
            .alias("mean_value"),
            when(is_constant, 0.0).otherwise(sqrt(m2)).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            adjusted_skewness(
                try_divide(m3, m2**1.5), F.sum(weight), is_constant
            ).alias("skewness"),
        )
    )
