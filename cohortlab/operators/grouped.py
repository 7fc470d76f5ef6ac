"""Per-group outlier capping and scaling, for any number of groups of any size.

Statistics are aggregated first and then joined back to the input rows, which are only shuffled
if there are too many groups to broadcast. Null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from cohortlab.functions.columns import as_double, column, require_columns
from cohortlab.functions.numeric import clip
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.moments import moment_table
from cohortlab.operators.quantiles import IQR_FACTOR, iqr_bounds, quartile_table
from cohortlab.operators.scaling import MIN_DIVISOR
from cohortlab.sources.scratch import materialize_adaptively

_GROUP_COL = "_group"


def cap_outliers_by_group(
    df: DataFrame, columns: Sequence[str], by: str, factor: float = IQR_FACTOR
) -> DataFrame:
    """Clip each value to the IQR bounds computed from its group's exact quartiles."""
    keyed_df = _with_group_key(df, columns, by)
    lower, upper = iqr_bounds(col("q1"), col("q3"), factor)
    quartiles_df = quartile_table(keyed_df, columns, [_GROUP_COL])
    return _apply_group_statistics(
        keyed_df, columns, quartiles_df, [lower, upper], clip
    )


def scale_robust_by_group(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Scale each value by its group's exact median and interquartile range."""
    keyed_df = _with_group_key(df, columns, by)
    quartiles_df = quartile_table(keyed_df, columns, [_GROUP_COL])
    return _apply_group_statistics(
        keyed_df, columns, quartiles_df, [col("median"), col("q3") - col("q1")], _scale
    )


def scale_leaving_group_out(
    df: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Z-score each value using the pooled moments of all other groups, or return null if they have no values."""
    keyed_df = _with_group_key(df, columns, by)
    moments_df = materialize_adaptively(
        moment_table(keyed_df, columns, [_GROUP_COL]).filter("n > 0")
    )
    return _apply_group_statistics(
        keyed_df,
        columns,
        _leave_one_group_out_moments(moments_df),
        [col("mean"), sqrt("variance")],
        _scale,
    )


def _with_group_key(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    require_columns(df, [by, *columns])
    return df.withColumns(
        {_GROUP_COL: column(by), **{name: as_double(df, name) for name in columns}}
    )


def _scale(value: Column, centre: Column, divisor: Column) -> Column:
    return (value - centre) / greatest(divisor, lit(MIN_DIVISOR))


def _apply_group_statistics(
    df: DataFrame,
    columns: Sequence[str],
    stats_df: DataFrame,
    params: Sequence[Column],
    transform_fn: Callable[..., Column],
) -> DataFrame:
    """Replace each column with ``transform_fn(value, *params)``, using the per-group, per-feature ``stats_df``."""
    param_cols = {
        name: [f"_parameter_{i}_{j}" for j in range(len(params))]
        for i, name in enumerate(columns)
    }
    params_df = stats_df.groupBy(_GROUP_COL).agg(
        *(
            F.max(when(col("feature") == name, param)).alias(param_col)
            for name in columns
            for param, param_col in zip(params, param_cols[name])
        )
    )
    joined_df = join_lookup(
        df, materialize_adaptively(params_df), [_GROUP_COL], match_nulls=True
    )
    result_df = joined_df.withColumns(
        {
            name: transform_fn(column(name), *map(col, param_cols[name]))
            for name in columns
        }
    )
    return result_df.select(
        *(column(name) for name in df.columns if name != _GROUP_COL)
    )


def _leave_one_group_out_moments(moments_df: DataFrame) -> DataFrame:
    """Compute the pooled ``mean`` and ``variance`` of all other groups, for each group and feature.

    Subtracting a group from the overall moments is cheap, but causes catastrophic cancellation if
    that group accounts for nearly all the variance. Only a few groups per feature can be that
    dominant, and for those the remaining groups are pooled directly.
    """
    n, overall = col("n"), col("whole")
    overall_df = _pool_moments(moments_df, ["feature"]).select(
        "feature", struct("n", "mean", "variance").alias("whole")
    )
    n_others = overall["n"] - n
    mean_diff = col("mean") - overall["mean"]
    total_sum_sq = overall["variance"] * overall["n"]
    others_sum_sq = (
        total_sum_sq
        - col("variance") * n
        - try_divide(mean_diff * mean_diff * n * overall["n"], n_others)
    )
    # Broadcast the overall moments, which have only one row per feature.
    leave_out_df = moments_df.join(broadcast(overall_df), "feature").filter(
        n_others > 0
    )
    leave_out_df = materialize_adaptively(
        leave_out_df.select(
            _GROUP_COL,
            "feature",
            (overall["mean"] - try_divide(mean_diff * n, n_others)).alias("mean"),
            try_divide(others_sum_sq, n_others).alias("variance"),
            (others_sum_sq < total_sum_sq * 0.01).alias("dominant"),
        )
    )

    dominant_df = leave_out_df.filter("dominant").select(
        col(_GROUP_COL).alias("left_out"), "feature"
    )
    if dominant_df.isEmpty():
        return leave_out_df
    others_df = join_lookup(
        moments_df, materialize_adaptively(dominant_df), ["feature"], "inner"
    )
    others_df = others_df.filter(~col(_GROUP_COL).eqNullSafe(col("left_out")))
    recomputed_df = _pool_moments(others_df, ["left_out", "feature"]).withColumnRenamed(
        "left_out", _GROUP_COL
    )
    return leave_out_df.filter("NOT dominant").unionByName(
        recomputed_df, allowMissingColumns=True
    )


def _pool_moments(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool group moments into ``n``, ``mean`` and ``variance`` by ``keys``, which must have low cardinality."""
    n, mean = col("n"), col("mean")
    keyed_df = moments_df.withColumn("pool", struct(*keys))
    pooled_mean = when(F.min("lo") == F.max("hi"), F.min("lo")).otherwise(
        F.sum(mean * n) / F.sum(n)
    )
    means_df = keyed_df.groupBy("pool").agg(pooled_mean.alias("centre"))
    sum_sq = F.sum((col("variance") + (mean - col("centre")) ** 2) * n)
    grouped = keyed_df.join(broadcast(means_df), "pool").groupBy(*keys, "centre")
    return grouped.agg(
        F.sum(n).alias("n"), (sum_sq / F.sum(n)).alias("variance")
    ).withColumnRenamed("centre", "mean")
