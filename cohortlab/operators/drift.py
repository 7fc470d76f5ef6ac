"""Data drift reports that compare new data with the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    when,
)

from cohortlab.functions.columns import MISSING_CATEGORY, require_columns
from cohortlab.functions.numeric import percentage
from cohortlab.operators.audit import is_outlier, melt_with_capped
from cohortlab.operators.cleaning import OutlierCapper
from cohortlab.operators.moments import column_moments
from cohortlab.operators.reshape import (
    melt_text,
    lookup_by_feature,
    fill_missing_features,
)
from cohortlab.operators.scaling import MIN_DIVISOR


def category_shift(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report each category's count and percentage in both DataFrames, marked as ``unseen``, ``gone`` or ``shared``.

    Nulls count as the ``Missing`` category, as they do after cleaning.
    """
    train_long_df, new_long_df = (
        melt_text(df, require_columns(df, columns)).withColumn("is_new", lit(is_new))
        for df, is_new in ((train_df, False), (new_df, True))
    )
    n_fit, n_new = col("n_fit"), col("n_new")
    return (
        train_long_df.unionByName(new_long_df)
        .groupBy("feature", coalesce("value", lit(MISSING_CATEGORY)).alias("category"))
        .agg(count_if(~col("is_new")).alias("n_fit"), count_if("is_new").alias("n_new"))
        .withColumns(
            {
                "pct_fit": percentage(n_fit, lit(train_df.count())),
                "pct_new": percentage(n_new, lit(new_df.count())),
                "status": when(n_fit == 0, "unseen")
                .when(n_new == 0, "gone")
                .otherwise("shared"),
            }
        )
    )


def numeric_shift(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure numeric drift by comparing new values with the training data's statistics.

    Without drift, ``mean_z`` is near 0, ``std_z`` is near 1, and few values fall outside
    the training range or beyond the fitted outlier fences.
    """
    moments = column_moments(train_df, require_columns(train_df, columns)).values()
    mean, lo, hi = (
        lookup_by_feature([getattr(stats, field) for stats in moments])
        for field in ("mean", "lo", "hi")
    )
    value = col("value")
    z = (value - mean) / lookup_by_feature(
        [max(stats.std or 0.0, MIN_DIVISOR) for stats in moments]
    )
    drift_df = (
        melt_with_capped(new_df, OutlierCapper(columns).fit(train_df))
        .groupBy("feature")
        .agg(
            count(value).alias("n_present"),
            count_if(value.isNull()).alias("n_missing"),
            avg(z).alias("mean_z"),
            when(F.min(z) == F.max(z), 0.0).otherwise(stddev_pop(z)).alias("std_z"),
            count_if(~value.between(lo, hi)).alias("n_outside_range"),
            count_if(is_outlier()).alias("n_beyond_fences"),
        )
    )
    return fill_missing_features(
        drift_df,
        columns,
        ["n_present", "n_missing", "n_outside_range", "n_beyond_fences"],
    )
