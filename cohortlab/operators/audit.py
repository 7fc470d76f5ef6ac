"""Dry-run reports that show how cleaning steps would affect a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cohortlab.functions.columns import (
    is_missing,
    resolve_numeric_columns,
    require_columns,
)
from cohortlab.functions.numeric import FENCE_TOLERANCE, clip
from cohortlab.operators.cleaning import (
    NullBelowBounds,
    OutlierCapper,
    OutlierCapperModel,
    SparseColumnDropperModel,
)
from cohortlab.operators.moments import count_missing, sample_skewness
from cohortlab.operators.profiling import skew_type
from cohortlab.operators.reshape import (
    melt_numbers,
    lookup_by_feature,
    fill_missing_features,
)
from cohortlab.sources.tables import create_local_table


def melt_with_capped(
    df: DataFrame, capper: OutlierCapperModel, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Melt the capper's columns to long format, with both the original ``value`` and the ``capped`` value."""
    lower, upper = (
        lookup_by_feature([fence[side] for fence in capper.fences.values()])
        for side in ("lower", "upper")
    )
    long_df = melt_numbers(df, require_columns(df, capper.fences), id_columns)
    return long_df.withColumn("capped", clip(col("value"), lower, upper))


def is_outlier() -> Column:
    """Flag rows from :func:`melt_with_capped` where capping changes the value by more than rounding error."""
    return F.abs(col("capped") - col("value")) > FENCE_TOLERANCE


def outlier_bounds_report(df: DataFrame, capper: OutlierCapperModel) -> DataFrame:
    """Report each column's non-null count ``n``, fitted quartiles and fences, and outlier count ``n_capped``."""
    stat_names = ("q1", "median", "q3", "lower", "upper")
    fences_df = create_local_table(
        df.sparkSession,
        [
            (name, *(fence[stat] for stat in stat_names))
            for name, fence in capper.fences.items()
        ],
        "feature string, q1 double, median double, q3 double, lower_fence double, upper_fence double",
    )
    counts_df = (
        melt_with_capped(df, capper)
        .groupBy("feature")
        .agg(
            count("value").alias("n"),
            count_if(col("capped") != col("value")).alias("n_capped"),
        )
    )
    report_df = fences_df.join(counts_df, "feature", "left").fillna(
        0, ["n", "n_capped"]
    )
    return report_df.select("feature", "n", *fences_df.columns[1:], "n_capped")


def capping_effect(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Report each column's number of capped values and its skewness before and after outlier capping."""
    columns = resolve_numeric_columns(df, columns)
    stats_df = (
        melt_with_capped(df, OutlierCapper(columns).fit(df))
        .groupBy("feature")
        .agg(
            count("value").alias("n"),
            count_if(is_outlier()).alias("n_capped"),
            sample_skewness(col("value")).alias("skew_before"),
            sample_skewness(col("capped")).alias("skew_after"),
        )
    )
    return fill_missing_features(stats_df, columns, ["n", "n_capped"]).withColumns(
        {
            "type_before": skew_type(col("skew_before")),
            "type_after": skew_type(col("skew_after")),
        }
    )


def cleaning_audit(
    df: DataFrame,
    columns: Sequence[str],
    bounds: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count values per group and column that are missing, invalid, or below, above or inside the outlier fences.

    A value is invalid if it is below its column's lower bound. The fences are fitted on valid values across all groups.
    """
    capper = OutlierCapper(columns).fit(NullBelowBounds(dict(bounds)).transform(df))
    value = col("value")
    statuses = ["missing", "invalid", "below", "above", "inside"]
    status_code = (
        when(value.isNull(), statuses.index("missing"))
        .when(
            value < lookup_by_feature([bounds.get(name) for name in columns]),
            statuses.index("invalid"),
        )
        .when(~is_outlier(), statuses.index("inside"))
        .when(value < col("capped"), statuses.index("below"))
        .otherwise(statuses.index("above"))
    )
    counts = [
        count_if(col("verdict") == code).alias(f"n_{name}")
        for code, name in enumerate(statuses)
    ]
    return (
        melt_with_capped(df, capper, by)
        .withColumn("verdict", status_code)
        .groupBy(*by, "feature")
        .agg(*counts)
    )


def column_drop_report(
    spark: SparkSession, dropper: SparseColumnDropperModel, drop: Sequence[str] = ()
) -> DataFrame:
    """Report each fitted column's missing values, status (kept, named in ``drop``, or sparse) and new position."""
    kept = [
        name
        for name in dropper.n_missing
        if name not in drop and name not in dropper.columns
    ]
    rows = []
    for name, n_missing in dropper.n_missing.items():
        status = "kept" if name in kept else "named" if name in drop else "sparse"
        rows.append(
            (
                name,
                n_missing,
                dropper.missing_share(name),
                status,
                kept.index(name) if name in kept else None,
            )
        )
    return create_local_table(
        spark,
        rows,
        "column_name string, n_missing bigint, missing_share double, verdict string, new_position int",
    )


def null_threshold_sweep(
    df: DataFrame,
    columns: Sequence[str],
    threshold_pcts: Sequence[int] = range(0, 101, 10),
) -> DataFrame:
    """Report the dropped columns, values left to impute and complete rows for each candidate null threshold.

    Takes two scans regardless of the number of thresholds. The sparsest columns are dropped first,
    so a row becomes complete if and only if the least sparse column in which it has a missing value is dropped.
    """
    n_rows, n_missing = count_missing(df, require_columns(df, columns))
    columns_by_sparsity = sorted(columns, key=n_missing.get)
    missing_ranks = [
        when(is_missing(df, name), rank)
        for rank, name in enumerate(columns_by_sparsity)
    ]
    first_missing_counts = (
        df.groupBy(coalesce(*missing_ranks, lit(len(columns)))).count().collect()
    )

    rows = []
    for threshold_pct in threshold_pcts:
        kept = [
            name for name in columns if n_missing[name] * 100 <= threshold_pct * n_rows
        ]
        dropped = ",".join(sorted(set(columns) - set(kept)))
        n_complete = sum(
            n
            for first_missing_rank, n in first_missing_counts
            if first_missing_rank >= len(kept)
        )
        rows.append(
            (
                threshold_pct,
                len(kept),
                dropped,
                sum(n_missing[name] for name in kept),
                n_complete,
            )
        )
    return create_local_table(
        df.sparkSession,
        rows,
        "threshold_pct int, n_kept int, dropped_columns string, n_gaps bigint, n_complete bigint",
    )
