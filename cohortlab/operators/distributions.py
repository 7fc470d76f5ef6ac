"""Aggregations for histograms, density curves, violin plots, pair plots and index plots.

The size of each result depends on the columns and the resolution, not the input
row count, so it can be collected and drawn with any plotting library.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    call_function,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from cohortlab.functions.columns import (
    as_double,
    column,
    constant,
    resolve_numeric_columns,
    require_columns,
)
from cohortlab.functions.numeric import FENCE_TOLERANCE, equal_width_bin, interval_index
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.moments import column_moments, moment_table
from cohortlab.operators.quantiles import iqr_bounds, order_statistics, quartile_table
from cohortlab.operators.reshape import melt_numbers
from cohortlab.sources.scratch import materialize_adaptively

BINS = 40
DENSITY_POINTS = 200
VIOLIN_POINTS = 100
# How many bandwidths a violin's outline extends beyond the data.
VIOLIN_CUT = 2.0
NEGLIGIBLE_DENSITY = 1e-12

# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision, so skipping such points is exact.
_KERNEL_CUTOFF = 39.0
# Merging values within this fraction of a bandwidth changes a density by under 0.3% of its peak.
_MERGE_WIDTH = 1 / 64


class NumericProfile:
    """Distribution summaries for numeric columns. Construction takes one scan to compute moments, min and max.

    Args:
        columns: columns to profile; defaults to all numeric columns not in ``by``.
        by: grouping columns; each group gets its own curve on a shared grid.
        counted: precomputed value counts of the same data, from :meth:`ValueProfile.numbers`, to avoid extra scans.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        by: Sequence[str] = (),
        counted: DataFrame | None = None,
    ) -> None:
        self._df = df
        self._columns = resolve_numeric_columns(df, columns, exclude=by)
        self._by = list(by)
        self._keys = ["feature", *by]
        if counted is None:
            counted = (
                melt_numbers(df, self._columns, by)
                .filter("value IS NOT NULL")
                .withColumn("weight", lit(1))
            )
        self._values = counted

        moments_df = materialize_adaptively(
            moment_table(df, self._columns, by).filter("n > 0")
        )
        if by:
            overall_df = moments_df.groupBy("feature").agg(
                F.sum("n").alias("n_feature"),
                F.min("lo").alias("lo"),
                F.max("hi").alias("hi"),
            )
            self._moments = materialize_adaptively(
                moments_df.drop("lo", "hi").join(overall_df, "feature")
            )
        else:
            self._moments = moments_df.withColumn("n_feature", col("n"))

    def histogram(self, bins: int = BINS) -> DataFrame:
        """Count values in equal-width bins between each column's min and max, including empty bins.

        For a constant column, the range is its value plus or minus 0.5.
        """
        padding = when(col("lo") == col("hi"), 0.5).otherwise(0.0)
        ranges_df = self._moments.withColumns(
            {"lo": col("lo") - padding, "hi": col("hi") + padding}
        )
        lo, hi = col("lo"), col("hi")
        counts_df = (
            self._with(self._values, ranges_df)
            .groupBy(
                *self._keys, equal_width_bin(col("value"), lo, hi, bins).alias("bin")
            )
            .agg(F.sum("weight").alias("amount"))
        )
        return self._on_grid(counts_df, ranges_df, "bin", bins).select(
            *self._keys,
            "bin",
            (lo + col("bin") * (hi - lo) / bins).alias("lower_edge"),
            (lo + (col("bin") + 1) * (hi - lo) / bins).alias("upper_edge"),
            col("amount").alias("n"),
        )

    def density(
        self,
        n_points: int = DENSITY_POINTS,
        bins: int = BINS,
        margin: float = 0.0,
        approximate: bool = False,
    ) -> DataFrame:
        """Estimate Gaussian kernel densities using Scott's rule, for columns with at least two distinct values.

        The grid has ``n_points`` points from min to max, extended by ``margin`` bandwidths on each side.
        Each group's ``density`` is weighted by its fraction of the values. ``scaled_density`` is scaled to overlay
        a histogram with ``bins`` bins. The cost grows with the number of distinct values, unless
        ``approximate`` is set to merge nearby values.
        """
        n = col("n")
        h = col("bandwidth")
        start = col("start")
        end = col("end")
        grid_params_df = (
            self._moments.filter("variance > 0")
            .withColumn("bandwidth", sqrt(col("variance") * n / (n - 1)) * n**-0.2)
            .withColumns(
                {"start": col("lo") - h * margin, "end": col("hi") + h * margin}
            )
        )

        value, point = col("value"), col("point")
        x = start + point * (end - start) / (n_points - 1)
        center, radius = (
            (length * (n_points - 1) / (end - start))
            for length in (value - start, h * _KERNEL_CUTOFF)
        )
        first_point = greatest(floor(center - radius), lit(0))
        last_point = least(ceil(center + radius), lit(n_points - 1))
        kernel_sums_df = (
            self._with(
                self._kernel_centres(grid_params_df, approximate), grid_params_df
            )
            .withColumn(
                "point",
                explode(sequence(first_point.cast("int"), last_point.cast("int"))),
            )
            .withColumn("z", (x - value) / h)
            .groupBy(*self._keys, "point")
            .agg(F.sum(col("weight") * exp(col("z") * col("z") * -0.5)).alias("amount"))
        )

        density = col("amount") / (col("n_feature") * h * math.sqrt(2 * math.pi))
        if not approximate:
            density = when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density)
        return self._on_grid(kernel_sums_df, grid_params_df, "point", n_points).select(
            *self._keys,
            "point",
            x.alias("x"),
            density.alias("density"),
            (density * col("n_feature") * (col("hi") - col("lo")) / bins).alias(
                "scaled_density"
            ),
            "bandwidth",
            "n",
        )

    @cached_property
    def boxes(self) -> DataFrame:
        """Box plot statistics: min, max, exact quartiles, and whiskers at the furthest values within 1.5 IQR of the box."""
        quartiles_df = materialize_adaptively(
            quartile_table(self._df, self._columns, self._by)
        )
        lower, upper = iqr_bounds(col("q1"), col("q3"))
        value = col("value")
        inlier = when(
            value.between(lower - FENCE_TOLERANCE, upper + FENCE_TOLERANCE), value
        )
        grouped = self._with(self._values, quartiles_df).groupBy(
            *self._keys, "q1", "median", "q3"
        )
        return materialize_adaptively(
            grouped.agg(
                F.min(inlier).alias("whisker_low"),
                F.max(inlier).alias("whisker_high"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )

    def violins(self, n_points: int = VIOLIN_POINTS) -> DataFrame:
        """Return a density curve per column, with its quartiles and whiskers repeated on every point."""
        density_df = self.density(n_points, margin=VIOLIN_CUT).select(
            *self._keys, "point", "x", "density"
        )
        return self._with(density_df, self.boxes.drop("min_value", "max_value"))

    def _with(self, df: DataFrame, stats_df: DataFrame) -> DataFrame:
        """Join per-curve statistics onto each row. Melted data is large, so it joins on column position for speed."""
        join_keys = self._keys
        if "position" in df.columns:
            position = (
                array_position(constant(self._columns, "array<string>"), col("feature"))
                - 1
            )
            stats_df = stats_df.withColumn("position", position).drop("feature")
            join_keys = ["position", *self._by]
        return join_lookup(df, stats_df, join_keys, "inner", match_nulls=bool(self._by))

    def _kernel_centres(self, params_df: DataFrame, approximate: bool) -> DataFrame:
        weight = F.sum("weight").alias("weight")
        if not approximate:
            return self._values.groupBy(*self._keys, "value").agg(weight)
        offset = col("value") - col("lo")
        centroid = col("lo") + F.sum(offset * col("weight")) / F.sum("weight")
        bin_id = floor(offset / (col("bandwidth") * _MERGE_WIDTH))
        merged_df = (
            self._with(self._values, params_df)
            .groupBy(*self._keys, "lo", bin_id)
            .agg(centroid.alias("value"), weight)
        )
        return merged_df.select(*self._keys, "value", "weight")

    def _on_grid(
        self, sums_df: DataFrame, stats_df: DataFrame, index_col: str, size: int
    ) -> DataFrame:
        """Expand each curve to ``size`` grid rows and left join ``amount`` from ``sums_df``, defaulting to 0."""
        grid_df = stats_df.withColumn(
            index_col, explode(sequence(lit(0), lit(size - 1)))
        )
        join_key = struct(*self._keys, index_col)
        amounts_df = sums_df.select(join_key.alias("slot"), "amount")
        return (
            grid_df.withColumn("slot", join_key)
            .join(amounts_df, "slot", "left")
            .fillna({"amount": 0})
        )


def pair_bin_counts(
    df: DataFrame, hue: str, columns: Sequence[str] | None = None, bins: int = BINS
) -> DataFrame:
    """Compute pair plot data: the non-empty bins of a 2D histogram for each column pair and ``hue`` value.

    A missing value excludes its row only from pairs involving that column. The cost per row is quadratic in
    the number of ``columns`` (all numeric columns by default). The result is empty for fewer than two columns.
    """
    require_columns(df, [hue])
    columns = resolve_numeric_columns(df, columns, exclude=[hue])

    def assign_bin(name: str, lo: float | None, hi: float | None) -> Column:
        if lo is None:
            return lit(None).cast("int")
        padding = 0.5 if lo == hi else 0.0
        return equal_width_bin(as_double(df, name), lo - padding, hi + padding, bins)

    row_bins = array(
        *(
            assign_bin(name, stats.lo, stats.hi)
            for name, stats in column_moments(df, columns).items()
        )
    )
    pairs = [{"x": x, "y": y} for x, y in combinations(range(len(columns)), 2)]
    names = constant(columns, "array<string>")
    x, y = col("x"), col("y")
    return (
        df.select(column(hue).alias("hue"), row_bins.cast("array<int>").alias("bins"))
        .select("hue", "bins", inline(constant(pairs, "array<struct<x: int, y: int>>")))
        .groupBy(
            x, y, "hue", col("bins")[x].alias("x_bin"), col("bins")[y].alias("y_bin")
        )
        .agg(count(col("bins")[x] + col("bins")[y]).alias("n"))
        .filter("n > 0")
        .select(
            names[x].alias("feature_x"),
            names[y].alias("feature_y"),
            "hue",
            "x_bin",
            "y_bin",
            "n",
        )
    )


def index_profile(
    df: DataFrame,
    order_by: str,
    columns: Sequence[str] | None = None,
    buckets: int = 100,
) -> DataFrame:
    """Summarize numeric columns in equal-frequency buckets of ``order_by``, to show drift and batch effects.

    ``order_by`` must be a numeric column without nulls or duplicates. To avoid a global sort, only the
    bucket boundaries are computed, and each row is then assigned to its bucket by lookup.
    """
    require_columns(df, [order_by])
    columns = resolve_numeric_columns(df, columns, exclude=[order_by])
    is_integral = isinstance(df.schema[order_by].dataType, IntegralType)
    sort_key = (
        column(order_by).cast("bigint") if is_integral else as_double(df, order_by)
    )

    def get_boundary_ranks(total: Column) -> Column:
        indices = sequence(lit(0), lit(buckets - 1))
        return transform(
            indices,
            lambda b: call_function("div", b * total + buckets - 1, lit(buckets)),
        )

    boundary_rows = order_statistics(
        df.select(sort_key.alias("value")), [], get_boundary_ranks
    ).collect()
    bucket_by_start = {
        row["value"]: max(row["ranks"]) * buckets // row["total"]
        for row in boundary_rows
    }
    starts = sorted(bucket_by_start)

    bucketed_df = melt_numbers(
        df.withColumn("_run", interval_index(sort_key, starts)), columns, ["_run"]
    )
    summary_df = bucketed_df.groupBy("feature", "_run").agg(
        count("*").alias("n_rows"),
        count("value").alias("n"),
        F.min("value").alias("min_value"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )
    bucket_ids = constant([bucket_by_start[start] for start in starts], "array<int>")
    lower_bounds = constant(starts, "array<bigint>" if is_integral else "array<double>")
    return summary_df.select(
        "feature",
        get(bucket_ids, "_run").alias("bucket"),
        get(lower_bounds, "_run").alias(f"first_{order_by}"),
        *summary_df.columns[2:],
    )
