"""Running totals and row numbers over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from cohortlab.functions.columns import column
from cohortlab.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive cumulative sum ``<name>`` and a group total ``<name>_total`` for each named measure.

    An ordinary window would sort an entire group in one task. Instead, this range-partitions
    the rows about evenly, computes cumulative sums within each partition, and adds the totals
    of the preceding partitions as offsets. ``order`` should be unique within a group.
    """
    keys = [column(name) for name in by]
    # Range boundaries are sampled, so materialize to ensure both sides of the join below see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )

    partition_window = Window.partitionBy("_range", *keys).orderBy(*order)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums, global_sums = {}, {}
    for name, measure in measures.items():
        local_sums[name] = F.sum(measure).over(cumulative_window)
        local_sums[f"{name}_total"] = F.sum(measure).over(full_window)
        global_sums[name] = col(name) + coalesce(col("_before")[name], lit(0))
        global_sums[f"{name}_total"] = coalesce(
            col("_whole")[name], col(f"{name}_total")
        )

    join_condition = struct("_range", *keys) == col("_piece")
    joined_df = partitioned_df.withColumns(local_sums).join(
        broadcast(_cross_partition_offsets(partitioned_df, keys, measures)),
        join_condition,
        "left",
    )
    return joined_df.withColumns(global_sums).drop(
        "_range", "_piece", "_before", "_whole"
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based row number per group as ``output_column``, and the group size as ``<output_column>_total``."""
    return running_totals(df, by, order, {output_column: lit(1)})


def _cross_partition_offsets(
    partitioned_df: DataFrame, keys: list[Column], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute per-partition offsets and group totals for groups that span multiple partitions.

    Only the first and last groups in a range partition can cross its boundaries, so the result has
    at most two rows per shuffle partition, regardless of the data, and is safe to broadcast.
    """
    subtotals_df = partitioned_df.groupBy("_range", *keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        struct("_range", *keys).alias("_piece"),
        struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in measures)
        ).alias("_before"),
        struct(*(F.sum(name).over(full_window).alias(name) for name in measures)).alias(
            "_whole"
        ),
        count("*").over(full_window).alias("_pieces"),
    )
    return offsets_df.filter(col("_pieces") > 1).drop("_pieces")
