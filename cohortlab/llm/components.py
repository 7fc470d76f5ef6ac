"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)


def connected_components(
    edge_list: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each node ``id`` to its ``component``, labelled by the smallest id. That root node itself is omitted.

    In each iteration, every node takes its smallest neighbour as its parent. Edges to parents are then redirected
    to grandparents, and all other edges to the parents of their endpoints, until only stars remain (Liu and
    Tarjan, SOSA 2019). Path lengths halve each iteration. Neighbours are only aggregated to a minimum, never
    collected, and both sides of each join are materialized so adaptive query execution can split skewed partitions.

    Args:
        edge_list: two columns of non-null node ids, in either order.
        checkpoint: writes a DataFrame to shared storage and reads it back.
    """
    edges = checkpoint(
        _orient_edges(edge_list.toDF("one", "other"))
        .select("high", "low", lit(True).alias("moved"))
        .distinct()
    )
    while not edges.filter("moved").isEmpty():
        parents = checkpoint(edges.groupBy("high").agg(F.min("low").alias("parent")))
        with_parents = edges.join(parents.hint("merge"), "high")
        with_parents = with_parents.join(
            parents.toDF("low", "low_parent").hint("merge"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        next_edges = with_parents.select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("one"),
            coalesce("low_parent", "low").alias("other"),
            (~is_parent_edge | isnotnull("low_parent")).alias("moved"),
        )
        edges = checkpoint(
            _orient_edges(next_edges)
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
    return edges.select(col("high").alias("id"), col("low").alias("component"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("one != other").withColumns(
        {"high": greatest("one", "other"), "low": least("one", "other")}
    )
