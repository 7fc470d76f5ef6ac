"""Mutual information between numeric features and a class label, computed without sampling.

Uses the estimator from Ross, "Mutual information between discrete and continuous
data sets", PLoS ONE 9 (2014). Each value's neighborhood (``ball`` in the schemas) extends to its
k-th nearest neighbor of the same class, and ``m`` counts the values of any class inside it:

    psi(n) + mean(psi(k) - psi(class size) - psi(m))

Values are split into range partitions of roughly equal size, which are sorted independently. If a
value has k same-class neighbors on both sides within its partition, its whole neighborhood is local.
Only the few remaining values, at partition boundaries, need a second pass across partitions.

Ties are broken by infinitesimal noise: a point is the complex number ``value +
noise * 1j``, which NumPy sorts by value first. Additive noise would run out of distinct doubles
in a long run of tied values. Partition boundaries can fall inside such runs, so ties cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlab.functions import draws
from cohortlab.functions.columns import (
    as_double,
    column,
    resolve_numeric_columns,
    observed,
    require_columns,
)
from cohortlab.functions.numeric import digamma
from cohortlab.operators.blocks import group_by_label
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.reshape import rank_features
from cohortlab.sources.scratch import (
    materialize_adaptively,
    materialize,
    working_tables,
)
from cohortlab.sources.tables import create_local_table

VALUES_PER_RANGE = 1_000_000

# A point near a partition boundary; ``pending`` is set if its neighborhood may cross the boundary.
_BOUNDARY_DTYPE = np.dtype([("x", np.complex128), ("pending", np.bool_)])
# A probe is one bound of a pending point's neighborhood: ``sign`` is -1 for the lower and +1 for the upper.
_PROBE_SCHEMA = (
    "feature int, label bigint, ball bigint, sign bigint, value double, noise double"
)
# Summary of one feature in one range partition: its minimum point, point count, sorted points,
# a histogram of interior neighborhood sizes, and the boundary points of each class.
_RANGE_SCHEMA = pa.schema(
    {
        "feature": pa.int32(),
        "value": pa.float64(),
        "noise": pa.float64(),
        "size": pa.int64(),
        "points": pa.binary(),
        "balls": pa.map_(pa.int64(), pa.int64()),
        "borders": pa.map_(pa.int64(), pa.binary()),
    }
)


def mutual_information(
    df: DataFrame,
    target: str,
    key: str | None = None,
    features: Sequence[str] | None = None,
    n_neighbors: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Rank features by their mutual information with the class label ``target``, in nats.

    Rows with a missing value in any feature or the target are dropped for all features, as are
    singleton classes. A ``key`` that identifies rows makes tie-breaking independent
    of row order. ``features`` defaults to all other numeric columns.

    Returns:
        A DataFrame with ``feature``, ``n`` (the number of rows used), ``mutual_information`` and ``mi_rank``.
    """
    if key is None:
        df, key = (
            materialize(df.withColumn("_row", monotonically_increasing_id())),
            "_row",
        )
    features = resolve_numeric_columns(
        df, features, exclude=require_columns(df, [target, key])
    )
    value_cols = {f"value_{i}": as_double(df, name) for i, name in enumerate(features)}
    labeled_df = df.select(
        column(key).alias("key"),
        observed(df, target).alias("label"),
        *(v.alias(name) for name, v in value_cols.items()),
    )
    # Avoid ``dropna``, which would make the optimizer infer a constraint for every subset of the features.
    complete_df = labeled_df.where(
        " AND ".join(f"{name} IS NOT NULL" for name in labeled_df.columns)
    )
    labeled_df, n, class_term = _drop_singleton_classes(
        complete_df.withColumn("label", xxhash64("label")), n_neighbors
    )

    scores = dict.fromkeys(features)
    if n and features:
        noise_array = array(
            *(draws.normal(col("key"), seed, name) for name in features)
        ).alias("noises")
        melted = posexplode(array(*value_cols)).alias("feature", "value")
        points_df = labeled_df.select("label", noise_array, *value_cols).select(
            "label", "noises", melted
        )
        points_df = points_df.select(
            "feature", "value", col("noises")[col("feature")].alias("noise"), "label"
        )
        n_partitions = max(
            math.ceil(n * len(features) / VALUES_PER_RANGE),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        partitioned_df = points_df.repartitionByRange(
            n_partitions, "feature", "value", "noise"
        )
        mi_expr = (
            digamma(lit(n)) + (class_term - F.sum(digamma(col("m")) * col("times"))) / n
        )
        with working_tables(df.sparkSession, free_shuffles=False) as store:
            ranges_df = store(
                partitioned_df.mapInArrow(
                    partial(_summarize_range_partition, k=n_neighbors),
                    from_arrow_schema(_RANGE_SCHEMA),
                )
            )
            estimates = (
                _count_neighborhood_sizes(ranges_df, n_neighbors)
                .groupBy("feature")
                .agg(mi_expr)
                .collect()
            )
        scores = {features[position]: max(score, 0.0) for position, score in estimates}
    scores_df = create_local_table(
        df.sparkSession,
        [(name, n, score) for name, score in scores.items()],
        "feature string, n bigint, mutual_information double",
    )
    return rank_features(scores_df, col("mutual_information"), "mi_rank")


def _drop_singleton_classes(rows: DataFrame, k: int) -> tuple[DataFrame, int, float]:
    """Drop single-row classes. Return the remaining rows, their count and their sum of ``psi(k) - psi(class size)``."""
    class_sizes_df = rows.groupBy("label").agg(count("*").alias("size"))
    size = col("size")
    term = size * (digamma(least(size - 1, lit(k))) - digamma(size))
    n_singletons, n, class_term = class_sizes_df.agg(
        count_if(size == 1), F.sum(when(size > 1, size)), F.sum(when(size > 1, term))
    ).first()
    if n_singletons:
        rows = join_lookup(
            rows,
            materialize_adaptively(class_sizes_df.where(size == 1).select("label")),
            ["label"],
            "left_anti",
        )
    return rows, n or 0, class_term


def _count_neighborhood_sizes(ranges: DataFrame, k: int) -> DataFrame:
    """Return neighborhood sizes (``m``) and their frequencies (``times``) for each ``feature`` index."""
    boundary_groups = ranges.select(
        "feature", explode("borders").alias("label", "records")
    ).groupBy("feature", "label")
    probes_df = boundary_groups.applyInArrow(
        lambda class_table: _build_boundary_probes(class_table, k), _PROBE_SCHEMA
    )

    # Sorted together with the partition minimums, each probe follows the start of the partition that contains it.
    running_window = Window.partitionBy("feature").orderBy("value", "noise")
    range_start = when(isnotnull("size"), struct("value", "noise"))
    assigned_probes_df = (
        ranges.select("feature", "value", "noise", "size")
        .unionByName(probes_df, allowMissingColumns=True)
        .withColumns(
            {
                "start": F.max(range_start).over(running_window),
                "through_range": F.sum("size").over(running_window),
            }
        )
        .where("size IS NULL AND start IS NOT NULL")
    )
    range_groups = ranges.select(
        "feature", range_start.alias("start"), "points"
    ).groupBy("feature", "start")
    ranks_df = range_groups.cogroup(
        assigned_probes_df.groupBy("feature", "start")
    ).applyInArrow(
        _rank_probes, "feature int, label bigint, ball bigint, signed_rank bigint"
    )
    boundary_df = ranks_df.groupBy("feature", "label", "ball").agg(
        greatest(F.sum("signed_rank"), lit(1)).alias("m")
    )
    interior_df = ranges.select("feature", explode("balls").alias("m", "times"))
    return interior_df.unionByName(
        boundary_df.select("feature", "m", lit(1).alias("times"))
    )


def _to_complex_points(table: pa.Table) -> np.ndarray:
    return table["value"].to_numpy() + 1j * table["noise"].to_numpy()


def _neighborhood_bounds(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's neighborhood as a half-open interval [lower, upper), given the sorted points of one class."""
    k = min(k, len(points) - 1)
    padded = np.concatenate([np.full(k, -np.inf), points, np.full(k, np.inf)])
    lags = [padded[k - offset :][: len(points)] for offset in range(k + 1)]
    leads = [padded[k + offset :][: len(points)] for offset in range(k + 1)]
    radius = reduce(
        np.minimum,
        (
            np.maximum(points - left, right - points)
            for left, right in zip(lags, reversed(leads))
        ),
    )

    # Use the k-th neighbor itself as the bound on its side, since adding the radius could round past it.
    lower, upper = points - radius, points + radius
    for left, right in zip(lags[1:], leads[1:]):
        np.copyto(lower, left, where=points - left == radius)
        np.copyto(upper, right, where=right - points == radius)
    lower.imag = np.nextafter(lower.imag, np.inf)
    return lower, upper


def _summarize_range_partition(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one ``_RANGE_SCHEMA`` row for each feature that has points in the partition."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    points = _to_complex_points(table)
    labels = table["label"].to_numpy()
    for feature, indices in group_by_label(
        table["feature"].to_numpy(), np.arange(len(table))
    ):
        indices = indices[np.argsort(points[indices])]
        x, sizes, boundaries = points[indices], [], []
        for label, class_points in group_by_label(labels[indices], x):
            lower, upper = _neighborhood_bounds(class_points, k)
            sizes.append(
                np.maximum(
                    np.searchsorted(x, upper[k:-k]) - np.searchsorted(x, lower[k:-k]), 1
                )
            )
            edge_offset = np.minimum(
                np.arange(len(class_points)), np.arange(len(class_points))[::-1]
            )
            is_boundary = edge_offset < 2 * k
            boundaries.append(
                (
                    label,
                    np.rec.fromarrays(
                        [class_points[is_boundary], edge_offset[is_boundary] < k],
                        dtype=_BOUNDARY_DTYPE,
                    ).tobytes(),
                )
            )
        size_counts = list(zip(*np.unique(np.concatenate(sizes), return_counts=True)))
        row = (
            feature,
            x[0].real,
            x[0].imag,
            len(x),
            x.tobytes(),
            size_counts,
            boundaries,
        )
        yield pa.record_batch([[entry] for entry in row], _RANGE_SCHEMA)


def _build_boundary_probes(class_table: pa.Table, k: int) -> pa.Table:
    """Build lower and upper probes for each pending point from one class's boundary points (at most 4 * k per partition)."""
    boundary_points = np.frombuffer(
        b"".join(class_table["records"].to_pylist()), _BOUNDARY_DTYPE
    )
    boundary_points = boundary_points[np.argsort(boundary_points["x"])]
    bounds = np.stack(_neighborhood_bounds(boundary_points["x"], k))[
        :, boundary_points["pending"]
    ].ravel()
    n_pending = len(bounds) // 2
    return pa.table(
        {
            **{
                name: pa.repeat(class_table[name][0], len(bounds))
                for name in ("feature", "label")
            },
            "ball": np.tile(np.arange(n_pending), 2),
            "sign": np.repeat([-1, 1], n_pending),
            "value": bounds.real.copy(),
            "noise": bounds.imag.copy(),
        }
    )


def _rank_probes(held: pa.Table, probes: pa.Table) -> pa.Table:
    """Compute the signed global rank of each probe in a partition: its sign times the feature's point count below it."""
    x = np.frombuffer(held["points"][0].as_buffer(), np.complex128)
    ranks = (
        probes["through_range"].to_numpy()
        - len(x)
        + np.searchsorted(x, _to_complex_points(probes))
    )
    return probes.select(["feature", "label", "ball"]).append_column(
        "signed_rank", [ranks * probes["sign"].to_numpy()]
    )
