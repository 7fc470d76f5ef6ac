"""Tree training from gradient histograms (Chen and Guestrin, "A scalable tree boosting system", 2016).

Rows are binned once and never shuffled afterwards. One aggregation per level sums weights, gradients and hessians by
node, feature and bin, so shuffle and collect sizes depend on the shape of the trees rather than the size of the table.
The sums are integers, which makes models bit-for-bit reproducible regardless of partitioning or task retries.
When nodes consider all features, only the smaller child is aggregated; its sibling is derived by histogram subtraction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct, when, xxhash64

from cohortlab.functions import draws
from cohortlab.functions.columns import as_double, column
from cohortlab.learning.ensembles import (
    LARGEST,
    Nodes,
    Tree,
    feature_array,
    feature_matrix,
)
from cohortlab.learning.features import LABEL
from cohortlab.operators.blocks import pack_arrays, unpack_arrays
from cohortlab.session import settings
from cohortlab.sources.scratch import cached

# Statistics are stored in units of 1 / FIXED_POINT_SCALE, so sums over a few trillion rows fit in 64 bits.
FIXED_POINT_SCALE = 2**20
# Bin edges are quantiles of a sample with this many labelled rows per bin.
SAMPLE_ROWS_PER_BIN = 200
# Approximate limit on the number of sums per aggregation. Levels that exceed it are aggregated in batches.
MOST_SUMS = 4_000_000

# Block size limits: the number of Arrow batches, and the number of feature and margin values.
_BATCHES_PER_BLOCK, _BLOCK_VALUES = 5, 2_000_000
# Spark's default batch sizes assume small rows. Each block is one large row, so a batch would hold a whole partition.
_SMALL_BATCH_CONF = {
    "spark.sql.inMemoryColumnarStorage.batchSize": "4",
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
}


class Block(NamedTuple):
    """A batch of training rows: per-feature ``bins``, class ``labels``, key ``hashes`` and ``margins``.

    The last axis of each array indexes the rows.
    """

    bins: np.ndarray
    labels: np.ndarray
    hashes: np.ndarray
    margins: np.ndarray

    def part(self, rows: np.ndarray) -> Block:
        """Return a block containing the rows at the given indices."""
        return Block(*(array.take(rows, axis=-1) for array in self))


class BinnedTree(Tree):
    """A tree evaluated on bin indices instead of raw values. Its thresholds must be among ``edges``."""

    def __init__(self, nodes: Nodes, edges: np.ndarray) -> None:
        super().__init__(nodes)
        self._last_left = (
            (edges[self.feature] <= self.threshold[:, None]).sum(axis=1) - 1
        ).astype(np.uint8)
        self._last_right = (edges.shape[1] - 1 - self.missing_left).astype(np.uint8)

    def goes_right(self, nodes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
        return (values > self._last_left[nodes]) & (values <= self._last_right[nodes])


class BinnedRows(NamedTuple):
    """Serialized row ``blocks`` and the upper bin ``edges`` of each feature. The last bin holds missing values."""

    blocks: DataFrame
    edges: np.ndarray

    @contextmanager
    def held(self) -> Iterator[None]:
        """Cache the blocks within this context, using small batches for caching, Arrow transfer and writes."""
        with settings(self.blocks.sparkSession, _SMALL_BATCH_CONF), cached(self.blocks):
            yield

    def total(
        self, aggregate_fn: Callable[[Block], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``aggregate_fn`` to every block and sum the resulting integer-valued arrays."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = (
                aggregate_fn(block).astype(np.int64)
                for block in _deserialize_blocks(batches)
            )
            sums = sum(partial_sums, np.zeros(shape, np.int64)).ravel()
            yield pa.record_batch(
                {"slot": np.flatnonzero(sums), "amount": sums[sums != 0]}
            )

        totals = (
            self.blocks.mapInArrow(sum_partition, "slot long, amount long")
            .groupBy("slot")
            .sum("amount")
            .toArrow()
        )
        result = np.zeros(shape, np.int64)
        result.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        return result

    def advanced(self, margins: Callable[[Block], np.ndarray]) -> DataFrame:
        """Return the blocks with their margins replaced by ``margins(block)``."""

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(block._replace(margins=margins(block)))
                for block in _deserialize_blocks(batches)
            )

        return self.blocks.mapInArrow(update_margins, "block binary")


@dataclass(frozen=True)
class GrowthParams:
    """Hyperparameters that control node splitting and leaf values.

    Attributes:
        shrinkage: the learning rate applied to each leaf's Newton step.
        l2, l1: the L2 and L1 regularization penalties on those steps.
        min_gain: a split must reduce the regularized loss by more than this.
        min_leaf_rows: the minimum total row weight in each child of a split.
        directions: per-feature monotonic constraints: 1 for non-decreasing, -1 for non-increasing
            and 0 for unconstrained. Empty if no feature is constrained.
    """

    max_depth: int
    shrinkage: float
    l2: float = 0.0
    l1: float = 0.0
    min_gain: float = 0.0
    min_leaf_rows: int = 1
    directions: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if (
            min(self.max_depth, self.min_leaf_rows, self.shrinkage) <= 0
            or min(self.l2, self.l1, self.min_gain) < 0
        ):
            raise ValueError(
                "Depth, leaf size and shrinkage must be positive, and no penalty negative"
            )

    def step(
        self, sums: np.ndarray, bounds: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute leaf values, subject to ``bounds``, and loss reductions from weight, gradient and hessian sums."""
        gradient, hessian = np.split(sums[..., 1:] / FIXED_POINT_SCALE, 2, axis=-1)
        numerator = -np.sign(gradient) * np.maximum(np.abs(gradient) - self.l1, 0)
        step = np.divide(
            numerator,
            hessian + self.l2,
            out=np.zeros_like(numerator),
            where=hessian + self.l2 > 0,
        )
        step = step.clip(*bounds)
        loss_delta = (
            gradient * step + (hessian + self.l2) * step**2 / 2 + self.l1 * np.abs(step)
        )
        return self.shrinkage * step, -loss_delta.sum(axis=-1)

    def split(
        self,
        nodes: Nodes,
        node_id: int,
        histogram: np.ndarray,
        features: np.ndarray,
        edges: np.ndarray,
    ) -> int | None:
        """Set a node's value and split it if the best gain exceeds ``min_gain``.

        Ties go to the first feature and lowest edge. Returns the larger child's index, or None if there is no split.
        """
        total = histogram[0].sum(axis=0)
        missing = histogram[:, -1:]
        cumulative = histogram[:, :-1].cumsum(axis=1)
        bounds = nodes[node_id].pop("bounds", (-LARGEST, LARGEST))
        value, parent_gain = self.step(total, bounds)
        nodes[node_id] |= _make_leaf(value, total)

        left = np.stack([cumulative, cumulative + missing], axis=2)
        right = total - left
        (left_values, left_gain), (right_values, right_gain) = self.step(
            left, bounds
        ), self.step(right, bounds)
        is_valid = (
            np.minimum(left[..., 0], right[..., 0])
            >= self.min_leaf_rows * FIXED_POINT_SCALE
        )
        if self.directions:
            is_valid &= (
                np.take(self.directions, features)[:, None, None]
                * (right_values - left_values)[..., 0]
                >= 0
            )
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, -np.inf)
        best = feature_idx, edge_idx, missing_left = np.unravel_index(
            gains.argmax(), gains.shape
        )
        if gains[best] <= self.min_gain + 1e-12 * parent_gain:
            return None
        nodes[node_id] |= {
            "feature": int(features[feature_idx]),
            "threshold": float(edges[features[feature_idx], edge_idx]),
            # If the node saw no missing values in training, send them to the larger child at prediction time.
            "missing_left": bool(
                missing_left
                if missing[feature_idx, 0, 0]
                else left[best][0] >= right[best][0]
            ),
            "left": len(nodes),
            "gain": float(gains[best]),
        }
        nodes += [
            _make_leaf(left_values[best], left[best]),
            _make_leaf(right_values[best], right[best]),
        ]
        if self.directions:
            # After a split on a constrained feature, bound both subtrees at the midpoint to preserve monotonicity.
            midpoint = (
                float(left_values[best][0] + right_values[best][0]) / 2 / self.shrinkage
            )
            ranges = [[bounds[0], midpoint], [midpoint, bounds[1]]]
            direction = self.directions[features[feature_idx]]
            nodes[-2]["bounds"], nodes[-1]["bounds"] = (
                ranges[::direction] if direction else [list(bounds)] * 2
            )
        return len(nodes) - (2 if left[best][0] >= right[best][0] else 1)


class HistogramSpec(NamedTuple):
    """The statistics summed in each bin. If gradients depend only on a row's class, one statistic per class suffices.

    Attributes:
        amounts: maps a block and a tree index to ``n_amounts`` arrays, each with one integer value per row.
        n_classes: the number of classes aggregated separately; 1 to aggregate all rows together.
        derivatives: converts sums with trailing axes (statistic, class) to sums of row weights, ``n_outputs``
            gradients and ``n_outputs`` hessians, in units of 1 / ``FIXED_POINT_SCALE``.
    """

    amounts: Callable[[Block, int], Sequence[np.ndarray]]
    n_amounts: int
    n_classes: int
    derivatives: Callable[[np.ndarray], np.ndarray]
    n_outputs: int


class _OpenNode(NamedTuple):
    tree: int
    number: int
    features: np.ndarray


def grow_trees(
    rows: BinnedRows,
    spec: HistogramSpec,
    params: GrowthParams,
    feature_sampler: Callable[[], np.ndarray],
    n_trees: int = 1,
) -> list[Nodes]:
    """Grow trees together, level by level. ``feature_sampler`` draws a fixed number of candidate features per node."""
    trees: list[Nodes] = [[{"value": [0.0] * spec.n_outputs}] for _ in range(n_trees)]
    level = [_OpenNode(tree, 0, feature_sampler()) for tree in range(n_trees)]
    shape = len(level[0].features), rows.edges.shape[1], spec.n_amounts, spec.n_classes
    batch_size = max(MOST_SUMS // int(np.prod(shape)), 1)
    # Parent histograms for the nodes derived by subtraction, keyed by (tree index, node index).
    parent_sums: dict[tuple[int, int], np.ndarray] = {}
    for _ in range(params.max_depth):
        can_subtract = shape[0] == len(rows.edges) and 2 * len(level) <= batch_size
        for batch in batched(level, batch_size):
            to_aggregate = [
                node for node in batch if (node.tree, node.number) not in parent_sums
            ]
            totals = rows.total(
                _make_histogram_fn(trees, to_aggregate, spec, rows.edges),
                (len(to_aggregate), *shape),
            )
            sums = {
                (node.tree, node.number): total
                for node, total in zip(to_aggregate, totals)
            }
            for tree, node_id, features in batch:
                if (tree, node_id) in parent_sums:
                    sibling_id = node_id + 1 if node_id % 2 else node_id - 1
                    sums[tree, node_id] = (
                        parent_sums.pop((tree, node_id)) - sums[tree, sibling_id]
                    )
                larger = params.split(
                    trees[tree],
                    node_id,
                    spec.derivatives(sums[tree, node_id]),
                    features,
                    rows.edges,
                )
                if larger and can_subtract:
                    parent_sums[tree, larger] = sums[tree, node_id]
        left_ids = [
            (tree, trees[tree][node_id].get("left")) for tree, node_id, _ in level
        ]
        level = [
            _OpenNode(tree, left + side, feature_sampler())
            for tree, left in left_ids
            if left
            for side in (0, 1)
        ]
    return trees


def make_feature_sampler(
    n_features: int, n_sampled: int, seed: int | Sequence[int]
) -> Callable[[], np.ndarray]:
    """Return a seeded function that samples a sorted subset of feature indices on each call."""
    rng = np.random.default_rng(seed)
    return lambda: np.sort(rng.permutation(n_features)[:n_sampled])


def key_hash(key: str) -> Column:
    """Hash the key column to seed each row's random draws."""
    return xxhash64(column(key))


def uniform_draws(hashes: np.ndarray, seed: int, stream: int) -> np.ndarray:
    """Map each key hash to a deterministic uniform value in [0, 1). Each stream gives different values."""
    mixed = hashes.view(np.uint64) ^ np.random.SeedSequence(
        [seed, stream]
    ).generate_state(1, np.uint64)
    # The shifts and multipliers of the SplitMix64 generator.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> shift) * np.uint64(multiplier)
    return (mixed >> 11) / 2**53


def prepare_labelled_rows(
    df: DataFrame, columns: Sequence[str], key: str, n_classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``label``, ``features`` and key ``hash`` of the labelled rows, and the row count per class."""
    if n_classes < 2:
        raise ValueError("n_classes must be at least 2")
    label = as_double(df, LABEL)
    label_index = when(
        label.isin([float(class_id) for class_id in range(n_classes)]), label
    ).cast("int")
    labelled_df = df.filter(label.isNotNull()).select(
        label_index, feature_array(df, columns), key_hash(key)
    )
    labelled_df = labelled_df.toDF(LABEL, "features", "hash")
    class_counts = dict(labelled_df.groupBy(LABEL).count().collect())
    if not class_counts or None in class_counts:
        raise ValueError(
            f"There must be labelled rows, and each label a whole number from 0 to {n_classes - 1}"
        )
    return labelled_df, np.array(
        [class_counts.get(class_id, 0) for class_id in range(n_classes)]
    )


def bin_rows(
    rows: DataFrame,
    n_rows: int,
    n_bins: int,
    base: Sequence[float],
    earlier: Sequence[Tree] = (),
) -> BinnedRows:
    """Bin the ``n_rows`` rows from :func:`prepare_labelled_rows` and pack them into blocks, one byte per feature value.

    Margins start at ``base`` plus the predictions of the ``earlier`` trees, whose thresholds need not be bin edges.
    """
    if not 2 <= n_bins <= 255:
        raise ValueError("n_bins must be from 2 to 255")
    edges = np.array(
        [
            _compute_bin_edges(values, n_bins)
            for values in _sample_features(rows, n_rows, SAMPLE_ROWS_PER_BIN * n_bins).T
        ]
    )
    rows_per_block = _BLOCK_VALUES // (len(edges) + len(base)) + 1

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
            for batch in table.combine_chunks().to_batches(rows_per_block):
                matrix = feature_matrix(batch["features"])
                bins = np.array(list(map(_assign_bins, edges, matrix.T)))
                labels = batch[LABEL].to_numpy()
                labels = labels.astype(np.min_scalar_type(labels.max()))
                margins = sum(
                    (tree.predict(matrix) for tree in earlier),
                    np.tile(base, (len(batch), 1)),
                )
                yield _serialize_block(
                    Block(
                        bins,
                        labels,
                        batch["hash"].to_numpy(),
                        np.ascontiguousarray(margins.T),
                    )
                )

    return BinnedRows(rows.mapInArrow(bin_partition, "block binary"), edges)


def _make_leaf(value: np.ndarray, sums: np.ndarray) -> dict:
    """Build a leaf node with its ``value`` and the ``hessian`` sum of its rows for the last output."""
    return {"value": value.tolist(), "hessian": float(sums[-1] / FIXED_POINT_SCALE)}


def _sample_features(rows: DataFrame, n_rows: int, size: int) -> np.ndarray:
    """Return the features of the ``size`` distinct rows with the lowest draws, prefiltering to limit the shuffle."""
    # The generator blocks predicate pushdown, which would recompute every feature and repeat shared subexpressions.
    rows = rows.select(inline(F.array(struct("hash", "features"))))
    draws_df = rows.select(
        draws.uniform(xxhash64("hash", "features"), 0).alias("draw"), "features"
    )
    fraction = 1.25 * size / n_rows
    while True:
        sample = (
            draws_df.filter(col("draw") < fraction)
            .distinct()
            .orderBy("draw")
            .limit(size)
            .toArrow()
        )
        if len(sample) == size or fraction >= 1:
            return feature_matrix(sample["features"])
        fraction *= 8


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    values = values[~np.isnan(values)]
    edges = np.unique(values)
    if len(edges) >= n_bins:
        edges = np.unique(
            np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
    return np.concatenate([edges, np.full(n_bins - len(edges), LARGEST), [np.nan]])


def _assign_bins(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index, using a vectorized binary search to avoid branch mispredictions."""
    inner_edges = edges[edges < LARGEST]
    padded = np.append(inner_edges, np.full(len(inner_edges), np.inf))
    bins = np.zeros(len(values), np.uint8)
    for bit in reversed(range(len(inner_edges).bit_length())):
        bins += (padded[2**bit - 1 :].take(bins) < values).view(np.uint8) * np.uint8(
            2**bit
        )
    return bins + np.isnan(values).view(np.uint8) * np.uint8(len(edges) - 1)


def _make_histogram_fn(
    trees: list[Nodes],
    nodes: Sequence[_OpenNode],
    spec: HistogramSpec,
    edges: np.ndarray,
) -> Callable[[Block], np.ndarray]:
    """Return a function that computes the histograms of ``nodes`` for one block. ``nodes`` must be sorted by tree."""
    grouped = groupby(nodes, lambda node: node.tree)
    by_tree = [
        (tree_id, BinnedTree(trees[tree_id], edges), list(tree_nodes))
        for tree_id, tree_nodes in grouped
    ]
    (n_features, n_bins), n_sampled = edges.shape, len(nodes[0].features)

    def compute_histograms(
        block: Block, tree_id: int, tree: BinnedTree, tree_nodes: list[_OpenNode]
    ) -> np.ndarray:
        # Rows in other nodes go to an extra slot that is discarded, or are filtered out first if there are many.
        node_to_slot = np.full(len(tree.left), len(tree_nodes))
        node_to_slot[[node.number for node in tree_nodes]] = range(len(tree_nodes))
        slots = node_to_slot.take(tree.leaves(block.bins.T))
        is_active = slots < len(tree_nodes)
        if np.count_nonzero(is_active) < 0.7 * len(slots):
            active_idx = np.flatnonzero(is_active)
            block, slots = block.part(active_idx), slots.take(active_idx)

        bins, n_rows = block.bins, len(slots)
        if n_sampled < n_features:
            offsets = (
                np.array([node.features for node in (*tree_nodes, tree_nodes[0])]).T
                * n_rows
            )
            row_idx = np.arange(n_rows)
            bins = [block.bins.take(offset.take(slots) + row_idx) for offset in offsets]
        groups = slots * spec.n_classes + block.labels if spec.n_classes > 1 else slots
        cell_offsets = groups * n_bins
        stats = spec.amounts(block, tree_id)
        sums = _accumulate_histograms(
            cell_offsets, bins, stats, (len(tree_nodes) + 1) * spec.n_classes * n_bins
        )
        return sums.reshape(
            n_sampled, spec.n_amounts, -1, spec.n_classes, n_bins
        ).transpose(2, 0, 4, 1, 3)[:-1]

    return lambda block: np.concatenate(
        [compute_histograms(block, *entry) for entry in by_tree]
    )


def _accumulate_histograms(
    cell_offsets: np.ndarray,
    bins: Sequence[np.ndarray],
    stats: Sequence[np.ndarray],
    n_cells: int,
) -> np.ndarray:
    """Return sums by feature, statistic and cell. Statistics are paired as complex numbers to sum two per pass."""
    pairs = np.empty((len(stats) // 2, len(cell_offsets)), complex)
    for pair, real, imaginary in zip(pairs, stats[::2], stats[1::2]):
        pair.real, pair.imag = real, imaginary
    sums = np.empty((len(bins), len(stats), n_cells))
    for feature_sums, feature_bins in zip(sums, bins):
        cells = cell_offsets + feature_bins
        for i, pair in enumerate(pairs):
            total = np.zeros(n_cells, complex)
            np.add.at(total, cells, pair)
            feature_sums[2 * i], feature_sums[2 * i + 1] = total.real, total.imag
        if len(stats) % 2:
            feature_sums[-1] = np.bincount(cells, stats[-1], n_cells)
    return sums


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch({"block": [pack_arrays(*block)]})


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        Block(*unpack_arrays(packed)) for batch in batches for packed in batch["block"]
    )
