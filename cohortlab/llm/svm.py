"""Linear support vector machines (SVMs) and size-bounded sampling of their training data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlab.llm.buffers import offsets
from cohortlab.llm.corpus import ROW_BYTES
from cohortlab.llm.ngrams import SparseRows
from cohortlab.operators.lookup import join_lookup
from cohortlab.sources.scratch import collect_if_small, working_tables
from cohortlab.sources.tables import create_local_table

# Output schema of a training task: sparse feature indices, their weights and the intercept.
SVM_FIELDS = {
    "columns": pa.list_(pa.int32()),
    "weights": pa.list_(pa.float32()),
    "intercept": pa.float64(),
}

# Squared value of the constant feature used to fit the intercept.
_INTERCEPT_SQUARE = 0.25
_SAMPLE_SORT_COLUMNS = ("label", "priority", "cost", "text")


class Hyperplane(NamedTuple):
    """A fitted linear model."""

    weights: np.ndarray
    intercept: float

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return each row's signed margin: above 0 for the positive class, beyond +/-1 for confident predictions."""
        return features.dot(self.weights) + self.intercept


def fit_on_sample(
    examples: DataFrame,
    sample_bytes: int,
    fit: Callable[[pa.Array, pa.Array], Iterable[dict]],
    fields: dict,
) -> list[pa.StructScalar]:
    """Fit a model in a single task on a size-bounded, stratified sample of ``doc_id``, ``text`` and ``label`` rows.

    ``sample_bytes`` is split evenly across labels. Texts are never truncated, and a label with no sampled rows falls
    back to its shortest text, even if that exceeds the budget. Sampling probability is inversely proportional to text
    length, which requires only per-label row counts and favours short texts, the hardest to classify. Sampling is
    deterministic by ID and independent of partitioning. Null labels are dropped; if no rows remain, ``fit`` is not
    called.

    Args:
        fit: maps the sample's sorted labels and their texts to model rows with the schema ``fields``.
            Only the model rows are collected and returned, never the sample.
    """
    labelled_df = examples.where(isnotnull("label"))
    max_rows = sample_bytes // ROW_BYTES
    counts = collect_if_small(labelled_df.groupBy("label").count(), max_rows)
    if counts is None:
        raise ValueError(
            f"sample_bytes has room for {max_rows} texts, and there are more labels than that"
        )
    if not counts:
        return []
    label_budget = sample_bytes / len(counts)
    schema = pa.schema(fields)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for row in fit(*_trim_to_budget(batches, label_budget)):
            yield pa.RecordBatch.from_pylist([row], schema)
        _release_memory()

    with working_tables(examples.sparkSession) as store:
        sample_df = _draw(
            labelled_df,
            {label: label_budget / n_rows for label, n_rows in counts},
            label_budget,
            store,
        )
        model = (
            sample_df.coalesce(1)
            .mapInArrow(fit_partition, from_arrow_schema(schema))
            .toArrow()
        )
    return [row for batch in model.to_batches() for row in batch.to_struct_array()]


def to_dense(indices: np.ndarray, values: np.ndarray, n_features: int) -> np.ndarray:
    """Convert sparse ``indices`` and ``values`` to a dense vector of length ``n_features``."""
    dense = np.zeros(n_features, np.float32)
    dense[indices] = values
    return dense


def fit_linear_svm(
    features: SparseRows,
    labels: np.ndarray,
    n_features: int,
    cost: float,
    max_iter: int = 40,
    tolerance: float = 0.1,
) -> Hyperplane:
    """Minimize ``|w|^2 / 2 + cost * sum(hinge loss)`` by dual coordinate descent (Hsieh et al., ICML 2008).

    Args:
        labels: 1 or -1 for the two classes, or 0 to exclude a row.
        max_iter: maximum passes over the data. The projected gradient usually falls below ``tolerance`` sooner.
    """
    weights = np.zeros(n_features, np.float32)
    intercept = 0.0
    bounds = features.bounds.tolist()
    signs = labels.tolist()
    duals = [0.0] * len(labels)
    active_rows = all_rows = np.flatnonzero(labels).tolist()
    rng = np.random.default_rng(0)
    for _ in range(max_iter):
        max_violation, next_active_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            entries = slice(bounds[row], bounds[row + 1])
            columns = features.columns[entries]
            values = features.values[entries]
            sign = signs[row]
            dual = duals[row]
            gradient = sign * (float(weights.take(columns) @ values) + intercept) - 1
            if dual > 0 or gradient < tolerance:
                next_active_rows.append(row)
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            max_violation = max(max_violation, abs(gradient))
            duals[row] = min(
                max(
                    dual - gradient / (float(values @ values) + _INTERCEPT_SQUARE), 0.0
                ),
                cost,
            )
            step = sign * (duals[row] - dual)
            weights[columns] += step * values
            intercept += step * _INTERCEPT_SQUARE
        if max_violation < tolerance and active_rows is all_rows:
            break
        # Shrinking heuristic: skip rows well outside the margin until the active set converges, then recheck them.
        active_rows = all_rows if max_violation < tolerance else next_active_rows
    return Hyperplane(weights, intercept)


def confidence(margins: np.ndarray) -> np.ndarray:
    """Map margins to logistic confidence scores: 0.5 on the hyperplane and 0.95 at a margin of 1."""
    return 0.5 + 0.5 * np.tanh(1.5 * margins)


def _draw(
    df: DataFrame,
    thresholds: dict,
    label_budget: float,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sample rows whose hash-based ``priority`` is within their label's bytes-per-row threshold.

    Adds each row's ``cost`` in bytes. A label with no sampled rows falls back to its shortest text.
    """
    cost = octet_length("text").cast("long") + ROW_BYTES
    row_hash = when(isnull("doc_id"), xxhash64("text")).otherwise(xxhash64("doc_id"))
    priority = cost * (pmod(row_hash, lit(2**32)) / 2**32)
    scored_df = df.select(
        "label", cost.alias("cost"), priority.alias("priority"), "text"
    )

    thresholds_df = create_local_table(
        scored_df.sparkSession,
        thresholds.items(),
        scored_df.select("label").schema.add("allowance", "double"),
    )
    # This prefilter does not reference the label, so it can be pushed down to the scan even through a join.
    candidates_df = scored_df.where(
        (col("priority") <= max(thresholds.values())) & (col("cost") <= label_budget)
    )
    sample_df = store(
        join_lookup(candidates_df, thresholds_df, ["label"], "inner")
        .where("priority <= allowance")
        .drop("allowance")
    )

    missing_labels = thresholds.keys() - set(
        sample_df.agg(collect_set("label")).first()[0]
    )
    if not missing_labels:
        return sample_df
    shortest_row = F.min(struct("cost", "priority", "text")).alias("row")
    fallback_df = (
        scored_df.where(col("label").isin(list(missing_labels)))
        .groupBy("label")
        .agg(shortest_row)
    )
    return sample_df.union(store(fallback_df.select("label", "row.*")))


def _trim_to_budget(
    batches: Iterator[pa.RecordBatch], label_budget: float
) -> tuple[pa.Array, pa.Array]:
    """Return the labels and texts that fit each label's byte budget, in priority order.

    The first row of each label is always retained. Batches are trimmed incrementally, because all duplicates of a
    sampled row are sampled too.
    """
    retained_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*retained_batches, batch]).sort_by(
            [(name, "ascending") for name in _SAMPLE_SORT_COLUMNS]
        )
        retained_batches = table.filter(
            _cumulative_cost_by_label(table) < label_budget
        ).to_batches()
    table = pa.Table.from_batches(retained_batches)
    cumulative_cost = _cumulative_cost_by_label(table)
    table = table.filter(
        (cumulative_cost == 0)
        | (cumulative_cost + table["cost"].to_numpy() <= label_budget)
    )
    return table["label"].combine_chunks(), table["text"].combine_chunks()


def _cumulative_cost_by_label(table: pa.Table) -> np.ndarray:
    labels = table["label"].combine_chunks().dictionary_encode().indices
    prefix_sums = offsets(table["cost"].to_numpy())
    return prefix_sums[:-1] - prefix_sums[np.searchsorted(labels, labels)]


def _release_memory() -> None:
    """Release unused memory left by earlier tasks on this reused worker, to reduce peak usage during fitting."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
