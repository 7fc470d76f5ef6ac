"""PCA whitening of embeddings using an incremental eigendecomposition.

1. Each partition computes the spectrum of its rows with centred rank-one updates (:mod:`.spectra`).
2. The spectra are merged with further rank-one updates, in a tree reduction with small shuffles.
3. A second scan projects all rows onto the leading eigenvectors and solves the eigenproblem in that subspace
   (Rayleigh-Ritz). This removes the rounding error that the updates accumulate in the eigenvalues and angles.

Input rows are never shuffled or collected. Each task holds one batch and a few d x d matrices for vector dimension d.
A whitener retains its spectrum, so it can be updated with new rows without rescanning earlier data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id, when

from cohortlab.functions.columns import column
from cohortlab.llm.spectra import Spectrum
from cohortlab.llm.vectors import finite_or_null, to_padded_matrix
from cohortlab.operators.blocks import pack_arrays, matrix_to_list_array, unpack_arrays
from cohortlab.sources import files
from cohortlab.sources.scratch import working_tables

# Number of spectra merged per task.
FAN_IN = 8
# Extra vectors in the refinement subspace, in case eigenvalues are clustered around the last requested component.
SPARE_VECTORS = 4
# Rounding noise threshold: for a variance, relative to the largest; for a standard deviation, to the mean's norm.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Whitener:
    """A whitening model fitted by :func:`fit_whitener`, including the full ``spectrum`` of its training vectors.

    The rows of ``components`` are unit eigenvectors of the covariance (divisor ``n``), by descending ``variances``.
    """

    spectrum: Spectrum
    components: np.ndarray
    variances: np.ndarray

    @property
    def n(self) -> int:
        """The number of training vectors."""
        return self.spectrum.n

    @property
    def mean(self) -> np.ndarray:
        """The mean of the training vectors."""
        return self.spectrum.mean

    @property
    def total_variance(self) -> float:
        """The trace of the training covariance matrix."""
        return float(self.spectrum.values.sum() / max(self.n, 1))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file that round-trips losslessly through :meth:`load`."""
        params = self.spectrum._asdict() | {
            "components": self.components,
            "variances": self.variances,
        }
        files.write_text(
            spark,
            path,
            json.dumps(
                {name: np.asarray(value).tolist() for name, value in params.items()}
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitener:
        """Load a model written by :meth:`save`."""
        params = json.loads(files.read_text(spark, path))
        spectrum = Spectrum(
            params["n"], *(np.array(params[name]) for name in Spectrum._fields[1:])
        )
        return cls(
            spectrum,
            np.reshape(params["components"], (-1, len(spectrum.mean))),
            np.array(params["variances"]),
        )

    def transform(
        self, df: DataFrame, vector_col: str = "vector", keep_axes: bool = False
    ) -> DataFrame:
        """Add or replace ``whitened``: the centred vector projected onto the components and scaled to unit variance.

        Requires no shuffle and preserves all other columns. The result is null if the vector is null, has a null or
        non-finite element, or exceeds the fitted dimension. Shorter vectors are zero-padded.

        Args:
            keep_axes: rotate the result back to the original axes (ZCA whitening). This is the whitening closest
                to the input, and it is invariant to component signs and tied eigenvalues.
        """

        def whiten(vectors: pa.Array) -> np.ndarray:
            return (
                self._whiten(vectors) @ self.components
                if keep_axes
                else self._whiten(vectors)
            )

        return df.withColumn(
            "whitened", _map_vector_batches(column(vector_col), len(self.mean), whiten)
        )

    def restore(self, df: DataFrame, whitened_col: str = "whitened") -> DataFrame:
        """Add or replace ``restored``: the inverse of :meth:`transform` with ``keep_axes=False``.

        With fewer components than dimensions, the result is the original vector's projection onto their subspace.
        Invalid and short vectors are handled as in :meth:`transform`.
        """
        n_components = len(self.variances)
        loadings = np.sqrt(self.variances)[:, None] * self.components

        def unwhiten(whitened: pa.Array) -> np.ndarray:
            return to_padded_matrix(whitened, n_components) @ loadings + self.mean

        return df.withColumn(
            "restored",
            _map_vector_batches(column(whitened_col), n_components, unwhiten),
        )

    def identity_error(self, df: DataFrame, vector_col: str = "vector") -> float:
        """Return the maximum absolute difference between the whitened covariance of ``df`` and the identity matrix.

        Measures accuracy on training data and generalization on held-out data. Returns 0 for empty input.
        """
        vectors_df = _select_valid_vectors(df, vector_col).filter(
            F.size("vector") <= len(self.mean)
        )
        n, covariance = _compute_covariance(
            vectors_df, self._whiten, len(self.variances)
        )
        return (
            float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
            if n
            else 0.0
        )

    def _whiten(self, vectors: pa.Array) -> np.ndarray:
        return (
            (to_padded_matrix(vectors, len(self.mean)) - self.mean)
            @ self.components.T
            / np.sqrt(self.variances)
        )


def fit_whitener(
    df: DataFrame,
    n_components: int | None = None,
    vector_col: str = "vector",
    earlier: Whitener | None = None,
) -> Whitener:
    """Fit the mean and the top ``n_components`` principal components (all by default) of a vector column.

    Vectors that are null or have a null or non-finite element are skipped. Short and empty vectors are zero-padded,
    and rows are not deduplicated. Zero-variance directions cannot be whitened and are dropped, so empty or constant
    input yields no components. Components with equal variances form an arbitrary orthogonal basis.
    Each component's sign is chosen so that its largest-magnitude entry is positive. Other columns are ignored.

    Args:
        earlier: a previously fitted whitener whose training vectors are included as if they were rows of ``df``.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be at least 1")
    vectors_df = _select_valid_vectors(df, vector_col)
    dim = vectors_df.agg(F.max(F.size("vector"))).first()[0] or 1
    prior = (earlier.spectrum if earlier else Spectrum.empty(dim)).widened(dim)
    dim = len(prior.mean)
    update = _merge_spectra(_compute_partition_spectra(vectors_df, dim), dim)
    spectrum = prior.merged(update)
    mean = spectrum.mean
    n_requested = n_components or dim

    basis, _ = np.linalg.qr(spectrum.vectors[:, ::-1][:, : n_requested + SPARE_VECTORS])
    _, cov = _compute_covariance(
        vectors_df,
        lambda batch: (to_padded_matrix(batch, dim) - mean) @ basis,
        basis.shape[1],
    )
    if prior.n:
        weight = update.n / spectrum.n
        mean_diff = (update.mean - prior.mean) @ basis
        axes = basis.T @ prior.vectors
        cov = (
            weight * (cov + (1 - weight) * np.outer(mean_diff, mean_diff))
            + axes * prior.values @ axes.T / spectrum.n
        )
    variances, rotation = np.linalg.eigh(cov)
    noise_floor = (
        _ROUNDING_TOLERANCE * variances[-1]
        + (_ROUNDING_TOLERANCE * np.linalg.norm(mean)) ** 2
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:n_requested]

    components = (basis @ rotation[:, top_indices]).T
    components *= np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return Whitener(spectrum, components, variances[top_indices])


def _map_vector_batches(
    vector: Column, dim: int, func: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Apply ``func`` to batches of vectors. Vectors that are invalid or longer than ``dim`` map to null."""

    @arrow_udf("array<double>")
    def map_batch(vectors: pa.Array) -> pa.Array:
        list_array = matrix_to_list_array(func(vectors))
        return pa.ListArray.from_arrays(
            list_array.offsets, list_array.values, mask=vectors.is_null()
        )

    return map_batch(when(F.size(vector) <= dim, finite_or_null(vector)))


def _select_valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    return df.select(finite_or_null(column(vector_col)).alias("vector")).dropna()


def _compute_partition_spectra(vectors_df: DataFrame, dim: int) -> DataFrame:
    """Return the serialized ``spectrum`` and partition ID (``part``) of each non-empty partition."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (to_padded_matrix(batch["vector"], dim) for batch in batches)
        spectrum = reduce(Spectrum.with_rows, blocks, Spectrum.empty(dim))
        if spectrum.n:
            yield pa.record_batch({"spectrum": [pack_arrays(*spectrum)]})

    return vectors_df.mapInArrow(summarize_partition, "spectrum binary").withColumn(
        "part", spark_partition_id().cast("long")
    )


def _merge_spectra(spectra_df: DataFrame, dim: int) -> Spectrum:
    """Tree-reduce spectra in partition order until at most ``FAN_IN`` remain, then merge those on the driver."""

    def merge(partials: pa.Table) -> Spectrum:
        unpacked = map(unpack_arrays, partials.sort_by("part")["spectrum"])
        return reduce(
            Spectrum.merged,
            (Spectrum(int(n), *arrays) for n, *arrays in unpacked),
            Spectrum.empty(dim),
        )

    def merge_group(partials: pa.Table) -> pa.Table:
        return pa.table(
            {"spectrum": [pack_arrays(*merge(partials))], "part": partials["group"][:1]}
        )

    with working_tables(spectra_df.sparkSession) as store:
        while (spectra_df := store(spectra_df)).count() > FAN_IN:
            groups = spectra_df.withColumn("group", expr(f"part div {FAN_IN}")).groupBy(
                "group"
            )
            spectra_df = groups.applyInArrow(merge_group, "spectrum binary, part long")
        return merge(spectra_df.toArrow())


def _compute_covariance(
    vectors_df: DataFrame, project: Callable[[pa.Array], np.ndarray], size: int
) -> tuple[int, np.ndarray]:
    """Return the vector count and the covariance of the ``size`` projected coordinates, aggregated in Spark."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.column_stack([np.ones(len(batch)), project(batch["vector"])])
            for batch in batches
        )
        sums = sum(
            (block.T @ block for block in blocks), np.zeros((size + 1, size + 1))
        ).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(sums), "amount": sums[sums != 0]})

    cells = (
        vectors_df.mapInArrow(sum_products, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    sums = np.zeros((size + 1, size + 1))
    sums.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    moments = sums / max(sums[0, 0], 1)
    return int(sums[0, 0]), moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
