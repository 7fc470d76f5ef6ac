"""Incremental eigendecomposition of a scatter matrix using rank-one updates, without forming the matrix.

In the eigenvector basis, adding ``v v'`` gives a diagonal matrix plus ``z z'``. Its eigenvalues are the roots of
the secular equation ``1 + sum(z_j^2 / (d_j - x)) = 0``, and they interlace the old ones (Bunch, Nielsen and
Sorensen, Numerische Mathematik 31, 1978). Deflation first excludes the eigenpairs that the update does not change.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
# Interpolation converges in about five iterations. Even pure bisection would converge within this limit.
_MAX_ITERATIONS = 200


class Spectrum(NamedTuple):
    """The ``mean`` of ``n`` rows and the eigenpairs of their scatter matrix (ascending ``values``, column ``vectors``)."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, n_dims: int) -> Spectrum:
        """Return the spectrum of an empty dataset."""
        return cls(0, np.zeros(n_dims), np.zeros(n_dims), np.eye(n_dims))

    def widened(self, n_dims: int) -> Spectrum:
        """Return the spectrum of the same rows, padded with trailing zeros to at least ``n_dims`` dimensions."""
        n_old = len(self.mean)
        n_pad = max(n_dims - n_old, 0)
        vectors = np.block(
            [
                [np.zeros((n_old, n_pad)), self.vectors],
                [np.eye(n_pad), np.zeros((n_pad, n_old))],
            ]
        )
        return Spectrum(
            self.n,
            np.pad(self.mean, (0, n_pad)),
            np.pad(self.values, (n_pad, 0)),
            vectors,
        )

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Add a block of rows, centred on the block mean, with one rank-one update per row.

        A block with more rows than dimensions is first reduced to the square R factor of its QR decomposition.
        This has the same scatter matrix, so the number of updates does not grow with the block size.
        """
        mean = rows.mean(axis=0)
        centred = rows - mean
        return self._with(
            len(rows),
            mean,
            np.linalg.qr(centred, "r") if len(rows) > len(mean) else centred,
        )

    def merged(self, other: Spectrum) -> Spectrum:
        """Merge two spectra, with one rank-one update per eigenpair of the spectrum with fewer rows."""
        if other.n > self.n:
            return other.merged(self)
        return (
            self._with(other.n, other.mean, (other.vectors * np.sqrt(other.values)).T)
            if other.n
            else self
        )

    def _with(self, n: int, mean: np.ndarray, updates: np.ndarray) -> Spectrum:
        """Add ``n`` rows with scatter matrix ``updates.T @ updates``. An extra update corrects for the mean shift."""
        total, mean_diff = self.n + n, mean - self.mean
        values, vectors = self.values, self.vectors
        for update in (*updates, mean_diff * np.sqrt(self.n / total * n)):
            values, vectors = rank_one_update(values, vectors, update)
        return Spectrum(total, self.mean + mean_diff * (n / total), values, vectors)


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given the ascending eigenvalues and the eigenvectors of ``A``, return those of ``A + outer(update, update)``."""
    values, vectors, z = values.copy(), vectors.copy(), update @ vectors
    active = _deflate(values, vectors, z)
    if len(active):
        poles = values[active]
        values[active], deltas = _solve_secular_equation(poles, np.square(z[active]))
        vectors[:, active] = vectors[:, active] @ _compute_eigenvectors(
            poles, deltas, np.sign(z[active])
        )
    order = values.argsort(stable=True)
    return values[order], vectors[:, order]


def _deflate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs to update, which have distinct eigenvalues and non-negligible ``z`` entries.

    The basis for a repeated eigenvalue is arbitrary, so a Householder reflection is applied in place to
    ``vectors`` and ``z``, leaving only the last of its eigenvectors involved in the update.
    """
    squared_norm = z @ z
    tolerance = 8 * _EPSILON * max(values[-1], squared_norm)
    active = np.flatnonzero(np.abs(z) * np.sqrt(squared_norm) > tolerance)
    group_ends = np.flatnonzero(np.diff(values[active], append=np.inf) > tolerance)
    group_sizes = np.diff(group_ends, prepend=-1)
    for end, group_size in zip(
        group_ends[group_sizes > 1], group_sizes[group_sizes > 1]
    ):
        group = active[end + 1 - group_size : end + 1]
        reflector = z[group]
        z[group[-1]] = -np.copysign(np.linalg.norm(reflector), reflector[-1])
        reflector[-1] -= z[group[-1]]
        vectors[:, group] -= np.outer(
            vectors[:, group] @ reflector, reflector * (2 / (reflector @ reflector))
        )
    return active[group_ends]


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all roots of ``1 + sum(weights / (poles - x))`` and a matrix whose row i is ``poles - roots[i]``.

    A root may be closer to a pole than double precision can resolve, so each is computed as an offset from its nearest
    pole. Each iteration solves an approximation with only the two adjacent poles and the same value and slopes (the
    "middle way" of Li, LAPACK Working Note 89). If the result is outside the root's bracket, it falls back to bisection.
    """
    gaps = np.append(np.diff(poles), 2 * weights.sum())
    pole_diffs = poles - poles[:, None]
    use_right_pole = 1 + (weights / (pole_diffs - gaps[:, None] / 2)).sum(axis=1) < 0
    use_right_pole[-1] = False
    origins = np.arange(len(poles)) + use_right_pole
    pole_diffs = pole_diffs[origins]
    is_below = np.tri(len(poles), dtype=bool)
    left = -gaps * use_right_pole
    right = gaps * ~use_right_pole
    low = left / 2
    high = right / 2
    offsets = (left + right) / 2

    for _ in range(_MAX_ITERATIONS):
        deltas = pole_diffs - offsets[:, None]
        terms = weights / deltas
        value = 1 + terms.sum(axis=1)
        converged = np.abs(value) <= 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        if converged.all():
            break
        low = np.where(value < 0, offsets, low)
        high = np.where(value > 0, offsets, high)
        slopes = terms / deltas
        to_left = left - offsets
        to_right = right - offsets
        left_term = to_left * slopes.sum(1, where=is_below)
        right_term = to_right * slopes.sum(1, where=~is_below)
        guess = _two_pole_root(
            value - left_term - right_term,
            left_term * to_left,
            left,
            right_term * to_right,
            right,
        )
        offsets = np.where(
            converged,
            offsets,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
        )
    return poles[origins] + offsets, pole_diffs - offsets[:, None]


def _two_pole_root(
    constant: np.ndarray,
    left_weight: np.ndarray,
    left: np.ndarray,
    right_weight: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Solve ``constant + left_weight / (left - x) + right_weight / (right - x) = 0`` between the poles (one must be 0)."""
    b = constant * (left + right) + left_weight + right_weight
    c = left_weight * right + right_weight * left
    sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * constant * c))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            b > 0,
            2 * c / (b + sqrt_discriminant),
            (b - sqrt_discriminant) / (2 * constant),
        )


def _compute_eigenvectors(
    poles: np.ndarray, deltas: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return the updated eigenvectors as columns in the old eigenvector basis.

    They are computed from the update vector for which the computed roots are exact, rather than the original one. This
    keeps them orthogonal however clustered the roots are (Gu and Eisenstat, SIAM J. Matrix Anal. Appl. 15, 1994).
    """
    pole_diffs = poles - poles[:, None] - np.eye(len(poles))
    row_vectors = signs * np.sqrt((deltas / pole_diffs).prod(axis=0)) / deltas
    return row_vectors.T / np.linalg.norm(row_vectors, axis=1)
