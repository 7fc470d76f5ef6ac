"""Tests for rank-one updates and whitening against NumPy's eigendecomposition of the full covariance matrix."""

import numpy as np
import pytest

from cohortlab.llm import queries, whitening
from cohortlab.llm.spectra import Spectrum, rank_one_update
from cohortlab.llm.whitening import Whitener, fit_whitener
from cohortlab.sources.tables import write_table
from tests.helpers import to_indexed_pandas, load, physical_plan, rows, values

VECTOR_SCHEMA = "vec_id long, vector array<double>"
RNG = np.random.default_rng(0)
POINT_CLOUDS = {
    "plain": RNG.normal(5, 30, (200, 12)),
    "flat and far away": RNG.normal(size=(200, 3)) @ RNG.normal(size=(3, 12)) + 1e3,
    "graded": RNG.normal(size=(200, 12)) * np.logspace(-8, 6, 12),
    "equal variances": np.vstack([np.eye(12), -np.eye(12)]),
    "constant": np.ones((9, 4)),
    "one dimension": RNG.normal(size=(30, 1)),
}


def assert_eigendecomposition(eigvals, eigvecs, matrix):
    assert (
        np.abs(eigvecs * eigvals @ eigvecs.T - matrix).max()
        <= 1e-12 * np.abs(matrix).max()
    )
    assert (
        np.abs(eigvecs.T @ eigvecs - np.eye(len(matrix))).max() < 1e-13
        and (np.diff(eigvals) >= 0).all()
    )


@pytest.mark.parametrize("spread", [0, 1e-15, 1e-12, 1e-6, 1])
def test_rank_one_update_is_accurate_for_clustered_eigenvalues_and_tiny_components(
    spread,
):
    rng = np.random.default_rng(1)
    for _ in range(30):
        eigvals = np.sort(rng.integers(3, size=10) + spread * rng.random(10))
        eigvecs, _ = np.linalg.qr(rng.normal(size=(10, 10)))
        direction = eigvecs @ (
            rng.normal(size=10) * rng.choice([0, 1e-14, 1e-7, 1, 1e3], 10)
        )
        matrix = eigvecs * eigvals @ eigvecs.T + np.outer(direction, direction)
        assert_eigendecomposition(*rank_one_update(eigvals, eigvecs, direction), matrix)


@pytest.mark.parametrize("cloud", POINT_CLOUDS.values(), ids=POINT_CLOUDS)
@pytest.mark.parametrize("block_rows", [1, 5, 70])
def test_merged_partial_spectra_match_full_spectrum(cloud, block_rows):
    partial_spectra = [Spectrum.empty(cloud.shape[1])] * 2
    for i, start in enumerate(range(0, len(cloud), block_rows)):
        partial_spectra[i % 2] = partial_spectra[i % 2].with_rows(
            cloud[start : start + block_rows]
        )
    spectrum = Spectrum.merged(*partial_spectra)
    centred = cloud - cloud.mean(axis=0)
    assert spectrum.n == len(cloud) and spectrum.mean == pytest.approx(
        cloud.mean(axis=0)
    )
    assert_eigendecomposition(spectrum.values, spectrum.vectors, centred.T @ centred)


def test_tree_aggregation_across_partitions_whitens_all_dimensions(table, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    cloud = POINT_CLOUDS["plain"] * np.arange(1, 13)
    df = table(VECTOR_SCHEMA, enumerate(cloud.tolist()))
    whitener = fit_whitener(df.repartition(7))
    np.testing.assert_allclose(
        whitener.variances,
        np.linalg.eigvalsh(np.cov(cloud.T, bias=True))[::-1],
        rtol=1e-12,
    )
    whitened = whitener.transform(df)
    assert (
        np.abs(
            np.cov(np.array(values(whitened, "whitened")).T, bias=True) - np.eye(12)
        ).max()
        < 1e-12
    )
    assert whitener.explained.sum() == pytest.approx(
        1
    ) and "Exchange" not in physical_plan(whitened)
    assert (
        whitener.identity_error(df)
        < 1e-12
        < 0.1
        < whitener.identity_error(df.limit(20))
    )


def test_handles_invalid_short_long_and_duplicate_vectors_and_column_name_collisions(
    table,
):
    edge_cases = [
        [],
        [0.0, 0.0],
        [2.0],
        [2.0],
        None,
        [1.0, None],
        [float("nan")],
        [float("inf"), 0.0],
    ]
    df = table(
        "`v.1` array<float>, vector int, whitened int",
        [(vector, 1, 2) for vector in edge_cases],
    )
    whitener = fit_whitener(df, 4, "v.1")
    assert (whitener.n, whitener.components.tolist()) == (4, [[1, 0]])
    result = whitener.transform(
        df.union(table(df.schema, [([1.0] * 100_000, 1, 2)])), "v.1"
    )
    assert result.columns == df.columns and values(result, "whitened") == [
        [-1],
        [-1],
        [1],
        [1],
        *[None] * 5,
    ]


@pytest.mark.parametrize(
    "vectors", [[], [(1, [0.1, 7.0])] * 30], ids=["empty", "all equal"]
)
def test_zero_variance_yields_no_components(table, vectors):
    df = table(VECTOR_SCHEMA, vectors)
    whitener = fit_whitener(df)
    assert (
        values(whitener.transform(df), "whitened") == [[]] * len(vectors)
        and whitener.identity_error(df) == 0
    )


def test_whiten_embeddings_fits_on_distinct_vectors_and_transforms_all_valid_rows(
    spark, table, sample_data, tmp_path
):
    sample_vectors = [
        vector.tolist() for vector in load(sample_data, "embeddings").embedding
    ]
    valid_vectors = sample_vectors + sample_vectors[:1] * 250
    embeddings = table(
        "vec_id long, embedding array<float>",
        enumerate([*valid_vectors, None, [None] * 64, [np.nan] * 64]),
    )
    write_table(embeddings, tmp_path, "embeddings")
    result = to_indexed_pandas(queries.whiten_embeddings(spark, str(tmp_path))).pivot(
        columns="component"
    )

    x = np.floor(256 * np.array(valid_vectors)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    variances, components = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (x - distinct.mean(axis=0)) @ components[:, :4] / np.sqrt(variances[:4])
    np.testing.assert_allclose(
        result.whitened,
        expected * np.sign(expected[0] * result.whitened.values[0]),
        atol=1e-10,
    )
    np.testing.assert_allclose(
        result.explained.drop_duplicates(),
        [variances[:4] / variances.sum()],
        rtol=1e-12,
    )
    assert (
        result.deviation[4].tolist()
        == np.square(len(distinct) * x - distinct.sum(axis=0)).sum(axis=1).tolist()
    )
    assert (
        set(result.n[1]) == {len(distinct)}
        and result.identity_error.values.max() < 1e-12
    )

    write_table(embeddings.limit(0), tmp_path / "empty", "embeddings")
    assert rows(queries.whiten_embeddings(spark, str(tmp_path / "empty"))) == []


def test_incremental_fit_from_saved_whitener_matches_full_fit(spark, table, tmp_path):
    rng = np.random.default_rng(2)
    path = str(tmp_path / "whitener.json")
    shapes = [(0, 3), (80, 4), (0, 4), (150, 12), (40, 5)]
    batches = [rng.normal(3 * i, 1 + i, shape) for i, shape in enumerate(shapes)]
    whitener = None
    for batch in batches:
        fit_whitener(
            table(VECTOR_SCHEMA, enumerate(batch.tolist())), 3, earlier=whitener
        ).save(spark, path)
        whitener = Whitener.load(spark, path)

    cloud = np.vstack(
        [np.pad(batch, [(0, 0), (0, 12 - batch.shape[1])]) for batch in batches]
    )
    variances, eigvecs = np.linalg.eigh(np.cov(cloud.T, bias=True))
    assert (
        whitener.n == len(cloud)
        and whitener.identity_error(table(VECTOR_SCHEMA, enumerate(cloud.tolist())))
        < 1e-11
    )
    np.testing.assert_allclose(
        whitener.explained, variances[:-4:-1] / variances.sum(), rtol=1e-11
    )
    np.testing.assert_allclose(
        np.abs(whitener.components @ eigvecs[:, :-4:-1]), np.eye(3), atol=1e-10
    )


def test_zca_whitening_and_inverse_transform(table):
    cloud = POINT_CLOUDS["plain"] * np.arange(1, 13)
    df = table(VECTOR_SCHEMA, enumerate([*cloud.tolist(), None, [np.nan]]))
    centred = cloud - cloud.mean(axis=0)
    variances, eigvecs = np.linalg.eigh(np.cov(cloud.T, bias=True))
    full_whitener = fit_whitener(df)
    truncated_whitener = fit_whitener(df, 3)
    *zca_whitened, null_output, nan_output = values(
        full_whitener.transform(df, keep_axes=True), "whitened"
    )
    np.testing.assert_allclose(
        zca_whitened, centred @ (eigvecs / np.sqrt(variances)) @ eigvecs.T, atol=1e-10
    )
    assert null_output is None and nan_output is None

    for whitener, components in (
        (full_whitener, eigvecs),
        (truncated_whitener, eigvecs[:, -3:]),
    ):
        restored = values(whitener.restore(whitener.transform(df)), "restored")
        np.testing.assert_allclose(
            restored[:-2],
            centred @ components @ components.T + cloud.mean(axis=0),
            atol=1e-8,
        )
        assert restored[-2:] == [None, None]
