"""Clustering tests and NumPy reference checks for PCA, clustering, k-NN graphs and embeddings."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortlab import study
from cohortlab.learning import kmeans
from cohortlab.learning.hierarchy import DivisiveClustering
from cohortlab.learning.kmeans import KMeans
from cohortlab.sources.tables import read_table, write_table
from tests.helpers import load, rows, values

POINT_SCHEMA = "id bigint, vector array<double>"


def standardize(data_dir: str, table_name: str, columns: list[str]) -> pd.DataFrame:
    raw = load(data_dir, table_name)[columns]
    valid = raw.where(
        raw >= [study.LOWER_BOUNDS.get(column, -np.inf) for column in columns]
    )
    return ((valid - valid.mean()) / valid.std(ddof=0)).fillna(0)


def compute_principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    return singular_values**2 / (len(points) - 1), np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes]
    )


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array(
        [np.linalg.norm(others - point, axis=1) for point in np.asarray(points)]
    )


def within_cluster_sum_of_squares(points: pd.DataFrame, clusters) -> float:
    return (
        ((points - points.groupby(np.asarray(clusters)).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def best_quantile_split_wcss(points: pd.DataFrame, k: int) -> float:
    """Return the lowest within-cluster sum of squares over all single-column splits into k equal-frequency bins."""
    return min(
        within_cluster_sum_of_squares(
            points, (x.rank(method="first") - 1) * k // len(x)
        )
        for _, x in points.items()
    )


def assert_converged(points: pd.DataFrame, clusters: pd.Series, k: int) -> np.ndarray:
    centroid_distances = distances(points, points.groupby(clusters).mean().to_numpy())
    assert (
        set(clusters) == set(range(k))
        and (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.99
    )
    assert within_cluster_sum_of_squares(
        points, clusters
    ) <= 0.95 * best_quantile_split_wcss(points, k)
    return centroid_distances[np.arange(len(points)), clusters]


def assert_knn_graph_accurate(
    graph: pd.DataFrame, points: pd.DataFrame, k: int
) -> None:
    distance_matrix = distances(points, points.to_numpy())
    np.fill_diagonal(distance_matrix, np.inf)
    graph = graph.rename_axis("id").sort_values(["id", "distance", "neighbor_id"])
    source_idx = points.index.get_indexer(graph.index)
    neighbor_idx = points.index.get_indexer(graph.neighbor_id)
    assert graph.neighbor_rank.tolist() == [*range(1, k + 1)] * len(points)
    assert len(set(zip(source_idx, neighbor_idx))) == len(graph)
    np.testing.assert_allclose(
        graph.distance, distance_matrix[source_idx, neighbor_idx], rtol=1e-9
    )
    assert (
        distance_matrix[source_idx, neighbor_idx]
        <= np.sort(distance_matrix)[source_idx, k - 1]
    ).mean() >= 0.9


def neighbour_recall(vectors: np.ndarray, embedding: np.ndarray) -> float:
    """Return the embedding's mean recall@30 of the 10 true nearest neighbours, over the last 300 points."""
    true_neighbors = distances(vectors[-300:], vectors).argsort()[:, 1:11]
    embedded_neighbors = distances(embedding[-300:], embedding).argsort()[:, 1:31]
    return np.mean(
        [
            np.isin(expected, actual).mean()
            for expected, actual in zip(true_neighbors, embedded_neighbors)
        ]
    )


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        KMeans(["x"], "id", k=3).fit(spark.range(100).selectExpr("id", "sqrt(id) AS x"))


def test_finds_rare_clusters_missed_by_sampling(spark):
    df = spark.range(60_000).selectExpr("id", "IF(id < 3, id + 1, 0.1D) AS `x.1`")
    assert sorted(KMeans(["x.1"], "id", k=6).fit(df).sizes) == [1, 1, 1, 59_997]
    clustered_df = (
        DivisiveClustering(["x.1"], "id", cuts=(2, 4)).fit(df).transform(df.limit(4))
    )
    assert sorted(values(clustered_df, "cluster_4")) == [0, 1, 2, 3]
