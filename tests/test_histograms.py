"""Tests for the cost of histogram aggregation in tree training and the correctness of its optimizations."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cohortlab.learning import histograms
from cohortlab.learning.bagging import BaggedForest
from cohortlab.operators.blocks import pack_arrays, unpack_arrays
from tests.test_tree_models import COLUMNS, to_dataframe, generate_rows


@pytest.fixture
def shapes(monkeypatch) -> list[tuple]:
    """Record the shape of each array aggregated over the rows. Histograms have shape (node, feature, bin, ...)."""
    recorded_shapes = []
    original_total = histograms.BinnedRows.total

    def spy_total(binned_rows, summarize, shape):
        recorded_shapes.append(shape)
        return original_total(binned_rows, summarize, shape)

    monkeypatch.setattr(histograms.BinnedRows, "total", spy_total)
    return recorded_shapes


def test_forest_computes_one_sum_per_bin_and_class(table, shapes):
    BaggedForest(COLUMNS, "id", 4, n_trees=2, max_depth=1).fit(
        to_dataframe(table, *generate_rows(200, 4))
    )
    assert [np.prod(shape[3:]) for shape in shapes] == [4]


def count_fit_scans(spark, estimator):
    """Return the number of times the estimator scans its input during fitting."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 300, 1, 1).selectExpr(
        "id", "id % 7 AS a", "id % 5 AS b", "int(id % 7 > id % 5) AS label"
    )
    assert (
        len(estimator.fit(df.mapInArrow(count_rows, df.schema)).trees)
        == estimator.n_rounds
    )
    return rows_read.value / 300


def test_large_partition_is_read_in_small_batches(spark):
    blocks = spark.range(0, 30, 1, 1).selectExpr(
        "binary(repeat(string(id % 10), 1000000)) AS block"
    )
    with histograms.BinnedRows(blocks, np.zeros((1, 3))).held():
        batch_sizes = blocks.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches),
            "n long",
        )
        assert batch_sizes.selectExpr("sum(n)", "max(n) < 15").first() == (30, True)


@pytest.mark.parametrize("n_amounts", [1, 2, 11])
def test_paired_histogram_accumulation_matches_bincount(n_amounts):
    rng = np.random.default_rng(0)
    offsets = 8 * rng.integers(3, size=500)
    bins = rng.integers(8, size=(2, 500), dtype=np.uint8)
    weights = list(rng.integers(-(2**30), 2**30, (n_amounts, 500)).astype(float))
    expected = [
        [np.bincount(offsets + feature_bins, weight, 24) for weight in weights]
        for feature_bins in bins
    ]
    np.testing.assert_array_equal(
        histograms._accumulate_histograms(offsets, bins, weights, 24), expected
    )


def test_unpack_arrays_copies_block_once():
    arrays = [
        np.ones(3, np.uint8),
        np.arange(300_000.0).reshape(3, -1).T,
        np.zeros((0, 4)),
        np.array(1j),
    ]
    packed = pa.scalar(pack_arrays(*arrays))
    tracemalloc.start()
    unpacked = list(unpack_arrays(packed))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 1.2 * arrays[1].nbytes
    for actual, expected in zip(unpacked, arrays, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)
        assert (
            actual.flags.writeable
            and actual.flags.f_contiguous == expected.flags.f_contiguous
        )


def test_forest_fit_temporarily_reduces_cache_batch_size(spark, table, monkeypatch):
    batch_sizes = []
    original_total = histograms.BinnedRows.total

    def spy_total(*args):
        batch_sizes.append(
            int(spark.conf.get("spark.sql.inMemoryColumnarStorage.batchSize"))
        )
        return original_total(*args)

    monkeypatch.setattr(histograms.BinnedRows, "total", spy_total)
    BaggedForest(COLUMNS, "id", n_trees=2, max_depth=1).fit(
        to_dataframe(table, *generate_rows(200, 2))
    )
    assert (
        max(batch_sizes)
        < 10
        < int(spark.conf.get("spark.sql.inMemoryColumnarStorage.batchSize"))
    )
