"""Test recomputation, caching and concurrency during model training and evaluation."""

import threading
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql.functions import lit
from cohortlab.learning import trees
from cohortlab.learning.boosting import AdaBoost
from cohortlab.learning.label_means import TargetMeanEncoder
from cohortlab.operators import roc
from cohortlab.plans import classification
from cohortlab.queries import classifiers, streams
from cohortlab.sources.tables import read_table
from tests.helpers import SimulatedCrash, physical_plan, values


@pytest.fixture
def fits_of(spark, awkward_data, monkeypatch):
    """Run a query as if its input were large, abort its fits, and return their thread count and storage levels."""
    thread_ids, storage_levels = set(), set()

    def record_and_abort(_estimator, df):
        thread_ids.add(threading.get_ident())
        plan = df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
        storage_levels.add(plan.cacheBuilder().storageLevel().description())
        time.sleep(0.05)
        raise SimulatedCrash

    def run(query):
        with pytest.raises(SimulatedCrash):
            query(spark, awkward_data)
        return len(thread_ids), storage_levels

    monkeypatch.setattr(trees, "HELD_ROWS_PER_CORE", 1)
    for estimator_cls in (RandomForestClassifier, GBTClassifier, AdaBoost):
        monkeypatch.setattr(estimator_cls, "_fit", record_and_abort)
    return run


SINGLE_DISK_ONLY_CACHE = 1, {str(StorageLevel.DISK_ONLY)}


def test_large_cross_validation_fits_sequentially_from_disk(fits_of):
    assert fits_of(classifiers.cross_validate_by_network) == SINGLE_DISK_ONLY_CACHE


def test_target_encoder_scans_once_and_accepts_precomputed_folds(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(50).selectExpr("id", "string(id % 3) AS c", "id % 2 AS label")
    encoder = TargetMeanEncoder(["c"])
    _, encoded = encoder.cross_fit(df.mapInArrow(count_rows, df.schema), "id")
    assert rows_read.value == 50
    _, from_fold_col = encoder.cross_fit(
        df.withColumns({"fold": encoder.fold_of("id"), "id": lit(0)}), "id", "fold"
    )
    assert from_fold_col.select("c").collect() == encoded.select("c").collect()


def test_score_counts_evaluates_score_expression_once(spark):
    scored = spark.range(50).selectExpr("int(id % 2) AS actual", "sinh(id) AS score")
    assert physical_plan(roc._score_counts(scored, [], lit(1))).count("SINH") == 1


def test_large_permutation_importance_fits_sequentially_from_disk(fits_of):
    assert fits_of(classifiers.holdout_permutation_importance) == SINGLE_DISK_ONLY_CACHE


def test_large_hyperparameter_search_fits_sequentially_from_disk(fits_of):
    assert fits_of(classifiers.tune_boosted_trees) == SINGLE_DISK_ONLY_CACHE


def test_large_model_comparison_fits_sequentially_from_disk(fits_of):
    assert fits_of(classifiers.train_and_compare_classifiers) == SINGLE_DISK_ONLY_CACHE


def test_large_shapley_importance_fits_sequentially_from_disk(fits_of):
    assert fits_of(classifiers.shapley_feature_importance) == SINGLE_DISK_ONLY_CACHE


@pytest.fixture(scope="module")
def models(spark, awkward_data):
    return classification.train_all_models(read_table(spark, awkward_data, "exams"))


def test_random_forest_fits_on_cached_feature_vectors(spark, awkward_data, monkeypatch):
    def raise_with_plan_root(_estimator, df):
        raise SimulatedCrash(df._jdf.queryExecution().optimizedPlan().nodeName())

    monkeypatch.setattr(RandomForestClassifier, "_fit", raise_with_plan_root)
    with pytest.raises(SimulatedCrash, match="InMemoryRelation"):
        streams.stream_score_feed(spark, awkward_data)


def test_twelve_boosting_rounds_do_not_checkpoint(spark):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    df = spark.range(0, 60, 1, 1).selectExpr(
        "double(id % 7) AS a", "int(id % 7 > id % 5) AS label"
    )
    assert (
        trees.build_binary_classifier("boosted_trees", ["a"])
        .fit(df)
        .stages[1]
        .getNumTrees
        == 12
    )
    assert set(checkpoint_dir.glob("rdd-*")) <= existing_checkpoints
