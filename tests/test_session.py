"""Tests for the context manager that temporarily overrides Spark configuration."""

from contextlib import ExitStack
from unittest import mock

import pytest

from cohortlab.operators.information import mutual_information
from cohortlab.session import settings

PARTITIONS = "spark.sql.shuffle.partitions"
THRESHOLD = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def test_set_and_unset_configs_are_restored_after_exception(spark):
    original = spark.conf.get(PARTITIONS)
    with pytest.raises(KeyError), settings(spark, {PARTITIONS: "77", THRESHOLD: "1m"}):
        assert (spark.conf.get(PARTITIONS), spark.conf.get(THRESHOLD)) == ("77", "1m")
        raise KeyError
    assert (spark.conf.get(PARTITIONS), spark.conf.get(THRESHOLD, None)) == (
        original,
        None,
    )


def test_overlapping_overrides_restore_original_value_when_closed_out_of_order(spark):
    original = spark.conf.get(PARTITIONS)
    first = ExitStack()
    second = ExitStack()
    first.enter_context(settings(spark, {PARTITIONS: "77"}))
    second.enter_context(settings(spark, {PARTITIONS: "88"}))
    first.close()
    assert spark.conf.get(PARTITIONS) == "88"
    second.close()
    assert spark.conf.get(PARTITIONS) == original


def test_mutual_information_does_not_modify_shared_session_config(spark, table):
    df = table(
        "key int, x double, y int", [(key, key / 7, key % 2) for key in range(20)]
    )
    with mock.patch.object(type(spark.conf), "set", side_effect=AssertionError):
        assert mutual_information(df, "y", "key", ["x"]).count() == 1
