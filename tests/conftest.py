"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cohortlab.operators import lookup, quantiles
from cohortlab.session import build_session
from cohortlab.sources import scratch
from cohortlab.sources.tables import create_local_table
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("cohortlab tests", local_cores=4, local_memory="4g")
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(scratch.SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a small DataFrame from a schema and rows; single-column rows may be scalars."""

    def create_df(schema, rows):
        return create_local_table(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory of the study tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write small synthetic tables with skew, duplicates, nulls and edge-case values, and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request) -> str:
    """Parametrize a test over both data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "KEY_SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(scratch, "SMALL_RESULT_ROWS", 2)
    monkeypatch.setattr(quantiles, "SLICES", 16)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with the default thresholds and once with :func:`as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
