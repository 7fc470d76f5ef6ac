"""Assertion and statistics helpers shared across test modules."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_write(path_part: str) -> Iterator[None]:
    """Simulate a crash just before a job writes a marker, commit or state file whose path contains ``path_part``."""
    original_write_text = files.write_text

    def write_or_crash(spark, path, text, **options):
        if path_part in path:
            raise SimulatedCrash(path)
        original_write_text(spark, path, text, **options)

    with mock.patch.object(files, "write_text", write_or_crash):
        yield


def values(df: DataFrame, column: str) -> list:
    """Collect one column of a small DataFrame, in row order."""
    return [row[column] for row in df.collect()]


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by ``repr`` for a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect the rows into a dict keyed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def load(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table from ``data_dir`` into pandas, indexed and sorted by its first column."""
    table = pd.read_parquet(Path(data_dir) / f"{name}.parquet")
    return table.set_index(table.columns[0]).sort_index()


def to_indexed_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a DataFrame to pandas, indexed and sorted by its first column."""
    return df.toArrow().to_pandas().set_index(df.columns[0]).sort_index()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
    return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats to nine digits."""
    assert actual.column_names == expected.column_names
    flat_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    assert [field.type for field in flat_fields] == [
        expected.schema.field(field.name).type for field in flat_fields
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(flat_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name


def normal_cdf(x: np.ndarray, mean: float = 0.0, std: float = 1.0) -> np.ndarray:
    return 0.5 * np.vectorize(math.erfc)(
        (mean - np.asarray(x, dtype=float)) / (std * math.sqrt(2))
    )


def kolmogorov_distance(
    sample: np.ndarray, cdf: Callable[[np.ndarray], np.ndarray]
) -> float:
    """Return the Kolmogorov-Smirnov distance between a sample's empirical CDF and ``cdf``, which may have jumps."""
    sorted_sample = np.sort(np.asarray(sample, dtype=float))
    eval_points = np.concatenate([sorted_sample - 1e-7, sorted_sample + 1e-7])
    return np.abs(
        np.searchsorted(sorted_sample, eval_points) / len(sorted_sample)
        - cdf(eval_points)
    ).max()


def auc(scores: pd.Series, is_positive: pd.Series) -> float:
    """Return the area under the ROC curve, ignoring rows with a null score."""
    ranks = scores.dropna().rank()
    is_positive = is_positive[scores.notna()]
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
