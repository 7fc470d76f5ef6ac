"""Helpers for Parquet tables, small in-memory tables and single-file CSV reports."""

from __future__ import annotations

import csv
import io
import logging
import posixpath
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.sources import files

log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in a data folder. It may be one Parquet file or a folder of them."""
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a data folder."""
    return spark.read.parquet(resolve_committed_path(spark, table_path(folder, name)))


def resolve_committed_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the committed staging path if a rerun was interrupted before moving its data into place."""
    commit_path = _sibling_path(path, "_commits")
    if not files.exists(spark, commit_path):
        return str(path)
    staging_path = files.join(
        _sibling_path(path, "_drafts"), files.read_text(spark, commit_path)
    )
    return staging_path if files.exists(spark, staging_path) else str(path)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` in a job's output folder and read it back.

    A rerun writes to a staging folder and atomically records it in a commit file. The library reads the old
    table before that commit and the new one after it, even if the run is interrupted. The staged data is then
    moved to the table path for external tools to find, and the old table is archived under ``_previous``.
    """
    spark = df.sparkSession
    path = table_path(folder, name)
    if files.exists(spark, resolve_committed_path(spark, path)):
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_path = files.join(_sibling_path(path, "_drafts"), version)
        df.write.parquet(staging_path)
        files.write_text(spark, _sibling_path(path, "_commits"), version)
        if files.exists(spark, path):
            files.move(
                spark,
                path,
                table_path(files.join(folder, "_previous"), f"{name}-{version}"),
            )
        files.move(spark, staging_path, path)
    else:
        df.write.parquet(path)
    log.info("Wrote %s", path)
    return spark.read.schema(df.schema).parquet(path)


def _sibling_path(path: str, subfolder: str) -> str:
    folder, name = posixpath.split(str(path).rstrip("/"))
    return posixpath.join(folder, subfolder, name)


def is_local_relation(df: DataFrame) -> bool:
    """Return whether the optimized plan of ``df`` is a ``LocalRelation``, as built by :func:`create_local_table`."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables of ``df`` from plan statistics, without running a Spark job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python tuples.

    Converting through Arrow produces a local relation, so Spark knows its size and
    needs no Python worker to read it.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_csv_file(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Write a small human-readable report as a single CSV file, overwriting any existing file."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    files.write_text(spark, path, buffer.getvalue())
