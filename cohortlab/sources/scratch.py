"""Scratch storage for intermediate results that must survive executor loss.

Everything is written under the shared folder configured in
``spark.checkpoint.dir``. As with Spark's own checkpoints, files that lazy DataFrames
may still read are left for the owner of that folder to clean up.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from cohortlab.session import settings
from cohortlab.sources import files
from cohortlab.sources.tables import create_local_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Results of at most this many rows are cheaper to keep as a local relation than to write to storage.
SMALL_RESULT_ROWS = 10_000


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return files.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This truncates the lineage like a checkpoint, and the result also has size
    statistics and supports column pruning.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, "intermediate"))


@contextmanager
def working_tables(
    spark: SparkSession, free_shuffles: bool = True
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the context exits.

    Results used outside the context must not depend on these tables.

    Args:
        free_shuffles: delete shuffle files as soon as each write finishes, so a multi-step job only needs disk space
            for its largest step. This is a session-wide setting, so do not use it alongside concurrent work.
    """
    folder = new_scratch_path(spark, "working")
    try:
        with settings(
            spark, {_SHUFFLE_CLEANUP_SETTING: "true"} if free_shuffles else {}
        ):
            yield lambda df: _write_and_read(df, files.join(folder, uuid.uuid4().hex))
    finally:
        files.remove_scratch_folder(spark, folder)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lineage is preserved, so lost partitions are recomputed.

    With ``on_disk``, it is stored on disk only, so it cannot evict more frequently read derived data from memory.
    """
    try:
        yield df.persist(StorageLevel.DISK_ONLY) if on_disk else df.persist()
    finally:
        df.unpersist()


def collect_if_small(df: DataFrame, limit: int | None = None) -> list[Row] | None:
    """Collect ``df`` if it has at most ``limit`` rows, otherwise return None. Fetches at most ``limit + 1`` rows."""
    limit = SMALL_RESULT_ROWS if limit is None else limit
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def materialize_adaptively(df: DataFrame) -> DataFrame:
    """Collect a typically small result into a local relation, falling back to :func:`materialize` if it is large."""
    rows = collect_if_small(df)
    return (
        materialize(df)
        if rows is None
        else create_local_table(df.sparkSession, rows, df.schema)
    )
