"""Shared streaming utilities: the file source, deduplication, and exactly-once sinks."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cohortlab.sources import files
from cohortlab.sources.tables import create_local_table, table_path
from cohortlab.sources.versions import VersionLog

# Deduplication state is unbounded, so keep it on disk in RocksDB instead of on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a streaming query.

    Attributes:
        poll_seconds: if set, keep running and poll for new files at this interval. By default
            a job processes the available data and returns; the next run resumes from the checkpoint.
        files_per_batch: maximum number of files per micro-batch. Overrides ``bytes_per_batch``.
        bytes_per_batch: maximum input size per micro-batch, which limits the work lost on interruption.
    """

    poll_seconds: float | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 * 1024**3


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, path: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    # By default Spark ignores a file that is a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", trigger.bytes_per_batch)
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so match the file with a glob.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, assuming that rows with the same key are identical.

    No watermark is set, since both duplicates and originals can arrive arbitrarily late. Spark shuffles all rows of a
    key to one task, so rows are first deduplicated locally to limit skew from a heavily redelivered message.
    """
    is_first = pandas_udf(_is_first_occurrence, "boolean").asNondeterministic()
    return stream.where(is_first(key)).dropDuplicates([key])


def append_to_table(
    stream: DataFrame, output: str, name: str, trigger: TriggerConfig
) -> DataFrame:
    """Append a stream to the Parquet table ``name`` with exactly-once semantics, and return the table."""
    path = table_path(output, name)
    _run(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        output,
        name,
        trigger,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    trigger: TriggerConfig,
) -> None:
    """Call ``handler`` with each micro-batch and its batch ID, which starts at 1 and continues across restarts.

    After a restart the last batch may be replayed with the same ID. If no data has ever arrived,
    ``handler`` receives an empty batch 0, so that its output tables are still created.
    """
    spark = stream.sparkSession
    _run(
        spark,
        stream.writeStream.foreachBatch(lambda df, batch_id: handler(df, batch_id + 1)),
        output,
        name,
        trigger,
    )
    if not files.list_names(
        spark, files.join(_checkpoint_path(output, name), "commits")
    ):
        handler(create_local_table(spark, [], stream.schema), 0)


class RunningTotals:
    """A persisted report of running totals per key, updated idempotently by batch ID.

    Args:
        keys: the grouping columns of the report.
        finalize: builds the persisted report from the totals; must preserve the summed columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        finalize: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._versions = VersionLog(spark, folder)
        self._keys = list(keys)
        self._finish = finalize

    def last_added(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._versions.latest()

    def add(self, amounts: DataFrame, batch_id: int) -> None:
        """Merge a batch of keys and amounts into the totals, unless ``batch_id`` is already committed."""
        last_batch_id = self.last_added()
        if batch_id <= last_batch_id:
            # A replayed micro-batch must still be consumed, or its keys would be missing from the deduplication state.
            amounts.write.format("noop").mode("append").save()
            return
        if last_batch_id >= 0:
            amounts = amounts.unionByName(self.read().select(*amounts.columns))
        sum_exprs = [
            F.sum(name).alias(name)
            for name in amounts.columns
            if name not in self._keys
        ]
        self._versions.publish(
            self._finish(amounts.groupBy(*self._keys).agg(*sum_exprs)), batch_id
        )

    def read(self) -> DataFrame:
        """Read the latest version of the report."""
        return self._versions.read()


def _is_first_occurrence(keys: pd.Series) -> pd.Series:
    return ~keys.duplicated()


def _checkpoint_path(output: str, name: str) -> str:
    return files.join(output, "_progress", name)


def _run(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    name: str,
    trigger: TriggerConfig,
) -> None:
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    with _with_default_conf(spark, _STATE_STORE_CONF):
        query = writer.option(
            "checkpointLocation", _checkpoint_path(output, name)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query picks them up when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
