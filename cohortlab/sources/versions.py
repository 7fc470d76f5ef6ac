"""Crash-safe versioned tables that can be read while they are being updated.

Nothing is overwritten or deleted. Data is written to a new Parquet folder and becomes
visible only once a small commit file references it. Assumes a single writer
at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlab.sources import files

log = logging.getLogger(__name__)

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


class VersionLog:
    """A log of numbered, atomically committed versions stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._last_committed: int | None = None

    def latest(self) -> int:
        """Return the latest committed version, or -1 if there is none. The writer caches it to avoid a file listing."""
        if self._last_committed is not None:
            return self._last_committed
        names = files.list_names(self._spark, self.path("_commits"))
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=-1,
        )

    def publish(self, df: DataFrame, version: int) -> None:
        """Write ``df`` and commit it as ``version``, which must be greater than all earlier versions."""
        name = self.new_name(version)
        df.write.parquet(self.path(name))
        self.commit(version, {"data": name, "schema": df.schema.jsonValue()})

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the union of the given published versions, or the latest version by default."""
        entries = [self.entry(version) for version in versions or [self.latest()]]
        reader = self._spark.read.schema(StructType.fromJson(entries[0]["schema"]))
        return reader.parquet(*(self.path(entry["data"]) for entry in entries))

    def new_name(self, version: int) -> str:
        """Generate a data folder name for ``version`` that is unique to this write attempt."""
        return f"v{version:09d}-{uuid.uuid4().hex[:12]}"

    def names_up_to(self, version: int) -> list[str]:
        """List the data folder names up to and including ``version``, whether or not they were committed."""
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.list_names(self._spark, self._folder)
        )
        return [match[0] for match in matches if match and int(match[1]) <= version]

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the table folder."""
        return files.join(self._folder, name)

    def commit(self, version: int, entry: dict) -> None:
        """Make a version visible to readers. The data referenced by ``entry`` must be fully written."""
        files.write_text(
            self._spark, self._commit_file(version), json.dumps(entry), replace=False
        )
        self._last_committed = version
        log.info("Committed version %d of %s", version, self._folder)

    def entry(self, version: int) -> dict:
        """Return the commit entry for ``version``."""
        return json.loads(files.read_text(self._spark, self._commit_file(version)))

    def _commit_file(self, version: int) -> str:
        return self.path(f"_commits/{version:09d}.json")
