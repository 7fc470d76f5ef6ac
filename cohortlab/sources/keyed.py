"""A merge-on-read table with one row per key, where upsert cost is roughly proportional to batch size.

The table has one Parquet base file per key range, plus a few deltas: batches awaiting compaction. An upsert
writes its batch as a delta without reading the table. A range is compacted only once its pending rows outnumber
its base rows, so scattered updates do not trigger a full rewrite. Readers merge the deltas with the base files.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cohortlab.functions.columns import constant
from cohortlab.functions.numeric import count_at_most
from cohortlab.operators.lookup import join_lookup
from cohortlab.session import run_concurrently
from cohortlab.sources import files
from cohortlab.sources.scratch import cached, collect_if_small
from cohortlab.sources.tables import create_local_table
from cohortlab.sources.versions import VersionLog

# Target rows per key range. Larger tables use larger ranges to keep the count near ``TARGET_NUM_RANGES``.
ROWS_PER_RANGE = 50_000
TARGET_NUM_RANGES = 50_000
# A range is compacted when its ratio of pending to base rows exceeds this. At 1, compaction writes at most two rows
# per pending row, and read amplification is at most 2x. A lower ratio makes reads cheaper.
PENDING_SHARE = 1.0
# Target rows per task when sorting or joining stored rows, even if the session has few shuffle partitions.
ROWS_PER_TASK = 500_000
# Beyond this many deltas, the newest are merged into one.
MOST_DELTAS = 16
# Number of recent versions whose files are retained for in-flight readers.
KEPT_VERSIONS = 20

# Maximum number of keys, or of range predicates, pushed down to the Parquet reader for data skipping.
_PUSHED_KEYS, _PUSHED_RANGES = 1000, 32


class _KeyRange(NamedTuple):
    """The keys from ``first_key`` up to the next range's first key, as of ``version``, with a pending row count."""

    first_key: Any = None
    n_rows: int = 0
    file: str = ""
    version: int = 0
    n_pending: int = 0


class _Delta(NamedTuple):
    """Rows upserted at or before ``version``, deduplicated and sorted by key."""

    version: int
    n_rows: int
    folder: str


class _Manifest(NamedTuple):
    """The metadata needed to read one table version."""

    schema: StructType
    order: list[str]
    keep_stored: list[str]
    ranges: list[_KeyRange]
    deltas: list[_Delta]


class KeyedTable:
    """A table with one row per integer or string ``key``. A row is replaced only by one with greater ``order`` values.

    Upserts are idempotent and order-independent. Every change is one atomic commit, so an interruption always
    leaves a consistent version. Assumes a single writer, which deletes the folders it wrote once none of the last
    ``KEPT_VERSIONS`` versions references them; :meth:`unused_folders` lists those left by earlier runs.

    Args:
        keep_stored: columns that retain their value from the key's first insert.
        log_changes: also write a change log for :meth:`changes_since`. This costs a :meth:`lookup` per upsert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        order: Sequence[str] = (),
        keep_stored: Sequence[str] = (),
        log_changes: bool = False,
    ) -> None:
        self._spark, self._key = spark, key
        self._rules = {"order": list(order), "keep_stored": list(keep_stored)}
        self._log_changes = log_changes
        self._versions = VersionLog(spark, folder)
        # Maps each folder written by this instance to the last version that references it.
        self._own_folders: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() >= 0

    def version(self) -> int:
        """Return the current version, which is the number of commits since the table was created."""
        return self._versions.latest()

    def create(self, rows: DataFrame) -> None:
        """Create the table at version 0 from rows with unique keys. Nulls in ``order`` are treated as oldest.

        Input that is already range-partitioned by key, as with monotonically increasing ids, is not shuffled
        unless a partition is too large for one task to sort.
        """
        single_range_df = rows.withColumn("_range", lit(0))
        ranges = None
        spans = collect_if_small(
            self._spans(rows.groupBy(spark_partition_id())), TARGET_NUM_RANGES
        )
        n_rows = rows.count() if spans is None else sum(span["n"] for span in spans)
        if (
            spans
            and _are_disjoint(spans)
            and max(span["n"] for span in spans) <= 2 * ROWS_PER_TASK
        ):
            ranges = self._write_files(
                single_range_df, 0, most_rows=_target_range_size(n_rows)
            )
        if ranges is None:
            ranges = self._write_ranges(single_range_df, {0: n_rows}, n_rows, version=0)
        self._commit(0, _Manifest(rows.schema, **self._rules, ranges=ranges, deltas=[]))

    def read(self) -> DataFrame:
        """Return the current snapshot. Ranges with pending rows are joined to the deltas; the rest are just scanned."""
        table = self._manifest()
        clean_df = self._scan(
            table,
            [key_range.file for key_range in table.ranges if not key_range.n_pending],
        )
        if not table.deltas:
            return clean_df
        dirty_df = self._scan(
            table, [key_range.file for key_range in table.ranges if key_range.n_pending]
        )
        pending_df = self._pending(table, table.deltas)
        keys = pending_df.select(self._key, lit(True).alias("_flag"))
        n_pending = sum(delta.n_rows for delta in table.deltas)
        if n_pending <= ROWS_PER_TASK:
            flagged = join_lookup(
                dirty_df,
                keys.distinct() if len(table.deltas) > 1 else keys,
                [self._key],
            )
        else:
            # Use a shuffle hash join with the pending keys as the build side to avoid sorting the base rows.
            n_rows = n_pending + sum(
                key_range.n_rows for key_range in table.ranges if key_range.n_pending
            )
            keys = self._by_key(keys, n_rows).distinct().hint("shuffle_hash")
            flagged = (
                self._by_key(dirty_df, n_rows)
                .join(keys, self._key, "left")
                .select(*table.schema.names, "_flag")
            )
        unmatched, matched = (
            flagged.filter(predicate("_flag")).drop("_flag")
            for predicate in (isnull, isnotnull)
        )
        return clean_df.union(unmatched).union(
            self._newest(table, 2 * n_pending, _as_base_layer(matched), pending_df)
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching the ``key`` column of ``keys``, skipping ranges with no requested key."""
        table = self._manifest()
        distinct_keys = keys.select(self._key).distinct()
        return self._lookup(
            table, distinct_keys, self._count_by_range(table, distinct_keys)
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the change log after an earlier ``version``. ``sign`` is 1 for added rows and -1 for replaced rows."""
        table = self._manifest()
        entries = map(self._versions.entry, range(version + 1, self.version() + 1))
        changelog_manifest = table._replace(schema=table.schema.add("sign", "integer"))
        return self._scan(
            changelog_manifest, [entry.get("changes") for entry in entries]
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys and replace older rows."""
        previous = self._manifest()
        version = self.version() + 1
        # Spark keeps only the latest row per key before the shuffle, so frequently updated keys cause no skew.
        latest_df = self._first_per_key(
            rows.select(*previous.schema.names), [desc(name) for name in previous.order]
        )
        with cached(latest_df) as batch:
            counts = self._count_by_range(previous, batch)
            ranges = [
                r._replace(n_pending=r.n_pending + counts.get(i, 0))
                for i, r in enumerate(previous.ranges)
            ]
            table = previous._replace(ranges=ranges)
            due = {
                i
                for i in counts
                if ranges[i].n_pending > PENDING_SHARE * ranges[i].n_rows
            }
            is_due = self._within(table, due)
            n_delta_rows = sum(counts[i] for i in counts.keys() - due)
            writes = (
                lambda: self._rewrite(
                    table,
                    due,
                    version,
                    batch.filter(is_due).withColumn("_version", lit(version)),
                ),
                lambda: self._write_delta(batch.filter(~is_due), n_delta_rows, version),
                lambda: (
                    self._write_changes(previous, batch, counts, version)
                    if self._log_changes
                    else None
                ),
            )
            ranges, deltas, changes = run_concurrently(
                self._spark, lambda write: write(), writes
            )
        self._commit(
            version,
            self._tidy(
                table._replace(ranges=ranges, deltas=table.deltas + deltas), version
            ),
            changes,
        )

    def compact(self) -> None:
        """Merge all deltas into the base files and commit a new version, so that reads are a plain scan."""
        table = self._manifest()
        version = self.version() + 1
        range_ids = {
            i for i, key_range in enumerate(table.ranges) if key_range.n_pending
        }
        if range_ids:
            self._commit(
                version,
                table._replace(
                    ranges=self._rewrite(table, range_ids, version), deltas=[]
                ),
            )

    def unused_folders(self) -> list[str]:
        """List deletable data folders: those not referenced by a change log or the last ``KEPT_VERSIONS`` versions."""
        latest = self.version()
        retained_versions = range(max(latest - KEPT_VERSIONS + 1, 0), latest + 1)
        referenced = {
            name
            for version in retained_versions
            for name in _referenced_folders(self._manifest(version))
        }
        referenced |= {
            self._versions.entry(version).get("changes")
            for version in range(latest + 1)
        }
        return [
            self._versions.path(name)
            for name in self._versions.names_up_to(latest)
            if name not in referenced
        ]

    def _manifest(self, version: int | None = None) -> _Manifest:
        entry = self._versions.entry(self.version() if version is None else version)
        return _Manifest(
            StructType.fromJson(entry["schema"]),
            *(entry.get(name, default) for name, default in self._rules.items()),
            [_KeyRange(*fields) for fields in entry["ranges"]] or [_KeyRange()],
            [_Delta(*fields) for fields in entry.get("deltas", [])],
        )

    def _commit(
        self, version: int, table: _Manifest, changes: str | None = None
    ) -> None:
        self._versions.commit(
            version,
            table._asdict() | {"schema": table.schema.jsonValue(), "changes": changes},
        )
        self._own_folders |= dict.fromkeys(
            _referenced_folders(table) & self._own_folders.keys(), version
        )
        for name in [
            name
            for name, last_used in self._own_folders.items()
            if last_used <= version - KEPT_VERSIONS
        ]:
            files.remove_scratch_folder(self._spark, self._versions.path(name))
            del self._own_folders[name]

    def _new_folder(self, version: int) -> str:
        name = self._versions.new_name(version)
        self._own_folders[name] = version
        return name

    def _scan(self, table: _Manifest, names: Sequence[str | None]) -> DataFrame:
        paths = [self._versions.path(name) for name in names if name]
        if not paths:
            return create_local_table(self._spark, [], table.schema)
        return self._spark.read.schema(table.schema).parquet(*paths)

    def _pending(self, table: _Manifest, deltas: Sequence[_Delta]) -> DataFrame:
        """Return the rows of ``deltas`` not yet compacted into their range, tagged with their delta's ``_version``."""
        dfs = [
            self._scan(table, [delta.folder]).withColumn("_version", lit(delta.version))
            for delta in deltas
        ]
        range_versions = constant(
            [key_range.version for key_range in table.ranges], "array<int>"
        )
        rows = reduce(DataFrame.union, dfs or [_as_base_layer(self._scan(table, []))])
        return rows.filter(col("_version") > range_versions[self._range_of(table)])

    def _range_of(self, table: _Manifest) -> Column:
        key_type = table.schema[self._key].dataType.simpleString()
        return count_at_most(
            col(self._key),
            [key_range.first_key for key_range in table.ranges[1:]],
            key_type,
        )

    def _count_by_range(self, table: _Manifest, rows: DataFrame) -> dict[int, int]:
        return dict(rows.groupBy(self._range_of(table)).count().collect())

    def _within(self, table: _Manifest, indices: Collection[int]) -> Column:
        """Build a filter for keys in the given ranges, including simple key bounds for predicate pushdown."""
        key, ranges = col(self._key), table.ranges

        def build_bounds(first: int, last: int) -> Column:
            lower_bound = key >= ranges[first].first_key if first else lit(True)
            return (
                lower_bound & (key < ranges[last + 1].first_key)
                if last + 1 < len(ranges)
                else lower_bound
            )

        spans = (
            [(i, i) for i in indices]
            if len(indices) <= _PUSHED_RANGES
            else [(min(indices), max(indices))]
        )
        return reduce(
            or_, (build_bounds(*s) for s in spans), lit(False)
        ) & self._range_of(table).isin([*indices])

    def _first_per_key(self, rows: DataFrame, order: Sequence[Column]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(self._key).orderBy(*order, self._key)
        )
        return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")

    def _by_key(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Repartition by key if ``n_rows``, an upper bound on the row count, is too large for one task."""
        if n_rows <= ROWS_PER_TASK:
            return rows
        n_partitions = max(
            n_rows // ROWS_PER_TASK + 1, self._spark.sparkContext.defaultParallelism
        )
        return rows.repartition(n_partitions, self._key)

    def _newest(self, table: _Manifest, n_rows: int, *layers: DataFrame) -> DataFrame:
        """Return the latest row per key across ``layers``, which hold at most ``n_rows`` rows in total.

        Keys must be unique within each ``_version``. Ties go to the earlier version.
        """
        version_window = Window.partitionBy(self._key).orderBy("_version")
        rows = self._by_key(reduce(DataFrame.unionByName, layers), n_rows)
        rows = rows.withColumns(
            {name: F.first(name).over(version_window) for name in table.keep_stored}
        )
        return self._first_per_key(
            rows, [*map(desc, table.order), col("_version")]
        ).drop("_version")

    def _lookup(
        self, table: _Manifest, keys: DataFrame, counts: dict[int, int]
    ) -> DataFrame:
        base_df = self._scan(table, [table.ranges[i].file for i in counts])
        if not any(table.ranges[i].n_rows for i in counts):
            return base_df
        is_compacted = not any(table.ranges[i].n_pending for i in counts)
        rows = (
            base_df
            if is_compacted
            else _as_base_layer(base_df).union(self._pending(table, table.deltas))
        )
        if sum(counts.values()) <= _PUSHED_KEYS:
            rows = rows.filter(col(self._key).isin([key for (key,) in keys.collect()]))
        else:
            rows = join_lookup(rows, keys, [self._key], "left_semi")
        return (
            rows
            if is_compacted
            else self._newest(
                table, sum(counts.values()) * (1 + len(table.deltas)), rows
            )
        )

    def _rewrite(
        self, table: _Manifest, range_ids: set[int], version: int, *batch: DataFrame
    ) -> list[_KeyRange]:
        """Compact the given ranges with their pending rows and the batch, and return the full updated range list."""
        if not range_ids:
            return table.ranges
        base_df = self._scan(table, [table.ranges[i].file for i in range_ids])
        pending_df = self._pending(table, table.deltas).filter(
            self._within(table, range_ids)
        )
        counts = [key_range.n_rows + key_range.n_pending for key_range in table.ranges]
        merged_df = self._newest(
            table,
            sum(counts[i] for i in range_ids),
            _as_base_layer(base_df),
            pending_df,
            *batch,
        )
        merged_df = merged_df.withColumn("_range", self._range_of(table))
        new_ranges = self._write_ranges(
            merged_df, {i: counts[i] for i in range_ids}, sum(counts), version
        )
        return sorted(
            [
                key_range
                for i, key_range in enumerate(table.ranges)
                if i not in range_ids
            ]
            + new_ranges
        )

    def _tidy(self, table: _Manifest, version: int) -> _Manifest:
        """Drop fully compacted deltas from the manifest, and merge the newest remaining ones if there are too many."""
        compacted_version = min(
            (r.version for r in table.ranges if r.n_pending), default=version
        )
        deltas = [delta for delta in table.deltas if delta.version > compacted_version]
        if len(deltas) > MOST_DELTAS:
            # To limit write amplification, include an older delta only if it is no larger than the newer ones combined.
            to_merge = [deltas.pop(), deltas.pop()]
            while deltas and deltas[-1].n_rows <= sum(
                delta.n_rows for delta in to_merge
            ):
                to_merge.append(deltas.pop())
            n_rows = sum(delta.n_rows for delta in to_merge)
            deltas += self._write_delta(
                self._newest(table, n_rows, self._pending(table, to_merge)),
                n_rows,
                version,
            )
        return table._replace(deltas=deltas)

    def _write_delta(self, rows: DataFrame, n_rows: int, version: int) -> list[_Delta]:
        if not n_rows:
            return []
        name = self._new_folder(version)
        n_files = min(n_rows // ROWS_PER_RANGE + 1, TARGET_NUM_RANGES)
        partitioned_df = rows.repartitionByRange(
            n_files, self._key
        ).sortWithinPartitions(self._key)
        partitioned_df.write.parquet(self._versions.path(name))
        return [_Delta(version, n_rows, name)]

    def _write_changes(
        self, table: _Manifest, batch: DataFrame, counts: dict[int, int], version: int
    ) -> str:
        new = col("new")
        old = col("old")
        row_struct = struct(*table.schema.names)
        new_order, old_order = (
            struct(*(row[name].alias(name) for name in table.order))
            for row in (new, old)
        )
        updated_row = reduce(
            lambda row, name: row.withField(name, old[name]), table.keep_stored, new
        )
        added_row = when(old.isNull(), new).when(new_order > old_order, updated_row)
        signed_rows = array(
            added_row.withField("sign", lit(1)), old.withField("sign", lit(-1))
        )

        current_df = self._lookup(table, batch.select(self._key), counts).select(
            self._key, row_struct.alias("old")
        )
        joined_df = batch.select(self._key, row_struct.alias("new")).join(
            current_df, self._key, "left"
        )
        changes_df = joined_df.filter(added_row.isNotNull()).select(
            inline(array_compact(signed_rows))
        )
        name = self._versions.new_name(version)
        changes_df.write.parquet(self._versions.path(name))
        return name

    def _write_ranges(
        self, rows: DataFrame, counts: dict[int, int], total_rows: int, version: int
    ) -> list[_KeyRange]:
        """Write one file per ``_range`` of ``rows``, splitting ranges that are oversized according to ``counts``."""
        if not any(counts.values()):
            return []
        target_size = _target_range_size(total_rows)
        oversized = [i for i, count in counts.items() if count > 2 * target_size]
        n_partitions = len(counts) + sum(counts[i] // target_size for i in oversized)
        df = rows.repartitionByRange(
            n_partitions, "_range", when(col("_range").isin(oversized), col(self._key))
        )
        return self._write_files(df, version)

    def _write_files(
        self, rows: DataFrame, version: int, most_rows: int = 0
    ) -> list[_KeyRange] | None:
        """Write one base file per ``_range`` in each partition and return the resulting key ranges.

        If ``most_rows`` is set, split files at that row count and return None if their key ranges overlap.
        """
        name = self._new_folder(version)
        writer = rows.sortWithinPartitions("_range", self._key).write.option(
            "maxRecordsPerFile", most_rows
        )
        writer.partitionBy("_range").parquet(self._versions.path(name))

        written_df = self._spark.read.schema(rows.schema).parquet(
            self._versions.path(name)
        )
        spans = self._spans(
            written_df.groupBy("_range", "_metadata.file_name")
        ).collect()
        if most_rows and not _are_disjoint(spans):
            return None
        return sorted(
            _KeyRange(first, n, f"{name}/_range={part}/{file}", version)
            for part, file, first, _, n in spans
        )

    def _spans(self, grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.min(self._key).alias("first"),
            F.max(self._key).alias("last"),
            F.count("*").alias("n"),
        )


def _are_disjoint(spans: Sequence[Row]) -> bool:
    return all(
        left["last"] < right["first"]
        for left, right in pairwise(sorted(spans, key=lambda span: span["first"]))
    )


def _target_range_size(total_rows: int) -> int:
    return max(ROWS_PER_RANGE, total_rows // TARGET_NUM_RANGES)


def _as_base_layer(base_df: DataFrame) -> DataFrame:
    """Tag base file rows with ``_version`` 0 so that they precede every delta."""
    return base_df.withColumn("_version", lit(0))


def _referenced_folders(table: _Manifest) -> set[str]:
    return {key_range.file.partition("/")[0] for key_range in table.ranges} | {
        delta.folder for delta in table.deltas
    }
