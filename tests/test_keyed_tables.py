"""Tests for keyed tables: correctness against a reference dict, and the I/O performed by upserts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from cohortlab.sources import keyed
from cohortlab.sources.keyed import KeyedTable
from tests.helpers import SimulatedCrash, physical_plan, rows, stop_at_write, values

VERSIONED_SCHEMA = "k int, version int, text string"


def numbered(spark, start, stop, step=1, version=0):
    return spark.range(start, stop, step).selectExpr(
        "int(id) AS k", f"{version} AS version", "md5(string(id)) AS text"
    )


def stored_bytes(directory: Path) -> int:
    return sum(path.stat().st_size for path in directory.rglob("*") if path.is_file())


@pytest.mark.parametrize("rows_per_range, pending_share", [(1, 0.5), (100, 10)])
def test_out_of_order_upserts_keep_latest_version(
    spark, table, tmp_path, monkeypatch, rows_per_range, pending_share
):
    monkeypatch.setattr(keyed, "ROWS_PER_RANGE", rows_per_range)
    monkeypatch.setattr(keyed, "PENDING_SHARE", pending_share)
    target = KeyedTable(spark, str(tmp_path), "k", ["version"], log_changes=True)
    target.create(
        table(VERSIONED_SCHEMA, [(1, None, "original"), (2, None, "untouched")])
    )
    for batch in (
        [(1, 5, "new"), (1, 5, "new"), (3, 1, "first")],
        [(1, 4, "late"), (3, 2, "second")],
        [(3, 3, None)],
    ):
        target.upsert(table(VERSIONED_SCHEMA, batch))
    assert rows(target.read()) == [(1, 5, "new"), (2, None, "untouched"), (3, 3, None)]
    assert rows(target.changes_since(2)) == [(3, 2, "second", -1), (3, 3, None, 1)]


def test_random_upserts_match_reference_dict_as_deltas_merge_and_expire(
    spark, table, tmp_path, monkeypatch
):
    for name, value in {
        "ROWS_PER_RANGE": 25,
        "MOST_DELTAS": 2,
        "KEPT_VERSIONS": 1,
    }.items():
        monkeypatch.setattr(keyed, name, value)
    rng = Random(0)
    schema = "k string, version int, batch int, first_batch int"
    expected = {f"{k:03}": (f"{k:03}", 0, 0, 0) for k in range(100, 300, 2)}
    target = KeyedTable(
        spark, str(tmp_path), "k", ["version"], keep_stored=["first_batch"]
    )
    target.create(table(schema, expected.values()))
    for batch_id in range(1, 9):
        keys = {*rng.sample(range(90, 310), 6), *rng.sample(range(200, 215), 4)}
        batch = [(f"{k:03}", rng.randrange(4), batch_id, batch_id) for k in keys]
        target.upsert(table(schema, batch))
        for row in batch:
            existing = expected.setdefault(row[0], row)
            if row[1] > existing[1]:
                expected[row[0]] = (*row[:3], existing[3])
        if batch_id % 2 == 0:
            assert rows(KeyedTable(spark, str(tmp_path), "k").read()) == sorted(
                expected.values()
            )

    lookup_keys = [f"{k:03}" for k in range(80, 320, 3)]
    assert rows(target.lookup(table("k string", lookup_keys * 2))) == [
        expected[k] for k in lookup_keys if k in expected
    ]
    target.compact()
    assert rows(target.read()) == sorted(
        expected.values()
    ) and "Exchange" not in physical_plan(target.read())
    active_dirs = {Path(file).parents[1].name for file in target.read().inputFiles()}
    assert {
        path.name for path in tmp_path.glob("v*")
    } == active_dirs and target.unused_folders() == []


def test_sparse_upsert_has_low_write_amplification(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(keyed, "ROWS_PER_RANGE", 2000)
    target = KeyedTable(spark, str(tmp_path), "k", ["version"])
    target.create(numbered(spark, 0, 50_000))
    base_files = set(target.read().inputFiles())
    base_size = stored_bytes(tmp_path)
    lookup_df = target.lookup(numbered(spark, -5000, 15_000, 5000))
    assert len(lookup_df.inputFiles()) <= 4 < len(
        base_files
    ) / 4 and "PushedFilters: [In(k" in physical_plan(lookup_df)

    target.upsert(numbered(spark, -100, 50_000, 100, version=1))
    assert stored_bytes(tmp_path) - base_size < 0.03 * base_size and base_files < set(
        target.read().inputFiles()
    )
    assert rows(target.read().groupBy("version").count()) == [(0, 49_500), (1, 501)]
    assert rows(
        target.lookup(numbered(spark, 0, 60_000, 10)).groupBy("version").count()
    ) == [(0, 4500), (1, 500)]

    target.upsert(numbered(spark, 49_900, 60_000))
    assert len(base_files - set(target.read().inputFiles())) == 1
    target.compact()
    row_counts = values(target.read().groupBy(input_file_name()).count(), "count")
    assert sum(row_counts) == 60_001 and max(row_counts) <= 4000


@pytest.mark.parametrize("is_in_order", [True, False])
def test_create_writes_disjoint_ranges_and_shuffles_only_unsorted_input(
    spark, tmp_path, monkeypatch, is_in_order
):
    monkeypatch.setattr(keyed, "ROWS_PER_RANGE", 100)
    target = KeyedTable(spark, str(tmp_path), "k")
    source_df = numbered(spark, 0, 1000)
    if is_in_order:
        monkeypatch.delattr(KeyedTable, "_write_ranges")
    target.create(source_df if is_in_order else source_df.repartition(3))
    ranges = rows(
        target.read().groupBy(input_file_name()).agg(F.min("k"), F.max("k"), count("*"))
    )
    assert sum(n for *_, n in ranges) == 1000 and all(
        last - first + 1 == n <= 200 for _, first, last, n in ranges
    )


def test_failed_upsert_is_atomic_and_orphan_files_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "KEPT_VERSIONS", 1)
    first_writer, retry_writer = (
        KeyedTable(spark, str(tmp_path), "k", ["version"]) for _ in range(2)
    )
    first_writer.create(numbered(spark, 0, 10))
    with stop_at_write("_commits"), pytest.raises(SimulatedCrash):
        first_writer.upsert(numbered(spark, 0, 2, version=1))
    (orphan_dir,) = tmp_path.glob("v000000001-*")
    assert (
        set(values(retry_writer.read(), "version")) == {0}
        and retry_writer.unused_folders() == []
    )
    retry_writer.upsert(numbered(spark, 0, 2, version=1))
    assert sum(values(retry_writer.read(), "version")) == 2
    assert retry_writer.unused_folders() == [str(orphan_dir)] and orphan_dir.exists()


def test_partition_count_depends_on_row_count_not_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_RANGE", 400)
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 100)
    target = KeyedTable(spark, str(tmp_path), "k", ["version"])
    target.create(numbered(spark, 0, 1000).select("text", "k", "version"))
    target.upsert(numbered(spark, 0, 1040, 4, version=1))
    plan = physical_plan(target.read())
    assert (
        ", 13), REPARTITION_BY_NUM" in plan
        and "ENSURE_REQUIREMENTS" not in plan
        and "SortMergeJoin" not in plan
    )
    expected = {k: int(k % 4 == 0) for k in [*range(1000), *range(1000, 1040, 4)]}
    assert sorted(target.read().select("k", "version").collect()) == list(
        expected.items()
    )
