"""Tests for file I/O, scratch storage, CSV parsing and versioned tables."""

import csv
import io
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from cohortlab.plans import ingestion
from cohortlab.sources import files, scratch
from cohortlab.sources.delimited import parse_csv_lines
from cohortlab.sources.inputs import read_source
from cohortlab.sources.tables import read_table, table_path, write_table
from cohortlab.sources.versions import VersionLog
from tests.helpers import SimulatedCrash, rows, stop_at_write, values


def test_write_text_overwrites_only_files_and_respects_replace_flag(spark, tmp_path):
    path = str(tmp_path / "new" / "folder" / "note.txt")
    files.write_text(spark, path, "first")
    files.write_text(spark, path, "zweite Fassung, größer")
    with pytest.raises(FileExistsError):
        files.write_text(spark, path, "third", replace=False)
    with pytest.raises(IsADirectoryError):
        files.write_text(spark, str(tmp_path / "new"), "fourth")
    assert files.read_text(spark, path) == "zweite Fassung, größer"


def test_write_table_overwrites_only_on_success_and_retains_previous_version(
    spark, table, tmp_path
):
    original_df = write_table(table("x int", [1, 2]), tmp_path, "result")
    with pytest.raises(Exception, match="halfway"):
        write_table(
            original_df.where("assert_true(x < 2, 'halfway') IS NULL"),
            tmp_path,
            "result",
        )
    assert rows(write_table(original_df.selectExpr("-x AS x"), tmp_path, "result")) == [
        (-1,),
        (-2,),
    ]
    assert rows(spark.read.parquet(*map(str, (tmp_path / "_previous").iterdir()))) == [
        (1,),
        (2,),
    ]


def test_scratch_path_uses_configured_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    scratch_path = scratch.new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "job"
    )
    assert scratch_path.startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_cluster_session({}))


def test_materialize_adaptively_preserves_rows_at_any_size(table, either_size):
    df = table("x int, xs array<int>", [(i, [i, None]) for i in range(5)])
    assert rows(scratch.materialize_adaptively(df)) == rows(df)


def test_parse_csv_lines_round_trips_csv_writer_output(table):
    # Generate synthetic text from characters that commonly break CSV parsers.
    rng, alphabet = np.random.default_rng(0), [
        *'a,,""\\ #\t\r\n',
        "\x00",
        "\ufeff",
        "\ufffe",
        "\uffff",
        "1",
        "𝕎",
    ]

    def generate_field():
        return "".join(
            alphabet[i] for i in rng.integers(len(alphabet), size=rng.integers(5))
        )

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [[generate_field() for _ in range(3)] for _ in range(3000)]
    lines = table("line string", map(to_csv_line, records))
    parsed = parse_csv_lines(
        lines, lines.line, StructType.fromDDL("a string, b string, c string")
    ).collect()
    assert [row[1:] for row in parsed] == [
        (True, *(text or None for text in record)) for record in records
    ]


@pytest.mark.parametrize("moves_done", [0, 1])
def test_crash_at_any_overwrite_step_leaves_consistent_table(
    spark, table, tmp_path, moves_done
):
    write_table(table("x int", [1]), tmp_path, "result")
    with stop_at_write("_commits"), pytest.raises(SimulatedCrash):
        write_table(table("x int", [2]), tmp_path, "result")
    assert rows(read_table(spark, tmp_path, "result")) == [(1,)]

    original_move = files.move
    result_path = table_path(tmp_path, "result")

    def move_or_crash(session, path, new_path):
        if ("_previous" in new_path, "_drafts" in path)[moves_done]:
            raise SimulatedCrash(path)
        original_move(session, path, new_path)

    with mock.patch.object(files, "move", move_or_crash), pytest.raises(SimulatedCrash):
        write_table(table("x int", [3]), tmp_path, "result")
    assert (
        rows(read_table(spark, tmp_path, "result"))
        == rows(read_source(spark, result_path))
        == [(3,)]
    )
    write_table(table("x int", [4]), tmp_path, "result")
    assert (
        rows(read_table(spark, tmp_path, "result"))
        == rows(spark.read.parquet(result_path))
        == [(4,)]
    )


def test_working_table_cleanup_preserves_other_scratch_tables(spark, table):
    with scratch.working_tables(spark) as store:
        working_df = store(table("x int", [1]))
        result = scratch.materialize(working_df)
    assert rows(result) == [(1,)] and not files.exists(
        spark, working_df.inputFiles()[0]
    )


def test_csv_schema_inference_picks_first_type_compatible_with_all_files(
    spark, tmp_path
):
    # Synthetic fields that cover edge cases in type inference and quoting.
    header = "whole,huge,real,flag,padded,nan,empty,the.text\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        f'{header}+1,1,-0.0,TRUE,1,1.5,,"a, ""b""\nc"\n-2,2,0,false,2,NaN,"", 𝕎 \\\n'
    )
    (tmp_path / "in/b.csv").write_text(f"{header},9223372036854775808,1e2,, 3,1d,,#\n")
    report = ingestion.import_csv(spark, str(tmp_path / "in"), str(tmp_path))
    assert report.orderBy("position").drop("position").collect() == [
        ("whole", "bigint", 3, 1, 2, -2, 1, None),
        ("huge", "double", 3, 0, 3, 1, 2**63, None),
        ("real", "double", 3, 0, 2, 0, 100, None),
        ("flag", "boolean", 3, 1, 2, None, None, None),
        ("padded", "string", 3, 0, 3, None, None, 4),
        ("nan", "string", 3, 0, 3, None, None, 8),
        ("empty", "string", 3, 3, 0, None, None, 0),
        ("the.text", "string", 3, 0, 3, None, None, 13),
    ]
    assert sorted(values(read_table(spark, tmp_path, "dataset"), "the.text")) == [
        " 𝕎 \\",
        "#",
        'a, "b"\nc',
    ]


def test_version_is_not_visible_until_committed(spark, table, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    log.publish(table("x int", [1]), 0)
    with stop_at_write("_commits"), pytest.raises(SimulatedCrash):
        log.publish(table("x int", [2]), 1)
    assert rows(log.read()) == [(1,)]
    log.publish(table("x int", [3]), 1)
    assert rows(log.read()) == [(3,)]
    with pytest.raises(FileExistsError):
        log.publish(table("x int", [4]), 1)
