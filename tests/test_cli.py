"""Tests for the command-line interface."""

import pytest

from cohortlab import cli
from cohortlab.sources.tables import read_table, table_path


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and "--local" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, awkward_data, tmp_path):
    source = table_path(awkward_data, "exams")
    cli.main(
        [
            "clean",
            "--source",
            source,
            "--output",
            str(tmp_path),
            "--null-threshold",
            "0.3",
        ]
    )
    assert "slope" not in read_table(spark, tmp_path, "cleaned").columns


def test_streaming_job_accepts_rate_limit_options(
    spark, awkward_data, tmp_path, capsys
):
    feed = table_path(awkward_data, "exam_feed")
    cli.main(
        [
            "stream-quality",
            "--feed",
            feed,
            "--output",
            str(tmp_path),
            "--files-per-batch",
            "1",
            "--show",
            "1",
        ]
    )
    assert "n_messages" in capsys.readouterr().out


def test_runs_standard_query_by_name(spark, awkward_data, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "features.encode_ordinal",
            "--data",
            awkward_data,
            "--output",
            str(tmp_path),
        ]
    )
    assert read_table(spark, tmp_path, "encode_ordinal").count() == 900


def test_invalid_input_exits_with_error_message(spark, awkward_data, tmp_path):
    with pytest.raises(SystemExit, match="Not an exam table"):
        cli.main(
            [
                "prepare",
                "--source",
                table_path(awkward_data, "sites"),
                "--output",
                str(tmp_path),
            ]
        )
