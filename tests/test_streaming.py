"""Test that streaming results are unaffected by batching, duplicate messages, late data and restarts."""

import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortlab.operators.stage import load_state
from cohortlab.plans.classification import MODEL_STATE
from cohortlab.queries import streams_sql
from cohortlab.sources.tables import read_table, table_path
from cohortlab.streaming import monitoring, serving
from cohortlab.streaming.runner import TriggerConfig
from tests.helpers import assert_same_table, run_sql, stop_at_write

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


class StreamHarness:
    """Manage a streaming job's input and output directories, delivering a table as three Parquet files."""

    def __init__(self, data: str, table: str, folder: Path) -> None:
        self._rows = pq.read_table(table_path(data, table))
        self.path = str(folder / "inbox")
        self.output = str(folder / "output")
        os.mkdir(self.path)

    def deliver(self, *parts: int, age_days: int = 0) -> None:
        for part in parts:
            file = Path(self.path) / f"part-{part}.parquet"
            pq.write_table(self._rows.take(list(range(part, len(self._rows), 3))), file)
            os.utime(file, (file.stat().st_mtime - age_days * 86_400,) * 2)

    def forget_last_batch(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        latest_commit = max(Path(self.output).glob("_progress/*/commits/[0-9]*"))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)

    def run_with_a_restart(self, job):
        self.deliver(2, 0)
        job(self.path, self.output, ONE_FILE_PER_BATCH)
        self.forget_last_batch()
        self.deliver(1, age_days=30)
        return job(self.path, self.output, ONE_FILE_PER_BATCH)


@pytest.fixture
def inbox(awkward_data, tmp_path):
    return StreamHarness(awkward_data, "exam_feed", tmp_path)


@pytest.mark.parametrize(
    "job, statement",
    [
        (monitoring.daily_quality, streams_sql.DAILY_QUALITY),
        (monitoring.class_balance, streams_sql.LATEST_CLASS_BALANCE),
        (monitoring.running_moments, streams_sql.LATEST_MOMENTS),
    ],
    ids=["quality", "classes", "moments"],
)
def test_reports_process_messages_exactly_once(
    spark, awkward_data, inbox, job, statement
):
    assert_same_table(
        inbox.run_with_a_restart(partial(job, spark)).toArrow(),
        run_sql(awkward_data, statement),
    )


def test_confusion_report_processes_scores_exactly_once(spark, awkward_data, tmp_path):
    job = partial(monitoring.daily_confusion, spark, table_path(awkward_data, "exams"))
    result = StreamHarness(awkward_data, "risk_scores", tmp_path).run_with_a_restart(
        job
    )
    assert_same_table(
        result.toArrow(), run_sql(awkward_data, streams_sql.DAILY_CONFUSION)
    )


def test_counts_recover_after_crash_between_commits(spark, awkward_data, inbox):
    inbox.deliver(0, 1, 2)
    with stop_at_write("measure_counts/_commits/000000002"), pytest.raises(
        StreamingQueryException
    ):
        monitoring.running_moments(spark, inbox.path, inbox.output, ONE_FILE_PER_BATCH)
    result = monitoring.running_moments(
        spark, inbox.path, inbox.output, ONE_FILE_PER_BATCH
    )
    assert_same_table(
        result.toArrow(), run_sql(awkward_data, streams_sql.LATEST_MOMENTS)
    )


def test_scores_are_appended_once_and_equal_batch_scores(spark, awkward_data, inbox):
    scores = inbox.run_with_a_restart(
        partial(serving.score_feed, spark, table_path(awkward_data, "exams"))
    )
    batch_df = load_state(spark, f"{inbox.output}/{MODEL_STATE}").transform(
        read_table(spark, awkward_data, "exam_feed")
    )
    columns = [
        "message_id",
        "id",
        "score AS probability",
        "int(score >= 0.5) AS predicted",
    ]
    expected = batch_df.selectExpr(*columns).distinct()
    assert_same_table(scores.toArrow(), expected.toArrow())


def test_jobs_can_start_with_empty_source(spark, awkward_data, inbox):
    for _ in range(2):
        assert monitoring.daily_quality(spark, inbox.path, inbox.output).collect() == []
    assert [
        row.n
        for row in monitoring.running_moments(spark, inbox.path, inbox.output).collect()
    ] == [0] * 5
    inbox.deliver(0, 1, 2)
    result = monitoring.daily_quality(spark, inbox.path, inbox.output)
    assert_same_table(
        result.toArrow(), run_sql(awkward_data, streams_sql.DAILY_QUALITY)
    )
