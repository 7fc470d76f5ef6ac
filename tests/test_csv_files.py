"""Tests that large CSV files are parsed in parallel and round-trip records written by Python's csv module."""

import csv
from random import Random

import pandas as pd
import pytest

from cohortlab.plans import ingestion
from cohortlab.session import settings
from cohortlab.sources.csv_files import read_csv_as_strings
from cohortlab.sources.inputs import read_csv
from cohortlab.sources.tables import table_path
from tests.helpers import rows

# Characters that commonly break CSV parsers, used to generate random test fields.
SPECIAL_CHARS = [*'a,,""\\ #\t', "\ufeff", "\uffff", "𝕎"]


@pytest.fixture
def small_splits(spark):
    """Reduce the input split size so that a file of a few kilobytes is read by multiple tasks."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, split_conf):
        yield


@pytest.mark.parametrize(
    "breaks, line_end, quoting",
    [
        ([], "\r\n", csv.QUOTE_MINIMAL),
        (["\n", "\n", "\r"], "\r\n", csv.QUOTE_MINIMAL),
        (["\n"], "\n", csv.QUOTE_ALL),
    ],
)
def test_single_file_is_parsed_in_parallel(
    spark, tmp_path, small_splits, breaks, line_end, quoting
):
    rng = Random(0)
    header = ["row no", f"a,{''.join(breaks[:1])}b", "c"]

    def make_field(length_limit=6):
        return "".join(
            rng.choices(SPECIAL_CHARS + breaks, k=rng.randrange(length_limit))
        )

    records = [
        (row_id, make_field(), make_field(12_000 if row_id % 400 == 7 else 6))
        for row_id in range(1500)
    ]
    with open(tmp_path / "in.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
            [header, *records[:9], [], *records[9:]]
        )
    result = read_csv(spark, tmp_path / "in.csv")
    assert result.columns == header and len(result.inputFiles()) >= 4
    assert sorted(result.collect()) == [
        (row_id, a or None, c or None) for row_id, a, c in records
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('a,b\n5" disk,x\n"y",3"\n', [('5" disk', "x"), ("y", '3"')]),
        ('a,b\n5" disk,"two\nlines"\n1,3"\n', [("1", '3"'), ('5" disk', "two\nlines")]),
        ("a\n \n\nx\n", [(" ",), ("x",)]),
        ('a,b\na,b\n"\n",', [("\n", None), ("a", "b")]),
        ("a,b\n", []),
    ],
    ids=[
        "stray quotes",
        "stray quotes and breaks",
        "white space",
        "record like the header",
        "no records",
    ],
)
def test_irregular_files_are_read_without_dropping_records(
    spark, tmp_path, text, expected
):
    (tmp_path / "in.csv").write_text(text)
    assert sorted(rows(read_csv_as_strings(spark, str(tmp_path)))) == expected


@pytest.mark.parametrize(
    "other, reason",
    [("a,c\n1,2\n", "different headers"), ("a,b\n1,2,3\n", "does not have 2 fields")],
)
def test_rejects_mismatched_header_or_field_count(spark, tmp_path, other, reason):
    (tmp_path / "one.csv").write_text('"a",b\n"two\nlines",2\n')
    (tmp_path / "other.csv").write_text(other)
    with pytest.raises(Exception, match=reason):
        read_csv(spark, tmp_path)


@pytest.mark.parametrize("field", ["x", '"x\ny"'])
def test_empty_and_duplicate_column_names_get_positional_suffix(spark, tmp_path, field):
    (tmp_path / "in.csv").write_text(f"a,,A,b\n1,2,3,{field}\n")
    assert read_csv_as_strings(spark, str(tmp_path)).columns == ["a0", "_c1", "A2", "b"]


def test_import_report_matches_source_data(spark, sample_data, tmp_path):
    forms = pd.read_parquet(table_path(sample_data, "paper_forms")).replace("", None)
    forms.to_csv(tmp_path / "forms.csv", index=False, quoting=csv.QUOTE_ALL)
    report = (
        ingestion.import_csv(spark, str(tmp_path / "forms.csv"), str(tmp_path))
        .orderBy("position")
        .collect()
    )
    assert forms.remark.str.contains("\n").any() and [
        row.column_name for row in report
    ] == list(forms)
    for row in report:
        non_null = forms[row.column_name].dropna()
        assert (row.n_rows, row.n_missing, row.n_unique) == (
            len(forms),
            len(forms) - len(non_null),
            non_null.nunique(),
        )
        assert row.n_chars == (
            sum(map(len, non_null)) if row.data_type == "string" else None
        )


def test_import_does_not_materialize_raw_string_fields(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "cohortlab.sources.inputs.materialize",
        lambda _: pytest.fail("The fields were stored"),
    )
    (tmp_path / "in.csv").write_text("a,b,c,d\n+1,.5,TRUE,1d\n-007,2.e3,false,\n")
    ingestion.import_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    result = spark.read.parquet(str(tmp_path / "out" / "dataset.parquet")).collect()
    assert sorted(result) == [(-7, 2000.0, False, None), (1, 0.5, True, "1d")]
