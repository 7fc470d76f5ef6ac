"""Read CSV files with a header, parsing even a single large file in parallel.

Spark can split a file only at line breaks, and quoted line breaks make record boundaries ambiguous. Its multiLine
mode therefore reads each file in one task. This module first scans for multiline records. If there are any, a running
quote count identifies the lines that start inside a field, and only multiline records are reassembled by grouping.
"""

from __future__ import annotations

import csv
import io
import logging
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    assert_true,
    bool_or,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    rtrim,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from cohortlab.operators.running import running_totals
from cohortlab.sources.delimited import (
    FIELD_PATTERN,
    QUOTED_FIELD_PATTERN,
    parse_csv_lines,
)
from cohortlab.sources.scratch import materialize

log = logging.getLogger(__name__)

# Parse as RFC 4180. Fail on records with the wrong number of fields and on files with mismatched headers.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}

_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r?\z"
# Spark's parser also accepts quotes inside an unquoted field, but it would skip a whitespace-only line.
_LENIENT_FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
_SINGLE_LINE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+\z"
)
# Matches a leading byte order mark (BOM), plus the first column name if the BOM prevented it from being unquoted.
_BOM_HEADER_PATTERN = re.compile('\\A\ufeff(?:"(.*)"\\Z)?', re.DOTALL)


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 CSV files into string columns named after the header. Empty lines are skipped.

    Two kinds of file are still read by a single task each: those compressed with gzip or zstd, and those that
    have quoted line breaks and also violate RFC 4180, because quote counting is unreliable for them.
    """
    if (
        spark.read.text(path)
        .filter(~col("value").rlike(_SINGLE_LINE_RECORD_PATTERN))
        .isEmpty()
    ):
        return spark.read.options(**_CSV_OPTIONS).csv(path)

    lines = materialize(_read_lines_with_positions(spark, path))
    if not lines.filter(~col("is_regular")).isEmpty():
        log.warning(
            "%s has irregular quotes or line ends, so each of its files is parsed by one task",
            path,
        )
        parsed = spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True)
        return parsed.toDF(
            *(_BOM_HEADER_PATTERN.sub(r"\1", name) for name in parsed.columns)
        )

    # Safe to collect: there is at most one distinct header per file.
    header_rows = (
        _assemble_records(lines.filter("is_header OR span = 0"))
        .filter("is_header")
        .select("record")
        .distinct()
        .collect()
    )
    header, *other_headers = {
        tuple(next(csv.reader(io.StringIO(raw_header, newline=""))))
        for (raw_header,) in header_rows
    }
    if other_headers:
        raise ValueError(f"The files in {path} have different headers")
    return _fields(_assemble_records(lines).filter("NOT is_header"), len(header)).toDF(
        *_deduplicate_column_names(header)
    )


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Append the column index to empty and duplicate names, matching Spark's CSV reader."""
    name_counts = Counter(map(str.lower, header))
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header)
    ]


def _read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` that belongs to a record, with its ``file``, position (``place``), and header and validity flags.

    ``span`` is the index of a multiline record within its file, and is null for single-line records.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("number")
        ).alias("place"),
        col("value").alias("line"),
    )
    line = col("line")
    is_non_empty = ~col("line").isin("", "\r")
    # A line with an odd number of quotes either opens or closes a multiline record.
    quote_parity = (octet_length(line) - octet_length(replace(line, lit('"')))) % 2
    lines_with_totals = running_totals(
        lines,
        ["file"],
        ["place"],
        {"n_turns": quote_parity, "n_filled": is_non_empty.cast("int")},
    )
    prior_quote_toggles = col("n_turns") - quote_parity
    starts_in_quotes = prior_quote_toggles % 2 == 1
    ends_in_quotes = col("n_turns") % 2 == 1

    def quote_if(condition: Column) -> Column:
        return when(condition, '"').otherwise("")

    return lines_with_totals.filter(is_non_empty | starts_in_quotes).select(
        *lines.columns,
        when(
            starts_in_quotes | ends_in_quotes, shiftright(prior_quote_toggles, 1)
        ).alias("span"),
        (col("n_filled") == 1).alias("is_header"),
        concat(quote_if(starts_in_quotes), line, quote_if(ends_in_quotes))
        .rlike(_RECORD_PATTERN)
        .alias("is_regular"),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into one row per ``record``, stripping the line terminator and keeping the ``is_header`` flag."""
    sorted_lines = sort_array(collect_list(struct("place", "line")))["line"]
    multiline_groups = lines.filter(isnotnull("span")).groupBy("file", "span")
    multiline_records = multiline_groups.agg(
        array_join(sorted_lines, "\n").alias("line"),
        bool_or("is_header").alias("is_header"),
    )
    records = (
        lines.filter(isnull("span"))
        .select("line", "is_header")
        .union(multiline_records.select("line", "is_header"))
    )
    return records.select(rtrim("line", lit("\r")).alias("record"), "is_header")


def _fields(records: DataFrame, n_fields: int) -> DataFrame:
    schema = StructType(
        [StructField(f"c{index}", StringType()) for index in range(n_fields)]
    )
    error_message = concat(
        lit(f"This record does not have {n_fields} fields: "), left("record", lit(200))
    )
    parsed = parse_csv_lines(records, col("record"), schema)
    return parsed.filter(assert_true("well_formed", error_message).isNull()).select(
        *schema.names
    )
