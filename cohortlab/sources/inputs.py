"""Readers for job input: a Parquet table, or CSV files with a header and no declared schema."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bool_and, col, lit, nullif, posexplode

from cohortlab.functions.parsing import parse_boolean, parse_double, parse_long
from cohortlab.sources import files
from cohortlab.sources.csv_files import read_csv_as_strings
from cohortlab.sources.scratch import materialize
from cohortlab.sources.tables import resolve_committed_path

_CSV_FILENAME_PATTERN = re.compile(r"\.csv(\.(gz|bz2|zst))?$", re.IGNORECASE)

# Type inference picks the first type that parses every value in a column, and falls back to string.
_PARSERS = {"bigint": parse_long, "double": parse_double, "boolean": parse_boolean}


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as CSV if it, or a file in it, is named ``*.csv``, and as Parquet otherwise."""
    path = resolve_committed_path(spark, path)
    names = (
        [path] if path.endswith(".parquet") else [path, *files.list_names(spark, path)]
    )
    return (
        read_csv(spark, path)
        if any(map(_CSV_FILENAME_PATTERN.search, names))
        else spark.read.parquet(path)
    )


def read_csv(spark: SparkSession, path: str, keep_fields: bool = True) -> DataFrame:
    """Read UTF-8 CSV files, inferring each column as bigint, double, boolean or string from all its values.

    Quoted commas, quotes and line breaks are preserved, nothing is trimmed, and only empty fields become null.
    Spark's schema inference is not used because it treats ``NaN`` and ``1d`` as numbers and alters padded text.
    By default, the files are parsed once and the fields are materialized in the shared folder for reuse.
    With ``keep_fields=False``, no copy is written and the result reparses the files, which suits single-pass jobs.
    """
    raw_df = read_csv_as_strings(spark, str(path))
    column_names = raw_df.columns
    aliases = [f"c{index}" for index in range(len(raw_df.columns))]
    strings_df = raw_df.toDF(*aliases).select(
        *(nullif(alias, lit("")).alias(alias) for alias in aliases)
    )
    if keep_fields:
        strings_df = materialize(strings_df)

    values_df = strings_df.select(
        posexplode(array(*aliases)).alias("position", "text")
    ).dropna()
    type_checks = [
        bool_and(parse(col("text"), padding="").isNotNull())
        for parse in _PARSERS.values()
    ]
    type_matches = {
        index: matches
        for index, *matches in values_df.groupBy("position").agg(*type_checks).collect()
    }

    def cast_to_inferred_type(index: int) -> Column:
        column = col(aliases[index])
        matches = type_matches.get(index, [])
        # Every value has passed the strict parser, so a plain cast gives the same result.
        return (
            column.cast(list(_PARSERS)[matches.index(True)]) if any(matches) else column
        )

    return strings_df.select(
        *(
            cast_to_inferred_type(index).alias(name)
            for index, name in enumerate(column_names)
        )
    )
