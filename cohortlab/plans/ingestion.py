"""Ingest records from the study sites: CSV files and exports, paper forms and the correction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

from cohortlab import study
from cohortlab.functions.columns import (
    column,
    columns_of_type,
    conform_to_schema,
    constant,
    count_true,
    numeric_columns,
    observed,
)
from cohortlab.operators.cleaning import NullBelowBounds, ParseNumbers
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.moments import moment_table
from cohortlab.operators.profiling import ValueProfile
from cohortlab.operators.reshape import melt
from cohortlab.operators.scaling import UnitConverter
from cohortlab.sources import files
from cohortlab.sources.delimited import parse_csv_lines
from cohortlab.sources.inputs import read_csv, read_source
from cohortlab.sources.keyed import KeyedTable
from cohortlab.sources.scratch import cached
from cohortlab.sources.tables import write_table

# Maps each measure recorded in site-specific units to its conversion factor column in the site lookup table.
SITE_UNIT_FACTORS = {"trestbps": "bp_factor", "chol": "chol_factor"}


def import_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load any CSV file or directory with schema inference, write it as ``dataset``, and profile its columns.

    The report is written as ``columns`` and returned. It lists each column's position, type, missing and
    distinct counts, plus the min and max of numeric columns and the total character count of string columns.
    """
    dataset = write_table(read_csv(spark, source, keep_fields=False), output, "dataset")
    length_exprs = {
        name: length(column(name)) for name in columns_of_type(dataset, StringType)
    }
    lengths = (
        melt(dataset, length_exprs)
        .groupBy("feature")
        .agg(F.sum("value").cast("bigint").alias("n_chars"))
    )
    min_max = moment_table(dataset, numeric_columns(dataset)).selectExpr(
        "feature", "lo", "hi"
    )
    stats = (
        ValueProfile(dataset)
        .summary()
        .join(min_max, "feature", "left")
        .join(lengths, "feature", "left")
    )
    position = (
        array_position(constant(dataset.columns, "array<string>"), col("feature")) - 1
    )
    report = stats.select(
        col("feature").alias("column_name"),
        position.cast("int").alias("position"),
        *("data_type", "n_rows", "n_missing", "n_unique"),
        col("lo").alias("min_value"),
        col("hi").alias("max_value"),
        when(col("data_type") == "string", coalesce("n_chars", lit(0))).alias(
            "n_chars"
        ),
    )
    return write_table(report, output, "columns")


def ingest_exports(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse the sites' CSV exports into typed exam records and quarantine malformed lines.

    ``source`` has one row per line: ``file_name``, ``line_no`` and ``line``. Repeated uploads are
    deduplicated; headers and blank lines are skipped. Writes ``exams`` and ``quarantine``, and returns
    each line's file name, line number, ``status`` (``ok``, ``bad_shape`` or ``bad_id``) and parsed values.
    """
    line_key = ["file_name", "line_no"]
    text = regexp_replace("line", r"\r\z", "")
    lines = (
        read_source(spark, source)
        .select(*line_key, "line")
        .filter((col("line_no") != 1) & (text != ""))
        .distinct()
    )

    status = (
        when(~col("well_formed"), "bad_shape")
        .when(col(study.KEY).isNull(), "bad_id")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    validated = parse_csv_lines(lines, text, study.EXAM_SCHEMA).withColumn(
        "status", status
    )
    with cached(validated.withColumn("line", when(~is_ok, col("line")))) as parsed:
        exams = write_table(
            parsed.filter(is_ok).select(*study.EXAM_SCHEMA.names, *line_key),
            output,
            "exams",
        )
        quarantine = write_table(
            parsed.filter(~is_ok).select(*line_key, "line", "status"),
            output,
            "quarantine",
        )
    accepted = exams.select(
        *line_key, lit("ok").alias("status"), *study.EXAM_SCHEMA.names
    )
    return accepted.unionByName(quarantine.drop("line"), allowMissingColumns=True)


def harmonize_forms(
    spark: SparkSession, source: str, sites: str, output: str
) -> DataFrame:
    """Convert manually entered forms to the study's units and write them as ``harmonized``.

    Parses numeric strings, converts age from days to years, and applies each site's conversion factors from the
    ``sites`` lookup table; no factor is applied for unmatched sites. Out-of-range values are set to null and
    counted in ``n_invalid`` only after unit conversion.
    """
    parsed = ParseNumbers(study.FORM_MEASURES).transform(read_source(spark, source))
    forms = (
        UnitConverter({"age_days": study.YEARS_PER_DAY})
        .transform(parsed)
        .withColumnRenamed("age_days", "age")
    )

    site_lookup = read_source(spark, sites).select(
        study.SITE, *SITE_UNIT_FACTORS.values(), lit(True).alias("listed")
    )
    converted = join_lookup(forms, site_lookup, [study.SITE]).withColumns(
        {
            name: col(name) * coalesce(factor, lit(1.0))
            for name, factor in SITE_UNIT_FACTORS.items()
        }
    )
    with_invalid_counts = converted.select(
        "form_id",
        col("listed").isNotNull().alias("site_known"),
        *(observed(converted, name).alias(name) for name in study.MEASURES),
        count_true(map(study.is_impossible, study.LOWER_BOUNDS)).alias("n_invalid"),
    )
    return write_table(
        NullBelowBounds(study.LOWER_BOUNDS).transform(with_invalid_counts),
        output,
        "harmonized",
    )


def merge_feed(spark: SparkSession, source: str, feed: str, output: str) -> DataFrame:
    """Upsert new and corrected exams into the stored study table, and return that table.

    The first run initializes the table under ``output`` from ``source``; later runs update it incrementally.
    Each exam takes all its values from its latest message, so the merge is idempotent and a feed can be applied
    in batches or out of order. An interrupted run leaves the table unchanged and can be safely retried.
    ``change_type`` indicates whether an exam was ``inserted``, ``updated`` or ``kept``.
    """

    def to_table_schema(df: DataFrame, in_source: bool) -> DataFrame:
        typed_df = conform_to_schema(df, study.FEED_SCHEMA)
        exam_cols = [
            observed(typed_df, name).alias(name) for name in study.EXAM_SCHEMA.names
        ]
        return typed_df.select(
            *exam_cols, *study.MESSAGE_ORDER, lit(in_source).alias("in_source")
        )

    table = KeyedTable(
        spark,
        files.join(output, "exams"),
        study.KEY,
        study.MESSAGE_ORDER,
        keep_stored=["in_source"],
    )
    if not table.exists():
        exams = read_source(spark, source)
        study.validate_exams(exams)
        table.create(to_table_schema(exams, in_source=True))
    table.upsert(to_table_schema(read_source(spark, feed), in_source=False))

    change = (
        when(col(study.MESSAGE_KEY).isNull(), "kept")
        .when(col("in_source"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *study.EXAM_SCHEMA.names, change.alias("change_type"), study.MESSAGE_KEY
    )
