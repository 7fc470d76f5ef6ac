"""Data profiling: data dictionaries, distinct values, class balance and skewness."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType, IntegralType

from cohortlab.functions.columns import (
    as_double,
    as_text,
    categorical_columns,
    column,
    constant,
    is_missing,
    resolve_numeric_columns,
    observed,
    require_columns,
)
from cohortlab.functions.numeric import percentage, rounded_percentage
from cohortlab.functions.parsing import format_decimal
from cohortlab.operators.moments import sample_skewness
from cohortlab.operators.reshape import (
    melt,
    melt_numbers,
    merge_shard_key,
    rank_features,
    fill_missing_features,
)
from cohortlab.operators.running import number_rows, running_totals
from cohortlab.sources.scratch import materialize
from cohortlab.sources.tables import create_local_table

# Non-string, non-boolean columns are also treated as categorical if they have at most this many distinct values.
MAX_CLASSES = 20
SKEW_THRESHOLD = 0.5

# HyperLogLog sketches with 2^15 registers estimate distinct counts with a standard error of 0.6%.
_SKETCH_LG_K = 15
# Each value is stored in one of these typed fields: doubles would make large IDs collide, and strings are slow for numbers.
_VALUE_FIELD_TYPES = {"integer": "bigint", "real": "double", "text": "string"}


class ValueProfile:
    """Profiling reports derived from per-column value counts.

    Each column is scanned once, and counts are partially aggregated before the shuffle.
    Strings are compared exactly, the empty string counts as a value, and 0.0 equals -0.0.

    Args:
        columns: Columns to profile. Defaults to all columns except ``by``.
        by: Grouping columns. Each group is profiled separately.
        order: Column that defines the row order, used to list values by first occurrence.
        shared: Whether to materialize the counts up front instead of recomputing them for each report.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        by: Sequence[str] = (),
        order: str | None = None,
        shared: bool = False,
    ) -> None:
        self._df = df
        selected_columns = (
            df.columns if columns is None else require_columns(df, columns)
        )
        self._columns = [name for name in selected_columns if name not in by]
        self._by = list(by)
        self._keys = [*by, "feature"]

        indexed_df = df.withColumn("_entry", column(order) if order else lit(0))
        values_by_field = {field: {} for field in _VALUE_FIELD_TYPES}
        for name in self._columns:
            field, value = _to_value_field(df, name)
            values_by_field[field][name] = value
        # Aggregate each value type separately: the grouping keys stay simple, and columnar sources read each column once.
        counts_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (
                melt(indexed_df, values, [*by, "_entry"])
                .groupBy(
                    *self._keys,
                    col("value").cast(_VALUE_FIELD_TYPES[field]).alias(field),
                )
                .agg(count("*").alias("n"), F.min("_entry").alias("first_entry"))
                for field, values in values_by_field.items()
            ),
        )
        self._counts = materialize(counts_df) if shared else counts_df

    def summary(self, max_classes: int = MAX_CLASSES) -> DataFrame:
        """Return one row per column with its data type, missing count, exact distinct count and categorical flag.

        ``top_count`` is the row count of the most frequent value.
        """
        counts_df = self._counts
        if not self._by:
            zeros_df = create_local_table(
                counts_df.sparkSession,
                [(name, 0) for name in self._columns],
                "feature string, n bigint",
            )
            counts_df = counts_df.unionByName(zeros_df, allowMissingColumns=True)
        summary_df = counts_df.groupBy(*self._keys).agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(_has_value(), 0).otherwise(col("n"))).alias("n_missing"),
            count_if(_has_value()).alias("n_unique"),
            F.max(when(_has_value(), col("n"))).alias("top_count"),
        )
        return summary_df.withColumns(
            {
                "data_type": _data_type(self._df),
                "is_categorical": self._is_categorical(col("n_unique"), max_classes),
            }
        )

    def data_dictionary(self) -> DataFrame:
        """Return each column's name, type, missing percentage (4 decimals) and distinct count, sorted and numbered by name."""
        row_no = array_position(
            constant(sorted(self._columns), "array<string>"), col("feature")
        )
        dictionary_df = self.summary().select(
            *self._by,
            col("feature").alias("column_name"),
            "data_type",
            rounded_percentage(col("n_missing"), col("n_rows"), 4).alias("pct_missing"),
            col("n_unique").alias("unique_values"),
            row_no.cast("int").alias("row_no"),
        )
        return dictionary_df.orderBy(*self._by, "row_no")

    def unique_values(self) -> DataFrame:
        """Return each column's distinct values, numbered in ascending order if numeric, otherwise by first occurrence."""
        numeric_value = coalesce(col("integer").cast("double"), "real")
        numbered_df = number_rows(
            self._counts.filter(_has_value()),
            self._keys,
            ["integer", "real", "first_entry", "text"],
            "value_no",
        )
        return numbered_df.select(
            *self._keys,
            "value_no",
            numeric_value.alias("number_value"),
            when(numeric_value.isNull(), col("text")).alias("text_value"),
            col("value_no_total").alias("n_unique"),
        )

    def class_distribution(self, max_classes: int = MAX_CLASSES) -> DataFrame:
        """Return class counts and percentages for each categorical column, with classes numbered lexicographically."""
        label = coalesce(
            "text", col("integer").cast("string"), format_decimal(col("real"))
        )
        classes_df = self._counts.filter(_has_value()).select(
            *self._keys, label.alias("class_label"), "n"
        )
        numbered_df = running_totals(
            classes_df,
            self._keys,
            ["class_label"],
            {"class_no": lit(1), "rows": col("n")},
        )
        return numbered_df.filter(
            self._is_categorical(col("class_no_total"), max_classes)
        ).select(
            *self._keys,
            "class_label",
            col("n").alias("instances"),
            percentage(col("n"), col("rows_total")).alias("percentage"),
            col("class_no").cast("int"),
        )

    def numbers(self) -> DataFrame:
        """Return the distinct values of numeric columns as ``feature``, ``value`` and ``weight`` (the row count)."""
        value = coalesce(col("integer").cast("double"), "real").alias("value")
        return self._counts.select(*self._keys, value, col("n").alias("weight")).filter(
            col("value").isNotNull()
        )

    def _is_categorical(self, n_unique: Column, max_classes: int) -> Column:
        return col("feature").isin(categorical_columns(self._df)) | (
            n_unique <= max_classes
        )


def class_distribution(df: DataFrame, max_classes: int = MAX_CLASSES) -> DataFrame:
    """Compute :meth:`ValueProfile.class_distribution` for an entire DataFrame.

    Approximate distinct counts first exclude IDs and continuous measures, whose values would dominate the shuffle.
    """
    categorical_names = categorical_columns(df)
    other_names = [name for name in df.columns if name not in categorical_names]
    estimates = (
        _sketch_columns(df, other_names).select("feature", "unique_estimate").collect()
        if other_names
        else []
    )
    low_cardinality_names = [
        name for name, estimate in estimates if estimate <= 2 * max_classes
    ]
    return ValueProfile(
        df, [*categorical_names, *low_cardinality_names]
    ).class_distribution(max_classes)


def approximate_data_dictionary(df: DataFrame) -> DataFrame:
    """Build a data dictionary with exact missing percentages and approximate distinct counts, shuffling only sketches."""
    return fill_missing_features(
        _sketch_columns(df, df.columns), df.columns, ["unique_estimate"]
    ).select(
        col("feature").alias("column_name"),
        _data_type(df).alias("data_type"),
        "pct_missing",
        "unique_estimate",
    )


def skew_type(skewness: Column, threshold: float = SKEW_THRESHOLD) -> Column:
    """Map skewness to a descriptive label. Undefined skewness is labelled symmetric."""
    return (
        when(skewness > threshold, "Right-skewed")
        .when(skewness < -threshold, "Left-skewed")
        .otherwise("Approximately symmetric")
    )


def skewness_report(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    threshold: float = SKEW_THRESHOLD,
) -> DataFrame:
    """Return the sample skewness of ``columns`` (default: all numeric columns), labelled and ranked by magnitude."""
    columns = resolve_numeric_columns(df, columns)
    skewness_df = (
        melt_numbers(df, columns)
        .groupBy("feature")
        .agg(count("value").alias("n"), sample_skewness(col("value")).alias("skewness"))
    )
    report_df = fill_missing_features(skewness_df, columns, ["n"])
    report_df = report_df.withColumn("skew_type", skew_type(col("skewness"), threshold))
    return rank_features(report_df, F.abs("skewness"), "skew_rank")


def _to_value_field(df: DataFrame, name: str) -> tuple[str, Column]:
    data_type = df.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return "integer", column(name).cast("bigint")
    if isinstance(data_type, FractionalType):
        return "real", as_double(df, name)
    return "text", as_text(df, name)


def _has_value() -> Column:
    return expr("integer IS NOT NULL OR real IS NOT NULL OR text IS NOT NULL")


def _data_type(df: DataFrame) -> Column:
    return constant(dict(df.dtypes), "map<string,string>")[col("feature")]


def _sketch_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``pct_missing`` and a ``unique_estimate`` for each ``feature`` of a non-empty DataFrame."""

    def build_sketch(name: str) -> Column:
        # Hash first so that the sketch accepts any data type and does not skip empty strings.
        hashed = when(~is_missing(df, name), xxhash64(column(name)))
        return struct(
            lit(name).alias("feature"),
            count(observed(df, name)).alias("n"),
            hll_sketch_agg(hashed, _SKETCH_LG_K).alias("sketch"),
        )

    shards_df = df.groupBy(merge_shard_key()).agg(
        count("*").alias("n_rows"), array(*map(build_sketch, columns)).alias("all")
    )
    return (
        shards_df.select("n_rows", inline("all"))
        .groupBy("feature")
        .agg(
            percentage(F.sum("n_rows") - F.sum("n"), F.sum("n_rows")).alias(
                "pct_missing"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_estimate"),
        )
    )
