"""Helpers for selecting columns by type and casting them to doubles or strings.

Throughout the library a value is *missing* if it is null or NaN. Spark counts
NaN, sorts it last and propagates it through sums, so columns are read through these helpers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, from_json, lit, transform, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from cohortlab.functions.parsing import format_boolean, format_decimal, parse_double

MISSING_CATEGORY = "Missing"

_FLOATING_TYPES = (DoubleType, FloatType)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters."""
    return expr(quoted(name))


def constant(value: Any, data_type: str) -> Column:
    """Convert a list or dict of any size to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it.

    Spark interprets ``body`` instead of generating code for it. This suits long expressions that few rows
    need: inlined, they make a generated method too large for the JVM to compile, which slows down every row.
    """
    return transform(array(value), body)[0]


def columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns whose data type is one of ``types``, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns. Booleans are not numeric."""
    return columns_of_type(df, NumericType, exclude)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns."""
    return columns_of_type(df, _FLOATING_TYPES)


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string and boolean columns."""
    return columns_of_type(df, (StringType, BooleanType), exclude)


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Filter ``names`` to the columns that exist in ``df``."""
    return [name for name in names if name in df.columns]


def require_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return ``names`` as a list, or raise ``ValueError`` if any of them is missing from ``df``."""
    names = list(names)
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_columns)}")
    return names


def resolve_numeric_columns(
    df: DataFrame, names: Iterable[str] | None, exclude: Sequence[str] = ()
) -> list[str]:
    """Return ``names``, which must exist, or all numeric columns if it is ``None``, omitting those in ``exclude``."""
    selected = numeric_columns(df) if names is None else require_columns(df, names)
    return [name for name in selected if name not in exclude]


def observed(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null, preserving its data type."""
    if isinstance(df.schema[name].dataType, _FLOATING_TYPES):
        return expr(f"nanvl({quoted(name)}, NULL)")
    return column(name)


def is_missing(df: DataFrame, name: str) -> Column:
    """Return true where the column is null or NaN. Empty strings are not missing."""
    return observed(df, name).isNull()


def as_double(df: DataFrame, name: str) -> Column:
    """Cast the column to double, with missing values as null. Strings are parsed strictly."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_double(column(name))
    return observed(df, name).cast("double")


def as_text(df: DataFrame, name: str) -> Column:
    """Cast the column to string, with missing values as null. Booleans become ``True`` and ``False``."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, BooleanType):
        return format_boolean(column(name))
    if isinstance(data_type, _FLOATING_TYPES):
        return format_decimal(observed(df, name))
    return column(name).cast("string")


def count_true(flags: Iterable[Column]) -> Column:
    """Count the ``flags`` that are true in each row, treating null as false."""
    return sum((when(flag, 1).otherwise(0) for flag in flags), lit(0))


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    exprs = {
        field.name: quoted(field.name) if field.name in df.columns else "NULL"
        for field in fields
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[field.name]} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in fields
        )
    )
