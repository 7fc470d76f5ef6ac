"""Parse CSV lines with an explicit schema, distinguishing malformed lines from unparseable fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_csv, lit, nullif, replace, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from cohortlab.functions.parsing import parse_boolean, parse_double, parse_long

# An RFC 4180 field is either quoted, with inner quotes doubled, or contains no quotes, commas or line breaks.
# Possessive quantifiers let lines of any length match without deep recursion.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|[^",\r\n]*+)'
# ``from_csv`` treats U+FFFF as end of line and drops NUL, so escape both before parsing and restore them afterwards.
_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1", "\x00": "\ufffe2"}


def parse_csv_lines(df: DataFrame, line: Column, schema: StructType) -> DataFrame:
    """Parse the CSV ``line`` in each row, adding the fields of ``schema`` and a ``well_formed`` flag.

    A line is well formed if it has exactly the schema's number of fields, properly quoted; Spark's
    CSV parser alone would repair and accept many that are not. Malformed lines yield all-null fields.
    Empty fields are null, as are numbers and booleans that cannot be parsed after trimming spaces.
    """
    well_formed = line.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    ).toDDL()
    for char, escaped in _ESCAPES.items():
        line = replace(line, lit(char), lit(escaped))
    fields = from_csv(when(col("well_formed"), line), string_schema, {"escape": '"'})
    parsed = df.withColumn("well_formed", well_formed).withColumn("_fields", fields)
    typed_columns = {
        field.name: _parse_field(col("_fields")[field.name], field.dataType)
        for field in schema
    }
    return parsed.withColumns(typed_columns).drop("_fields")


def _parse_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        for char, escaped in reversed(_ESCAPES.items()):
            text = replace(text, lit(escaped), lit(char))
        return nullif(text, lit(""))
    for base_type, parse in (
        (IntegralType, parse_long),
        (FractionalType, parse_double),
        (BooleanType, parse_boolean),
    ):
        if isinstance(data_type, base_type):
            return parse(text, padding=" ").try_cast(data_type)
    return text.try_cast(data_type)
