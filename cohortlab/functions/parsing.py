"""Strict string parsing and formatting. Malformed input returns null and never raises an error.

Spark's built-in casts are too permissive for manually entered data: they accept ``1d``,
``NaN`` and ``yes``. Every parser here validates against a regex before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    when,
)

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Possessive quantifiers keep matching linear in the length of the text.
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def _null_unless_matches(text: Column, pattern: str, padding: str) -> Column:
    padding_pattern = f"[{padding}]*+" if padding else ""
    return when(
        text.rlike(rf"\A{padding_pattern}(?:{pattern}){padding_pattern}\z"), text
    )


def parse_double(text: Column, padding: str = ASCII_WHITE_SPACE) -> Column:
    """Parse a finite decimal number with optional sign and exponent, ignoring surrounding ``padding``."""
    number = _null_unless_matches(text, _DECIMAL_PATTERN, padding).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_long(text: Column, padding: str = ASCII_WHITE_SPACE) -> Column:
    """Parse a 64-bit integer, ignoring surrounding ``padding``."""
    return _null_unless_matches(text, _INTEGER_PATTERN, padding).try_cast("bigint")


def parse_boolean(text: Column, padding: str = ASCII_WHITE_SPACE) -> Column:
    """Parse ``true`` or ``false`` case-insensitively, ignoring surrounding ``padding``."""
    return _null_unless_matches(text, "(?i:true|false)", padding).try_cast("boolean")


def format_boolean(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False``, matching the spelling used in code lists."""
    return when(flag, "True").when(~flag, "False")


def format_decimal(number: Column) -> Column:
    """Format a float with a fractional part and no scientific notation: ``2.0``, ``0.00005``, ``12000000.0``."""
    text = number.cast("string")
    sign = when(number < 0, "-").otherwise("")
    digits = regexp_replace(text, r"[-.]|0*E.*", "")
    exponent = regexp_extract(text, r"E(.+)", 1).try_cast("int")
    padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
    return (
        when(number == 0, "0.0")
        .when(
            exponent < 0,
            concat(sign, lit("0."), repeat(lit("0"), -exponent - 1), digits),
        )
        .when(exponent > 0, concat(sign, overlay(padded, lit("."), exponent + 2, 0)))
        .otherwise(text)
    )
