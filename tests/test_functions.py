"""Tests for column expressions: parsing, formatting, arithmetic and key-seeded random sampling."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from cohortlab.functions import draws, numeric
from cohortlab.functions.columns import (
    as_double,
    as_text,
    categorical_columns,
    conform_to_schema,
    numeric_columns,
)
from cohortlab.functions.parsing import parse_boolean, parse_double, parse_long
from tests.helpers import kolmogorov_distance, normal_cdf, values

NAN = float("nan")


def evaluate(df, expression):
    return values(df.select(expression.alias("result")), "result")


def test_parse_double_accepts_only_finite_decimals(table):
    valid = {
        "1": 1,
        " 2.5\t": 2.5,
        "1e3": 1000,
        "-.5": -0.5,
        "5.": 5,
        "+007": 7,
        "1E-2\n": 0.01,
        "1e-999": 0,
    }
    invalid = [
        "",
        " ",
        "1 2",
        "\x001",
        *"abc . 1d 1f NaN Infinity 5,2 0x10 １２ 1e 1e999".split(),
    ]
    df = table("text string", [*valid, *invalid, None, "9" * 50_000 + "x"])
    assert evaluate(df, parse_double(df.text)) == [
        *valid.values(),
        *[None] * (len(invalid) + 2),
    ]


def test_parse_long_accepts_only_64_bit_integers(table):
    df = table("text string", [str(2**63 - 1), str(2**63), " -3 ", "3.0", "1e3"])
    assert evaluate(df, parse_long(df.text)) == [2**63 - 1, None, -3, None, None]


def test_parse_boolean_accepts_only_true_or_false_ignoring_case(table):
    df = table("text string", ["TRUE", " false ", "yes", "1", "t"])
    assert evaluate(df, parse_boolean(df.text)) == [True, False, None, None, None]


def test_doubles_are_formatted_in_shortest_positional_notation(table):
    numbers = [
        2.0,
        -0.1,
        1e7,
        -1.25e10,
        123456789.125,
        5e-5,
        -1.0e-4,
        1.5e22,
        100.0,
        1.05e-10,
    ]
    df = table("x double", [*numbers, -0.0, NAN, None])
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(df, as_text(df, "x")) == [*expected, "0.0", None, None]


def test_columns_are_selected_and_cast_by_type(spark):
    df = spark.sql(
        "SELECT 1 AS i, 2.5 AS d, float('nan') AS f, true AS b, '3' AS s, DATE'2025-01-01' AS day"
    )
    assert (numeric_columns(df), categorical_columns(df)) == (
        ["i", "d", "f"],
        ["b", "s"],
    )
    assert df.select(*(as_double(df, name) for name in "idfs")).first() == (
        1.0,
        2.5,
        None,
        3.0,
    )
    assert evaluate(df, as_text(df, "b")) == ["True"]


def test_conform_to_schema_reorders_casts_and_adds_columns(table):
    result = conform_to_schema(
        table("a int, b string", [(1, "x")]), "b string, c double, a double"
    )
    assert (result.dtypes, result.first()) == (
        [("b", "string"), ("c", "double"), ("a", "double")],
        ("x", None, 1.0),
    )


def test_digamma_matches_harmonic_numbers(table):
    ns = [1, 2, 31, 32, 33, 100, 50_000]
    df = table("n bigint", ns)
    expected = [math.fsum(1 / i for i in range(1, n)) - np.euler_gamma for n in ns]
    assert evaluate(df, numeric.digamma(df.n)) == pytest.approx(expected, abs=1e-13)


def test_rounded_percentage_rounds_half_to_even(table):
    df = table(
        "part bigint, whole bigint",
        [(1, 2_000_000), (3, 2_000_000), (1, 6), (0, 0), (10**14, 10**14)],
    )
    assert evaluate(df, numeric.rounded_percentage(df.part, df.whole, 4)) == [
        0.0,
        0.0002,
        16.6667,
        None,
        100.0,
    ]


def test_fraction_sort_key_orders_beyond_double_precision(table):
    base = 10**12
    near_equal = [(base + step, 2 * (base + step) + 1) for step in range(3)]
    fractions = [
        near_equal[1],
        (1, 1),
        near_equal[0],
        (0, 5),
        near_equal[2],
        (2 * base, 4 * base + 2),
    ]
    assert fractions[0][0] / fractions[0][1] == fractions[2][0] / fractions[2][1]
    df = table("top bigint, bottom bigint", fractions)
    keys = dict(
        zip(fractions, evaluate(df, numeric.fraction_sort_key(df.top, df.bottom)))
    )
    assert sorted(fractions, key=keys.get) == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )
    assert keys[fractions[2]] == keys[fractions[5]]


def test_interval_index_finds_containing_interval(table):
    df = table("x bigint", [0, 4, 5, 9, 10, 99])
    assert evaluate(df, numeric.interval_index(df.x, [0, 5, 10])) == [0, 0, 1, 1, 2, 2]


def test_normal_samples_are_normally_distributed_and_uncorrelated(spark):
    key = col("id")
    variants = [
        draws.normal(*args)
        for args in ((key, 1, "a"), (key, 1, "b"), (key, 2, "a"), (key + 1, 1, "a"))
    ]
    sample = np.array(spark.range(40_000).select(*variants).collect())
    assert kolmogorov_distance(sample[:, 0], normal_cdf) < 2 / math.sqrt(len(sample))
    assert np.abs(np.corrcoef(sample.T) - np.eye(4)).max() < 0.02


@pytest.mark.parametrize("bound", [-0.8, 0.0, 3.0])
def test_truncated_normal_samples_match_expected_cdf(spark, bound):
    sample = np.array(
        evaluate(spark.range(40_000), draws.truncated_normal(bound, col("id"), 1))
    )
    p_below = normal_cdf(bound)
    assert sample.min() > bound - 1e-7
    assert kolmogorov_distance(
        sample, lambda x: (normal_cdf(x) - p_below) / (1 - p_below)
    ) < 2 / math.sqrt(len(sample))
