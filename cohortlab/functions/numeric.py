"""Numeric expressions that Spark has no built-in function for."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    call_function,
    coalesce,
    element_at,
    expr,
    floor,
    get,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from cohortlab.functions.columns import constant, quoted

# Outlier fences are subject to floating-point error, so a value within this tolerance of one counts as inside it.
FENCE_TOLERANCE = 1e-9

# psi(1) to psi(32), from psi(1) = -gamma and psi(n + 1) = psi(n) + 1 / n.
_DIGAMMA_TABLE = list(
    accumulate((1 / n for n in range(1, 32)), initial=-np.euler_gamma)
)


def clip(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clip ``value`` to a range. Unlike ``least(greatest(...))`` this preserves nulls. Null bounds are ignored."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial using Horner's method, with ``coefficients`` in order of increasing degree."""
    return reduce(
        lambda acc, coef: acc * x + coef,
        reversed(coefficients[:-1]),
        lit(coefficients[-1]),
    )


def dot_product(
    columns: Sequence[str], origin: Sequence[float], weights: Sequence[float]
) -> Column:
    """Subtract ``origin`` from the named columns and compute the dot product with ``weights``."""
    terms = zip(columns, origin, weights)
    return expr(
        " + ".join(
            f"({quoted(name)} - {float(x0)!r}D) * {float(weight)!r}D"
            for name, x0, weight in terms
        )
    )


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Compute the squared Euclidean distance from the named columns to a fixed point."""
    diffs = [
        f"({quoted(name)} - {float(coordinate)!r}D)"
        for name, coordinate in zip(columns, point)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def digamma(n: Column) -> Column:
    """Compute digamma of a positive integer, from a lookup table for small ``n`` and an asymptotic series otherwise."""
    x = n.cast("double")
    series = (
        log(x)
        - 0.5 / x
        + evaluate_polynomial(1 / (x * x), [0.0, -1 / 12, 1 / 120, -1 / 252])
    )
    lookup_table = constant(_DIGAMMA_TABLE, "array<double>")
    return when(
        n <= len(_DIGAMMA_TABLE), element_at(lookup_table, n.cast("int"))
    ).otherwise(series)


def equal_width_bin(
    value: Column, lo: Column | float, hi: Column | float, n_bins: int
) -> Column:
    """Return the zero-based bin of a value between ``lo`` and ``hi``. The last bin includes ``hi``; null stays null."""
    bin_index = floor(try_divide((value - lo) * n_bins, lit(hi - lo)))
    return when(value.isNotNull(), least(bin_index, lit(n_bins - 1))).cast("int")


def interval_index(value: Column, starts: Sequence[float], offset: int = 0) -> Column:
    """Binary search the sorted ``starts`` for the index of the last entry that is at most ``value``."""
    if len(starts) <= 1:
        return lit(offset)
    mid = len(starts) // 2
    left_index = interval_index(value, starts[:mid], offset)
    return when(value < starts[mid], left_index).otherwise(
        interval_index(value, starts[mid:], offset + mid)
    )


def count_at_most(value: Column, sorted_values: Sequence, data_type: str) -> Column:
    """Count the ``sorted_values`` that are at most ``value``. Unlike :func:`interval_index`, this suits long lists."""
    entries = constant(list(sorted_values), f"array<{data_type}>")
    steps = constant(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )

    def advance(count: Column, step: Column) -> Column:
        return when(get(entries, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance)


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, amount)), lit(0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def rounded_percentage(part: Column, total: Column, decimals: int) -> Column:
    """Compute a percentage from two counts, rounded half to even. Decimal arithmetic keeps ties exact."""
    unrounded = try_divide(
        (part * 100).cast("decimal(18,0)"), total.cast("decimal(19,0)")
    )
    return bround(unrounded, decimals).cast("double")


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders ratios of counts exactly, even when they would be equal as doubles.

    The key holds the first 36 decimal places, computed by long division, which distinguish any two
    fractions in [0, 1] with denominators below 10^18.
    """
    scale = lit(10**18).cast("decimal(19,0)")
    divisor = denominator.cast("decimal(18,0)")
    scaled = numerator.cast("decimal(18,0)") * scale
    leading = call_function("div", scaled, divisor)
    trailing = call_function("div", scaled % divisor * scale, divisor)
    return struct(leading.alias("leading"), trailing.alias("trailing"))
