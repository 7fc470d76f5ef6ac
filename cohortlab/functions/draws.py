"""Deterministic random numbers derived from a row's key.

``rand`` and ``randn`` depend on a row's position in its partition, so they change
when data is repartitioned, batched differently or recomputed after an executor
is lost. These functions hash the key instead and are reproducible in all those cases.
Samples with different ``stream`` names are independent of each other.
"""

from __future__ import annotations

import hashlib
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    cos,
    least,
    lit,
    log,
    md5,
    pi,
    shiftrightunsigned,
    signum,
    sqrt,
    substring,
    xxhash64,
)

from cohortlab.functions.columns import let_bind
from cohortlab.functions.numeric import evaluate_polynomial

# Rational approximation of the normal quantile, accurate to 1.5e-8:
# Odeh and Evans, "The percentage points of the normal distribution", Applied Statistics 23 (1974).
_QUANTILE_NUMERATOR = [
    -0.322232431088,
    -1.0,
    -0.342242088547,
    -0.204231210245e-1,
    -0.453642210148e-4,
]
_QUANTILE_DENOMINATOR = [
    0.993484626060e-1,
    0.588581570495,
    0.531103462366,
    0.103537752850,
    0.38560700634e-2,
]


def uniform(key: Column, seed: int, stream: str = "") -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    digest = hashlib.blake2b(f"{seed}/{stream}".encode(), digest_size=7).digest()
    bits = shiftrightunsigned(xxhash64(key, lit(int.from_bytes(digest, "big"))), 12)
    return (bits + 0.5) * 2.0**-52


def fold(key: Column, n_folds: int) -> Column:
    """Assign one of ``n_folds`` folds from the MD5 hash of the key as a string, so any SQL engine can reproduce it."""
    digest = md5(coalesce(key.cast("string"), lit("")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % n_folds).cast("int")


def normal(key: Column, seed: int, stream: str = "") -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(log(uniform(key, seed, f"{stream}/radius")) * -2.0)
    return radius * cos(uniform(key, seed, f"{stream}/angle") * pi())


def truncated_normal(
    lower_bound: float, key: Column, seed: int, stream: str = ""
) -> Column:
    """Sample from the standard normal distribution, truncated below at ``lower_bound``.

    Inverse transform sampling over the allowed tail gives the same
    distribution as rejection sampling, in a single expression.
    """

    def abs_quantile(t: Column) -> Column:
        return t + evaluate_polynomial(t, _QUANTILE_NUMERATOR) / evaluate_polynomial(
            t, _QUANTILE_DENOMINATOR
        )

    def quantile(upper_tail: Column) -> Column:
        smaller_tail = least(upper_tail, 1.0 - upper_tail)
        return signum(0.5 - upper_tail) * let_bind(
            sqrt(log(smaller_tail) * -2.0), abs_quantile
        )

    return let_bind(
        uniform(key, seed, stream) * NormalDist().cdf(-lower_bound), quantile
    )
