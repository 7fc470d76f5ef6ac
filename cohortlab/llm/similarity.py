"""Jaccard similarity threshold and derived bounds, in integer arithmetic so that rounding cannot affect a match."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, call_function, lit


class JaccardThreshold:
    """Two sets match if their Jaccard similarity (intersection over union) is at least ``value``."""

    def __init__(self, value: float):
        if not 0 < value <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self._above, self._below = (
            Fraction(value).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of the given sizes with ``overlap`` common elements meet the threshold."""
        return (
            overlap.cast("long") * (self._above + self._below)
            >= (size.cast("long") + other_size) * self._above
        )

    def matches(self, left: Column, right: Column) -> Column:
        """Check whether two arrays meet the threshold. Neither may contain duplicates."""
        return self.is_met(
            F.size(array_intersect(left, right)), F.size(left), F.size(right)
        )

    def is_enough[Counts: (Column, np.ndarray)](
        self, overlap: Counts, size: Counts
    ) -> Counts:
        """Check whether a set can match while sharing only ``overlap`` elements. Both counts are 64-bit integers."""
        return overlap * self._below >= size * self._above

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix filter length: in a global ordering, a prefix this long overlaps every matching set."""
        scaled_slack = size.cast("long") * (self._below - self._above)
        return call_function("div", scaled_slack, lit(self._below)).cast("int") + 1
