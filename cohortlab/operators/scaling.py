"""Pipeline stages for unit conversion and feature scaling. Missing values are preserved as null."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from cohortlab.functions.columns import (
    as_double,
    existing_columns,
    resolve_numeric_columns,
)
from cohortlab.operators.moments import column_moments
from cohortlab.operators.quantiles import column_quartiles
from cohortlab.operators.stage import Learner, Step

# Lower bound on divisors, so that a constant column scales to 0.
MIN_DIVISOR = 1e-12


@dataclass
class UnitConverter(Step):
    """Multiply each specified column by its conversion factor. Columns absent from the input are skipped."""

    factors: dict[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: as_double(df, name) * self.factors[name]
                for name in existing_columns(df, self.factors)
            }
        )


@dataclass
class ZScoreScaler(Learner):
    """Standardize ``columns`` (default: all numeric columns) to mean 0 and population standard deviation 1.

    Set ``gaps_to_zero`` to impute missing values with the mean (0 after scaling), for methods that cannot handle nulls.
    """

    columns: Sequence[str] | None = None
    least_divisor: float = MIN_DIVISOR
    gaps_to_zero: bool = False

    def _fit(self, df: DataFrame) -> ScalerModel:
        moments = column_moments(df, resolve_numeric_columns(df, self.columns))
        centres = {name: stats.mean for name, stats in moments.items()}
        divisors = {
            name: max(stats.std or 0.0, self.least_divisor)
            for name, stats in moments.items()
        }
        return ScalerModel(centres, divisors, gaps_to_zero=self.gaps_to_zero)


@dataclass
class RangeScaler(Learner):
    """Min-max scale ``columns`` (default: all numeric columns) to the range ``[0, top]``.

    Values outside the fitted range are not clipped at transform time.
    """

    columns: Sequence[str] | None = None
    top: float = 1.0
    least_divisor: float = MIN_DIVISOR

    def _fit(self, df: DataFrame) -> ScalerModel:
        moments = column_moments(df, resolve_numeric_columns(df, self.columns))
        centres = {name: stats.lo for name, stats in moments.items()}
        divisors = {
            name: max(stats.hi - stats.lo, self.least_divisor)
            for name, stats in moments.items()
            if stats.n
        }
        return ScalerModel(centres, divisors, factor=self.top)


@dataclass
class RobustScaler(Learner):
    """Scale columns by their exact median and interquartile range, which are robust to outliers.

    String columns are parsed as numbers, and columns absent from the input are skipped.
    """

    columns: Sequence[str]
    least_divisor: float = MIN_DIVISOR

    def _fit(self, df: DataFrame) -> ScalerModel:
        columns = existing_columns(df, self.columns)
        quartiles = column_quartiles(df, columns)
        centres = dict.fromkeys(columns) | {
            name: stats.median for name, stats in quartiles.items()
        }
        divisors = {
            name: max(stats.q3 - stats.q1, self.least_divisor)
            for name, stats in quartiles.items()
        }
        return ScalerModel(centres, divisors)


@dataclass
class ScalerModel(Step):
    """Transform each value x to ``factor * (x - centre) / divisor``, skipping columns absent from the input.

    A column with only missing values at fit time has no centre and is transformed to null.
    """

    centres: dict[str, float | None]
    divisors: dict[str, float]
    factor: float = 1.0
    gaps_to_zero: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: self.scale(name, as_double(df, name))
                for name in existing_columns(df, self.centres)
            }
        )

    def scale(self, name: str, value: Column) -> Column:
        """Scale ``value`` using the fitted parameters of column ``name``."""
        if self.centres[name] is None:
            scaled = lit(None).cast("double")
        else:
            centred = value - self.centres[name]
            scaled = (
                centred if self.factor == 1 else centred * self.factor
            ) / self.divisors[name]
        return coalesce(scaled, lit(0.0)) if self.gaps_to_zero else scaled
