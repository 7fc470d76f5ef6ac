"""Cleaning stages for unwanted columns, unparsable strings, invalid values and outliers. All preserve the row count."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from cohortlab.functions.columns import (
    as_double,
    categorical_columns,
    column,
    existing_columns,
    resolve_numeric_columns,
    numeric_columns,
    observed,
    quoted,
    require_columns,
)
from cohortlab.functions.numeric import clip
from cohortlab.operators.moments import count_missing
from cohortlab.operators.quantiles import IQR_FACTOR, column_quartiles, iqr_bounds
from cohortlab.operators.stage import Learner, Step


@dataclass
class DropColumns(Step):
    """Drop the given columns, ignoring any that are not in the DataFrame."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*existing_columns(df, self.columns))


@dataclass
class SparseColumnDropper(Learner):
    """Identify and drop columns whose fraction of missing values is strictly greater than ``threshold``."""

    threshold: float = 0.4
    exclude: Sequence[str] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"The null threshold is a share between 0 and 1, not {self.threshold}"
            )

    def _fit(self, df: DataFrame) -> SparseColumnDropperModel:
        n_rows, n_missing = count_missing(df, df.columns)
        sparse_cols = [
            name
            for name, n in n_missing.items()
            if n_rows and n / n_rows > self.threshold
        ]
        return SparseColumnDropperModel(
            [name for name in sparse_cols if name not in self.exclude],
            n_rows,
            n_missing,
        )


@dataclass
class SparseColumnDropperModel(DropColumns):
    """Drop the sparse columns found during fitting. Stores the counts used to identify them."""

    n_rows: int
    n_missing: dict[str, int]

    def missing_share(self, name: str) -> float | None:
        """Return the column's fraction of missing values in the training data, or None if there were no rows."""
        return self.n_missing[name] / self.n_rows if self.n_rows else None


@dataclass
class ParseNumbers(Step):
    """Cast the given columns to double. Strings that are not finite decimal numbers become null."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: as_double(df, name) for name in require_columns(df, self.columns)}
        )


@dataclass
class NullBelowBounds(Step):
    """Set values below their column's lower bound to null. Columns not in the DataFrame are skipped."""

    bounds: dict[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        conditions = {
            name: observed(df, name) >= self.bounds[name]
            for name in existing_columns(df, self.bounds)
        }
        return df.withColumns(
            {
                name: when(is_valid, column(name))
                for name, is_valid in conditions.items()
            }
        )


@dataclass
class OutlierCapper(Learner):
    """Fit Tukey fences at ``factor`` times the IQR beyond the quartiles, and clip values to them.

    ``columns`` defaults to all numeric columns. A column with an IQR of zero becomes
    constant, which erases rare flags, so list flags and labels in ``exclude``.
    Quartiles are exact unless ``rank_error`` is nonzero.
    """

    columns: Sequence[str] | None = None
    factor: float = IQR_FACTOR
    exclude: Sequence[str] = ()
    rank_error: float = 0.0

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.factor < 0:
            raise ValueError(f"The fence factor cannot be negative: {self.factor}")

    def _fit(self, df: DataFrame) -> OutlierCapperModel:
        columns = resolve_numeric_columns(df, self.columns, self.exclude)
        fences = {
            name: dict.fromkeys(("q1", "median", "q3", "lower", "upper"))
            for name in columns
        }
        for name, quartiles in column_quartiles(df, columns, self.rank_error).items():
            lower, upper = iqr_bounds(quartiles.q1, quartiles.q3, self.factor)
            fences[name].update(quartiles._asdict(), lower=lower, upper=upper)
        return OutlierCapperModel(fences)


@dataclass
class OutlierCapperModel(Step):
    """Clip each column to its fitted fences.

    ``fences`` holds each column's ``q1``, ``median``, ``q3``, ``lower`` and ``upper``, all None if it had no values.
    """

    fences: dict[str, dict[str, float | None]]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.fences)
        return df.withColumns(
            {
                name: clip(as_double(df, name), fence["lower"], fence["upper"])
                for name, fence in self.fences.items()
            }
        )


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns."""
    return df.select(*map(column, numeric_columns(df)))


def select_categorical(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the string and boolean columns."""
    return df.select(*map(column, [*keep, *categorical_columns(df, exclude=keep)]))


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(
        subset=[quoted(name) for name in (df.columns if columns is None else columns)]
    )
