"""Missing value imputation stages. Observed values are never changed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, rint, struct, xxhash64

from cohortlab.functions import draws
from cohortlab.functions.columns import (
    MISSING_CATEGORY,
    as_double,
    as_text,
    let_bind,
    categorical_columns,
    column,
    existing_columns,
    resolve_numeric_columns,
    numeric_columns,
    require_columns,
)
from cohortlab.operators.moments import column_moments
from cohortlab.operators.reshape import melt_text
from cohortlab.operators.stage import Learner, Step

# A lower bound more than this many standard deviations above the mean leaves too little probability mass to sample.
_MAX_BOUND_Z_SCORE = 6


@dataclass
class NormalImputer(Learner):
    """Impute numeric columns by sampling from a normal distribution fitted to each, preserving its variance.

    Attributes:
        columns: the columns to impute; defaults to all numeric columns except ``key`` and ``exclude``.
        key: the columns that identify a row. A sample depends only on them, the column name and
            ``seed``. Without a key the row's values are used, so duplicate rows get the same sample.
        bounds: the lower bound on sampled values, per column.
        decimals: the number of decimal places to round samples to, per column.
        fill_complete: also fit columns with no missing values, so they can be imputed in later data.
    """

    columns: Sequence[str] | None = None
    key: Sequence[str] = ()
    seed: int = 0
    bounds: dict[str, float] = field(default_factory=dict)
    decimals: dict[str, int] = field(default_factory=dict)
    exclude: Sequence[str] = ()
    fill_complete: bool = False

    def _fit(self, df: DataFrame) -> NormalImputerModel:
        key_cols = require_columns(df, self.key)
        fill_params = {}
        for name, moments in column_moments(
            df, resolve_numeric_columns(df, self.columns, [*key_cols, *self.exclude])
        ).items():
            if not (moments.n_missing or self.fill_complete):
                continue
            if moments.n < 2:
                raise ValueError(
                    f"Cannot fill the gaps of {name}: it has fewer than two valid values"
                )
            lower_bound = self.bounds.get(name)
            if (
                lower_bound is not None
                and lower_bound > moments.mean + _MAX_BOUND_Z_SCORE * moments.sample_std
            ):
                raise ValueError(
                    f"Cannot fill the gaps of {name}: its values lie far below the bound {lower_bound}"
                )
            fill_params[name] = {
                "n_gaps": moments.n_missing,
                "mean": moments.mean,
                "std": moments.sample_std,
                "bound": lower_bound,
                "decimals": self.decimals.get(name),
            }
        return NormalImputerModel(fill_params, key_cols, self.seed)


@dataclass
class NormalImputerModel(Step):
    """Fitted imputer holding each column's ``mean``, ``std``, ``bound``, ``decimals`` and missing count (``n_gaps``)."""

    fills: dict[str, dict[str, float | None]]
    key: list[str]
    seed: int

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [*self.key, *self.fills])
        if not self.fills:
            return df
        row_key = self._row_key(df)
        return df.withColumns(
            {
                name: coalesce(as_double(df, name), self._draw(name, row_key))
                for name in self.fills
            }
        )

    def _row_key(self, df: DataFrame) -> Column:
        key_cols = self.key or sorted([*numeric_columns(df), *categorical_columns(df)])
        return (
            column(key_cols[0])
            if len(key_cols) == 1
            else xxhash64(*map(column, key_cols))
        )

    def _draw(self, name: str, row_key: Column) -> Column:
        mean, std, lower_bound, decimals = (
            self.fills[name][param] for param in ("mean", "std", "bound", "decimals")
        )
        if std == 0:
            sample = lit(mean)
        elif lower_bound is None:
            sample = (
                let_bind(row_key, lambda key: draws.normal(key, self.seed, name)) * std
                + mean
            )
        else:
            truncated = draws.truncated_normal(
                (lower_bound - mean) / std, row_key, self.seed, name
            )
            sample = greatest(truncated * std + mean, lit(float(lower_bound)))
        return (
            sample
            if decimals is None
            else rint(sample * 10.0**decimals) / 10.0**decimals
        )


@dataclass
class ConstantImputer(Learner):
    """Impute string and boolean columns (all by default) with a constant, so missing values form their own category."""

    columns: Sequence[str] | None = None
    fill_value: str = MISSING_CATEGORY

    def _fit(self, df: DataFrame) -> CategoryImputerModel:
        return CategoryImputerModel(
            dict.fromkeys(
                _resolve_categorical_columns(df, self.columns), self.fill_value
            )
        )


@dataclass
class ModeImputer(Learner):
    """Impute string and boolean columns (all by default) with their most frequent value.

    Ties go to the smallest value. An all-null column is filled with ``fill_value``.
    """

    columns: Sequence[str] | None = None
    fill_value: str = MISSING_CATEGORY

    def _fit(self, df: DataFrame) -> CategoryImputerModel:
        columns = _resolve_categorical_columns(df, self.columns)
        # Aggregate in two steps, because Spark's ``mode`` would hold all of a column's distinct values in one task.
        counts_df = (
            melt_text(df, columns)
            .filter(col("value").isNotNull())
            .groupBy("feature", "value")
            .count()
        )
        modes_df = counts_df.groupBy("feature").agg(
            F.min(struct(-col("count"), "value"))["value"]
        )
        return CategoryImputerModel(
            dict.fromkeys(columns, self.fill_value) | dict(modes_df.collect())
        )


@dataclass
class CategoryImputerModel(Step):
    """Replace nulls with a per-column string, skipping columns missing from the DataFrame.

    Booleans become the strings ``True`` and ``False`` even if nothing is imputed, so the schema never depends on the data.
    """

    values: dict[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: coalesce(as_text(df, name), lit(self.values[name]))
                for name in existing_columns(df, self.values)
            }
        )


def _resolve_categorical_columns(
    df: DataFrame, names: Sequence[str] | None
) -> list[str]:
    return categorical_columns(df) if names is None else require_columns(df, names)
