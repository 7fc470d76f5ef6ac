"""Categorical encoding stages. Strings are compared exactly and sorted by code point."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    try_element_at,
)

from cohortlab.functions.columns import (
    as_text,
    column,
    constant,
    existing_columns,
    numeric_columns,
    quoted,
    require_columns,
)
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.reshape import melt_text
from cohortlab.operators.running import number_rows
from cohortlab.operators.stage import Learner, Step
from cohortlab.sources.scratch import cached, collect_if_small
from cohortlab.sources.tables import create_local_table

UNKNOWN_CODE = -1
MISSING_LABEL = "<MISSING>"

# Spark scans a map literal linearly, so a join is faster above this size.
INLINE_ENTRIES = 256

MAX_CATEGORIES = 20_000


@dataclass
class MappingEncoder(Step):
    """Encode columns by looking up each value's string form in a given mapping.

    Columns missing from the DataFrame are skipped.

    Attributes:
        mappings: the mapping for each column, either a dict or a two-column DataFrame
            of any size holding unique values and their codes.
        fallback: the code for values that are unmapped or mapped to null.
        null_as: the lookup key used for nulls; by default they get the fallback.
        code_type: the SQL type of the codes.
    """

    mappings: dict[str, dict[Any, float] | DataFrame]
    fallback: float = UNKNOWN_CODE
    null_as: str | None = None
    code_type: str = "bigint"

    def __post_init__(self) -> None:
        super().__post_init__()
        self.mappings = {
            name: (
                {str(value): code for value, code in mapping.items()}
                if isinstance(mapping, dict)
                else mapping
            )
            for name, mapping in self.mappings.items()
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        names = existing_columns(df, self.mappings)
        text_df = df.withColumns(
            {name: coalesce(as_text(df, name), lit(self.null_as)) for name in names}
        )
        joined_df, codes = text_df, {}
        for position, name in enumerate(names):
            mapping = self.mappings[name]
            if isinstance(mapping, dict) and len(mapping) <= INLINE_ENTRIES:
                codes[name] = try_element_at(
                    constant(mapping, f"map<string,{self.code_type}>"), column(name)
                )
                continue
            if isinstance(mapping, dict):
                mapping = create_local_table(
                    df.sparkSession,
                    mapping.items(),
                    f"value string, code {self.code_type}",
                )
            value_col, code_col = mapping.columns
            lookup_df = mapping.select(
                as_text(mapping, value_col).alias(name),
                column(code_col).alias(f"_code_{position}"),
            )
            joined_df = join_lookup(joined_df, lookup_df, [name], keys_from=text_df)
            codes[name] = col(f"_code_{position}").cast(self.code_type)
        encoded_df = joined_df.withColumns(
            {name: coalesce(code, lit(self.fallback)) for name, code in codes.items()}
        )
        return encoded_df.select(*map(column, df.columns))


@dataclass
class LabelEncoder(Learner):
    """Encode each column's distinct strings as 0, 1, 2, ... in sorted order.

    Null is treated as the category ``<MISSING>``, and values unseen during fitting get -1. Small
    vocabularies are collected into the fitted stage; larger ones are indexed and kept as DataFrames.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> MappingEncoder:
        columns = require_columns(df, self.columns)
        vocab_df = (
            melt_text(df, columns)
            .drop("position")
            .fillna({"value": MISSING_LABEL})
            .distinct()
        )

        with cached(vocab_df):
            entries = collect_if_small(vocab_df, INLINE_ENTRIES * len(columns))
            if entries is None:
                codes_df = number_rows(
                    vocab_df, ["feature"], ["value"], "place"
                ).withColumn("code", col("place") - 1)
                mappings = {
                    name: codes_df.filter(col("feature") == name).select(
                        "value", "code"
                    )
                    for name in columns
                }
            else:
                categories = {
                    name: sorted(value for feature, value in entries if feature == name)
                    for name in columns
                }
                mappings = {
                    name: dict(zip(sorted_values, count()))
                    for name, sorted_values in categories.items()
                }
        return MappingEncoder(mappings, null_as=MISSING_LABEL)


@dataclass
class OrdinalEncoder(Step):
    """Encode each value as its zero-based index in a given order. Nulls and unlisted values get -1."""

    orders: dict[str, list]

    def __post_init__(self) -> None:
        super().__post_init__()
        for name, order in self.orders.items():
            if not order or None in order or len(set(order)) < len(order):
                raise ValueError(
                    f"The order of {name} must list at least one value, none of them null or twice"
                )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.orders)
        positions = {
            name: array_position(lit(list(order)), column(name))
            for name, order in self.orders.items()
        }
        return df.withColumns(
            {
                name: coalesce(position - 1, lit(UNKNOWN_CODE))
                for name, position in positions.items()
            }
        )


@dataclass
class OneHotEncoder(Learner):
    """Append one 0.0/1.0 column per category, named ``<column>_<value>``. Unseen values encode as all zeros.

    Categories are sorted (numerically for numeric columns) and none is dropped. Missing values
    seen during fitting form a final category, named ``nan``. Every category becomes a
    column, so fitting raises ``ValueError`` if there are more than ``max_categories``.
    """

    columns: Sequence[str]
    drop_original: bool = True
    max_categories: int = MAX_CATEGORIES

    def _fit(self, df: DataFrame) -> OneHotEncoderModel:
        columns = require_columns(df, self.columns)
        count_rows = collect_if_small(
            melt_text(df, columns).groupBy("feature", "value").count(),
            self.max_categories,
        )
        if count_rows is None:
            raise ValueError(
                f"{', '.join(columns)} have over {self.max_categories} categories; "
                "use a LabelEncoder or raise max_categories"
            )

        counts = {(name, value): n for name, value, n in count_rows}
        numeric_cols = numeric_columns(df)
        categories = {}
        for name in columns:
            values = [
                value
                for feature, value in counts
                if feature == name and value is not None
            ]
            values.sort(
                key=(lambda text: (float(text), text)) if name in numeric_cols else None
            )
            categories[name] = [*values, None] if (name, None) in counts else values

        passthrough_cols = [
            name for name in df.columns if not (self.drop_original and name in columns)
        ]
        indicator_names = _unique_indicator_names(counts, passthrough_cols)
        indicators = {
            name: [indicator_names[name, value] for value in values]
            for name, values in categories.items()
        }
        return OneHotEncoderModel(categories, indicators, self.drop_original)


@dataclass
class OneHotEncoderModel(Step):
    """Fitted one-hot encoder holding each column's categories (as strings) and indicator column names."""

    categories: dict[str, list[str | None]]
    indicators: dict[str, list[str]]
    drop_original: bool = True

    @property
    def indicator_names(self) -> list[str]:
        """The names of all indicator columns, in output order."""
        return [
            indicator
            for indicators in self.indicators.values()
            for indicator in indicators
        ]

    @property
    def labels(self) -> list[str]:
        """The ``<column>_<value>`` label of each indicator, without any suffix added to resolve name collisions."""
        return [
            _indicator_name(name, value)
            for name, values in self.categories.items()
            for value in values
        ]

    def slot(self, df: DataFrame, name: str) -> Column:
        """Return the index in ``indicator_names`` of the active indicator for ``name``, or null if there is none.

        Uses the original column if ``df`` has it, which is much cheaper than scanning the indicators.
        """
        indicators = self.indicators[name]
        if not indicators:
            return lit(None).cast("int")
        if name in df.columns:
            position = self._place(df, name)
        else:
            position = expr(
                f"array_position(array({', '.join(map(quoted, indicators))}), 1D)"
            )
        return (
            nullif(position, lit(0)) - 1 + self.indicator_names.index(indicators[0])
        ).cast("int")

    def _place(self, df: DataFrame, name: str) -> Column:
        """Return the one-based position of the row's category, or 0 if it was unseen during fitting."""
        values = self.categories[name]
        position = array_position(constant(values, "array<string>"), as_text(df, name))
        return coalesce(position, lit(len(values) if None in values else 0))

    def _transform(self, df: DataFrame) -> DataFrame:
        position_cols, indicator_exprs = {}, []
        for col_index, name in enumerate(require_columns(df, self.categories)):
            position_cols[f"_place_{col_index}"] = self._place(df, name)
            indicator_exprs += [
                f"CAST(_place_{col_index} = {position} AS DOUBLE) AS {quoted(indicator)}"
                for position, indicator in enumerate(self.indicators[name], start=1)
            ]
        passthrough_cols = [
            quoted(name)
            for name in df.columns
            if not (self.drop_original and name in self.categories)
        ]
        return df.withColumns(position_cols).selectExpr(
            *passthrough_cols, *indicator_exprs
        )


def _indicator_name(name: str, value: str | None) -> str:
    return f"{name}_{'nan' if value is None else value}"


def _unique_indicator_names(
    counts: dict[tuple[str, str | None], int], reserved: Sequence[str]
) -> dict[tuple, str]:
    """Assign each (column, value) pair an indicator name that is unique ignoring case.

    Spark resolves column names case-insensitively. On a collision, the most frequent category
    keeps the base name and the others get the suffixes ``__2``, ``__3`` and so on.
    """
    used_names = {name.upper().lower() for name in reserved}
    names = {}
    for category in sorted(
        counts,
        key=lambda item: (
            -counts[item],
            _indicator_name(*item),
            item[1] is None,
            item[0],
        ),
    ):
        name = _indicator_name(*category)
        suffixes = count(2)
        while name.upper().lower() in used_names:
            name = f"{_indicator_name(*category)}__{next(suffixes)}"
        used_names.add(name.upper().lower())
        names[category] = name
    return names
