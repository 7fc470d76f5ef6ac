"""Noticing what a fit has never seen, before fitted steps silently clip it, code it as unknown or leave it empty."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    lit,
    map_from_entries,
    struct,
    when,
)

from cohortlab.functions.columns import (
    as_double,
    as_text,
    categorical_columns,
    is_missing,
    numeric_columns,
)
from cohortlab.operators.encoding import UNKNOWN_CODE, LabelEncoder, MappingEncoder
from cohortlab.operators.stage import Learner, Step

NOVELTIES_COL = "novelties"


@dataclass
class DomainValidator(Learner):
    """Learn which values each numeric, text and boolean column takes, but for those in ``exclude``.

    As the first stage of a pipeline it is saved with the others, and guards them on every later table or stream.
    Every category is kept; a large vocabulary as a table.
    """

    exclude: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> DomainValidatorModel:
        numeric = numeric_columns(df, self.exclude)
        categories = categorical_columns(df, self.exclude)
        names = [*numeric, *categories]
        if not names:
            raise ValueError(
                "There is no numeric, text or boolean column to learn from"
            )
        spans = (
            array(F.min(as_double(df, name)), F.max(as_double(df, name)))
            for name in numeric
        )
        n_gaps, *ranges = df.agg(
            array(*(count_if(is_missing(df, name)) for name in names)), *spans
        ).first()
        texts = _tag_category_values(df, categories)
        vocabulary = LabelEncoder(list(texts)).fit(df.withColumns(texts))
        complete = [name for name, n in zip(names, n_gaps) if not n]
        return DomainValidatorModel(
            dict(zip(numeric, ranges)), categories, vocabulary, complete
        )


@dataclass
class DomainValidatorModel(Step):
    """Adds ``novelties``, a map from each column whose value the fit has not met to the reason. It changes no value.

    A number can be ``below`` or ``above`` its range, a category ``unseen``, and a column that was ``complete`` can
    have a ``gap``. Any number is ``unseen`` in a column that had none. A table that lacks a column, or has
    numbers for categories or the reverse, is refused with all its faults before any job runs.
    """

    ranges: dict[str, list[float | None]]
    categories: list[str]
    vocabulary: MappingEncoder
    complete: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        self._check_layout(df)
        texts = _tag_category_values(df, self.categories)
        reasons = {
            name: _out_of_range_reason(as_double(df, name), *span)
            for name, span in self.ranges.items()
        }
        reasons |= {
            name: when(col(code) == UNKNOWN_CODE, "unseen")
            for name, code in zip(self.categories, texts)
        }

        def entry(name: str) -> Column:
            reason = when(
                is_missing(df, name), "gap" if name in self.complete else None
            ).otherwise(reasons[name])
            return when(
                reason.isNotNull(),
                struct(lit(name).alias("key"), reason.alias("value")),
            )

        novelties = map_from_entries(array_compact(array(*map(entry, reasons))))
        return (
            self.vocabulary.transform(df.withColumns(texts))
            .withColumn(NOVELTIES_COL, novelties)
            .drop(*texts)
        )

    def _check_layout(self, df: DataFrame) -> None:
        kinds = ("numeric", self.ranges, numeric_columns(df)), (
            "a category",
            self.categories,
            categorical_columns(df),
        )
        types = dict(df.dtypes)
        faults = [
            (
                f"{name} is {types[name]}, not {kind}"
                if name in types
                else f"{name} is absent"
            )
            for kind, wanted, found in kinds
            for name in wanted
            if name not in found
        ]
        if faults:
            raise ValueError(
                "The table is unlike that of the fit: " + "; ".join(faults)
            )


def _out_of_range_reason(
    number: Column, lowest: float | None, highest: float | None
) -> Column:
    return (
        lit("unseen")
        if lowest is None
        else when(number < lowest, "below").when(number > highest, "above")
    )


def _tag_category_values(df: DataFrame, categories: Sequence[str]) -> dict[str, Column]:
    """Copies to encode. The mark keeps any text from passing for the encoder's own name for a gap."""
    return {
        f"_domain_{number}": concat(lit("="), as_text(df, name))
        for number, name in enumerate(categories)
    }
