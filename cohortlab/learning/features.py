"""Pipeline stages that prepare features for a classifier and post-process its predictions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, struct, when

from cohortlab.functions.columns import (
    as_double,
    column,
    constant,
    numeric_columns,
    require_columns,
)
from cohortlab.operators.stage import Step

LABEL = "label"


def class_label(index: Column, n_classes: int) -> Column:
    """Build the ``label`` column from a class index, with metadata that saves MLlib a scan to count the classes."""
    return index.cast("double").alias(
        LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    )


@dataclass
class PositionalFeatureRenamer(Step):
    """Nest each input row in the struct ``row`` and select its ``columns`` as ``x0``, ``x1`` and so on.

    This prevents name collisions between input columns and those of later stages. Infinite feature values become null.
    """

    columns: Sequence[str]

    @property
    def names(self) -> list[str]:
        """The positional feature names."""
        return [f"x{position}" for position in range(len(self.columns))]

    def features(self, df: DataFrame) -> list[Column]:
        """Return the feature columns of ``df``, aliased to their positional names."""
        numeric_names = numeric_columns(df)

        def sanitize(name: str) -> Column:
            value = as_double(df, name)
            return (
                when(F.abs(value) < math.inf, value)
                if name in numeric_names
                else column(name)
            )

        return [
            sanitize(name).alias(alias)
            for name, alias in zip(require_columns(df, self.columns), self.names)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(struct("*").alias("row"), *self.features(df))


@dataclass
class FeatureAssembler(Step):
    """Assemble numeric columns into the ``features`` vector for MLlib. The columns must have no missing values."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "features",
            array_to_vector(array(*map(column, require_columns(df, self.columns)))),
        )


@dataclass
class PositiveScoreExtractor(Step):
    """Extract the probability of class 1 from a binary MLlib classifier's output into the scalar column ``score``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", vector_to_array(col("probability"))[1])


@dataclass
class PredictedClassExtractor(Step):
    """Map an MLlib prediction index back to ``classes``, adding the ``predicted`` class and its ``confidence``."""

    classes: list[int]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "predicted": constant(self.classes, "array<bigint>")[
                    col("prediction").cast("int")
                ],
                "confidence": array_max(vector_to_array(col("probability"))),
            }
        )
