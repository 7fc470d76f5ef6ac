"""User-defined pipeline stages whose class names collide with those in this library and MLlib."""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql.functions import col, lit

from cohortlab.operators.stage import Step


@dataclass
class DropColumns(Step):
    """Set the given columns to null, unlike the library's stage of the same name."""

    columns: list[str]

    def _transform(self, df):
        return df.withColumns({name: lit(None).cast("double") for name in self.columns})


class Ward:
    """Namespace for a third class named ``DropColumns``."""

    @dataclass
    class DropColumns(Step):
        columns: list[str]

        def _transform(self, df):
            return df.withColumnsRenamed(
                {name: f"dropped_{name}" for name in self.columns}
            )


class Binarizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A plain MLlib transformer that does not use the library's base classes."""

    def _transform(self, df):
        return df.withColumn("d", col("d") > 0)


@dataclass
class PassthroughTransformer(Step):
    """Store an arbitrary value and return the input DataFrame unchanged."""

    value: object

    def _transform(self, df):
        return df
