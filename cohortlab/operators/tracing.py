"""Track the changes each stage of a fitted pipeline makes to a DataFrame, in a single scan and without a join key.

Each row's values are copied into a snapshot column before a stage and compared with the stage's output. Only the change
codes are passed to the next stage, so no intermediate result is materialized or joined, and only counts are shuffled.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, posexplode_outer, struct, when

from cohortlab.functions.columns import (
    as_text,
    column,
    constant,
    numeric_columns,
    observed,
)
from cohortlab.operators.stage import flatten_stages
from cohortlab.session import settings
from cohortlab.sources.tables import create_local_table

_SAME, _FILLED, _EMPTIED, _CHANGED = range(4)
_BEFORE = "_traced_values"
_VERDICTS = "_traced_verdicts"
_REPORT_SCHEMA = (
    "step_no int, step string, feature string, type_before string, type_after string, "
    "n_filled bigint, n_emptied bigint, n_changed bigint"
)


def step_changes(model: Transformer, df: DataFrame) -> DataFrame:
    """Return one row per stage (numbered from 1) and ``feature`` that the stage adds, drops, casts or modifies.

    ``n_filled`` counts missing values that were filled, ``n_emptied`` values that became missing, and ``n_changed``
    values replaced by a different value. Numbers are compared numerically, all other types as strings. Added columns
    have no ``type_before``, dropped columns have no ``type_after``, and neither has counts. Only rows in the final
    output are counted. Third-party stages are supported, but must pass unknown columns through.
    """
    # Spark would otherwise infer a constraint for every combination of the columns and their snapshot aliases.
    with settings(
        df.sparkSession, {"spark.sql.constraintPropagation.enabled": "false"}
    ):
        return create_local_table(
            df.sparkSession,
            sorted(_trace_stages(flatten_stages(model), df)),
            _REPORT_SCHEMA,
        )


def _trace_stages(stages: list[Transformer], df: DataFrame) -> list[tuple]:
    traced_df = df.withColumn(_VERDICTS, constant([], "array<int>"))
    compared_entries: list[tuple] = []
    report: list[tuple] = []
    for step_no, stage in enumerate(stages, start=1):
        input_types = dict(traced_df.drop(_VERDICTS).dtypes)
        traced_df = _apply_and_track_changes(stage, traced_df)
        output_types = dict(traced_df.drop(_VERDICTS).dtypes)
        for name in input_types | output_types:
            entry = (
                step_no,
                type(stage).__name__,
                name,
                input_types.get(name),
                output_types.get(name),
            )
            if name in input_types and name in output_types:
                compared_entries.append(entry)
            else:
                report.append((*entry, None, None, None))

    changes = traced_df.select(
        posexplode_outer(_VERDICTS).alias("cell", "verdict")
    ).filter(col("verdict") != _SAME)
    counts = {
        (index, code): n
        for index, code, n in changes.groupBy("cell", "verdict").count().collect()
    }
    for index, (*entry_key, type_before, type_after) in enumerate(compared_entries):
        change_counts = [
            counts.get((index, code), 0) for code in (_FILLED, _EMPTIED, _CHANGED)
        ]
        if any(change_counts) or type_before != type_after:
            report.append((*entry_key, type_before, type_after, *change_counts))
    return report


def _apply_and_track_changes(stage: Transformer, df: DataFrame) -> DataFrame:
    """Apply one stage and append a change code for each retained column, in input column order."""
    aliases = {
        name: f"{_BEFORE}_{position}"
        for position, name in enumerate(df.drop(_VERDICTS).columns)
    }
    snapshot = struct(*(column(name).alias(alias) for name, alias in aliases.items()))
    output_df = stage.transform(df.withColumn(_BEFORE, snapshot))
    if not {_BEFORE, _VERDICTS} <= set(output_df.columns):
        raise ValueError(
            f"{type(stage).__name__} cannot be traced, because it drops columns that it does not know"
        )
    comparison_df = output_df.select("*", f"{_BEFORE}.*")
    numeric_cols = set(numeric_columns(comparison_df))

    def classify_change(name: str, alias: str) -> Column:
        normalize = observed if {name, alias} <= numeric_cols else as_text
        new = normalize(comparison_df, name)
        old = normalize(comparison_df, alias)
        code = (
            when(old.eqNullSafe(new), _SAME)
            .when(old.isNull(), _FILLED)
            .when(new.isNull(), _EMPTIED)
        )
        return code.otherwise(_CHANGED)

    codes = array(
        *(
            classify_change(name, alias)
            for name, alias in aliases.items()
            if name in output_df.columns
        )
    )
    return comparison_df.withColumn(_VERDICTS, concat(_VERDICTS, codes)).drop(
        _BEFORE, *aliases.values()
    )
