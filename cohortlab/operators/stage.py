"""Base classes for pipeline stages and persistence of their fitted state.

Stages are standard ``pyspark.ml`` transformers and estimators, so they can be combined
with MLlib stages in a ``pyspark.ml.Pipeline`` and are saved and loaded with it.
They are declared as dataclasses: the fields of a :class:`Step` are its entire state.
A saved stage records its class by module and qualified name, which avoids name collisions and lets
the loader import the class. Define new stages in a module that is importable at load time::

    @dataclass
    class Negate(Step):
        name: str

        def _transform(self, df):
            return df.withColumn(self.name, -df[self.name])
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import reduce
from importlib import import_module
from typing import Any

from pyspark.ml import Estimator, PipelineModel, Transformer, classification, feature
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import run_concurrently
from cohortlab.sources import files

log = logging.getLogger(__name__)

STATE_FILE = "state.json"

# Registry of stage classes, keyed by class path. This is the only way to resolve classes defined inside a function.
_STAGE_CLASSES: dict[str, type[_Stage]] = {}


def _class_path(cls: type) -> str:
    return f"{cls.__module__}:{cls.__qualname__}"


class _Stage(MLWritable, MLReadable):
    """Mixin that persists all fields of a transformer or estimator through MLlib's ``save`` and ``load``."""

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        _STAGE_CLASSES[_class_path(cls)] = cls

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: _Stage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        # MLlib only resolves top-level classes, so record the base class in metadata and the concrete class in the state.
        base = Step if isinstance(self._stage, Step) else Learner
        extra_metadata = {"class": f"{base.__module__}.{base.__name__}"}
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, extra_metadata
        )
        save_state(self.sparkSession, self._stage, path)


class _StageReader(MLReader):
    def __init__(self, expected_class: type[_Stage]) -> None:
        super().__init__()
        self._expected = expected_class

    def load(self, path: str) -> _Stage:
        stage = load_state(self.sparkSession, path)
        if not isinstance(stage, self._expected):
            raise TypeError(
                f"{path} holds a {_class_path(type(stage))}, not a {_class_path(self._expected)}"
            )
        return stage


@dataclass
class Step(Transformer, _Stage):
    """Base class for transformers. Fields must be JSON-serializable values, DataFrames or other stages."""

    def __post_init__(self) -> None:
        super().__init__()


@dataclass
class Learner(Estimator, _Stage):
    """Base class for estimators. ``fit`` returns a :class:`Step` without modifying the estimator."""

    def __post_init__(self) -> None:
        super().__init__()


@dataclass
class ParallelEstimator(Learner):
    """Fit estimators concurrently and apply their models in order. None may read a column that another modifies."""

    learners: Sequence[Learner]

    def _fit(self, df: DataFrame) -> PipelineModel:
        return PipelineModel(
            run_concurrently(
                df.sparkSession, lambda estimator: estimator.fit(df), self.learners
            )
        )


def flatten_stages(model: Transformer) -> list[Transformer]:
    """Return the stages of a fitted pipeline in order, recursively flattening nested pipelines."""
    if not isinstance(model, PipelineModel):
        return [model]
    return [stage for child in model.stages for stage in flatten_stages(child)]


def find_stage(model: PipelineModel, kind: type) -> Any:
    """Return the first stage of a fitted pipeline that is an instance of ``kind``."""
    return next(stage for stage in flatten_stages(model) if isinstance(stage, kind))


def save_state(spark: SparkSession, model: Transformer, folder: str) -> None:
    """Save a fitted stage or pipeline as a human-readable JSON file in ``folder``.

    Large vocabularies and MLlib models are written to new subfolders that the file references.
    The JSON file is written last, so an interrupted save leaves the previous state intact.
    """

    def serialize(item: Any) -> Any:
        if isinstance(item, list | tuple):
            return list(map(serialize, item))
        if isinstance(item, dict):
            # JSON coerces non-string keys to strings, and keys from the data must not collide with the "$" type markers.
            if all(isinstance(key, str) and not key.startswith("$") for key in item):
                return {key: serialize(value) for key, value in item.items()}
            return {"$entries": serialize(list(item.items()))}
        if isinstance(item, PipelineModel):
            return {"$pipeline": serialize(item.stages)}
        if isinstance(item, _Stage):
            state = {
                field.name: serialize(getattr(item, field.name))
                for field in fields(item)
            }
            return {"$step": _validated_class_path(type(item), _Stage), **state}
        if isinstance(item, DataFrame):
            subfolder = f"table-{uuid.uuid4().hex}"
            item.write.parquet(files.join(folder, subfolder))
            return {"$table": subfolder}
        if isinstance(item, MLWritable):
            class_path = _validated_class_path(type(item), MLReadable)
            subfolder = f"model-{uuid.uuid4().hex}"
            item.save(files.join(folder, subfolder))
            return {"$mllib": class_path, "folder": subfolder}
        return item

    files.write_text(
        spark, files.join(folder, STATE_FILE), json.dumps(serialize(model), indent=2)
    )
    log.info("Saved the fitted state in %s", folder)


def load_state(spark: SparkSession, folder: str) -> Any:
    """Load a stage or pipeline saved by :func:`save_state`. The training data is not required."""

    def deserialize(item: dict) -> Any:
        if "$entries" in item:
            return dict(item["$entries"])
        if "$pipeline" in item:
            return PipelineModel(item["$pipeline"])
        if "$step" in item:
            return _resolve_class(item.pop("$step"), _Stage)(**item)
        if "$table" in item:
            return spark.read.parquet(files.join(folder, item["$table"]))
        if "$mllib" in item:
            return _resolve_class(item["$mllib"], MLReadable).load(
                files.join(folder, item["folder"])
            )
        return item

    return json.loads(
        files.read_text(spark, files.join(folder, STATE_FILE)), object_hook=deserialize
    )


def has_state(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a complete saved state."""
    return files.exists(spark, files.join(folder, STATE_FILE))


def _validated_class_path(cls: type, base: type) -> str:
    """Return the class path of ``cls``. Raise ``TypeError`` if it resolves to another class, e.g. after redefinition."""
    path = _class_path(cls)
    if _resolve_class(path, base) is not cls:
        raise TypeError(f"Cannot save a {path}: that name now stands for another class")
    return path


def _resolve_class(path: str, base: type) -> type:
    """Resolve a saved class path to a subclass of ``base``. Legacy states use unqualified names, which must be unique."""
    module, _, name = path.rpartition(":")
    if not module:
        candidates = [
            *_STAGE_CLASSES.values(),
            *vars(classification).values(),
            *vars(feature).values(),
        ]
        matches = {
            cls for cls in candidates if isinstance(cls, type) and cls.__name__ == name
        }
    elif path in _STAGE_CLASSES:
        matches = {_STAGE_CLASSES[path]}
    else:
        matches = {
            reduce(
                lambda obj, attr: getattr(obj, attr, None),
                name.split("."),
                import_module(module),
            )
        }
    subclasses = [
        cls for cls in matches if isinstance(cls, type) and issubclass(cls, base)
    ]
    if len(subclasses) != 1:
        raise TypeError(
            f"{path} names {len(subclasses)} classes of stages that can be loaded, not one"
        )
    return subclasses[0]
