"""Tests that saving and loading a stage preserves its class and state."""

import json
import sys
from dataclasses import dataclass

import pytest
from pyspark.ml import PipelineModel, feature

from cohortlab.operators import stage
from cohortlab.operators.cleaning import DropColumns
from cohortlab.operators.scaling import UnitConverter
from cohortlab.operators.stage import Step, load_state, save_state
from cohortlab.plans import chains
from tests import own_steps
from tests.helpers import rows


def test_pipeline_with_duplicate_class_names_round_trips(spark, table, tmp_path):
    df = table("a double, b double, c double, d double", [(1.0, 2.0, 3.0, 4.0)])
    stages = [
        DropColumns(["a"]),
        own_steps.DropColumns(["b"]),
        own_steps.Ward.DropColumns(["c"]),
        feature.Binarizer(inputCol="d", outputCol="e"),
        own_steps.Binarizer(),
    ]
    save_state(spark, PipelineModel(stages), tmp_path / "state")
    assert rows(chains.run_pipeline(stages, df, str(tmp_path))) == [
        (None, 3.0, True, 1.0)
    ]
    for loaded in (
        load_state(spark, tmp_path / "state"),
        chains.load_pipeline(spark, str(tmp_path)),
    ):
        assert list(map(type, loaded.stages)) == list(map(type, stages))
        assert loaded.transform(df).first().asDict() == {
            "b": None,
            "dropped_c": 3.0,
            "d": True,
            "e": 1.0,
        }


def test_load_rejects_different_class_with_same_name(spark, tmp_path):
    DropColumns(["a"]).save(str(tmp_path / "step"))
    assert DropColumns.load(str(tmp_path / "step")) == DropColumns(["a"])
    with pytest.raises(TypeError, match="cohortlab.operators.cleaning:DropColumns"):
        own_steps.DropColumns.load(str(tmp_path / "step"))


def test_load_imports_stage_module(spark, tmp_path, monkeypatch):
    save_state(spark, own_steps.Ward.DropColumns(["c"]), tmp_path)
    monkeypatch.setattr(stage, "_STAGE_CLASSES", {})
    monkeypatch.setattr("tests.own_steps", own_steps)
    monkeypatch.delitem(sys.modules, own_steps.__name__)
    assert (
        type(load_state(spark, tmp_path))
        is sys.modules[own_steps.__name__].Ward.DropColumns
    )


def test_save_rejects_stage_whose_class_was_redefined(spark, tmp_path):
    def make_stage_class():
        @dataclass
        class Local(Step):
            def _transform(self, df):
                return df

        return Local

    stale_cls = make_stage_class()
    current_cls = make_stage_class()
    save_state(spark, current_cls(), tmp_path)
    with pytest.raises(TypeError, match="another class"):
        save_state(spark, stale_cls(), tmp_path)
    assert type(load_state(spark, tmp_path)) is current_cls


def test_non_string_and_reserved_dict_keys_round_trip(spark, tmp_path):
    transformer = own_steps.PassthroughTransformer(
        [
            {"$step": "Missing", "$table": "x"},
            {1: {"$entries": []}, None: 2},
            {"plain": 1},
        ]
    )
    save_state(spark, transformer, tmp_path)
    assert load_state(spark, tmp_path) == transformer


def test_load_requires_name_to_resolve_to_exactly_one_stage_class(spark, tmp_path):
    def load_by_name(class_name, **state):
        (tmp_path / stage.STATE_FILE).write_text(
            json.dumps({"$step": class_name, **state})
        )
        return load_state(spark, tmp_path)

    assert load_by_name("UnitConverter", factors={"a": 2}) == UnitConverter({"a": 2})
    for class_name in ("DropColumns", "pathlib:Path", "tests.own_steps:Absent"):
        with pytest.raises(TypeError, match="not one"):
            load_by_name(class_name, columns=[])
