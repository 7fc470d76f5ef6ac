"""Hand-computed test cases for every cleaning, imputation, encoding and scaling stage, and for stage persistence."""

import json
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql.functions import col

from cohortlab.operators import encoding
from cohortlab.operators.cleaning import (
    DropColumns,
    NullBelowBounds,
    OutlierCapper,
    ParseNumbers,
    SparseColumnDropper,
    complete_cases,
)
from cohortlab.operators.encoding import (
    LabelEncoder,
    MappingEncoder,
    OneHotEncoder,
    OrdinalEncoder,
)
from cohortlab.operators.imputation import ConstantImputer, ModeImputer, NormalImputer
from cohortlab.operators.scaling import (
    RangeScaler,
    RobustScaler,
    UnitConverter,
    ZScoreScaler,
)
from cohortlab.operators.stage import ParallelEstimator, Step, load_state, save_state
from tests.helpers import rows, values

NAN = float("nan")
X = [1, 2, 3, 4, 100, None, NAN]

# One instance of each stage type, configured for the schema of the ``mixed`` fixture.
ALL_STAGES = [
    DropColumns(["a.b"]),
    SparseColumnDropper(0.1),
    ParseNumbers(["c `d`"]),
    NullBelowBounds({"a.b": 2}),
    OutlierCapper(),
    NormalImputer(bounds={"a.b": 0}, decimals={"a.b": 1}),
    ConstantImputer(),
    ModeImputer(),
    LabelEncoder(["c `d`"]),
    OrdinalEncoder({"c `d`": ["y", "x"]}),
    OneHotEncoder(["c `d`"]),
    MappingEncoder({"c `d`": {"x": 3}}),
    UnitConverter({"a.b": 2}),
    ZScoreScaler(),
    RangeScaler(top=10),
    RobustScaler(["a.b"]),
]


def fitted(stage, df):
    return stage.fit(df) if isinstance(stage, Estimator) else stage


def apply(stage, train_df, test_df=None):
    return fitted(stage, train_df).transform(train_df if test_df is None else test_df)


@pytest.fixture
def mixed(table):
    return table(
        "`a.b` double, `c ``d``` string",
        [(1.0, "x"), (2.0, "x"), (NAN, "1.5"), (9.0, None)],
    )


@pytest.mark.parametrize("stage", ALL_STAGES, ids=lambda stage: type(stage).__name__)
def test_stage_handles_special_column_names_empty_input_and_save_load(
    spark, mixed, stage, tmp_path
):
    original_repr = repr(stage)
    model = fitted(stage, mixed)
    save_state(spark, model, tmp_path)
    result = model.transform(mixed).collect()
    assert len(result) == 4
    assert repr(load_state(spark, tmp_path).transform(mixed).collect()) == repr(result)
    assert apply(stage, mixed.limit(0)).collect() == []
    assert repr(stage) == original_repr


def test_drop_columns_ignores_missing_columns(mixed):
    assert DropColumns(["a.b", "absent"]).transform(mixed).columns == ["c `d`"]


def test_sparse_column_dropper_keeps_column_at_threshold(table):
    df = table(
        "a string, b double, c int",
        [("", 1.0, None), ("x", 2.0, None), ("x", NAN, None), *[(None,) * 3] * 2],
    )
    assert apply(SparseColumnDropper(0.4), df).columns == ["a"]
    assert apply(SparseColumnDropper(0.4, exclude=["c"]), df).columns == ["a", "c"]


def test_lower_bounds_are_inclusive(table):
    df = table("chol int, oldpeak double", [(39, -0.1), (40, 0.0), (None, NAN)])
    result = NullBelowBounds({"chol": 40, "oldpeak": 0, "absent": 1}).transform(df)
    assert (result.collect(), result.dtypes) == (
        [(None, None), (40, 0.0), (None, None)],
        df.dtypes,
    )


def test_outlier_capper_clips_to_iqr_fences_and_preserves_nulls(table):
    assert values(apply(OutlierCapper(), table("x double", X)), "x") == [
        1,
        2,
        3,
        4,
        7,
        None,
        None,
    ]
    assert values(apply(OutlierCapper(factor=0), table("x double", X)), "x") == [
        2,
        2,
        3,
        4,
        4,
        None,
        None,
    ]


def test_outlier_capper_zeroes_rare_flag_unless_excluded(table):
    df = table("flag int", [0, 0, 0, 0, 1])
    assert values(apply(OutlierCapper(), df), "flag") == [0] * 5
    assert values(apply(OutlierCapper(exclude=["flag"]), df), "flag") == [0, 0, 0, 0, 1]


def test_complete_cases_treats_nan_as_missing(mixed):
    assert values(complete_cases(mixed, ["a.b"]), "a.b") == [1, 2, 9]
    assert values(complete_cases(mixed), "a.b") == [1, 2]


def test_normal_imputer_uses_sample_stddev_and_changes_only_missing_values(table):
    df = table("id int, x double", list(enumerate(X)))
    model = NormalImputer(key=["id"]).fit(df)
    imputed = values(model.transform(df), "x")
    assert (model.fills["x"]["mean"], model.fills["x"]["std"]) == pytest.approx(
        (22, 43.617657)
    )
    assert (
        imputed[:5] == X[:5] and np.isfinite(imputed).all() and imputed[5] != imputed[6]
    )


def test_normal_imputer_values_are_bounded_rounded_and_independent_of_partitioning(
    spark,
):
    df = spark.range(2000).selectExpr("id", "IF(id % 2 = 0, id % 7 / 3, NULL) AS x")
    model = NormalImputer(key=["id"], bounds={"x": 0}, decimals={"x": 1}).fit(df)
    imputed = np.array(values(model.transform(df).filter("id % 2 = 1"), "x"))
    assert imputed.min() >= 0 and (imputed == imputed.round(1)).all()
    assert (
        imputed == 0
    ).mean() < 0.03, "draws below the bound are redrawn, not piled up on it"
    assert rows(model.transform(df.repartition(7))) == rows(model.transform(df))


def test_normal_imputer_skips_columns_without_training_nulls_unless_fill_complete(
    table,
):
    train_df = table("x double", [0.1, 0.1, 0.1])
    test_df = table("x double", [None])
    assert values(apply(NormalImputer(), train_df, test_df), "x") == [None]
    assert values(apply(NormalImputer(fill_complete=True), train_df, test_df), "x") == [
        0.1
    ]


@pytest.mark.parametrize(
    "numbers, reason",
    [([5, None], "fewer than two"), ([1, 1, None], "far below the bound")],
)
def test_normal_imputer_rejects_column_it_cannot_sample(table, numbers, reason):
    with pytest.raises(ValueError, match=reason):
        NormalImputer(bounds={"x": 2}).fit(table("x double", numbers))


def test_mode_imputer_breaks_ties_by_smallest_value_and_ignores_nulls(table):
    tied_rows = [("b", True, None, 1), ("a", False, None, 1)]
    df = table("s string, b boolean, e string, n int", [*tied_rows, *[(None,) * 4] * 3])
    assert apply(ModeImputer(), df).collect()[-1] == ("a", "False", "Missing", None)


def test_mapping_encoder_encodes_raw_and_imputed_booleans(table):
    df = table("fbs boolean", [True, False, None])
    encoder = MappingEncoder({"fbs": {False: 0, "True": 1, "Missing": 2}, "absent": {}})
    assert values(encoder.transform(apply(ConstantImputer(), df)), "fbs") == [1, 0, 2]
    assert values(encoder.transform(df), "fbs") == [1, 0, -1]


def test_mapping_encoder_applies_large_mapping_via_join(table):
    encoder = MappingEncoder(
        {"n": {number: -number for number in range(1000)}}, fallback=7
    )
    assert rows(encoder.transform(table("n int", [999, 1000, None]))) == [
        (-999,),
        (7,),
        (7,),
    ]


@pytest.mark.parametrize("inline_entries", [256, 1])
def test_label_codes_follow_code_point_order(
    spark, table, monkeypatch, tmp_path, inline_entries
):
    monkeypatch.setattr(encoding, "INLINE_ENTRIES", inline_entries)
    sorted_labels = ["", "10", "2", None, "B", "a", "￮", "𝕎"]
    save_state(
        spark, LabelEncoder(["c"]).fit(table("c string", sorted_labels[::-1])), tmp_path
    )
    test_df = table("i int, c string", [*enumerate(sorted_labels), (-1, "unseen")])
    assert all(
        i == code
        for i, code in load_state(spark, tmp_path).transform(test_df).collect()
    )


def test_label_encoder_treats_null_as_unseen_when_absent_from_training_data(table):
    assert values(
        apply(LabelEncoder(["c"]), table("c string", ["a"]), table("c string", [None])),
        "c",
    ) == [-1]


def test_ordinal_encoder_compares_values_using_column_type(table):
    df = table(
        "level string, dose double",
        [("high", 5.0), ("low", 20.0), ("Low", 1.0), (None, NAN)],
    )
    encoder = OrdinalEncoder({"level": ["low", "mid", "high"], "dose": [20, 5]})
    assert encoder.transform(df).collect() == [(2, 1), (0, 0), (-1, -1), (-1, -1)]


def test_one_hot_columns_are_sorted_appended_and_zero_for_unseen_values(table):
    df = table("c string, n int, keep int", [("b", 10, 0), ("a", 2, 0), (None, 2, 0)])
    result = apply(
        OneHotEncoder(["c", "n"]),
        df,
        table(df.schema, [("a", None, 1), ("z", 10, 2), (None, 3, 3)]),
    )
    assert result.columns == ["keep", "c_a", "c_b", "c_nan", "n_2", "n_10"]
    assert result.collect() == [
        (1, 1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 1),
        (3, 0, 0, 1, 0, 0),
    ]
    assert apply(OneHotEncoder(["n"], drop_original=False), df).columns == [
        *df.columns,
        "n_2",
        "n_10",
    ]


def test_one_hot_encoder_resolves_column_name_collisions(spark, table, tmp_path):
    df = table("c string", ["up", "up", "Up", "nan", None])
    apply(OneHotEncoder(["c"]), df).write.parquet(str(tmp_path / "encoded"))
    encoded_df = spark.read.parquet(str(tmp_path / "encoded"))
    sums = dict(zip(encoded_df.columns, encoded_df.groupBy().sum().first()))
    assert sums == {"c_Up__2": 1, "c_nan": 1, "c_up": 2, "c_nan__2": 1}


def test_units_are_converted(table):
    converter = UnitConverter({"days": 1 / 365, "absent": 2})
    assert values(converter.transform(table("days int", [730, None])), "days") == [
        2,
        None,
    ]


def test_z_score_scaler_uses_population_stddev(table):
    scaled = values(apply(ZScoreScaler(), table("x double", X)), "x")
    assert (scaled[0], *scaled[4:]) == pytest.approx(
        (-0.538285, 1.999343, None, None), abs=1e-6
    )


@pytest.mark.parametrize("top", [1, 10])
def test_range_scaler_does_not_clip_values_outside_training_range(table, top):
    scaled = apply(
        RangeScaler(top=top), table("x double", X), table("x double", [1, 100, 199])
    )
    assert values(scaled, "x") == [0, top, 2 * top]


def test_robust_scaler_parses_strings_and_enforces_minimum_iqr(table):
    scaled = apply(RobustScaler(["x", "absent"]), table("x double", X))
    assert values(scaled, "x") == [-1, -0.5, 0, 0.5, 48.5, None, None]
    assert values(
        apply(RobustScaler(["x"]), table("x string", [*"00001", "?"])), "x"
    ) == [0, 0, 0, 0, 1e12, None]


@pytest.mark.parametrize(
    "scaler", [ZScoreScaler(), RangeScaler(), RobustScaler(["x", "empty"])]
)
def test_scaler_maps_constant_column_to_zero_and_all_null_column_to_null(table, scaler):
    df = table("x double, empty double", [(0.1, None)] * 7)
    assert apply(scaler, df, table(df.schema, [(0.1, 5.0)])).collect() == [(0.0, None)]


@pytest.mark.parametrize(
    "stage",
    [
        ParseNumbers(["absent"]),
        NormalImputer(["absent"]),
        OutlierCapper(["absent"]),
        LabelEncoder(["absent"]),
        OrdinalEncoder({"absent": [1]}),
        OneHotEncoder(["absent"]),
        ZScoreScaler(["absent"]),
        RangeScaler(["absent"]),
    ],
    ids=lambda stage: type(stage).__name__,
)
def test_stage_raises_on_missing_input_column(mixed, stage):
    with pytest.raises(ValueError, match="lacks these columns: absent"):
        apply(stage, mixed)


def test_invalid_parameters_are_rejected(mixed):
    for build_stage in (
        lambda: SparseColumnDropper(40),
        lambda: OutlierCapper(factor=-1),
        lambda: OrdinalEncoder({"c": [1, 1]}),
    ):
        with pytest.raises(ValueError):
            build_stage()
    with pytest.raises(ValueError, match="use a LabelEncoder"):
        OneHotEncoder(["c `d`"], max_categories=2).fit(mixed)


def test_custom_transformer_supports_pipelines_and_persistence(spark, table, tmp_path):
    @dataclass
    class Negate(Step):
        name: str

        def _transform(self, df):
            return df.withColumn(self.name, -col(self.name))

    df = table("x double", [1, 3])
    save_state(spark, Pipeline(stages=[Negate("x"), RangeScaler()]).fit(df), tmp_path)
    assert json.loads((tmp_path / "state.json").read_text())["$pipeline"][1][
        "centres"
    ] == {"x": -3}
    assert values(load_state(spark, tmp_path).transform(df), "x") == [1, 0]


def test_pipeline_and_model_round_trip_through_mllib_persistence(table, tmp_path):
    df = table(
        "x double, c string",
        [(float(i) if i % 9 else None, f"c{i}") for i in range(400)],
    )
    stages = [
        NormalImputer(["x"], key=["c"]),
        ParallelEstimator([RangeScaler(["x"]), LabelEncoder(["c"])]),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "pipeline"))
    Pipeline.load(str(tmp_path / "pipeline")).fit(df).save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert rows(loaded.transform(df)) == rows(
        Pipeline(stages=stages).fit(df).transform(df)
    )
