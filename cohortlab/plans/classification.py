"""Train disease classifiers on the study table and evaluate them on a later cohort.

Each model is fitted and saved as a single pipeline that maps raw exam columns to a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from cohortlab import study
from cohortlab.functions.columns import constant
from cohortlab.learning.attribution import split_model
from cohortlab.learning.effects import accumulated_effects
from cohortlab.learning.features import (
    LABEL,
    FeatureAssembler,
    PredictedClassExtractor,
    class_label,
)
from cohortlab.learning.inspection import permutation_importance, scores_by_round
from cohortlab.learning.trees import (
    MODEL_KINDS,
    PreparedFeatures,
    repartition_for_training,
    fit_features,
    random_forest,
    run_fits,
    split_preprocessing,
    build_binary_classifier,
)
from cohortlab.operators.cleaning import NullBelowBounds
from cohortlab.operators.comparison import compare_areas
from cohortlab.operators.metrics import confusion_matrix, apply_threshold
from cohortlab.operators.reshape import rank_features, spread
from cohortlab.operators.roc import RocAnalysis
from cohortlab.operators.stage import load_state, save_state, find_stage
from cohortlab.session import run_concurrently
from cohortlab.sources import files
from cohortlab.sources.inputs import read_source
from cohortlab.sources.scratch import cached, collect_if_small
from cohortlab.sources.tables import create_local_table, write_table

MODEL_STATE = "model"
BOOSTED_KINDS = ("adaboost", "boosted_trees")
MAX_SEVERITY_CLASSES = 1000

# The vessel count and the scan are missing for most exams, which would distort the feature ranking.
RANKED_FEATURES = [name for name in study.PREDICTORS if name not in ("ca", "thal")]


def fit_exam_features(
    df: DataFrame,
    columns: Sequence[str] = tuple(study.PREDICTORS),
    fold: str | None = None,
) -> PreparedFeatures:
    """Fit feature preprocessing on exams with a ``label``, treating out-of-range values as missing."""
    return fit_features(df, columns, study.KEY, study.LOWER_BOUNDS, fold=fold)


@contextmanager
def training_set(
    exams: DataFrame,
    label: Column | None = None,
    columns: Sequence[str] = tuple(study.PREDICTORS),
    as_vectors: bool = False,
) -> Iterator[tuple[PipelineModel, DataFrame]]:
    """Fit preprocessing on the labelled exams, and yield the fitted preprocessor and the cached training data.

    ``label`` defaults to the presence of disease. With ``as_vectors``, the data contains only the label and the
    ``features`` vector, which MLlib would otherwise reassemble on every pass.
    """
    study.validate_exams(exams)
    label = class_label(study.has_disease(), 2) if label is None else label
    labelled_df = study.filter_labelled(exams).select(study.KEY, *columns, label)
    preprocessor, train_df = fit_exam_features(labelled_df, columns)
    train_df = repartition_for_training(train_df, study.KEY, labelled_df.count())
    if as_vectors:
        train_df = (
            FeatureAssembler(columns).transform(train_df).select(LABEL, "features")
        )
    with cached(train_df, on_disk=True) as cached_df:
        yield preprocessor, cached_df


def train_disease_model(
    exams: DataFrame,
    kind: str = "random_forest",
    columns: Sequence[str] = tuple(study.PREDICTORS),
) -> PipelineModel:
    """Train a model that predicts a disease ``score`` from raw exams."""
    stages = build_binary_classifier(kind, columns).getStages()
    assemblers = stages[:1] if isinstance(stages[0], FeatureAssembler) else []
    with training_set(exams, columns=columns, as_vectors=bool(assemblers)) as (
        preprocessor,
        train_df,
    ):
        return PipelineModel(
            [
                preprocessor,
                *assemblers,
                *Pipeline(stages=stages[len(assemblers) :]).fit(train_df).stages,
            ]
        )


def train_all_models(exams: DataFrame) -> dict[str, PipelineModel]:
    """Train each type of disease model on the same features."""
    with training_set(exams) as (preprocessor, train_df):

        def train(kind: str) -> PipelineModel:
            return PipelineModel(
                [
                    preprocessor,
                    build_binary_classifier(kind, study.PREDICTORS).fit(train_df),
                ]
            )

        return dict(zip(MODEL_KINDS, run_fits(train_df, train, MODEL_KINDS)))


def disease_predictions(
    model: PipelineModel, exams: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each exam's ID, ``actual`` class (if known), model ``score`` and ``predicted`` class."""
    return model.transform(exams).select(
        study.KEY,
        *extra_cols,
        study.has_disease().alias("actual"),
        "score",
        apply_threshold(col("score")).alias("predicted"),
    )


def predict_disease(
    spark: SparkSession,
    source: str,
    cohort: str,
    output: str,
    kind: str = "random_forest",
) -> DataFrame:
    """Train and save one type of disease model, and write its ``predictions`` for a later cohort."""
    model = train_disease_model(read_source(spark, source), kind)
    save_state(spark, model, files.join(output, MODEL_STATE))
    return write_table(
        disease_predictions(model, read_source(spark, cohort)), output, "predictions"
    )


def score_cohort(
    spark: SparkSession, source: str, fitted: str, output: str
) -> DataFrame:
    """Score a table of exams with the disease model saved in ``fitted``, and write the ``predictions``."""
    model = load_state(spark, files.join(fitted, MODEL_STATE))
    return write_table(
        disease_predictions(model, read_source(spark, source)), output, "predictions"
    )


def severity_classes(exams: DataFrame, max_classes: int) -> list[int]:
    """Return the distinct outcomes in ascending order."""
    outcome_rows = collect_if_small(
        study.filter_labelled(exams).select(study.OUTCOME).distinct(), max_classes
    )
    if outcome_rows is None:
        raise ValueError(
            f"{study.OUTCOME} has over {max_classes} values; raise max_classes if they are all classes"
        )
    return sorted(int(row[0]) for row in outcome_rows)


def predict_severity(
    spark: SparkSession,
    source: str,
    cohort: str,
    output: str,
    max_classes: int = MAX_SEVERITY_CLASSES,
) -> DataFrame:
    """Train a random forest on the severity classes, save it, and write its ``predictions`` for a later cohort."""
    exams = read_source(spark, source)
    classes = severity_classes(exams, max_classes)

    class_index = (
        array_position(constant(classes, "array<bigint>"), col(study.OUTCOME)) - 1
    )
    classifier = Pipeline(
        stages=[
            FeatureAssembler(study.PREDICTORS),
            random_forest(),
            PredictedClassExtractor(classes),
        ]
    )
    with training_set(exams, class_label(class_index, len(classes))) as (
        preprocessor,
        train_df,
    ):
        model = PipelineModel([preprocessor, *classifier.fit(train_df).stages])
    save_state(spark, model, files.join(output, MODEL_STATE))

    scored = model.transform(read_source(spark, cohort))
    predictions = scored.select(
        study.KEY, col(study.OUTCOME).alias("actual"), "predicted", "confidence"
    )
    return write_table(predictions, output, "predictions")


def compare_classifiers(
    spark: SparkSession, source: str, cohort: str, output: str
) -> DataFrame:
    """Train every type of disease model on the same features, and compare them on a later cohort.

    Each model is saved in its own subdirectory with its ``predictions``. These are used to compute the
    ``roc_curves``, ``confusion_matrices`` and ``comparison`` tables. Returns ``comparison``.
    """
    test_df = study.filter_labelled(read_source(spark, cohort))
    with training_set(read_source(spark, source)) as (preprocessor, train_df):
        n_train = train_df.count()

        def train_and_score(kind: str) -> DataFrame:
            model = PipelineModel(
                [
                    preprocessor,
                    *build_binary_classifier(kind, study.PREDICTORS)
                    .fit(train_df)
                    .stages,
                ]
            )
            save_state(spark, model, files.join(output, kind, MODEL_STATE))
            scored = write_table(
                disease_predictions(model, test_df),
                files.join(output, kind),
                "predictions",
            )
            return scored.withColumn("model", lit(kind))

        predictions = reduce(
            DataFrame.unionByName, run_fits(train_df, train_and_score, MODEL_KINDS)
        )
    return write_evaluation(predictions, n_train, output)


def write_evaluation(predictions: DataFrame, n_train: int, output: str) -> DataFrame:
    """Write each ``model``'s test set ``comparison``, ``roc_curves`` and ``confusion_matrices``; return the first."""
    roc = RocAnalysis(predictions, ["model"])
    comparison = roc.metrics().select(
        "model",
        lit(n_train).cast("bigint").alias("n_train"),
        col("n").alias("n_test"),
        (col("tp") + col("fn")).alias("n_positive"),
        *("tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "auc"),
    )
    reports = {
        "comparison": comparison,
        "roc_curves": roc.curve(),
        "confusion_matrices": confusion_matrix(predictions, ["model"]),
    }
    return run_concurrently(
        predictions.sparkSession,
        lambda name: write_table(reports[name], output, name),
        reports,
    )[0]


def feature_importance(
    exams: DataFrame, columns: Sequence[str] = tuple(RANKED_FEATURES)
) -> DataFrame:
    """Rank features by normalized Gini importance in a random forest disease model."""
    forest = find_stage(
        train_disease_model(exams, "random_forest", columns),
        RandomForestClassificationModel,
    )
    importances = zip(columns, forest.featureImportances.toArray().tolist())
    report = create_local_table(
        exams.sparkSession, importances, "feature string, importance double"
    )
    ranked = rank_features(report, col("importance"), "importance_rank")
    return ranked.withColumn(
        "n_train", lit(study.filter_labelled(exams).count()).cast("bigint")
    )


def explain_classifiers(
    spark: SparkSession, source: str, cohort: str, output: str
) -> DataFrame:
    """Write each model's permutation feature importance (drop in ROC AUC) on a later cohort as ``importances``."""
    models = train_all_models(read_source(spark, source))
    test_df = read_source(spark, cohort).select(
        study.KEY, *study.PREDICTORS, study.has_disease().alias("actual")
    )
    return write_table(
        permutation_importance(models, test_df, study.PREDICTORS, study.KEY),
        output,
        "importances",
    )


def trace_effects(
    spark: SparkSession, source: str, cohort: str, output: str
) -> DataFrame:
    """Write the accumulated local effects (ALE) per model and measure on a later cohort as ``effects``."""
    models = train_all_models(read_source(spark, source))
    cohort_df = NullBelowBounds(study.LOWER_BOUNDS).transform(
        spread(read_source(spark, cohort), study.KEY)
    )
    # Each exam is scored twice per measure. Its categorical features do not change, so encode them once up front.
    categorical_preprocessor, numeric_preprocessor = split_preprocessing(
        models[MODEL_KINDS[0]].stages[0]
    )
    cohort_df = categorical_preprocessor.transform(cohort_df)
    models = {
        kind: PipelineModel([numeric_preprocessor, *model.stages[1:]])
        for kind, model in models.items()
    }
    # Score in batches with the extracted trees to avoid MLlib's repeated per-row vector conversions.
    models |= {
        kind: PipelineModel(list(split_model(models[kind])))
        for kind in ("random_forest", "boosted_trees")
    }
    return write_table(
        accumulated_effects(models, cohort_df, study.MEASURES), output, "effects"
    )


def weigh_differences(
    spark: SparkSession,
    source: str,
    cohort: str,
    output: str,
    kind: str = "random_forest",
) -> DataFrame:
    """Write each model's ROC AUC minus that of the baseline ``kind`` on a later cohort as ``differences``.

    All models score the same exams, so the paired confidence intervals are much narrower than per-model ones suggest.
    """
    if kind not in MODEL_KINDS:
        raise ValueError(
            f"Unknown kind of model: {kind}. Choose from {', '.join(MODEL_KINDS)}"
        )
    models = train_all_models(read_source(spark, source))
    test_df = read_source(spark, cohort)
    scored = (
        disease_predictions(model, test_df).withColumn("model", lit(name))
        for name, model in models.items()
    )
    return write_table(
        compare_areas(reduce(DataFrame.union, scored), "model", study.KEY, kind),
        output,
        "differences",
    )


def trace_boosting(
    spark: SparkSession, source: str, cohort: str, output: str
) -> DataFrame:
    """Write the ROC AUC of both boosted models after each boosting round as ``learning_curves``.

    AUC is measured on the training set (``train_auc``) and on a later cohort (``test_auc``).
    A widening ``gap`` indicates overfitting.
    """
    test_df = study.filter_labelled(read_source(spark, cohort)).select(
        *study.PREDICTORS, class_label(study.has_disease(), 2)
    )
    with training_set(read_source(spark, source)) as (preprocessor, train_df):
        splits = {
            "train_auc": train_df.drop(study.KEY),
            "test_auc": preprocessor.transform(test_df),
        }
        eval_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("part", lit(name)) for name, df in splits.items()),
        )

        def compute_auc_by_round(kind: str) -> DataFrame:
            scores = scores_by_round(
                build_binary_classifier(kind, study.PREDICTORS).fit(train_df),
                eval_df,
                ["part", LABEL],
            )
            auc_df = RocAnalysis(
                scores.withColumnRenamed(LABEL, "actual"), ["round_no", "part"]
            ).area()
            return auc_df.withColumn("model", lit(kind))

        auc_df = reduce(
            DataFrame.union, run_fits(train_df, compute_auc_by_round, BOOSTED_KINDS)
        )
    curves = auc_df.groupBy("model", "round_no").pivot("part", list(splits)).max("auc")
    return write_table(
        curves.withColumn("gap", col("train_auc") - col("test_auc")),
        output,
        "learning_curves",
    )
