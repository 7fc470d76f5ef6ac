"""Command-line interface: ``python -m cohortlab <job> --source ... --output ...``.

Each job is a function whose parameters become CLI options and whose docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlab.learning.trees import MODEL_KINDS
from cohortlab.plans import (
    any_table,
    chains,
    classification,
    cleaning,
    embedding,
    exploration,
    ingestion,
    model_table,
    preprocessing,
    segmentation,
    tree_models,
    validation,
)
from cohortlab.session import build_session
from cohortlab.sources.tables import write_table
from cohortlab.streaming import monitoring, serving
from cohortlab.streaming.runner import TriggerConfig

_OPTION_HELP = {
    "source": "the table to read: a Parquet or CSV file, or a folder of them",
    "output": "the folder to write to",
    "fitted": "the output folder of the run that did the fitting",
    "cohort": "the table of a later cohort",
    "sites": "the table of the site register",
    "feed": "the Parquet files of exam messages",
    "scores": "the Parquet files of the outside tools' scores",
    "target": "the file to write",
    "data": "the folder that holds the tables, each as <name>.parquet",
    "name": "a query in cohortlab.queries, such as evaluation.roc_auc",
    "null_threshold": "the greatest share of gaps that a kept column may have",
    "max_categories": "the most indicator columns to make before refusing",
    "max_classes": "the most severity classes to accept",
    "target_column": "the column whose classes the others are held against",
    "key": "the column that identifies a row",
    "group": "a column whose rows stay on one side of the split",
    "positive": "the class whose chance is wanted, if not the greater one",
    "test_share": "the share of the labelled rows that is kept for testing",
    "ignore": "columns to leave out",
    "order": "a numeric column without repeats that gives the order of entry",
    "depths": "the tree depths to try",
    "lengths": "the numbers of trees to try",
    "n_rounds": "the most rounds of boosting",
    "n_trees": "the number of trees",
    "coverage": "the share of every class whose sets should hold it",
    "n_folds": "the number of folds",
    "n_components": "the number of principal components",
    "n_segments": "the number of segments",
    "kind": f"one of {', '.join(MODEL_KINDS)}",
}


def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run one of the standard queries on a data folder, and write its result as a table of the same name."""
    module_name, _, function_name = name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"cohortlab.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(
            f"There is no query {name}; name one as in evaluation.roc_auc"
        ) from None
    return write_table(query(spark, data), output, function_name)


JOBS: dict[str, Callable[..., DataFrame]] = {
    "import-csv": ingestion.import_csv,
    "ingest": ingestion.ingest_exports,
    "harmonize": ingestion.harmonize_forms,
    "merge": ingestion.merge_feed,
    "dictionary": exploration.export_dictionary,
    "explore": exploration.explore,
    "clean": cleaning.clean,
    "fit-cleaning": cleaning.fit_cleaning,
    "apply-cleaning": cleaning.apply_cleaning,
    "preprocess": preprocessing.preprocess,
    "apply-preprocessing": preprocessing.apply_preprocessing,
    "prepare": model_table.prepare,
    "apply-chain": chains.apply_chain,
    "trace-chain": chains.trace_chain,
    "novelties": chains.find_novelties,
    "predict-disease": classification.predict_disease,
    "predict-severity": classification.predict_severity,
    "score": classification.score_cohort,
    "compare": classification.compare_classifiers,
    "explain": classification.explain_classifiers,
    "effects": classification.trace_effects,
    "differences": classification.weigh_differences,
    "trace-boosting": classification.trace_boosting,
    "boost-disease": tree_models.boost_disease,
    "boost-monotone": tree_models.boost_monotone,
    "boost-further": tree_models.continue_boosting,
    "boost-severity": tree_models.boost_severity,
    "adaboost-severity": tree_models.adaboost_severity,
    "severity-sets": tree_models.predict_severity_sets,
    "out-of-bag": tree_models.validate_out_of_bag,
    "reasons": tree_models.give_reasons,
    "compare-reasons": tree_models.compare_reasons,
    "calibrate": tree_models.calibrate,
    "classify": any_table.classify,
    "score-table": any_table.score_table,
    "cross-validate": validation.cross_validate_networks,
    "tune": validation.tune_boosting,
    "segment": segmentation.segment,
    "tsne": embedding.map_with_tsne,
    "umap": embedding.map_with_umap,
    "place": embedding.place_on_map,
    "stream-clean": serving.clean_feed,
    "stream-preprocess": serving.preprocess_feed,
    "stream-score": serving.score_feed,
    "stream-quality": monitoring.daily_quality,
    "stream-confusion": monitoring.daily_confusion,
    "stream-classes": monitoring.class_balance,
    "stream-moments": monitoring.running_moments,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="cohortlab", description="Clean, profile and model study tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine instead of a cluster",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many rows of the result",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Exit with the error message if the job rejects its input."""
    options = vars(build_parser().parse_args(argv))
    job_name, cores, show_rows = (
        options.pop(option) for option in ("job", "local", "show")
    )
    trigger_options = {
        f.name: options.pop(f.name)
        for f in dataclasses.fields(TriggerConfig)
        if f.name in options
    }
    if trigger_options:
        options["pace"] = TriggerConfig(**trigger_options)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortlab").setLevel(logging.INFO)
    try:
        result_df = JOBS[job_name](
            build_session(f"cohortlab {job_name}", cores), **options
        )
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"cohortlab {job_name}: {error}") from error
    if show_rows:
        result_df.show(show_rows)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    help_text = _OPTION_HELP.get(parameter.name, "")
    if isinstance(default, TriggerConfig):
        parser.add_argument(
            "--poll-seconds",
            type=float,
            help="keep running, and look for new files this often",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one micro-batch"
        )
        parser.add_argument(
            "--bytes-per-batch",
            type=int,
            default=default.bytes_per_batch,
            help="or the most bytes",
        )
    elif default is parameter.empty:
        parser.add_argument(flag, required=True, help=help_text)
    elif isinstance(default, tuple):
        defaults = " ".join(map(str, default)) or "none"
        item_type = type(default[0]) if default else str
        parser.add_argument(
            flag,
            type=item_type,
            nargs="+",
            default=default,
            help=f"{help_text} (default {defaults})",
        )
    else:
        parser.add_argument(
            flag,
            type=type(default),
            default=default,
            help=f"{help_text} (default {default or 'none'})",
        )
