"""Queries that compute the data for the study's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab import study
from cohortlab.functions.columns import observed
from cohortlab.operators import distributions
from cohortlab.operators.distributions import NumericProfile
from cohortlab.operators.sampling import stratified_sample
from cohortlab.plans.exploration import with_disease_hue
from cohortlab.queries.cleaning import read_analytes
from cohortlab.sources.tables import read_table

PLOTTED_ROWS_PER_CLASS = 500


def histogram(spark: SparkSession, data: str) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each lab measure."""
    return NumericProfile(*read_analytes(spark, data)).histogram()


def kde_curve(spark: SparkSession, data: str) -> DataFrame:
    """Compute the exact KDE of each numeric exam column, plus a version scaled to overlay its histogram."""
    curves = NumericProfile(read_table(spark, data, "exams").drop(study.KEY)).density()
    return curves.select("feature", "point", "x", "density", "scaled_density")


def approx_kde_curve(spark: SparkSession, data: str) -> DataFrame:
    """Approximate the KDE of each lab measure to within 1% of its peak, at a cost independent of cardinality."""
    curves = NumericProfile(*read_analytes(spark, data)).density(approximate=True)
    return curves.select("feature", "point", "x", "density", "bandwidth", "n")


def violin_summary(spark: SparkSession, data: str) -> DataFrame:
    """Compute the violin plot outline, quartiles and whiskers of each numeric exam column."""
    return NumericProfile(read_table(spark, data, "exams").drop(study.KEY)).violins()


def index_profile(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each numeric exam column over 100 consecutive buckets in entry order."""
    return distributions.index_profile(read_table(spark, data, "exams"), study.KEY)


def pair_bin_counts(spark: SparkSession, data: str) -> DataFrame:
    """Compute a 2D histogram for each pair of measures, grouped by disease status."""
    return distributions.pair_bin_counts(
        with_disease_hue(read_table(spark, data, "exams")), "hue"
    )


def class_densities(spark: SparkSession, data: str) -> DataFrame:
    """Compute each measure's density by disease status, for the diagonal of a pair plot."""
    curves = NumericProfile(
        with_disease_hue(read_table(spark, data, "exams")), by=["hue"]
    ).density()
    return curves.select("feature", "hue", "point", "x", "density", "n")


def pair_plot_sample(spark: SparkSession, data: str) -> DataFrame:
    """Return a reproducible stratified sample of exams, balanced by outcome and small enough for scatter plots."""
    exams = read_table(spark, data, "exams")
    sample = stratified_sample(
        exams, study.OUTCOME, study.KEY, PLOTTED_ROWS_PER_CLASS, study.SEED
    )
    measures = [observed(exams, name).alias(name) for name in study.MEASURES]
    return sample.select(
        study.OUTCOME, "draw_no", study.KEY, *measures, "class_rows", "weight"
    )
