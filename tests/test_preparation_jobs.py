"""Tests for the ingestion, cleaning and preprocessing jobs: results, output tables, idempotency and crash recovery."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortlab import study
from cohortlab.plans import ingestion
from cohortlab.queries import cleaning as cleaning_queries
from cohortlab.queries import features as feature_queries
from cohortlab.queries.ingestion_sql import MERGED_EXAMS
from cohortlab.sources.tables import read_table, table_path, write_table
from tests.helpers import (
    SimulatedCrash,
    assert_same_table,
    to_indexed_pandas,
    kolmogorov_distance,
    load,
    normal_cdf,
    rows,
    run_sql,
    stop_at_write,
)


def mask_below_bound(exams: pd.DataFrame, column: str) -> pd.Series:
    return (
        exams[column]
        .where(exams[column] >= study.LOWER_BOUNDS.get(column, -math.inf))
        .astype(float)
    )


def imputation_cdf(observed: pd.Series, column: str):
    """Return the CDF of the truncated, rounded normal distribution used to impute a column."""
    step = 10.0 ** -study.DECIMALS[column] if column in study.DECIMALS else 0
    truncated_mass = normal_cdf(
        study.LOWER_BOUNDS.get(column, -math.inf), observed.mean(), observed.std()
    )

    def cdf(x):
        edge = (np.floor(x / step) + 0.5) * step if step else x
        return (
            (normal_cdf(edge, observed.mean(), observed.std()) - truncated_mass)
            / (1 - truncated_mass)
        ).clip(0)

    return cdf


def assert_cleaned(
    result: pd.DataFrame, raw: pd.DataFrame, train: pd.DataFrame, state: pd.DataFrame
) -> None:
    assert result.index.equals(raw.index)
    for column, stats in state.iterrows():
        if train[column].isna().mean() > 0.4:
            assert result[column].isna().all()
        elif column in study.CATEGORIES:
            assert result[column].tolist() == [
                "Missing" if value is None else str(value) for value in raw[column]
            ]
        else:
            lower, upper, is_missing = (
                stats.lower_fence,
                stats.upper_fence,
                mask_below_bound(raw, column).isna(),
            )
            assert result[column][~is_missing].equals(
                mask_below_bound(raw, column)[~is_missing].clip(lower, upper)
            )
            if not mask_below_bound(train, column).isna().any():
                assert result[column][is_missing].isna().all()
                continue
            cdf = imputation_cdf(mask_below_bound(train, column), column)
            imputed = result[column][is_missing]
            distance = kolmogorov_distance(
                imputed, lambda x: np.select([x < lower, x < upper], [0, cdf(x)], 1)
            )
            assert distance < 2.5 / math.sqrt(is_missing.sum()), column


def test_cleaning_state_matches_input_statistics(spark, data):
    exams = load(data, "exams")
    state = to_indexed_pandas(cleaning_queries.fit_cleaning_state(spark, data))
    assert state.missing_share.to_dict() == pytest.approx(exams.isna().mean().to_dict())
    assert set(state.index[state.dropped]) == {"ca", "thal"}
    assert set(state.index[state.q1.notna()]) == {*study.MEASURES, "num"}
    for column, stats in state[state.q1.notna()].iterrows():
        observed = mask_below_bound(exams, column).dropna()
        n_missing = len(exams) - len(observed)
        moments = (
            (observed.mean(), observed.std()) if n_missing else (math.nan, math.nan)
        )
        assert (stats.n_gaps, stats.fill_mean, stats.fill_std) == pytest.approx(
            (n_missing, *moments), nan_ok=True
        )
        for probability, quartile in ((0.25, stats.q1), (0.75, stats.q3)):
            bounds = (quartile - 1e-7, quartile + 1e-7)
            min_rank, max_rank = (
                (observed < x).sum() + n_missing * imputation_cdf(observed, column)(x)
                for x in bounds
            )
            tolerance = 2.5 * math.sqrt(n_missing) + 1
            assert (
                min_rank - tolerance
                <= probability * (len(exams) - 1)
                <= max_rank + tolerance
            )
        assert stats.upper_fence == pytest.approx(
            stats.q3 + 1.5 * (stats.q3 - stats.q1)
        )


def test_study_and_holdout_cohorts_are_cleaned_with_study_statistics(spark, data):
    exams = load(data, "exams")
    state = to_indexed_pandas(cleaning_queries.fit_cleaning_state(spark, data))
    assert_cleaned(
        to_indexed_pandas(cleaning_queries.clean_exams(spark, data)),
        exams,
        exams,
        state,
    )
    cleaned_holdout = to_indexed_pandas(
        cleaning_queries.clean_holdout_with_saved_state(spark, data)
    )
    assert_cleaned(cleaned_holdout, load(data, "holdout_exams"), exams, state)


def test_random_imputation_preserves_analyte_distributions(spark, data):
    result = to_indexed_pandas(cleaning_queries.impute_random_normal(spark, data))
    panels = load(data, "lab_panels")[result.columns[:-1]]
    assert result.n_filled.tolist() == panels.isna().sum(axis=1).tolist()
    for column, raw in panels.items():
        assert result[column][raw.notna()].equals(raw.dropna())
        if raw.isna().any():
            distance = kolmogorov_distance(
                (result[column][raw.isna()] - raw.mean()) / raw.std(), normal_cdf
            )
            assert distance < 2.5 / math.sqrt(raw.isna().sum())


def test_approx_outlier_fences_have_bounded_rank_error_and_exact_counts(spark, data):
    panels = load(data, "lab_panels")
    report = to_indexed_pandas(cleaning_queries.approx_outlier_fences(spark, data))
    assert len(report) == 22
    for column, row in report.iterrows():
        x = panels[column].dropna()
        assert (row.n, row.n_capped) == (
            len(x),
            ((x < row.lower_fence) | (x > row.upper_fence)).sum(),
        )
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row["median"]),
            (0.75, row.q3),
        ):
            assert (x < estimate).sum() <= (probability + 0.001) * len(x) + 1
            assert (x <= estimate).sum() >= (probability - 0.001) * len(x) - 1


def test_prepare_model_table_encodes_and_scales_cleaned_exams(spark, data):
    result = to_indexed_pandas(feature_queries.prepare_model_table(spark, data))
    cleaned = to_indexed_pandas(cleaning_queries.clean_exams(spark, data))
    assert result.num.equals(load(data, "exams").num) and result.drop(
        columns="num"
    ).notna().all(axis=None)
    measures = cleaned[study.Z_SCORED]
    np.testing.assert_allclose(
        result[study.Z_SCORED],
        (measures - measures.mean()) / measures.std(ddof=0),
        atol=1e-9,
    )
    q1, median, q3 = cleaned.oldpeak.quantile([0.25, 0.5, 0.75])
    np.testing.assert_allclose(
        result.oldpeak, (cleaned.oldpeak - median) / (q3 - q1), atol=1e-9
    )
    layout = [
        (column, value)
        for column in study.ONE_HOT
        for value in sorted(set(cleaned[column]))
    ]
    for column in study.ONE_HOT:
        assert result[f"{column}_slot"].tolist() == [
            layout.index((column, value)) for value in cleaned[column]
        ]
    assert set(result.n_indicators) == {len(layout)}


def test_ingestion_quarantines_malformed_lines_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        result = ingestion.ingest_exports(
            spark, table_path(awkward_data, "export_lines"), tmp_path
        )
    quarantine = read_table(spark, tmp_path, "quarantine")
    assert (
        read_table(spark, tmp_path, "exams").count() + quarantine.count()
        == result.distinct().count()
    )
    assert set(rows(quarantine.drop("status"))) < set(
        rows(read_table(spark, awkward_data, "export_lines"))
    )
    assert rows(quarantine.select("status").distinct()) == [("bad_id",), ("bad_shape",)]


def test_incremental_merge_is_idempotent_and_recovers_from_crash(
    spark, awkward_data, tmp_path
):
    feed = read_table(spark, awkward_data, "exam_feed")
    for name, predicate in (
        ("odd", "message_id % 2 = 1"),
        ("even", "message_id % 2 = 0"),
    ):
        write_table(feed.where(predicate), tmp_path, name)

    def merge_batch(batch_name):
        source = table_path(awkward_data, "exams")
        return ingestion.merge_feed(
            spark, source, table_path(tmp_path, batch_name), tmp_path / "out"
        )

    after_first_batch = merge_batch("odd").toArrow()
    with stop_at_write("exams/_commits"), pytest.raises(SimulatedCrash):
        merge_batch("even")
    assert_same_table(merge_batch("odd").toArrow(), after_first_batch)
    assert_same_table(
        merge_batch("even").toArrow(), run_sql(awkward_data, MERGED_EXAMS)
    )
