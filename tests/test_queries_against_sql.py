"""Compare every query that has a SQL equivalent against DuckDB, on both typical and edge-case data."""

import pytest

from cohortlab.queries import (
    charts,
    charts_sql,
    classifiers,
    classifiers_sql,
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_table, physical_plan, run_sql

SQL_BY_QUERY = {
    ingestion.ingest_exam_exports: ingestion_sql.INGESTED_LINES,
    ingestion.parse_numeric_text: ingestion_sql.PARSED_FORM_MEASURES,
    ingestion.harmonize_paper_forms: ingestion_sql.HARMONIZED_FORMS,
    ingestion.merge_feed_into_exams: ingestion_sql.MERGED_EXAMS,
    cleaning.drop_named_columns: cleaning_sql.FORMS_WITHOUT_FREE_TEXT,
    cleaning.drop_sparse_columns: cleaning_sql.COLUMN_DROP_REPORT,
    cleaning.null_invalid_values: cleaning_sql.VALID_BOUNDED_MEASURES,
    cleaning.impute_mode: cleaning_sql.FORMS_FILLED_WITH_MODES,
    cleaning.impute_constant: cleaning_sql.FORMS_FILLED_WITH_CONSTANT,
    cleaning.impute_missing_category: cleaning_sql.EXAM_CATEGORIES_FILLED,
    cleaning.cap_outliers_iqr: cleaning_sql.CAPPED_PANELS,
    cleaning.cap_outliers_by_site: cleaning_sql.MEASURES_CAPPED_BY_SITE,
    cleaning.numeric_complete_cases: cleaning_sql.NUMERIC_COMPLETE_CASES,
    features.preprocess_exams: features_sql.PREPROCESSED_EXAMS,
    features.preprocess_holdout_with_saved_state: features_sql.PREPROCESSED_HOLDOUT,
    features.holdout_novel_values: features_sql.NOVEL_HOLDOUT_VALUES,
    features.encode_label: features_sql.HOLDOUT_LABEL_CODES,
    features.encode_label_large_vocabulary: features_sql.FORM_LABEL_CODES,
    features.encode_ordinal: features_sql.FORM_ORDINAL_CODES,
    features.encode_one_hot: features_sql.HOLDOUT_ONE_HOT,
    features.encode_fixed_mapping: features_sql.FORM_FIXED_CODES,
    features.convert_units: features_sql.PANELS_IN_CONVENTIONAL_UNITS,
    features.scale_zscore: features_sql.Z_SCORED_PANELS,
    features.scale_minmax: features_sql.RANGE_SCALED_HOLDOUT,
    features.scale_range_0_10: features_sql.PANELS_FROM_0_TO_10,
    features.scale_robust: features_sql.ROBUST_SCALED_PANELS,
    features.scale_robust_by_site: features_sql.FORMS_ROBUST_SCALED_BY_SITE,
    features.scale_leaving_site_out: features_sql.MEASURES_SCALED_BY_OTHER_SITES,
    profiling.explore_exams_report: profiling_sql.EXAM_COLUMN_SUMMARY,
    profiling.export_data_dictionary: profiling_sql.EXAM_DICTIONARY,
    profiling.data_dictionary_by_site: profiling_sql.DICTIONARY_BY_SITE,
    profiling.detect_categorical: profiling_sql.CATEGORICAL_COLUMNS,
    profiling.unique_values: profiling_sql.EXAM_UNIQUE_VALUES,
    profiling.class_distribution: profiling_sql.EXAM_CLASS_DISTRIBUTION,
    profiling.skewness_report: profiling_sql.LAB_SKEWNESS,
    profiling.skewness_after_capping: profiling_sql.LAB_CAPPING_EFFECT,
    profiling.null_threshold_sweep: profiling_sql.NULL_THRESHOLD_SWEEP,
    profiling.cleaning_audit_by_site: profiling_sql.CLEANING_AUDIT_BY_SITE,
    profiling.holdout_category_shift: profiling_sql.HOLDOUT_CATEGORY_SHIFT,
    profiling.holdout_numeric_shift: profiling_sql.HOLDOUT_NUMERIC_SHIFT,
    charts.histogram: charts_sql.LAB_HISTOGRAMS,
    charts.kde_curve: charts_sql.EXAM_DENSITIES,
    charts.violin_summary: charts_sql.EXAM_VIOLINS,
    charts.index_profile: charts_sql.EXAM_INDEX_PROFILE,
    charts.pair_bin_counts: charts_sql.PAIR_BIN_COUNTS,
    charts.class_densities: charts_sql.CLASS_DENSITIES,
    streams.stream_preprocess_feed: streams_sql.PREPROCESSED_MESSAGES,
    streams.stream_class_distribution: streams_sql.LATEST_CLASS_BALANCE,
    streams.stream_running_moments: streams_sql.LATEST_MOMENTS,
    streams.stream_daily_quality: streams_sql.DAILY_QUALITY,
    streams.stream_daily_confusion: streams_sql.DAILY_CONFUSION,
    classifiers.encode_label_means: classifiers_sql.CATEGORY_DISEASE_RATES,
    classifiers.category_leakage_audit: classifiers_sql.CATEGORY_LEAKAGE,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.per_class_metrics: evaluation_sql.PER_CLASS_METRICS,
    evaluation.classification_metrics: evaluation_sql.METRICS_BY_TOOL,
    evaluation.metrics_by_site: evaluation_sql.METRICS_BY_TOOL_AND_SITE,
    evaluation.roc_curve: evaluation_sql.ROC_CURVES,
    evaluation.roc_auc: evaluation_sql.ROC_AREAS,
    evaluation.best_f1_threshold: evaluation_sql.BEST_F1_THRESHOLDS,
    evaluation.roc_auc_interval: evaluation_sql.ROC_AREA_INTERVALS,
    evaluation.tool_auc_differences: evaluation_sql.ROC_AREA_DIFFERENCES,
    evaluation.reliability_curve: evaluation_sql.RELIABILITY_CURVES,
    evaluation.calibrate_tool_scores: evaluation_sql.CALIBRATED_SCORES,
}

# These queries switch to a different execution plan for large tables.
SIZE_DEPENDENT_QUERIES = [
    cleaning.cap_outliers_by_site,
    features.encode_label_large_vocabulary,
    features.encode_fixed_mapping,
    features.scale_leaving_site_out,
    profiling.unique_values,
    charts.index_profile,
    charts.class_densities,
    classifiers.encode_label_means,
    evaluation.metrics_by_site,
    evaluation.roc_curve,
    evaluation.best_f1_threshold,
    evaluation.roc_auc_interval,
    evaluation.tool_auc_differences,
    evaluation.calibrate_tool_scores,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql_without_cross_join(spark, data, query):
    result = query(spark, data)
    assert_same_table(result.toArrow(), run_sql(data, SQL_BY_QUERY[query]))
    assert not any(
        node in physical_plan(result) for node in ("CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(
    spark, awkward_data, as_if_large, query
):
    assert_same_table(
        query(spark, awkward_data).toArrow(), run_sql(awkward_data, SQL_BY_QUERY[query])
    )
