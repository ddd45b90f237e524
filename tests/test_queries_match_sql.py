"""Tests that each deterministic query matches its independent reference SQL run in DuckDB."""

import pytest

from sensorlens.queries import (
    audits,
    audits_sql,
    blends,
    blends_sql,
    deliveries,
    deliveries_sql,
    encodings,
    encodings_sql,
    features,
    features_sql,
    runs,
    runs_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    deliveries.stack_sample_files: deliveries_sql.STACKED_READINGS,
    deliveries.quarantined_lines: deliveries_sql.QUARANTINED_LINES,
    deliveries.sample_file_audit: deliveries_sql.FILE_AUDIT,
    deliveries.infer_file_schema: deliveries_sql.INFERRED_TYPES,
    deliveries.merge_delivery_features: deliveries_sql.MERGED_FEATURES,
    deliveries.export_readings_csv: deliveries_sql.EXPORTED_READINGS,
    deliveries.export_features_csv: features_sql.FEATURE_TABLES,
    audits.device_type_domain: audits_sql.DEVICE_TYPE_DOMAIN,
    audits.reading_quality_profile: audits_sql.QUALITY_PROFILE,
    audits.sample_consistency_audit: audits_sql.INCONSISTENT_SAMPLES,
    audits.label_coverage_audit: audits_sql.LABEL_COVERAGE,
    audits.score_completeness_audit: audits_sql.SCORE_COVERAGE,
    features.sample_features: features_sql.SAMPLE_FEATURES,
    features.extended_sample_features: features_sql.EXTENDED_FEATURES,
    features.build_feature_tables: features_sql.FEATURE_TABLES,
    features.head_readings: features_sql.HEAD_READINGS,
    features.debug_feature_tables: features_sql.DEBUG_FEATURE_TABLES,
    features.channel_median: features_sql.CHANNEL_MEDIANS,
    features.channel_std: features_sql.CHANNEL_DEVIATIONS,
    features.channel_skew: features_sql.CHANNEL_SKEWNESS,
    features.channel_kurtosis: features_sql.CHANNEL_KURTOSIS,
    features.channel_normality: features_sql.CHANNEL_NORMALITY,
    features.channel_occupied_bins: features_sql.OCCUPIED_BINS,
    features.channel_pair_corr: features_sql.SPEED_CORRELATION,
    features.pressure_aggregates: features_sql.PRESSURE_AGGREGATES,
    features.channel_correlations: features_sql.CHANNEL_CORRELATIONS,
    features.sample_stroke_rhythm: features_sql.STROKE_RHYTHMS,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.feature_label_auc: features_sql.FEATURE_LABEL_AUC,
    features.failure_rate_by_work_time: features_sql.FAILURE_RATES,
    encodings.device_one_hot: encodings_sql.DEVICE_INDICATORS,
    encodings.entity_ids: encodings_sql.ENTITY_IDS,
    encodings.entity_level_pooling: encodings_sql.ENTITY_LEVELS,
    encodings.feature_set_vectors: encodings_sql.FEATURE_VECTORS,
    encodings.entity_fold_leakage: encodings_sql.FOLD_LEAKAGE,
    encodings.cv_entity_rate_baseline: encodings_sql.ENTITY_RATE_SCORES,
    runs.replace_run_scores: runs_sql.REPLACED_SCORES,
    runs.read_scores: runs_sql.ENSEMBLE_TEST_SCORES,
    runs.oof_micro_f1: runs_sql.RUN_MICRO_F1,
    runs.oof_roc_auc: runs_sql.RUN_AUC,
    runs.fold_metrics: runs_sql.FOLD_METRICS,
    runs.run_metrics: runs_sql.RUN_METRICS,
    blends.family_mean_scores: blends_sql.FAMILY_MEANS,
    blends.score_corr_matrix: blends_sql.FAMILY_CORRELATIONS,
    blends.score_pair_density: blends_sql.PAIR_DENSITY,
    blends.oof_blend_report: blends_sql.BLEND_REPORT,
    blends.blend_errors_by_device: blends_sql.ERRORS_BY_DEVICE,
    blends.blend_weight_search: blends_sql.RANKED_WEIGHTINGS,
    blends.threshold_sweep: blends_sql.THRESHOLD_SWEEP,
    blends.threshold_for_count: blends_sql.THRESHOLD_FOR_COUNT,
    blends.blend_and_decide: blends_sql.DECISIONS,
    blends.write_decisions: blends_sql.EXPORTED_DECISIONS,
    blends.decision_label_counts: blends_sql.LABEL_COUNTS,
    blends.decision_diff: blends_sql.CHANGED_DECISIONS,
    blends.decision_key_audit: blends_sql.UNMATCHED_SAMPLE_IDS,
    blends.top_risk_entities: blends_sql.TOP_RISK_ENTITIES,
}

pytestmark = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


def test_matches_sql_on_pump_tables(spark, pump_tables, query):
    assert_same_rows(
        query(spark, pump_tables), run_sql(REFERENCE_SQL[query], pump_tables)
    )


def test_matches_sql_on_edge_cases_across_partitions(
    spark, many_partitions, awkward_tables, query
):
    assert_same_rows(
        query(spark, awkward_tables), run_sql(REFERENCE_SQL[query], awkward_tables)
    )


def test_matches_sql_on_empty_tables(spark, empty_tables, query):
    assert_same_rows(
        query(spark, empty_tables), run_sql(REFERENCE_SQL[query], empty_tables)
    )
