"""Every job with a check SQL statement gives the same rows as that SQL run in DuckDB."""

import os

import pytest

import oracle
from inspecta.plans import evaluation, featuring, ingest, profiling, refresh, reporting

CASES = [
    (ingest.export_clean_load, ingest.CLEANED_INSPECTIONS_SQL),
    (ingest.cleaning_loss, ingest.CLEAN_LOSS_REPORT_SQL),
    (ingest.clean_rejects, ingest.CLEAN_REJECTS_SQL),
    (ingest.dedup_rows, ingest.REPEATED_ROWS_SQL),
    (ingest.stage_csv_export, ingest.CLEANED_INSPECTIONS_SQL),
    (reporting.grade_from_score, reporting.GRADE_FROM_SCORE_SQL),
    (reporting.risk_category, reporting.RISK_CATEGORY_SQL),
    (reporting.borough_centroids, reporting.BOROUGH_CENTROIDS_SQL),
    (profiling.validate_data, profiling.VALIDATION_RULES_SQL),
    (profiling.data_summary, profiling.CLEANED_SUMMARY_SQL),
    (profiling.missing_profile, profiling.MISSING_PROFILE_SQL),
    (profiling.table_info, profiling.TABLE_INFO_SQL),
    (profiling.validate_camis, profiling.CAMIS_VALIDITY_SQL),
    (featuring.failure_label, featuring.FAILURE_LABEL_SQL),
    (featuring.score_only_label, featuring.SCORE_ONLY_LABEL_SQL),
    (featuring.history_features, featuring.HISTORY_FEATURES_SQL),
    (featuring.visit_gap_features, featuring.VISIT_GAP_FEATURES_SQL),
    (featuring.calendar_features, featuring.CALENDAR_FEATURES_SQL),
    (featuring.location_risk_features, featuring.LOCATION_RISK_FEATURES_SQL),
    (featuring.cuisine_features, featuring.CUISINE_FEATURES_SQL),
    (featuring.inspection_pattern_features, featuring.INSPECTION_PATTERN_FEATURES_SQL),
    (featuring.violation_features, featuring.VIOLATION_FEATURES_SQL),
    (reporting.headline_kpis, reporting.HEADLINE_KPIS_SQL),
    (reporting.monthly_trend, reporting.MONTHLY_TREND_SQL),
    (reporting.borough_volume, reporting.BOROUGH_VOLUME_SQL),
    (reporting.borough_fail_rate, reporting.BOROUGH_FAIL_RATE_SQL),
    (reporting.borough_profile, reporting.BOROUGH_PROFILE_SQL),
    (reporting.cuisine_fail_ranking, reporting.CUISINE_FAIL_RANKING_SQL),
    (reporting.cuisine_risk_by_restaurants, reporting.CUISINE_RISK_BY_RESTAURANTS_SQL),
    (reporting.seasonal_fail_rate, reporting.SEASONAL_FAIL_RATE_SQL),
    (reporting.grade_distribution, reporting.GRADE_DISTRIBUTION_SQL),
    (reporting.critical_distribution, reporting.CRITICAL_DISTRIBUTION_SQL),
    (reporting.score_histogram, reporting.SCORE_HISTOGRAM_SQL),
    (reporting.facet_values, reporting.FACET_VALUES_SQL),
    (reporting.faceted_filter, reporting.FACETED_FILTER_SQL),
    (reporting.top_cuisines, reporting.TOP_CUISINES_SQL),
    (reporting.top_violations, reporting.TOP_VIOLATIONS_SQL),
    (reporting.entity_time_sort, reporting.ENTITY_TIME_SORT_SQL),
    (reporting.name_search, reporting.NAME_SEARCH_SQL),
    (reporting.risk_card, reporting.RISK_CARD_SQL),
    (reporting.id_lookup, reporting.ID_LOOKUP_SQL),
    (reporting.valid_coordinates, reporting.VALID_COORDINATES_SQL),
    (reporting.visit_outcomes, reporting.VISIT_OUTCOMES_SQL),
    (evaluation.model_features, evaluation.MODEL_FEATURES_SQL),
    (evaluation.temporal_split, evaluation.TEMPORAL_SPLIT_SQL),
    (evaluation.class_weights, evaluation.CLASS_WEIGHTS_SQL),
    (evaluation.standard_scale, evaluation.STANDARD_SCALE_SQL),
    (evaluation.binary_metrics, evaluation.BINARY_METRICS_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.model_comparison, evaluation.MODEL_COMPARISON_SQL),
    (refresh.api_feed_load, refresh.API_FEED_LOAD_SQL),
    (refresh.inspection_refresh_merge, refresh.INSPECTION_REFRESH_MERGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    oracle.assert_same(job(spark, d), oracle.duck(sql, d))
