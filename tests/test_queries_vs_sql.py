"""Each job with a reference SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidemark.plans import evaluation as pe
from tidemark.plans import monitoring as pm
from tidemark.plans import pipelines as pp
from tidemark.plans import scoring as ps
from tidemark.plans import stores as pst
from tidemark.plans import streams as pstr

CASES = {
    "normalize_entity_key": (pe.normalize_entity_key, pe.NORMALIZE_ENTITY_KEY_SQL),
    "matured_predictions": (pe.matured_predictions, pe.MATURED_PREDICTIONS_SQL),
    "default_missing_label": (pe.default_missing_label, pe.DEFAULT_MISSING_LABEL_SQL),
    "dedup_ground_truth": (pe.dedup_ground_truth, pe.DEDUP_GROUND_TRUTH_SQL),
    "duplicate_report": (pe.duplicate_report, pe.DUPLICATE_REPORT_SQL),
    "match_ground_truth": (pe.match_ground_truth, pe.MATCH_GROUND_TRUTH_SQL),
    "metric_accuracy": (pe.metric_accuracy, pe.METRIC_ACCURACY_SQL),
    "metric_precision": (pe.metric_precision, pe.METRIC_PRECISION_SQL),
    "metric_recall": (pe.metric_recall, pe.METRIC_RECALL_SQL),
    "metric_f1": (pe.metric_f1, pe.METRIC_F1_SQL),
    "evaluated_model_identity": (pe.evaluated_model_identity, pe.EVALUATED_MODEL_IDENTITY_SQL),
    "baseline_metrics_lookup": (pe.baseline_metrics_lookup, pe.BASELINE_METRICS_LOOKUP_SQL),
    "daily_oos_metrics": (pe.daily_oos_metrics, pe.DAILY_OOS_METRICS_SQL),
    "segment_metrics": (pe.segment_metrics, pe.SEGMENT_METRICS_SQL),
    "label_coverage": (pe.label_coverage, pe.LABEL_COVERAGE_SQL),
    "oos_all_models": (pe.oos_all_models, pe.OOS_ALL_MODELS_SQL),
    "store_key_audit": (pe.store_key_audit, pe.STORE_KEY_AUDIT_SQL),
    "dedup_predictions": (pe.dedup_predictions, pe.DEDUP_PREDICTIONS_SQL),
    "feature_profile": (pm.feature_profile, pm.FEATURE_PROFILE_SQL),
    "feature_stats": (pm.feature_stats, pm.FEATURE_STATS_SQL),
    "skew_categorical": (pm.skew_categorical, pm.SKEW_CATEGORICAL_SQL),
    "skew_numeric": (pm.skew_numeric, pm.SKEW_NUMERIC_SQL),
    "sample_requests": (pm.sample_requests, pm.SAMPLE_REQUESTS_SQL),
    "select_features": (ps.select_features, ps.SELECT_FEATURES_SQL),
    "exclude_fields": (ps.exclude_fields, ps.EXCLUDE_FIELDS_SQL),
    "threshold_label": (ps.threshold_label, ps.THRESHOLD_LABEL_SQL),
    "stamp_predictions": (ps.stamp_predictions, ps.STAMP_PREDICTIONS_SQL),
    "chunked_score": (ps.chunked_score, ps.CHUNKED_SCORE_SQL),
    "model_versions": (ps.model_versions, ps.MODEL_VERSIONS_SQL),
    "promotion_gate": (ps.promotion_gate, ps.PROMOTION_GATE_SQL),
    "resolve_default_model": (ps.resolve_default_model, ps.RESOLVE_DEFAULT_MODEL_SQL),
    "date_window_extract": (ps.date_window_extract, ps.DATE_WINDOW_EXTRACT_SQL),
    "as_of_window_extract": (ps.as_of_window_extract, ps.AS_OF_WINDOW_EXTRACT_SQL),
    "formatted_date_extract": (ps.formatted_date_extract, ps.FORMATTED_DATE_EXTRACT_SQL),
    "validate_entity_keys": (ps.validate_entity_keys, ps.VALIDATE_ENTITY_KEYS_SQL),
    "write_predictions": (pst.write_predictions, pst.WRITE_PREDICTIONS_SQL),
    "backfill_ground_truth": (pst.backfill_ground_truth, pst.BACKFILL_GROUND_TRUTH_SQL),
    "typed_staging_load": (pst.typed_staging_load, pst.TYPED_STAGING_LOAD_SQL),
    "snapshot_scoring_input": (pst.snapshot_scoring_input, pst.SNAPSHOT_SCORING_INPUT_SQL),
    "export_training_data": (pst.export_training_data, pst.EXPORT_TRAINING_DATA_SQL),
    "pairs_parquet_roundtrip": (pst.pairs_parquet_roundtrip, pst.PAIRS_PARQUET_ROUNDTRIP_SQL),
    "evaluate_oos": (pst.evaluate_oos, pst.EVALUATE_OOS_SQL),
    "batch_prediction_run": (pp.batch_prediction_run, pp.BATCH_PREDICTION_RUN_SQL),
    "oos_evaluation_run": (pp.oos_evaluation_run, pp.OOS_EVALUATION_RUN_SQL),
    "stream_dedup_requests": (pstr.stream_dedup_requests, pstr.STREAM_DEDUP_REQUESTS_SQL),
    "stream_request_volume": (pstr.stream_request_volume, pstr.STREAM_REQUEST_VOLUME_SQL),
    "holdout_jsonl_scan": (ps.holdout_jsonl_scan, ps.HOLDOUT_JSONL_SCAN_SQL),
    "evaluate_holdout": (ps.evaluate_holdout, ps.EVALUATE_HOLDOUT_SQL),
    "batch_score": (ps.batch_score, ps.BATCH_SCORE_SQL),
    "stream_score_log": (pstr.stream_score_log, pstr.STREAM_SCORE_LOG_SQL),
    "metric_degradation": (pe.metric_degradation, pe.METRIC_DEGRADATION_SQL),
    "request_skew_by_model": (pm.request_skew_by_model, pm.REQUEST_SKEW_BY_MODEL_SQL),
    "stream_request_histograms": (pstr.stream_request_histograms, pstr.STREAM_REQUEST_HISTOGRAMS_SQL),
    "threshold_anomalies": (pm.threshold_anomalies, pm.THRESHOLD_ANOMALIES_SQL),
    "prediction_drift": (pm.prediction_drift, pm.PREDICTION_DRIFT_SQL),
    "drift_alerts": (pm.drift_alerts, pm.DRIFT_ALERTS_SQL),
    "rerun_partition_replace": (pp.rerun_partition_replace, pp.RERUN_PARTITION_REPLACE_SQL),
    "holdout_gate_and_record": (pp.holdout_gate_and_record, pp.HOLDOUT_GATE_AND_RECORD_SQL),
    "stream_skew_monitor": (pstr.stream_skew_monitor, pstr.STREAM_SKEW_MONITOR_SQL),
    "stream_served_log": (pstr.stream_served_log, pstr.STREAM_SERVED_LOG_SQL),
    "served_score_check": (pstr.served_score_check, pstr.SERVED_SCORE_CHECK_SQL),
    "attribution_skew": (pm.attribution_skew, pm.ATTRIBUTION_SKEW_SQL),
    "request_latency_report": (pm.request_latency_report, pm.REQUEST_LATENCY_REPORT_SQL),
    "truth_arrival_lag": (pm.truth_arrival_lag, pm.TRUTH_ARRIVAL_LAG_SQL),
    "sampled_skew_estimate": (pm.sampled_skew_estimate, pm.SAMPLED_SKEW_ESTIMATE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["match_ground_truth", "daily_oos_metrics", "segment_metrics", "feature_profile", "dedup_predictions"])
def test_job_equals_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)
