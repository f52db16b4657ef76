"""Each query against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from caskade.plans import history, profiling, promotion, serving, tracking, training
from tests.helpers import assert_same_rows, duck

# (query, reference SQL, key columns, row order matters, columns compared or None for all)
CASES = {
    "deduplicate_samples": (profiling.deduplicate_samples, profiling.DEDUPLICATE_SAMPLES_SQL, ["sample_id"], False, None),
    "quality_distribution": (profiling.quality_distribution, profiling.QUALITY_DISTRIBUTION_SQL,
                             ["sample_group", "quality"], False, None),
    "feature_statistics": (profiling.feature_statistics, profiling.FEATURE_STATISTICS_SQL, ["feature"], False, None),
    "feature_statistics_by_file": (profiling.feature_statistics_by_file, profiling.FEATURE_STATISTICS_BY_FILE_SQL,
                                   ["source_file", "feature"], False, None),
    "dataset_quality_report": (profiling.dataset_quality_report, profiling.DATASET_QUALITY_REPORT_SQL,
                               ["source_file"], False, None),
    "regression_metrics": (serving.regression_metrics, serving.REGRESSION_METRICS_SQL, ["model_name"], False, None),
    "prediction_errors": (serving.prediction_errors, serving.PREDICTION_ERRORS_SQL, ["prediction_id"], False, None),
    "prediction_sample": (serving.prediction_sample, serving.PREDICTION_SAMPLE_SQL, ["prediction_id"], True, None),
    "served_model_error": (serving.served_model_error, serving.SERVED_MODEL_ERROR_SQL, ["model_name", "day"],
                           False, None),
    "prediction_monitoring": (serving.prediction_monitoring, serving.PREDICTION_MONITORING_SQL,
                              ["run_id", "window_start"], False, None),
    "retraining_due": (serving.retraining_due, serving.RETRAINING_DUE_SQL, ["model_name"], False, None),
    "workflow_health": (serving.workflow_health, serving.WORKFLOW_HEALTH_SQL, ["dag_id"], False, None),
    "notification_delivery_summary": (serving.notification_delivery_summary,
                                      serving.NOTIFICATION_DELIVERY_SUMMARY_SQL, ["channel"], False, None),
    "workflow_run_history": (serving.workflow_run_history, serving.WORKFLOW_RUN_HISTORY_SQL, ["dag_id", "dag_run_id"], False, None),
    "curate_samples_job": (profiling.curate_samples_job, profiling.CURATE_SAMPLES_SQL, ["sample_id"], False, None),
    "rollback_models_job": (promotion.rollback_models_job, promotion.ROLLBACK_MODELS_SQL, ["model_name"], False, None),
    "baseline_comparison": (serving.baseline_comparison, serving.BASELINE_COMPARISON_SQL, ["model_name"], False, None),
    "ab_experiment": (serving.ab_experiment, serving.AB_EXPERIMENT_SQL, ["arm"], False, None),
    "standard_scale": (training.standard_scale, training.STANDARD_SCALE_SQL, ["sample_id"], False, None),
    "register_versions": (promotion.register_versions, promotion.REGISTER_VERSIONS_SQL, ["run_id"], False, None),
    "filter_runs": (history.filter_runs, history.FILTER_RUNS_SQL, ["run_id"], True, None),
    "latest_production_models": (history.latest_production_models, history.LATEST_PRODUCTION_MODELS_SQL, ["run_id"], True, None),
    "latest_production_model": (history.latest_production_model, history.LATEST_PRODUCTION_MODEL_SQL, ["model_name"], False, None),
    "upsert_runs": (tracking.upsert_runs, tracking.UPSERT_RUNS_SQL, ["run_id"], False, None),
    "update_run_status": (tracking.update_run_status, tracking.UPDATE_RUN_STATUS_SQL, ["run_id"], False, None),
    "link_lineage": (tracking.link_lineage, tracking.LINK_LINEAGE_SQL, ["lineage_id"], False, None),
    "log_task_events": (tracking.log_task_events, tracking.LOG_TASK_EVENTS_SQL, ["task_run_id"], False, None),
    "notification_outbox": (tracking.notification_outbox, tracking.NOTIFICATION_OUTBOX_SQL,
                            ["event_id", "channel"], False, None),
    "tracking_integrity_report": (tracking.tracking_integrity_report, tracking.TRACKING_INTEGRITY_REPORT_SQL,
                                  ["child"], False, None),
    "runs_table": (history.runs_table, history.RUN_LIST_SQL, ["run_id"], False, None),
    "performance_trend": (history.performance_trend, history.PERFORMANCE_TREND_SQL, ["run_id"], True, None),
    "recent_runs": (history.recent_runs, history.RECENT_RUNS_SQL, ["position"], True, None),
    "recent_task_events": (history.recent_task_events, history.RECENT_TASK_EVENTS_SQL, ["event_id"], True, None),
    "latest_run_metrics": (history.latest_run_metrics, history.LATEST_RUN_METRICS_SQL, ["run_id"], False, None),
    "overview_kpis": (history.overview_kpis, history.OVERVIEW_KPIS_SQL, ["total_runs"], False, None),
    "registry_report": (history.registry_report, history.REGISTRY_REPORT_SQL, ["model_name", "version"], False, None),
    "promotion_gate": (promotion.promotion_gate, promotion.PROMOTION_GATE_SQL, ["model_name"], False, None),
    "model_comparisons": (promotion.model_comparisons, promotion.MODEL_COMPARISONS_SQL,
                          ["model_name", "metric_compared"], False, None),
    "deploy_models_job": (promotion.deploy_models_job, promotion.DEPLOY_MODELS_SQL, ["model_name", "version"], False, None),
    "dataset_impact_report": (history.dataset_impact_report, history.DATASET_IMPACT_SQL,
                              ["dataset_name", "dataset_version"], False, None),
    "stage_transitions": (promotion.stage_transitions, promotion.STAGE_TRANSITIONS_SQL,
                          ["model_name", "version"], False, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_query_matches_sql(spark, medium_dir, name, which):
    import os
    tables = medium_dir if which == "medium" else os.path.join(os.path.dirname(medium_dir), "odd")
    query, sql, keys, ordered, columns = CASES[name]
    actual = query(spark, tables).toPandas()
    expected = duck(tables, sql)
    assert_same_rows(actual, expected, keys, ordered, columns)


def test_register_datasets_folds_first_and_last_calls(spark, medium_dir):
    actual = tracking.register_datasets(spark, medium_dir).toPandas()
    expected = duck(medium_dir, tracking.REGISTER_DATASETS_SQL)
    actual["size_text"] = actual["dataset_size_bytes"].map(lambda v: "null" if v != v or v is None else str(int(v)))
    actual["rows_text"] = actual["row_count"].map(lambda v: "null" if v != v or v is None else str(int(v)))
    actual["hash_text"] = actual["dataset_hash"].map(lambda v: "null" if v is None else v)
    assert_same_rows(actual, expected, ["dataset_name", "dataset_version"],
                     columns=["dataset_id", "dataset_name", "dataset_version", "dataset_path", "size_text",
                              "rows_text", "column_count", "hash_text", "created_at"])


def test_run_metrics_hold_the_latest_values(spark, medium_dir):
    expected = duck(medium_dir, history.RUN_METRICS_SQL)
    assert {r.run_id: r.metrics for r in history.run_metrics(spark, medium_dir).collect()} == dict(
        zip(expected["run_id"], map(dict, expected["metrics"]), strict=True))


def test_runs_of_one_experiment_between_dates(spark, medium_dir):
    first = history.runs_table(spark, medium_dir).orderBy("start_time", "run_id").first()
    day = first.start_time.date()
    chosen = history.filter_runs(spark, medium_dir, [first.experiment_name], day, day).collect()
    expected = duck(medium_dir, f"""SELECT run_id FROM ({history.RUN_LIST_SQL}) WHERE experiment_name = '{first.experiment_name}'
                                    AND start_time::DATE = DATE '{day}' ORDER BY start_time DESC, run_id""")
    assert [r.run_id for r in chosen] == list(expected["run_id"])
