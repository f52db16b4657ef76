"""Run-history jobs over the tracking tables."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caskade.operators import history
from caskade.sources.tables import read_table

END_OF_SPAN = datetime.datetime(2026, 7, 1)


def _runs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "training_runs")


def _metrics(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "metric_log")


def run_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run with its headline metrics."""
    return history.runs_table(_runs(spark, tables_dir), _metrics(spark, tables_dir))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's metrics as one map."""
    return history.run_metrics(_metrics(spark, tables_dir))


def latest_production_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed production runs with mean metrics, newest first."""
    return history.latest_production_models(_runs(spark, tables_dir), _metrics(spark, tables_dir))


def latest_production_model(spark: SparkSession, tables_dir: str, model_name: str | None = None) -> DataFrame:
    """Newest completed production run per model name."""
    return history.latest_production_model(_runs(spark, tables_dir), _metrics(spark, tables_dir), model_name)


def recent_task_events(spark: SparkSession, tables_dir: str, as_of: datetime.datetime = END_OF_SPAN,
                       days: int = 7, event_type: str | None = None) -> DataFrame:
    """Recent pipeline events with their notification counts."""
    return history.recent_task_events(read_table(spark, tables_dir, "task_log"),
                                      read_table(spark, tables_dir, "notices"), as_of, days, event_type)


def model_performance_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed runs ranked per model name and metric."""
    return history.model_performance_comparison(_runs(spark, tables_dir), _metrics(spark, tables_dir))


def dataset_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a bad delivery would reach: runs and production models per dataset version."""
    return history.dataset_impact_report(
        read_table(spark, tables_dir, "dataset_registry"), read_table(spark, tables_dir, "lineage_links"),
        _runs(spark, tables_dir), read_table(spark, tables_dir, "model_registry"))


def runs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run list."""
    return run_list(spark, tables_dir)


def latest_run_metrics(spark: SparkSession, tables_dir: str, pattern: str = "%rf%") -> DataFrame:
    """Headline metrics of the newest run matching a name pattern."""
    return history.latest_run_metrics(_runs(spark, tables_dir), _metrics(spark, tables_dir), pattern)


def filter_runs(spark: SparkSession, tables_dir: str, experiments: Sequence[str] | None = None,
                date_from: datetime.date | None = None, date_to: datetime.date | None = None) -> DataFrame:
    """Runs of chosen experiments in an inclusive date range, newest first."""
    return history.filter_runs(run_list(spark, tables_dir), experiments, date_from, date_to)


def performance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² and RMSE of runs over time."""
    return history.performance_trend(run_list(spark, tables_dir))


def recent_runs(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The newest runs, numbered."""
    return history.recent_runs(run_list(spark, tables_dir), n)


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline numbers of the tracking store and the measurement data."""
    return history.overview_kpis(_runs(spark, tables_dir), _metrics(spark, tables_dir),
                                 read_table(spark, tables_dir, "model_registry"),
                                 read_table(spark, tables_dir, "wine_samples"))


def registry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model versions with production metrics."""
    return history.registry_report(read_table(spark, tables_dir, "model_registry"), _runs(spark, tables_dir),
                                   _metrics(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables as views) stating what each history query returns.
LATEST_METRIC_CTE = """
latest_metric AS (
  SELECT run_id, metric_name, arg_max(metric_value, (created_at, metric_id)) AS metric_value
  FROM metric_log GROUP BY run_id, metric_name
)"""

RUN_LIST_SQL = f"""
WITH {LATEST_METRIC_CTE}
SELECT r.run_id, r.dag_id AS experiment_name, r.training_start_time AS start_time,
       r.training_status AS status,
       max(CASE WHEN m.metric_name = 'r2_score' THEN m.metric_value END) AS r2_score,
       max(CASE WHEN m.metric_name = 'rmse' THEN m.metric_value END) AS rmse,
       max(CASE WHEN m.metric_name = 'mae' THEN m.metric_value END) AS mae,
       max(CASE WHEN m.metric_name = 'mse' THEN m.metric_value END) AS mse
FROM training_runs r LEFT JOIN latest_metric m USING (run_id)
GROUP BY ALL
"""

PERFORMANCE_TREND_SQL = f"""
SELECT run_id, start_time, r2_score, rmse FROM ({RUN_LIST_SQL})
WHERE r2_score IS NOT NULL AND rmse IS NOT NULL ORDER BY start_time, run_id
"""

RECENT_RUNS_SQL = f"""
SELECT row_number() OVER (ORDER BY start_time DESC, run_id DESC)::INTEGER AS position, run_id, start_time,
       experiment_name, status, r2_score, rmse
FROM ({RUN_LIST_SQL}) ORDER BY start_time DESC, run_id DESC LIMIT 5
"""

RECENT_TASK_EVENTS_SQL = """
SELECT e.event_id, e.dag_id, e.task_id, e.event_type, e.event_message, e.notification_sent, e.created_at,
       count(n.notification_id) AS notification_count
FROM task_log e LEFT JOIN notices n USING (event_id)
WHERE e.created_at > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY
  AND e.created_at <= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY ALL ORDER BY e.created_at DESC, e.event_id DESC
"""

LATEST_RUN_METRICS_SQL = f"""
SELECT run_id, r.model_name, start_time, r2_score, rmse, mae, mse
FROM ({RUN_LIST_SQL}) l JOIN training_runs r USING (run_id)
WHERE r.model_name LIKE '%rf%'
ORDER BY start_time DESC, run_id DESC LIMIT 1
"""

OVERVIEW_KPIS_SQL = f"""
WITH {LATEST_METRIC_CTE},
newest AS (SELECT run_id FROM training_runs ORDER BY training_start_time DESC, run_id DESC LIMIT 1)
SELECT (SELECT count(*) FROM training_runs) AS total_runs,
       (SELECT metric_value FROM latest_metric JOIN newest USING (run_id) WHERE metric_name = 'r2_score')
         AS latest_r2,
       (SELECT count(*) FROM model_registry WHERE lower(stage) = 'production') AS production_versions,
       (SELECT count(*) FROM wine_samples) AS dataset_rows
"""

REGISTRY_REPORT_SQL = f"""
WITH {LATEST_METRIC_CTE}
SELECT g.model_name, g.version, lower(g.stage) AS stage, g.run_id, g.creation_time,
       CASE WHEN lower(g.stage) = 'production' AND r.run_id IS NOT NULL THEN
         (SELECT metric_value FROM latest_metric l WHERE l.run_id = g.run_id AND metric_name = 'r2_score') END
         AS r2_score,
       CASE WHEN lower(g.stage) = 'production' AND r.run_id IS NOT NULL THEN
         (SELECT metric_value FROM latest_metric l WHERE l.run_id = g.run_id AND metric_name = 'rmse') END AS rmse
FROM model_registry g LEFT JOIN training_runs r USING (run_id)
"""

DATASET_IMPACT_SQL = """
WITH used AS (SELECT d.dataset_name, d.dataset_version, l.run_id, l.created_at, coalesce(lower(l.usage_type) = 'train', false) AS trains
              FROM dataset_registry d JOIN lineage_links l ON l.dataset_id = d.registration_id
              WHERE l.run_id IN (SELECT run_id FROM training_runs)),
serving AS (SELECT run_id, model_name || ':' || version AS model FROM model_registry WHERE lower(stage) = 'production')
SELECT dataset_name, dataset_version, count(DISTINCT used.run_id) AS runs,
       count(DISTINCT used.run_id) FILTER (trains) AS train_runs, max(used.created_at) AS last_used_at,
       coalesce(list_sort(list(DISTINCT model) FILTER (trains AND model IS NOT NULL)), []) AS production_models
FROM (SELECT DISTINCT dataset_name, dataset_version FROM dataset_registry)
LEFT JOIN used USING (dataset_name, dataset_version) LEFT JOIN serving ON serving.run_id = used.run_id
GROUP BY ALL
"""

FILTER_RUNS_SQL = f"SELECT * FROM ({RUN_LIST_SQL}) ORDER BY start_time DESC, run_id"

RUN_METRICS_SQL = f"""
WITH {LATEST_METRIC_CTE}
SELECT run_id, map(list(metric_name), list(metric_value)) AS metrics FROM latest_metric GROUP BY run_id
"""

LATEST_PRODUCTION_MODELS_SQL = """
SELECT r.run_id, r.model_name, r.model_version, r.deployment_stage, r.training_end_time,
       coalesce(avg(m.metric_value) FILTER (m.metric_name = 'r2_score'), 0) AS r2_score,
       coalesce(avg(m.metric_value) FILTER (m.metric_name = 'rmse'), 0) AS rmse,
       coalesce(avg(m.metric_value) FILTER (m.metric_name = 'mae'), 0) AS mae
FROM training_runs r LEFT JOIN metric_log m USING (run_id)
WHERE r.deployment_stage = 'production' AND r.training_status = 'completed'
GROUP BY ALL ORDER BY r.training_end_time DESC NULLS LAST, r.run_id
"""

LATEST_PRODUCTION_MODEL_SQL = f"""
SELECT model_name, run_id, model_version, training_end_time, r2_score, rmse, mae FROM ({LATEST_PRODUCTION_MODELS_SQL})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY training_end_time DESC NULLS LAST, run_id DESC) = 1
"""
