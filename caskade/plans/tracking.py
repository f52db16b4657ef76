"""Tracking-store jobs: apply calls, explode metrics and parameters, lineage, events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskade.operators import tracking
from caskade.session import saved
from caskade.sources.store import open_store, batch_id
from caskade.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def upsert_runs(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Run table after the batch's creation calls; written as a new snapshot."""
    updates, ts = _t(spark, tables_dir, "run_updates"), open_store(spark, store)
    runs = ts.current("model_runs", _t(spark, tables_dir, "training_runs"), ["run_id"])
    return ts.write_snapshot("model_runs", tracking.upsert_runs(runs, updates), "upsert-" + batch_id(updates, "update_id"))


def update_run_status(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Run table after the batch's status updates; written as a new snapshot."""
    updates, ts = _t(spark, tables_dir, "run_updates"), open_store(spark, store)
    runs = ts.current("model_runs", _t(spark, tables_dir, "training_runs"), ["run_id"])
    return ts.write_snapshot("model_runs", tracking.update_run_status(runs, updates), "status-" + batch_id(updates, "update_id"))


def log_metrics(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Numeric metrics reported with status updates, one row each."""
    out = tracking.log_metrics(_t(spark, tables_dir, "run_updates"))
    return open_store(spark, store).append_new("model_metrics", out, ["update_id", "metric_name"])


def log_parameters(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Parameters reported with status updates, one row each, values as text."""
    out = tracking.log_parameters(_t(spark, tables_dir, "run_updates"))
    return open_store(spark, store).append_new("model_parameters", out, ["update_id", "param_name"])


def register_datasets(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Dataset table folded from registration calls."""
    calls = _t(spark, tables_dir, "dataset_registry")
    out = tracking.register_datasets(calls)
    return open_store(spark, store).write_snapshot("dataset_versions", out, batch_id(calls, "registration_id"))


def link_lineage(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Lineage links tagged linked or orphan; linked ones appended, orphans reported."""
    out = saved(tracking.link_lineage(_t(spark, tables_dir, "lineage_links"), _t(spark, tables_dir, "training_runs"),
                                      _t(spark, tables_dir, "dataset_registry")), "lineage")
    ts = open_store(spark, store)
    ts.append_new("data_lineage", out.filter(F.col("status") == "linked").drop("status"), ["lineage_id"])
    ts.append_new("orphan_lineage", out.filter(F.col("status") != "linked"), ["lineage_id"])
    return out


def log_task_events(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Task outcomes turned into pipeline events."""
    out = tracking.log_task_events(_t(spark, tables_dir, "task_runs"))
    return open_store(spark, store).append_new("pipeline_events", out, ["task_run_id"])


def notification_outbox(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Pending notifications per routed, enabled channel."""
    out = tracking.notification_outbox(_t(spark, tables_dir, "task_log"))
    return open_store(spark, store).append_new("notification_history", out, ["event_id", "channel"])


def apply_tracking_calls(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Apply creations and updates together; also append metrics and parameters idempotently."""
    updates = _t(spark, tables_dir, "run_updates")
    ts = open_store(spark, store)
    runs, effective, ignored = tracking.apply_tracking_calls(
        ts.current("model_runs", _t(spark, tables_dir, "training_runs"), ["run_id"]), updates)
    effective = saved(effective, "effective-calls")
    runs = ts.write_snapshot("model_runs", runs, "calls-" + batch_id(updates, "update_id"))
    ts.append_new("model_metrics", tracking.log_metrics(effective), ["update_id", "metric_name"])
    ts.append_new("model_parameters", tracking.log_parameters(effective), ["update_id", "param_name"])
    ts.append_new("ignored_calls", ignored, ["update_id"])
    return runs


def tracking_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References in the tracking tables that point at rows which do not exist."""
    def t(name: str) -> DataFrame:
        return _t(spark, tables_dir, name)

    runs = t("training_runs").select("run_id")
    updates = t("run_updates")
    created = runs.unionByName(updates.filter(F.col("call") == "create_run").select("run_id"))
    checks = [
        tracking.reference_check(t("metric_log"), "run_id", runs, "metric_log.run_id", "training_runs.run_id"),
        tracking.reference_check(t("lineage_links"), "run_id", runs, "lineage_links.run_id", "training_runs.run_id"),
        tracking.reference_check(t("lineage_links"), "dataset_id", t("dataset_registry").select("registration_id"),
                                 "lineage_links.dataset_id", "dataset_registry.registration_id"),
        tracking.reference_check(t("model_registry"), "run_id", runs, "model_registry.run_id", "training_runs.run_id"),
        tracking.reference_check(t("prediction_log"), "run_id", runs, "prediction_log.run_id", "training_runs.run_id"),
        tracking.reference_check(t("notices"), "event_id", t("task_log").select("event_id"), "notices.event_id",
                                 "task_log.event_id"),
        tracking.reference_check(updates.filter(F.col("call") == "update_status"), "run_id", created,
                                 "run_updates.run_id", "training_runs.run_id|run_updates.run_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB dialect, tables as views) stating what the tracking queries return.
UPSERT_RUNS_SQL = """
WITH c AS (SELECT * FROM run_updates WHERE call = 'create_run'),
first AS (SELECT run_id, arg_min(c, (called_at, update_id)) AS f, max(called_at) AS last_at FROM c GROUP BY run_id)
SELECT r.run_id, r.dag_id, r.task_id, r.execution_date, r.model_name, r.model_version, r.model_type, r.framework,
       CASE WHEN first.run_id IS NULL THEN r.training_status ELSE 'started' END AS training_status,
       r.training_duration_seconds, r.training_start_time, r.training_end_time, r.deployed, r.deployment_stage,
       r.created_at, coalesce(first.last_at, r.updated_at) AS updated_at
FROM training_runs r LEFT JOIN first USING (run_id)
UNION ALL
SELECT run_id, f.dag_id, f.task_id, f.execution_date, f.model_name, f.model_version, f.model_type, f.framework,
       'started', NULL, f.called_at, NULL, false, NULL, f.called_at, last_at
FROM first WHERE run_id NOT IN (SELECT run_id FROM training_runs)
"""

UPDATE_RUN_STATUS_SQL = """
WITH u AS (SELECT * FROM run_updates WHERE call = 'update_status'),
f AS (SELECT run_id, arg_max(u, (called_at, update_id)) AS l,
             arg_max(training_duration_seconds, (called_at, update_id))
               FILTER (WHERE training_duration_seconds IS NOT NULL) AS dur,
             arg_max(deployment_stage, (called_at, update_id)) FILTER (WHERE deployment_stage IS NOT NULL) AS stg
      FROM u GROUP BY run_id)
SELECT r.run_id, r.dag_id, r.task_id, r.execution_date, r.model_name, r.model_version, r.model_type, r.framework,
       CASE WHEN f.run_id IS NULL THEN r.training_status ELSE f.l.status END AS training_status,
       coalesce(f.dur, r.training_duration_seconds) AS training_duration_seconds, r.training_start_time,
       CASE WHEN f.run_id IS NULL THEN r.training_end_time
            WHEN f.l.status = 'completed' THEN f.l.called_at END AS training_end_time,
       CASE WHEN f.run_id IS NULL THEN r.deployed ELSE coalesce(f.l.deployed, false) END AS deployed,
       coalesce(f.stg, r.deployment_stage) AS deployment_stage, r.created_at,
       CASE WHEN f.run_id IS NULL THEN r.updated_at ELSE f.l.called_at END AS updated_at
FROM training_runs r LEFT JOIN f USING (run_id)
"""

REGISTER_DATASETS_SQL = """
SELECT arg_min(registration_id, (registered_at, registration_id)) AS dataset_id, dataset_name, dataset_version,
       arg_max(dataset_path, (registered_at, registration_id)) AS dataset_path,
       arg_max(coalesce(dataset_size_bytes::VARCHAR, 'null'), (registered_at, registration_id)) AS size_text,
       arg_min(coalesce(row_count::VARCHAR, 'null'), (registered_at, registration_id)) AS rows_text,
       arg_min(column_count, (registered_at, registration_id)) AS column_count,
       arg_min(coalesce(dataset_hash, 'null'), (registered_at, registration_id)) AS hash_text,
       min(registered_at) AS created_at
FROM dataset_registry GROUP BY dataset_name, dataset_version
"""

LINK_LINEAGE_SQL = """
SELECT l.lineage_id, l.run_id, l.dataset_id, l.usage_type, l.created_at,
       CASE WHEN r.run_id IS NOT NULL AND d.registration_id IS NOT NULL THEN 'linked'
            WHEN d.registration_id IS NOT NULL THEN 'orphan_run'
            WHEN r.run_id IS NOT NULL THEN 'orphan_dataset' ELSE 'orphan_both' END AS status
FROM lineage_links l
LEFT JOIN (SELECT DISTINCT run_id FROM training_runs) r USING (run_id)
LEFT JOIN (SELECT DISTINCT registration_id FROM dataset_registry) d ON l.dataset_id = d.registration_id
"""

LOG_TASK_EVENTS_SQL = """
SELECT task_run_id, dag_id, dag_run_id, task_id,
       CASE state WHEN 'success' THEN 'info' WHEN 'up_for_retry' THEN 'warning' ELSE 'error' END AS event_type,
       CASE state WHEN 'success' THEN 'Task ' || task_id || ' completed successfully'
                  WHEN 'up_for_retry' THEN 'Task ' || task_id || ' retry attempt ' || try_number
                  ELSE 'Task ' || task_id || ' failed' END AS event_message,
       coalesce(end_date, start_date) AS created_at
FROM task_runs WHERE state IN ('success', 'up_for_retry', 'failed')
"""

NOTIFICATION_OUTBOX_SQL = """
WITH r AS (
  SELECT event_id, event_message, created_at, unnest(CASE
    WHEN lower(event_type) IN ('error', 'critical') THEN ['email', 'slack']
    WHEN lower(event_type) = 'warning' THEN ['slack']
    WHEN lower(event_type) = 'info' AND task_id IN ('train_model', 'deploy_to_production', 'update_model_registry')
      THEN ['slack']
    ELSE []::VARCHAR[] END) AS channel
  FROM task_log)
SELECT event_id, channel, CASE channel WHEN 'email' THEN 'ml-team@example.org' ELSE 'default' END AS recipient,
       CASE WHEN strpos(event_message, ': ') > 0 THEN event_message[1:strpos(event_message, ': ') - 1]
            ELSE event_message END AS subject,
       event_message AS message, 'pending' AS status, 0 AS retry_count, NULL::TIMESTAMP AS sent_at, created_at
FROM r
"""

_CHECK = """SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows, count(DISTINCT c.k) FILTER (WHERE p.k IS NULL) AS orphan_keys
FROM (SELECT {ccol} AS k FROM {ctab} WHERE {ccol} IS NOT NULL {cfilter}) c
LEFT JOIN (SELECT DISTINCT k FROM ({parents})) p USING (k)"""

TRACKING_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join([
    _CHECK.format(child="metric_log.run_id", parent="training_runs.run_id", ccol="run_id", ctab="metric_log",
                  cfilter="", parents="SELECT run_id AS k FROM training_runs"),
    _CHECK.format(child="lineage_links.run_id", parent="training_runs.run_id", ccol="run_id", ctab="lineage_links",
                  cfilter="", parents="SELECT run_id AS k FROM training_runs"),
    _CHECK.format(child="lineage_links.dataset_id", parent="dataset_registry.registration_id", ccol="dataset_id",
                  ctab="lineage_links", cfilter="", parents="SELECT registration_id AS k FROM dataset_registry"),
    _CHECK.format(child="model_registry.run_id", parent="training_runs.run_id", ccol="run_id",
                  ctab="model_registry", cfilter="", parents="SELECT run_id AS k FROM training_runs"),
    _CHECK.format(child="prediction_log.run_id", parent="training_runs.run_id", ccol="run_id",
                  ctab="prediction_log", cfilter="", parents="SELECT run_id AS k FROM training_runs"),
    _CHECK.format(child="notices.event_id", parent="task_log.event_id", ccol="event_id", ctab="notices",
                  cfilter="", parents="SELECT event_id AS k FROM task_log"),
    _CHECK.format(child="run_updates.run_id", parent="training_runs.run_id|run_updates.run_id", ccol="run_id",
                  ctab="run_updates", cfilter="AND call = 'update_status'",
                  parents="SELECT run_id AS k FROM training_runs UNION ALL "
                          "SELECT run_id FROM run_updates WHERE call = 'create_run'"),
])
