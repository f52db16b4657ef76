"""Jobs over the prediction log, scheduler task runs and notifications."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskade.operators import metrics, monitoring
from caskade.session import saved
from caskade.sources.store import open_store
from caskade.sources.tables import read_table

END_OF_SPAN = datetime.datetime(2026, 7, 1)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R², MSE, RMSE, MAE and sample count per served model."""
    return metrics.served_regression_metrics(_log(spark, tables_dir))


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed, absolute and squared error per labelled prediction."""
    return metrics.prediction_errors(_log(spark, tables_dir))


def prediction_sample(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n labelled predictions by id."""
    return metrics.prediction_sample(_log(spark, tables_dir), n)


def baseline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each served model against always predicting the mean."""
    return metrics.baseline_comparison(metrics.served_regression_metrics(_log(spark, tables_dir)))


def served_model_error(spark: SparkSession, tables_dir: str, as_of: datetime.datetime = END_OF_SPAN) -> DataFrame:
    """Daily error per served model with outcomes known at ``as_of``."""
    return metrics.served_model_error(_log(spark, tables_dir), as_of)


def prediction_monitoring(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Hourly serving health per run; appended to the store's model_monitoring table."""
    out = monitoring.prediction_monitoring(_log(spark, tables_dir))
    return open_store(spark, store).append_new("model_monitoring", out, ["run_id", "window_start"])


def ab_experiment(spark: SparkSession, tables_dir: str, control: str = "quality_rf",
                  treatment: str = "quality_gb", start: datetime.datetime = datetime.datetime(2026, 3, 1),
                  days: int = 7, store: str | None = None) -> DataFrame:
    """Seven-day control/treatment comparison; the result is recorded."""
    out = saved(monitoring.ab_experiment(_log(spark, tables_dir), control, treatment, start, days), "arms")
    name = f"{control}_vs_{treatment}_{start:%Y%m%d}"
    record = out.groupBy().agg(
        F.to_json(F.collect_list(F.struct(*out.columns))).alias("results"),
        F.first("winner").alias("winner")).select(
        F.lit(name).alias("experiment_name"), F.lit(control).alias("control_model"),
        F.lit(treatment).alias("treatment_model"), F.lit(start).alias("start_date"),
        F.lit(start + datetime.timedelta(days=days)).alias("end_date"),
        F.lit("completed").alias("status"), "winner", "results")
    open_store(spark, store).append_new("ab_experiments", record, ["experiment_name"])
    return out


def retraining_due(spark: SparkSession, tables_dir: str, as_of: datetime.datetime = END_OF_SPAN,
                   force: bool = False) -> DataFrame:
    """Whether each model name needs training."""
    return monitoring.retraining_due(read_table(spark, tables_dir, "training_runs"), as_of, force)


def workflow_health(spark: SparkSession, tables_dir: str,
                    as_of: datetime.datetime = datetime.datetime(2026, 6, 29, 12)) -> DataFrame:
    """Per-workflow health over the hour before ``as_of``."""
    return monitoring.workflow_health(read_table(spark, tables_dir, "task_runs"), as_of)


def workflow_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome, duration and failed tasks of every workflow run."""
    return monitoring.workflow_run_history(read_table(spark, tables_dir, "task_runs"))


def notification_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery outcomes per notification channel."""
    return monitoring.notification_delivery_summary(read_table(spark, tables_dir, "notices"))


# Reference SQL (DuckDB dialect, tables as views) stating what the serving queries return.
LABELLED_CTE = """
labelled AS (
  SELECT DISTINCT ON (prediction_id) * FROM prediction_log
  WHERE status = 'ok' AND predicted_quality IS NOT NULL AND actual_quality IS NOT NULL
)"""

REGRESSION_METRICS_SQL = f"""
WITH {LABELLED_CTE}
SELECT model_name,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(actual_quality) = 0 THEN CASE WHEN avg(power(actual_quality - predicted_quality, 2)) = 0
                                                       THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg(power(actual_quality - predicted_quality, 2)) / var_pop(actual_quality) END AS r2_score,
       avg(power(actual_quality - predicted_quality, 2)) AS mse,
       sqrt(avg(power(actual_quality - predicted_quality, 2))) AS rmse,
       avg(abs(actual_quality - predicted_quality)) AS mae, count(*) AS test_samples
FROM labelled GROUP BY model_name
"""

BASELINE_COMPARISON_SQL = f"""
SELECT model_name, r2_score, 0.0::DOUBLE AS baseline_r2, r2_score AS improvement,
       coalesce(r2_score > 0, false) AS better_than_baseline
FROM ({REGRESSION_METRICS_SQL})
"""

AB_EXPERIMENT_SQL = f"""
WITH {LABELLED_CTE},
p AS (SELECT CASE model_name WHEN 'quality_rf' THEN 'control' ELSE 'treatment' END AS arm, *,
             power(actual_quality - predicted_quality, 2) AS squared
      FROM labelled WHERE model_name IN ('quality_rf', 'quality_gb')
        AND predicted_at >= TIMESTAMP '2026-03-01' AND predicted_at < TIMESTAMP '2026-03-08'),
arms AS (SELECT arm, model_name, count(DISTINCT unit_id) AS units, count(*) AS n, avg(squared) AS mse,
                CASE WHEN count(*) < 2 THEN NULL WHEN var_pop(actual_quality) = 0 THEN (avg(squared) = 0)::INT
                     ELSE 1 - avg(squared) / var_pop(actual_quality) END AS r2, var_pop(squared) AS spread
         FROM p GROUP BY ALL),
test AS (SELECT max(mse) FILTER (arm = 'control') - max(mse) FILTER (arm = 'treatment') AS gap, sqrt(sum(spread / n)) AS error
         FROM arms)
SELECT arm, model_name, units, n, mse, r2, gap / nullif(error, 0) AS z,
       CASE WHEN abs(gap / nullif(error, 0)) >= 1.96 THEN CASE WHEN gap < 0 THEN 'control' ELSE 'treatment' END
            ELSE 'inconclusive' END AS winner
FROM arms, test
"""

PREDICTION_ERRORS_SQL = f"""
WITH {LABELLED_CTE}
SELECT prediction_id, actual_quality::DOUBLE AS actual, predicted_quality AS predicted,
       actual_quality - predicted_quality AS error, abs(actual_quality - predicted_quality) AS absolute_error,
       power(actual_quality - predicted_quality, 2) AS squared_error
FROM labelled
"""

PREDICTION_SAMPLE_SQL = f"""
SELECT prediction_id, actual, predicted, absolute_error FROM ({PREDICTION_ERRORS_SQL})
ORDER BY prediction_id LIMIT 5
"""

SERVED_MODEL_ERROR_SQL = """
WITH ok AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log WHERE status = 'ok'),
t AS (SELECT *, predicted_quality IS NOT NULL AND actual_quality IS NOT NULL
               AND actual_at <= TIMESTAMP '2026-07-01 00:00:00' AS lab FROM ok)
SELECT model_name, predicted_at::DATE AS day, count(*) FILTER (WHERE lab) AS n,
       avg(abs(actual_quality - predicted_quality)) FILTER (WHERE lab) AS mae,
       sqrt(avg(power(actual_quality - predicted_quality, 2)) FILTER (WHERE lab)) AS rmse,
       avg(predicted_quality) FILTER (WHERE lab) AS mean_predicted,
       avg(actual_quality) FILTER (WHERE lab) AS mean_actual,
       count(*) FILTER (WHERE lab) / count(*) AS labelled_share
FROM t GROUP BY ALL
"""

PREDICTION_MONITORING_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
SELECT run_id, date_trunc('hour', predicted_at) AS window_start, count(*) AS prediction_count,
       avg(latency_ms) AS avg_latency_ms, count(*) FILTER (WHERE status <> 'ok') AS error_count,
       avg(abs(actual_quality - predicted_quality)) FILTER (WHERE status = 'ok') AS mae,
       sqrt(avg(power(actual_quality - predicted_quality, 2)) FILTER (WHERE status = 'ok')) AS rmse
FROM p GROUP BY ALL
"""

RETRAINING_DUE_SQL = """
SELECT model_name, max(training_end_time) FILTER (WHERE training_status = 'completed') AS last_end_time,
       last_end_time IS NULL OR TIMESTAMP '2026-07-01 00:00:00' - last_end_time >= INTERVAL 6 HOUR AS due,
       CASE WHEN last_end_time IS NULL THEN 'no_run'
            WHEN TIMESTAMP '2026-07-01 00:00:00' - last_end_time >= INTERVAL 6 HOUR THEN 'stale'
            ELSE 'fresh' END AS reason
FROM training_runs GROUP BY model_name
"""

WORKFLOW_HEALTH_SQL = """
SELECT dag_id, count(*) AS runs, count(*) FILTER (WHERE state = 'success') / count(*) AS success_rate,
       avg((epoch_us(end_date) - epoch_us(start_date)) / 1e6) AS mean_duration_seconds,
       count(*) FILTER (WHERE state IN ('failed', 'upstream_failed')) AS failed,
       count(*) FILTER (WHERE state IN ('running', 'up_for_retry')) AS pending
FROM task_runs
WHERE start_date > TIMESTAMP '2026-06-29 12:00:00' - INTERVAL 1 HOUR AND start_date <= TIMESTAMP '2026-06-29 12:00:00'
GROUP BY dag_id
"""

WORKFLOW_RUN_HISTORY_SQL = """
WITH task AS (
  SELECT dag_id, dag_run_id, task_id, count(*) AS attempts, min(start_date) AS s, max(end_date) AS e,
         (SELECT state FROM task_runs l WHERE (l.dag_id, l.dag_run_id, l.task_id) = (t.dag_id, t.dag_run_id, t.task_id)
          ORDER BY try_number DESC, task_run_id DESC LIMIT 1) AS outcome
  FROM task_runs t GROUP BY dag_id, dag_run_id, task_id),
run AS (
  SELECT dag_id, dag_run_id, count(*) AS tasks, sum(attempts)::BIGINT AS attempts,
         CASE WHEN bool_or(outcome IS NULL OR outcome IN ('running', 'queued', 'up_for_retry')) THEN 'running'
              WHEN bool_or(outcome IN ('failed', 'upstream_failed')) THEN 'failed' ELSE 'success' END AS state,
         min(s) AS started_at, max(e) AS last_end,
         coalesce(list(task_id ORDER BY task_id) FILTER (outcome = 'failed'), []) AS failed_tasks
  FROM task GROUP BY dag_id, dag_run_id)
SELECT dag_id, dag_run_id, tasks, attempts, state, started_at, CASE WHEN state <> 'running' THEN last_end END AS ended_at,
       CASE WHEN state <> 'running' THEN date_diff('microsecond', started_at, last_end) / 1e6 END AS duration_seconds, failed_tasks
FROM run
"""

NOTIFICATION_DELIVERY_SUMMARY_SQL = """
SELECT channel, count(*) AS total, count(*) FILTER (WHERE status = 'sent') AS sent,
       count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'pending') AS pending,
       CASE WHEN count(*) FILTER (WHERE status IN ('sent', 'failed')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE status = 'failed') / count(*) FILTER (WHERE status IN ('sent', 'failed'))
       END AS failure_rate,
       avg(retry_count) AS mean_retry_count,
       quantile_cont((epoch_us(sent_at) - epoch_us(created_at)) / 1e6, 0.5) FILTER (WHERE status = 'sent' AND sent_at IS NOT NULL)
         AS median_seconds_to_send
FROM notices GROUP BY channel
"""
