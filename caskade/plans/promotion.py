"""Registry jobs: register versions, gate promotions, compare with champions, move stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskade.operators import promotion
from caskade.session import saved
from caskade.sources.store import open_store
from caskade.sources.tables import read_table

# What names a row of the registry.
_VERSION = ["model_name", "version"]


def register_versions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Next registry versions for newly completed runs; the store's registry gets them as a new snapshot."""
    ts = open_store(spark, store)
    registry = ts.current("model_registry", read_table(spark, tables_dir, "model_registry"), _VERSION)
    runs = ts.current("model_runs", read_table(spark, tables_dir, "training_runs"), ["run_id"])
    out = saved(promotion.register_versions(read_table(spark, tables_dir, "run_updates"), runs, registry), "versions")
    ts.write_snapshot("model_registry", registry.unionByName(out, allowMissingColumns=True))
    return out


def promotion_gate(spark: SparkSession, tables_dir: str, policy: str = "strict") -> DataFrame:
    """Promote-or-keep decision per model name."""
    return promotion.promotion_gate(read_table(spark, tables_dir, "training_runs"),
                                    read_table(spark, tables_dir, "metric_log"),
                                    read_table(spark, tables_dir, "model_registry"), policy)


def model_comparisons(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Challenger against champion per metric; appended to the comparison table."""
    out = promotion.model_comparisons(read_table(spark, tables_dir, "training_runs"),
                                      read_table(spark, tables_dir, "metric_log"),
                                      read_table(spark, tables_dir, "model_registry"))
    return open_store(spark, store).append_new("model_comparisons", out,
                                               ["new_run_id", "baseline_run_id", "metric_compared"])


def stage_transitions(spark: SparkSession, tables_dir: str, mode: str = "direct",
                      store: str | None = None) -> DataFrame:
    """Stage changes under ``mode``; the updated registry is written as a snapshot."""
    ts = open_store(spark, store)
    registry = ts.current("model_registry", read_table(spark, tables_dir, "model_registry"), _VERSION)
    moves = saved(promotion.stage_transitions(registry, mode), "moves")
    ts.write_snapshot("model_registry", promotion.apply_stage_transitions(registry, moves))
    return moves


def deploy_models_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Register completed runs, put each name's newest run into production if it beats the champion, and announce it.

    Returns the whole new registry. The store receives it, the comparisons of
    challengers with champions, the run table with deployed runs marked, and
    one notification per model name.
    """
    target = open_store(spark, store)
    runs = target.current("model_runs", read_table(spark, tables_dir, "training_runs"), ["run_id"])
    metrics, recorded = read_table(spark, tables_dir, "metric_log"), target.read("model_metrics")
    if recorded is not None:
        metrics = metrics.unionByName(recorded.select("run_id", "metric_name", "metric_value", "metric_type", "created_at"),
                                      allowMissingColumns=True)
    stored = target.current("model_registry", read_table(spark, tables_dir, "model_registry"), _VERSION)
    registry = saved(promotion.register_completed_runs(runs, stored), "registered")
    decisions = saved(promotion.promotion_gate(runs, metrics, registry, "strict"), "decisions")
    deployed = target.write_snapshot("model_registry", promotion.deploy_promoted(registry, decisions))
    target.append_new("model_comparisons", promotion.model_comparisons(runs, metrics, registry),
                      ["new_run_id", "baseline_run_id", "metric_compared"])
    promoted = decisions.filter("promote").select(F.col("challenger_run_id").alias("run_id"), F.lit(True).alias("promoted"))
    marked = runs.join(promoted, "run_id", "left").withColumns({
        "deployed": F.coalesce("promoted", "deployed"),
        "deployment_stage": F.when(F.col("promoted"), "production").otherwise(F.col("deployment_stage"))})
    target.write_snapshot("model_runs", marked.select(*runs.columns))
    target.append_new("deployment_notices", promotion.deployment_notices(decisions), ["model_name", "run_id", "subject"])
    return deployed


def rollback_models_job(spark: SparkSession, tables_dir: str, store: str | None = None, min_predictions: int = 1) -> DataFrame:
    """Put earlier versions back into production where the current one does worse live, and announce it.

    Returns the comparison for each name in production. The store receives the
    new registry, the run table with restored and replaced runs marked, and
    one notification per model rolled back, all at once.
    """
    target = open_store(spark, store)
    registry = target.current("model_registry", read_table(spark, tables_dir, "model_registry"), _VERSION)
    runs = target.current("model_runs", read_table(spark, tables_dir, "training_runs"), ["run_id"])
    decisions = saved(promotion.rollback_decisions(registry, read_table(spark, tables_dir, "prediction_log"), min_predictions),
                      "rollbacks")
    moved, changed = promotion.roll_back(registry, decisions)
    restored = F.col("restored")
    marked = runs.join(changed, "run_id", "left").withColumns({
        "deployed": F.coalesce(restored, "deployed"),
        "deployment_stage": F.when(restored, "production").when(~restored, "archived").otherwise(F.col("deployment_stage"))})
    with target.job() as job:
        job.write_snapshot("model_registry", moved)
        job.write_snapshot("model_runs", marked.select(*runs.columns))
        job.append("deployment_notices", promotion.rollback_notices(decisions))
    return decisions.drop("current_run", "fallback_run")


# Reference SQL (DuckDB dialect, tables as views) stating what the registry queries return.
_PAIR_CTE = """
latest AS (SELECT run_id, metric_name, arg_max(metric_value, (created_at, metric_id)) AS v
           FROM metric_log GROUP BY ALL),
chal AS (SELECT model_name, arg_max(run_id, (training_end_time IS NOT NULL, training_end_time, run_id)) AS c
         FROM training_runs WHERE training_status = 'completed' GROUP BY model_name),
champ AS (SELECT model_name, arg_max(run_id, version) AS b FROM model_registry
          WHERE lower(stage) = 'production' GROUP BY model_name)"""

PROMOTION_GATE_SQL = f"""
WITH {_PAIR_CTE},
p AS (
  SELECT chal.model_name, c AS challenger_run_id, b AS champion_run_id,
         (SELECT v FROM latest WHERE run_id = c AND metric_name = 'r2_score') AS challenger_r2,
         (SELECT v FROM latest WHERE run_id = b AND metric_name = 'r2_score') AS champion_r2,
         (SELECT v FROM latest WHERE run_id = c AND metric_name = 'rmse') AS challenger_rmse,
         (SELECT v FROM latest WHERE run_id = b AND metric_name = 'rmse') AS champion_rmse
  FROM chal LEFT JOIN champ USING (model_name))
SELECT *,
  CASE WHEN challenger_r2 IS NULL OR challenger_rmse IS NULL THEN false
       WHEN champion_run_id IS NULL THEN true
       ELSE challenger_r2 >= coalesce(champion_r2, 0) AND challenger_rmse <= coalesce(champion_rmse, 'inf'::DOUBLE)
  END AS promote,
  CASE WHEN challenger_r2 IS NULL OR challenger_rmse IS NULL THEN 'error'
       WHEN champion_run_id IS NULL THEN 'promote'
       WHEN challenger_r2 >= coalesce(champion_r2, 0) AND challenger_rmse <= coalesce(champion_rmse, 'inf'::DOUBLE)
         THEN 'promote' ELSE 'keep' END AS decision
FROM p
"""

MODEL_COMPARISONS_SQL = f"""
WITH {_PAIR_CTE},
pair AS (SELECT model_name, c, b FROM chal JOIN champ USING (model_name)),
names AS (SELECT model_name, c, b, metric_name FROM pair JOIN latest ON latest.run_id = pair.c
          UNION SELECT model_name, c, b, metric_name FROM pair JOIN latest ON latest.run_id = pair.b)
SELECT model_name, c AS new_run_id, b AS baseline_run_id, names.metric_name AS metric_compared,
       coalesce(ln.v, 0) AS new_metric_value, coalesce(lb.v, 0) AS baseline_metric_value,
       CASE WHEN (names.metric_name IN ('rmse', 'mse', 'mae') AND coalesce(ln.v, 0) <= coalesce(lb.v, 0))
              OR (names.metric_name NOT IN ('rmse', 'mse', 'mae') AND coalesce(ln.v, 0) >= coalesce(lb.v, 0))
            THEN 'better' ELSE 'worse' END AS comparison_result,
       CASE WHEN coalesce(lb.v, 0) = 0 THEN NULL
            ELSE (coalesce(ln.v, 0) - lb.v) / lb.v * 100 END AS improvement_percentage
FROM names LEFT JOIN latest ln ON ln.run_id = c AND ln.metric_name = names.metric_name
LEFT JOIN latest lb ON lb.run_id = b AND lb.metric_name = names.metric_name
"""

STAGE_TRANSITIONS_SQL = """
WITH reg AS (SELECT DISTINCT model_name, version, lower(stage) AS stage FROM model_registry),
t AS (SELECT *, max(version) OVER (PARTITION BY model_name) AS top FROM reg)
SELECT model_name, version, stage AS old_stage,
       CASE WHEN version = top THEN 'production' WHEN stage = 'production' THEN 'archived' ELSE stage END
         AS new_stage
FROM t WHERE new_stage <> old_stage
"""

DEPLOY_MODELS_SQL = """
WITH stored AS (SELECT DISTINCT ON (model_name, version) * FROM model_registry),
fresh AS (SELECT model_name, run_id, training_end_time AS creation_time,
                 row_number() OVER (PARTITION BY model_name ORDER BY training_end_time NULLS FIRST, run_id) AS n
          FROM training_runs t WHERE training_status = 'completed' AND NOT EXISTS
            (SELECT 1 FROM model_registry m WHERE m.model_name = t.model_name AND m.run_id = t.run_id)),
registry AS (
  SELECT model_name, version, stage, run_id, creation_time, description FROM stored
  UNION ALL
  SELECT model_name, (n + coalesce((SELECT max(version) FROM stored s WHERE s.model_name = fresh.model_name), 0))::INT,
         'None', run_id, creation_time, NULL FROM fresh),
latest AS (SELECT run_id, metric_name, arg_max(metric_value, (created_at, metric_id)) AS v FROM metric_log GROUP BY ALL),
wide AS (SELECT run_id, max(v) FILTER (metric_name = 'r2_score') AS r2, max(v) FILTER (metric_name = 'rmse') AS rmse
         FROM latest GROUP BY run_id),
newest AS (SELECT model_name, arg_max(run_id, (training_end_time IS NOT NULL, training_end_time, run_id)) AS run_id
           FROM training_runs WHERE training_status = 'completed' GROUP BY model_name),
champion AS (SELECT model_name, arg_max(run_id, version) AS run_id FROM registry WHERE lower(stage) = 'production' GROUP BY model_name),
promoted AS (
  SELECT n.model_name, n.run_id FROM newest n JOIN wide a ON a.run_id = n.run_id
  LEFT JOIN champion c ON c.model_name = n.model_name LEFT JOIN wide b ON b.run_id = c.run_id
  WHERE a.r2 IS NOT NULL AND a.rmse IS NOT NULL
    AND (c.run_id IS NULL OR (a.r2 >= coalesce(b.r2, 0) AND a.rmse <= coalesce(b.rmse, 'inf'::DOUBLE)))),
winner AS (SELECT model_name, max(version) AS top FROM registry JOIN promoted USING (model_name, run_id) GROUP BY model_name)
SELECT model_name, version,
       CASE WHEN version = top THEN 'Production' WHEN top IS NOT NULL AND lower(stage) = 'production' THEN 'Archived'
            ELSE stage END AS stage, run_id, creation_time, description
FROM registry LEFT JOIN winner USING (model_name)
"""

ROLLBACK_MODELS_SQL = """
WITH reg AS (SELECT DISTINCT model_name, version, run_id, lower(stage) AS stage FROM model_registry),
cur AS (SELECT model_name, max(version) AS current_version, arg_max(run_id, version) AS c FROM reg
        WHERE stage = 'production' GROUP BY model_name),
back AS (SELECT model_name, max(version) AS fallback_version, arg_max(run_id, version) AS f FROM reg JOIN cur USING (model_name)
         WHERE stage = 'archived' AND version < current_version GROUP BY model_name),
live AS (SELECT run_id, count(*) AS n, sqrt(avg((actual_quality - predicted_quality) ** 2)) AS rmse
         FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log WHERE status = 'ok' AND actual_quality IS NOT NULL
               AND predicted_quality IS NOT NULL AND NOT isnan(predicted_quality)) GROUP BY run_id)
SELECT model_name, current_version, fallback_version, coalesce(a.n, 0) AS current_n, coalesce(b.n, 0) AS fallback_n,
       a.rmse AS current_rmse, b.rmse AS fallback_rmse, coalesce(a.rmse - b.rmse > 1e-9, false) AS rolled_back
FROM cur LEFT JOIN back USING (model_name) LEFT JOIN live a ON a.run_id = c LEFT JOIN live b ON b.run_id = f
"""

REGISTER_VERSIONS_SQL = """
WITH last AS (SELECT run_id, arg_max(u, (called_at, update_id)) AS u FROM run_updates u
              WHERE call = 'update_status' GROUP BY run_id),
created AS (SELECT run_id, arg_min(u, (called_at, update_id)).model_name AS model_name FROM run_updates u
            WHERE call = 'create_run' AND run_id NOT IN (SELECT run_id FROM training_runs) GROUP BY run_id),
named AS (SELECT run_id, model_name FROM training_runs UNION ALL SELECT * FROM created),
top AS (SELECT model_name, max(version) AS version FROM model_registry GROUP BY model_name)
SELECT model_name, (coalesce(top.version, 0) + row_number() OVER (PARTITION BY model_name ORDER BY u.called_at, run_id))::INT
         AS version, 'None' AS stage, run_id, u.called_at AS creation_time
FROM last JOIN named USING (run_id) LEFT JOIN top USING (model_name)
WHERE u.status = 'completed' AND model_name IS NOT NULL AND run_id NOT IN (SELECT run_id FROM model_registry)
"""
