"""Serving and pipeline health: retraining due, workflow health, A/B tests, hourly monitoring."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskade.functions.columns import seeded_hash
from caskade.operators.metrics import (distinct_predictions, labelled_predictions, median_by,
                                       r2_column, seconds_between)


def retraining_due(runs: DataFrame, as_of: datetime.datetime, force: bool = False,
                   min_age: datetime.timedelta = datetime.timedelta(hours=6)) -> DataFrame:
    """Per model_name: last completed end time, whether training is due, and why."""
    last = runs.groupBy("model_name").agg(
        F.max(F.when(F.col("training_status") == "completed", F.col("training_end_time")))
        .alias("last_end_time"))
    stale = F.lit(as_of) - F.col("last_end_time") >= F.lit(min_age)
    reason = (F.when(F.lit(force), "forced").when(F.col("last_end_time").isNull(), "no_run")
              .when(stale, "stale").otherwise("fresh"))
    return last.select("model_name", "last_end_time", (reason != "fresh").alias("due"),
                       reason.alias("reason"))


def workflow_health(task_runs: DataFrame, as_of: datetime.datetime,
                    window: datetime.timedelta = datetime.timedelta(hours=1)) -> DataFrame:
    """Per dag_id over (as_of - window, as_of]: runs, success rate, mean duration, failed, pending."""
    recent = task_runs.filter((F.col("start_date") > F.lit(as_of - window))
                              & (F.col("start_date") <= F.lit(as_of)))
    state = F.col("state")
    agg = recent.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(state == "success").alias("_ok"),
        F.avg(seconds_between(F.col("start_date"), F.col("end_date"))).alias("mean_duration_seconds"),
        F.count_if(state.isin("failed", "upstream_failed")).alias("failed"),
        F.count_if(state.isin("running", "up_for_retry")).alias("pending"))
    return agg.select("dag_id", "runs", (F.col("_ok") / F.col("runs")).alias("success_rate"),
                      "mean_duration_seconds", "failed", "pending")


def workflow_run_history(task_runs: DataFrame) -> DataFrame:
    """Per workflow run: tasks, attempts, state, times and the tasks that failed in the end.

    A task counts by its last attempt, so one that failed and then succeeded is
    no failure. A run with an unfinished task is 'running' and has no end yet.
    """
    tasks = task_runs.groupBy("dag_id", "dag_run_id", "task_id").agg(
        F.max_by("state", F.struct("try_number", "task_run_id")).alias("outcome"), F.count(F.lit(1)).alias("attempts"),
        F.min("start_date").alias("started_at"), F.max("end_date").alias("_last_end"))
    outcome = F.col("outcome")
    open_tasks = F.count_if(outcome.isNull() | outcome.isin("running", "queued", "up_for_retry"))
    state = (F.when(open_tasks > 0, "running")
             .when(F.count_if(outcome.isin("failed", "upstream_failed")) > 0, "failed").otherwise("success"))
    runs = tasks.groupBy("dag_id", "dag_run_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("attempts").alias("attempts"), state.alias("state"),
        F.min("started_at").alias("started_at"), F.max("_last_end").alias("_last_end"),
        F.sort_array(F.collect_list(F.when(outcome == "failed", F.col("task_id")))).alias("failed_tasks"))
    ended = F.when(F.col("state") != "running", F.col("_last_end"))
    return runs.select("dag_id", "dag_run_id", "tasks", "attempts", "state", "started_at", ended.alias("ended_at"),
                       seconds_between(F.col("started_at"), ended).alias("duration_seconds"), "failed_tasks")


def ab_experiment(log: DataFrame, control: str, treatment: str, start: datetime.datetime,
                  days: int = 7, z_critical: float = 1.96) -> DataFrame:
    """Control against treatment on labelled live predictions in [start, start + days).

    Per arm: distinct units, n, mse, r2; z compares the arms' mean squared
    error with the population variance of each arm's squared errors.
    """
    end = start + datetime.timedelta(days=days)
    p = labelled_predictions(log.filter(
        (F.col("predicted_at") >= F.lit(start)) & (F.col("predicted_at") < F.lit(end))
        & F.col("model_name").isin(control, treatment)))
    err = F.col("actual_quality") - F.col("predicted_quality")
    arm = F.when(F.col("model_name") == control, "control").otherwise("treatment")
    per_arm = p.groupBy(arm.alias("arm"), "model_name").agg(
        F.count_distinct("unit_id").alias("units"), F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"), F.var_pop(F.col("actual_quality").cast("double")).alias("_var"),
        F.var_pop(err * err).alias("_v"))
    arms = Window.partitionBy()
    with_both = per_arm.withColumns({
        "_mc": F.max(F.when(F.col("arm") == "control", F.col("mse"))).over(arms),
        "_mt": F.max(F.when(F.col("arm") == "treatment", F.col("mse"))).over(arms),
        "_se2": F.sum(F.col("_v") / F.col("n")).over(arms)})
    z = F.try_divide(F.col("_mc") - F.col("_mt"), F.sqrt("_se2"))
    winner = (F.when(F.abs(z) >= z_critical,
                     F.when(F.col("_mc") < F.col("_mt"), "control").otherwise("treatment"))
              .otherwise("inconclusive"))
    return with_both.select("arm", "model_name", "units", "n", "mse",
                            r2_column(F.col("mse"), F.col("_var"), F.col("n")).alias("r2"),
                            z.alias("z"), winner.alias("winner"))


def assign_arm(units: DataFrame, treatment_share: float = 0.1, seed: int = 123,
               unit_col: str = "unit_id") -> DataFrame:
    """Route a seeded, stable share of units to the treatment model."""
    bucket = F.pmod(seeded_hash(seed, F.col(unit_col)), F.lit(10_000))
    return units.withColumn("arm", F.when(bucket < int(round(treatment_share * 10_000)), "treatment")
                            .otherwise("control"))


def prediction_monitoring(log: DataFrame, period: str = "1 hour") -> DataFrame:
    """Per run and period of predicted_at: count, mean latency, errors, MAE and RMSE where known."""
    p = distinct_predictions(log)
    labelled = ((F.col("status") == "ok") & F.col("predicted_quality").isNotNull()
                & F.col("actual_quality").isNotNull())
    err = F.col("actual_quality") - F.col("predicted_quality")
    agg = p.groupBy("run_id", F.window("predicted_at", period).alias("_w")).agg(
        F.count(F.lit(1)).alias("prediction_count"), F.avg("latency_ms").alias("avg_latency_ms"),
        F.count_if(F.col("status") != "ok").alias("error_count"),
        F.avg(F.when(labelled, F.abs(err))).alias("mae"),
        F.sqrt(F.avg(F.when(labelled, err * err))).alias("rmse"))
    return agg.select("run_id", F.col("_w.start").alias("window_start"), "prediction_count",
                      "avg_latency_ms", "error_count", "mae", "rmse")


def notification_delivery_summary(notices: DataFrame) -> DataFrame:
    """Per channel: totals by status, failure rate, mean retries and median seconds to send."""
    status = F.col("status")
    agg = notices.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(status == "sent").alias("sent"),
        F.count_if(status == "failed").alias("failed"), F.count_if(status == "pending").alias("pending"),
        F.avg("retry_count").alias("mean_retry_count"))
    sent = notices.filter((status == "sent") & F.col("sent_at").isNotNull())
    med = median_by(sent, ["channel"], seconds_between(F.col("created_at"), F.col("sent_at")),
                    "median_seconds_to_send")
    rate = F.try_divide(F.col("failed").cast("double"), (F.col("sent") + F.col("failed")).cast("double"))
    return agg.join(med, "channel", "left").select(
        "channel", "total", "sent", "failed", "pending", rate.alias("failure_rate"),
        "mean_retry_count", "median_seconds_to_send")
