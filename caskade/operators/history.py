"""Queries over the tracking store: run listings, production models, recent events, registry."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskade.functions.columns import latest_metric_values, metrics_wide
from caskade.functions.distribution import running_totals
from caskade.schema import HEADLINE_METRICS


def run_metrics(metrics: DataFrame) -> DataFrame:
    """One map of metric name to latest value per run_id (a bounded set of names per run)."""
    latest = latest_metric_values(metrics)
    return latest.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("metric_name", "metric_value"))).alias("metrics"))


def runs_table(runs: DataFrame, metrics: DataFrame,
               names: Sequence[str] = HEADLINE_METRICS) -> DataFrame:
    """One row per run: experiment, start time, status and each headline metric's latest value."""
    wide = metrics_wide(metrics, names, "latest")
    return runs.select("run_id", F.col("dag_id").alias("experiment_name"),
                       F.col("training_start_time").alias("start_time"),
                       F.col("training_status").alias("status")).join(wide, "run_id", "left") \
        .select("run_id", "experiment_name", "start_time", "status", *names)


def production_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Completed production runs with the mean of each logged R², RMSE and MAE (0 when absent)."""
    cand = runs.filter((F.col("deployment_stage") == "production")
                       & (F.col("training_status") == "completed"))
    means = metrics_wide(metrics, ["r2_score", "rmse", "mae"], "mean")
    return cand.join(means, "run_id", "left").withColumns(
        {m: F.coalesce(F.col(m), F.lit(0.0)) for m in ("r2_score", "rmse", "mae")})


def latest_production_models(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """All completed production runs, newest end time first (nulls last), then run_id."""
    return production_runs(runs, metrics).select(
        "run_id", "model_name", "model_version", "deployment_stage", "training_end_time",
        "r2_score", "rmse", "mae").orderBy(F.col("training_end_time").desc_nulls_last(), "run_id")


def latest_production_model(runs: DataFrame, metrics: DataFrame,
                            model_name: str | None = None) -> DataFrame:
    """Per model_name, the completed production run with the latest end time (ties: larger run_id)."""
    prod = production_runs(runs, metrics)
    if model_name is not None:
        prod = prod.filter(F.col("model_name") == model_name)
    cols = ["run_id", "model_version", "training_end_time", "r2_score", "rmse", "mae"]
    order = F.struct(F.col("training_end_time").isNotNull(), "training_end_time", "run_id")
    return (prod.groupBy("model_name").agg(F.max_by(F.struct(*cols), order).alias("_r"))
            .select("model_name", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def recent_task_events(events: DataFrame, notices: DataFrame, as_of: datetime.datetime,
                       days: int = 7, event_type: str | None = None) -> DataFrame:
    """Events in (as_of - days, as_of] with their notification count, newest first."""
    recent = events.filter((F.col("created_at") > F.lit(as_of - datetime.timedelta(days=days)))
                           & (F.col("created_at") <= F.lit(as_of)))
    if event_type is not None:
        recent = recent.filter(F.col("event_type") == event_type)
    counts = notices.groupBy("event_id").agg(F.count(F.lit(1)).alias("notification_count"))
    return (recent.join(counts, "event_id", "left")
            .select("event_id", "dag_id", "task_id", "event_type", "event_message", "notification_sent",
                    "created_at", F.coalesce("notification_count", F.lit(0)).alias("notification_count"))
            .orderBy(F.col("created_at").desc(), F.col("event_id").desc()))


def model_performance_comparison(runs: DataFrame, metrics: DataFrame,
                                 names: Sequence[str] = ("r2_score", "rmse", "mae", "accuracy")) -> DataFrame:
    """Rank each completed run's logged values within (model_name, metric_name), largest first.

    rank = 1 + rows of the group with a strictly larger value. It comes from
    value counts and distributed running totals, so a model with most of the
    runs is never sorted in one task.
    """
    done = runs.filter(F.col("training_status") == "completed").select(
        "run_id", "model_name", "model_version", "deployment_stage", "training_end_time")
    pairs = done.join(metrics.filter(F.col("metric_name").isin(list(names)))
                      .select("metric_id", "run_id", "metric_name", "metric_value"), "run_id")
    keys = ["model_name", "metric_name"]
    counts = pairs.groupBy(*keys, "metric_value").agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_totals(counts, keys, "metric_value", ["cnt"])
    totals = counts.groupBy(*keys).agg(F.sum("cnt").alias("_n"))
    ranks = cum.join(totals, keys).select(
        *keys, "metric_value", (F.col("_n") - F.col("cum_cnt") + 1).cast("int").alias("performance_rank"))
    return pairs.join(ranks, [*keys, "metric_value"]).select(
        "metric_id", "model_name", "run_id", "model_version", "deployment_stage", "training_end_time",
        "metric_name", "metric_value", "performance_rank")


def latest_run_metrics(runs: DataFrame, metrics: DataFrame, pattern: str = "%rf%") -> DataFrame:
    """Headline metrics of the newest run whose model_name matches a LIKE pattern (no row when none)."""
    match = runs.filter(F.col("model_name").like(pattern))
    order = F.struct("training_start_time", "run_id")
    newest = (match.agg(F.max_by(F.struct("run_id", "model_name", "training_start_time"), order).alias("_r"))
              .select("_r.run_id", "_r.model_name", F.col("_r.training_start_time").alias("start_time"))
              .filter(F.col("run_id").isNotNull()))
    wide = metrics_wide(metrics, HEADLINE_METRICS, "latest")
    return newest.join(wide, "run_id", "left").select("run_id", "model_name", "start_time",
                                                      *HEADLINE_METRICS)


def filter_runs(run_list: DataFrame, experiments: Sequence[str] | None = None,
                date_from: datetime.date | None = None, date_to: datetime.date | None = None) -> DataFrame:
    """Runs of the chosen experiments whose start date lies in [date_from, date_to], newest first.

    Unset bounds default to the earliest and latest start date, which admit every run.
    """
    out = run_list
    if experiments is not None:
        out = out.filter(F.col("experiment_name").isin(list(experiments)))
    day = F.to_date("start_time")
    if date_from is not None:
        out = out.filter(day >= F.lit(date_from))
    if date_to is not None:
        out = out.filter(day <= F.lit(date_to))
    return out.orderBy(F.col("start_time").desc(), "run_id")


def performance_trend(run_list: DataFrame) -> DataFrame:
    """R² and RMSE over time, leaving out runs lacking either."""
    return (run_list.dropna(subset=["r2_score", "rmse"])
            .select("run_id", "start_time", "r2_score", "rmse").orderBy("start_time", "run_id"))


def recent_runs(run_list: DataFrame, n: int = 5) -> DataFrame:
    """The n newest runs (ties: larger run_id first), numbered from 1 (a top-n report)."""
    top = run_list.orderBy(F.col("start_time").desc(), F.col("run_id").desc()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col("start_time").desc(), F.col("run_id").desc()))
    return top.select(pos.cast("int").alias("position"), "run_id", "start_time", "experiment_name",
                      "status", "r2_score", "rmse")


def overview_kpis(runs: DataFrame, metrics: DataFrame, registry: DataFrame, samples: DataFrame) -> DataFrame:
    """One row: run count, newest run's R², production versions and measurement rows.

    Each figure is a one-row aggregate; they are combined by a union and a
    final aggregate rather than a join.
    """
    null = F.lit(None)
    newest = runs.agg(F.count(F.lit(1)).alias("total_runs"),
                      F.max_by("run_id", F.struct("training_start_time", "run_id")).alias("_newest"))
    r2 = latest_metric_values(metrics.filter(F.col("metric_name") == "r2_score"))
    latest = newest.join(r2.select(F.col("run_id").alias("_newest"), "metric_value"), "_newest", "left") \
        .select("total_runs", F.col("metric_value").alias("latest_r2"),
                null.cast("long").alias("production_versions"), null.cast("long").alias("dataset_rows"))
    prod = registry.agg(F.count_if(F.lower("stage") == "production").alias("production_versions")).select(
        null.cast("long").alias("total_runs"), null.cast("double").alias("latest_r2"), "production_versions",
        null.cast("long").alias("dataset_rows"))
    rows = samples.agg(F.count(F.lit(1)).alias("dataset_rows")).select(
        null.cast("long").alias("total_runs"), null.cast("double").alias("latest_r2"),
        null.cast("long").alias("production_versions"), "dataset_rows")
    return latest.unionByName(prod).unionByName(rows).agg(
        F.max("total_runs").alias("total_runs"), F.max("latest_r2").alias("latest_r2"),
        F.max("production_versions").alias("production_versions"), F.max("dataset_rows").alias("dataset_rows"))


def registry_report(registry: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Model versions newest first; production versions carry their run's latest R² and RMSE."""
    wide = metrics_wide(metrics, ["r2_score", "rmse"], "latest")
    known = runs.select("run_id").join(wide, "run_id")
    reg = registry.withColumn("stage", F.lower("stage"))
    joined = reg.join(known, "run_id", "left")
    prod = F.col("stage") == "production"
    return joined.select("model_name", "version", "stage", "run_id", "creation_time",
                         F.when(prod, F.col("r2_score")).alias("r2_score"),
                         F.when(prod, F.col("rmse")).alias("rmse")) \
        .orderBy(F.col("creation_time").desc(), "model_name", F.col("version").desc())


def dataset_impact_report(datasets: DataFrame, links: DataFrame, runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Per dataset version the runs that used it and the production models trained on it.

    Every registration of a dataset stands for it; links to unknown datasets
    or runs don't count. Links fold to one row per dataset and run first, so
    repeated links to one run cost nothing later.
    """
    dataset = ["dataset_name", "dataset_version"]
    ids = datasets.select(*dataset, F.col("registration_id").alias("dataset_id"))
    trains = F.coalesce(F.lower("usage_type") == "train", F.lit(False))
    used = (links.groupBy("dataset_id", "run_id").agg(F.max("created_at").alias("_at"), F.bool_or(trains).alias("_trains"))
            .join(ids, "dataset_id").join(runs.select("run_id"), "run_id", "left_semi")
            .groupBy(*dataset, "run_id").agg(F.max("_at").alias("_at"), F.bool_or("_trains").alias("_trains")))
    usage = used.groupBy(*dataset).agg(F.count(F.lit(1)).alias("runs"), F.count_if("_trains").alias("train_runs"),
                                       F.max("_at").alias("last_used_at"))
    serving = registry.filter(F.lower("stage") == "production").select(
        "run_id", F.concat_ws(":", "model_name", F.col("version").cast("string")).alias("_model")).distinct()
    models = used.filter("_trains").join(serving, "run_id").groupBy(*dataset).agg(
        F.sort_array(F.collect_set("_model")).alias("production_models"))
    return ids.select(*dataset).distinct().join(usage, dataset, "left").join(models, dataset, "left").select(
        *dataset, F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce("train_runs", F.lit(0)).alias("train_runs"),
        "last_used_at", F.coalesce("production_models", F.array().cast("array<string>")).alias("production_models"))
