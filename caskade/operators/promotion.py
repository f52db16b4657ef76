"""Model registry: new versions, promotion decisions, champion comparisons, stage moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskade.functions.columns import epoch_micros, latest_metric_values
from caskade.functions.distribution import running_totals
from caskade.operators.metrics import labelled_predictions
from caskade.schema import LOWER_IS_BETTER


def registry_versions(registry: DataFrame) -> DataFrame:
    """Registry rows with repeated copies of one (model_name, version) removed and stages lower-cased."""
    return registry.dropDuplicates(["model_name", "version"]).withColumn("stage", F.lower("stage"))


def challengers(runs: DataFrame) -> DataFrame:
    """Per model_name, the completed run with the latest end time (ties: larger run_id)."""
    done = runs.filter(F.col("training_status") == "completed")
    order = F.struct(F.col("training_end_time").isNotNull(), "training_end_time", "run_id")
    return done.groupBy("model_name").agg(F.max_by("run_id", order).alias("challenger_run_id"))


def champions(registry: DataFrame) -> DataFrame:
    """Per model_name, the run of the highest version in production (stage compared ignoring case)."""
    prod = registry.filter(F.lower("stage") == "production")
    return prod.groupBy("model_name").agg(F.max_by("run_id", "version").alias("champion_run_id"))


def _next_versions(fresh: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows of new (model_name, run_id, creation_time): each name counts on from its highest version.

    Runs without a time come first and ties go by run_id. Numbers are running
    totals, so a name with most of the runs isn't numbered in one task.
    """
    top = registry.groupBy("model_name").agg(F.max("version").alias("_top"))
    timed = fresh.select("model_name", "run_id", "creation_time", F.lit(1).alias("n"),
                         F.coalesce(epoch_micros("creation_time"), F.lit(-(1 << 62))).alias("_at"))
    return (running_totals(timed, ["model_name"], "_at", ["n"], tiebreak=["run_id"]).join(top, "model_name", "left")
            .select("model_name", (F.coalesce("_top", F.lit(0)) + F.col("cum_n")).cast("int").alias("version"),
                    F.lit("None").alias("stage"), "run_id", "creation_time"))


def register_completed_runs(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry, one row a version, with each completed run that its model name lacks added as the next version."""
    stored = registry.dropDuplicates(["model_name", "version"])
    done = runs.filter(F.col("training_status") == "completed").select(
        "model_name", "run_id", F.col("training_end_time").alias("creation_time"))
    fresh = done.join(registry.select("model_name", "run_id").distinct(), ["model_name", "run_id"], "left_anti")
    return stored.unionByName(_next_versions(fresh, registry), allowMissingColumns=True)


def deploy_promoted(registry: DataFrame, decisions: DataFrame) -> DataFrame:
    """The registry after :func:`promotion_gate`'s ``decisions``.

    Of a promoted run its highest version under the name goes into production,
    and the name's other production versions are archived; all else stays.
    """
    promoted = decisions.filter("promote").select("model_name", F.col("challenger_run_id").alias("run_id"))
    winners = registry.join(promoted, ["model_name", "run_id"]).groupBy("model_name").agg(F.max("version").alias("_winner"))
    stage = (F.when(F.col("version") == F.col("_winner"), "Production")
             .when(F.col("_winner").isNotNull() & (F.lower("stage") == "production"), "Archived").otherwise(F.col("stage")))
    return registry.join(winners, "model_name", "left").withColumn("stage", stage).select(*registry.columns)


def _notices(decisions: DataFrame, run_col: str, subject: Column, message: Column) -> DataFrame:
    return decisions.select("model_name", F.col(run_col).alias("run_id"), F.lit("slack").alias("channel"),
                            F.lit("default").alias("recipient"), subject.alias("subject"), message.alias("message"),
                            F.lit("pending").alias("status"), F.lit(0).alias("retry_count"),
                            F.localtimestamp().alias("created_at"))


def deployment_notices(decisions: DataFrame) -> DataFrame:
    """One pending chat message for each model name: deployed, or not improved."""
    deployed = F.col("promote")
    subject = F.when(deployed, "Model deployed").otherwise("Model not improved")
    message = F.when(deployed, F.format_string("%s: run %s is now in production", "model_name", "challenger_run_id")) \
        .otherwise(F.format_string("%s: run %s does not replace the production model", "model_name", "challenger_run_id"))
    return _notices(decisions, "challenger_run_id", subject, message)


def live_errors(log: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Number and RMSE of the labelled live predictions of each listed run."""
    scored = labelled_predictions(log.join(run_ids, "run_id", "left_semi").filter(~F.isnan("predicted_quality")))
    error = F.col("actual_quality") - F.col("predicted_quality")
    return scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"))


def rollback_decisions(registry: DataFrame, log: DataFrame, min_predictions: int = 1) -> DataFrame:
    """For each name in production, whether its newest archived earlier version did better live.

    Versions are judged by the RMSE of their own labelled predictions, and
    only where both have ``min_predictions`` of them. The two run ids are
    returned as well.
    """
    versions = registry.select("model_name", "version", "run_id", F.lower("stage").alias("stage")).distinct()
    newest = [F.max("version"), F.max_by("run_id", "version")]
    current = versions.filter("stage = 'production'").groupBy("model_name").agg(
        newest[0].alias("current_version"), newest[1].alias("current_run"))
    fallback = (versions.filter("stage = 'archived'").join(current, "model_name").filter("version < current_version")
                .groupBy("model_name").agg(newest[0].alias("fallback_version"), newest[1].alias("fallback_run")))
    pairs = current.join(fallback, "model_name", "left")
    errors = live_errors(log, pairs.select(F.explode(F.array("current_run", "fallback_run")).alias("run_id")))
    for side in ("current", "fallback"):
        pairs = pairs.join(errors.select(F.col("run_id").alias(f"{side}_run"), F.col("n").alias(f"{side}_n"),
                                         F.col("rmse").alias(f"{side}_rmse")), f"{side}_run", "left")
    counts = {f"{side}_n": F.coalesce(f"{side}_n", F.lit(0)) for side in ("current", "fallback")}
    enough = F.least("current_n", "fallback_n") >= min_predictions
    worse = F.col("current_rmse") - F.col("fallback_rmse") > 1e-9
    return pairs.withColumns(counts).select(
        "model_name", "current_version", "fallback_version", "current_n", "fallback_n", "current_rmse", "fallback_rmse",
        F.coalesce(enough & worse, F.lit(False)).alias("rolled_back"), "current_run", "fallback_run")


def roll_back(registry: DataFrame, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the registry after the rollbacks, the runs whose stage changed with ``restored``).

    The fallback goes into production and the name's other production
    versions are archived; all else stays.
    """
    back = decisions.filter("rolled_back").select("model_name", F.col("fallback_version").alias("_back"))
    joined = registry.dropDuplicates(["model_name", "version"]).join(back, "model_name", "left")
    restored = F.coalesce(F.col("version") == F.col("_back"), F.lit(False))
    replaced = F.col("_back").isNotNull() & ~restored & (F.lower("stage") == "production")
    moved = joined.withColumn("stage", F.when(restored, "Production").when(replaced, "Archived").otherwise(F.col("stage")))
    runs = joined.filter(restored | replaced).groupBy("run_id").agg(F.bool_or(restored).alias("restored"))
    return moved.select(*registry.columns), runs


def rollback_notices(decisions: DataFrame) -> DataFrame:
    """One pending chat message for each model that went back to an earlier version."""
    message = F.format_string("%s: version %d is back in production, as version %d had a higher error",
                              "model_name", "fallback_version", "current_version")
    return _notices(decisions.filter("rolled_back"), "fallback_run", F.lit("Model rolled back"), message)


def register_versions(updates: DataFrame, runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Each newly completed, unregistered run becomes the next version of its model name.

    Versions continue from the highest existing one per name, in order of the
    completing call (ties: run_id).
    """
    order = F.struct("called_at", "update_id")
    last = (updates.filter(F.col("call") == "update_status").groupBy("run_id")
            .agg(F.max_by(F.struct("status", "called_at"), order).alias("_l")))
    done = last.filter(F.col("_l.status") == "completed").select(
        "run_id", F.col("_l.called_at").alias("creation_time"))
    fresh = done.join(registry.select("run_id").distinct(), "run_id", "left_anti")
    first_create = (updates.filter(F.col("call") == "create_run").groupBy("run_id")
                    .agg(F.min_by("model_name", order).alias("_created_name")))
    named = (fresh.join(runs.select("run_id", F.col("model_name").alias("_run_name")), "run_id", "left")
             .join(first_create, "run_id", "left")
             .withColumn("model_name", F.coalesce("_run_name", "_created_name"))
             .filter(F.col("model_name").isNotNull()))
    return _next_versions(named, registry)


def _metric(latest: DataFrame, name: str, run_col: str, out: str) -> DataFrame:
    return latest.filter(F.col("metric_name") == name).select(
        F.col("run_id").alias(run_col), F.col("metric_value").alias(out))


def promotion_gate(runs: DataFrame, metrics: DataFrame, registry: DataFrame,
                   policy: str = "strict") -> DataFrame:
    """Whether each name's newest completed run replaces the production champion.

    'strict' needs R² at least and RMSE at most the champion's; 'loose' only
    R². Ties promote, no champion promotes, missing champion metrics count
    as R² 0 and RMSE infinity, and a challenger lacking a needed metric gets
    decision 'error'.
    """
    if policy not in ("strict", "loose"):
        raise ValueError(f"unknown policy {policy!r}")
    latest = latest_metric_values(metrics.filter(F.col("metric_name").isin("r2_score", "rmse")))
    pair = challengers(runs).join(champions(registry), "model_name", "left")
    pair = (pair.join(_metric(latest, "r2_score", "challenger_run_id", "challenger_r2"), "challenger_run_id", "left")
            .join(_metric(latest, "r2_score", "champion_run_id", "champion_r2"), "champion_run_id", "left")
            .join(_metric(latest, "rmse", "challenger_run_id", "challenger_rmse"), "challenger_run_id", "left")
            .join(_metric(latest, "rmse", "champion_run_id", "champion_rmse"), "champion_run_id", "left"))
    base_r2 = F.coalesce("champion_r2", F.lit(0.0))
    base_rmse = F.coalesce("champion_rmse", F.lit(float("inf")))
    r2_ok = F.col("challenger_r2") >= base_r2
    if policy == "strict":
        lacking = F.col("challenger_r2").isNull() | F.col("challenger_rmse").isNull()
        better = r2_ok & (F.col("challenger_rmse") <= base_rmse)
    else:
        lacking = F.col("challenger_r2").isNull()
        better = r2_ok
    promote = F.when(lacking, False).when(F.col("champion_run_id").isNull(), True).otherwise(better)
    decision = F.when(lacking, "error").when(promote, "promote").otherwise("keep")
    return pair.select("model_name", "challenger_run_id", "champion_run_id", "challenger_r2", "champion_r2",
                       "challenger_rmse", "champion_rmse", promote.alias("promote"), decision.alias("decision"))


def model_comparisons(runs: DataFrame, metrics: DataFrame, registry: DataFrame) -> DataFrame:
    """Challenger against champion for every metric logged for either run (missing as 0)."""
    latest = latest_metric_values(metrics)
    pair = challengers(runs).join(champions(registry), "model_name")
    new = pair.join(latest.select(F.col("run_id").alias("challenger_run_id"), "metric_name",
                                  F.col("metric_value").alias("_new")), "challenger_run_id")
    base = pair.join(latest.select(F.col("run_id").alias("champion_run_id"), "metric_name",
                                   F.col("metric_value").alias("_base")), "champion_run_id")
    keys = ["model_name", "challenger_run_id", "champion_run_id", "metric_name"]
    both = new.join(base, keys, "full_outer")
    nv, bv = F.coalesce("_new", F.lit(0.0)), F.coalesce("_base", F.lit(0.0))
    lower = F.col("metric_name").isin(*LOWER_IS_BETTER)
    better = F.when(lower, nv <= bv).otherwise(nv >= bv)
    return both.select("model_name", F.col("challenger_run_id").alias("new_run_id"),
                       F.col("champion_run_id").alias("baseline_run_id"),
                       F.col("metric_name").alias("metric_compared"), nv.alias("new_metric_value"),
                       bv.alias("baseline_metric_value"),
                       F.when(better, "better").otherwise("worse").alias("comparison_result"),
                       F.when(bv != 0, (nv - bv) / bv * 100.0).alias("improvement_percentage"))


def stage_transitions(registry: DataFrame, mode: str = "direct") -> DataFrame:
    """Rows whose stage changes under ``mode`` ('direct', 'staging' or 'production')."""
    if mode not in ("direct", "staging", "production"):
        raise ValueError(f"unknown mode {mode!r}")
    reg = registry_versions(registry)
    tops = reg.groupBy("model_name").agg(
        F.max("version").alias("_top"),
        F.max(F.when(F.col("stage") == "staging", F.col("version"))).alias("_top_staged"))
    j = reg.join(tops, "model_name")
    v, stage = F.col("version"), F.col("stage")
    if mode == "direct":
        new = F.when(v == F.col("_top"), "production").when(stage == "production", "archived").otherwise(stage)
    elif mode == "staging":
        new = F.when(v == F.col("_top"), "staging").otherwise(stage)
    else:
        has = F.col("_top_staged").isNotNull()
        new = (F.when(has & (v == F.col("_top_staged")), "production")
               .when(has & (stage == "production"), "archived").otherwise(stage))
    return j.select("model_name", "version", stage.alias("old_stage"), new.alias("new_stage")) \
        .filter(F.col("old_stage") != F.col("new_stage"))


def apply_stage_transitions(registry: DataFrame, transitions: DataFrame) -> DataFrame:
    """The registry with the transitions applied (stages lower case)."""
    reg = registry_versions(registry)
    moved = transitions.select("model_name", "version", "new_stage")
    return reg.join(moved, ["model_name", "version"], "left").withColumn(
        "stage", F.coalesce("new_stage", "stage")).drop("new_stage")
