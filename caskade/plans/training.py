"""Model jobs: scaling and projection, fitting, tuning, scoring and the whole training job."""

from __future__ import annotations

import datetime
import hashlib
import json
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskade.operators import drift, features, models, quality, split
from caskade.operators.importance import permutation_importance
from caskade.operators.metrics import regression_metrics
from caskade.operators.tracking import RUN_COLUMNS
from caskade.plans.profiling import DEDUPLICATE_SAMPLES_SQL
from caskade.plans.requests import KNOWN_MODELS, request_verdicts
from caskade.schema import CHECKED_COLUMNS, DEFAULT_SEED, FEATURES, LABEL, REFERENCE_FILE
from caskade.session import checkpoint_root, saved, scratch_path
from caskade.sources.requests import read_feature_records as parse_records
from caskade.sources.store import JobWriter, TrackingStore, batch_id, open_store
from caskade.sources.tables import read_table
from caskade.operators.quality import validate_ranges

MODEL_KINDS = {"rf": "random_forest", "gb": "gradient_boosting"}
# Folder names under which the two scoring models are saved together.
_SAVED_NAMES = {"rf": "RandomForest", "gb": "GradientBoosting"}
MODEL_NAMES = {"rf": "quality_rf", "gb": "quality_gb"}


def eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.eligible_samples(read_table(spark, tables_dir, "wine_samples"))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible samples z-scored with the reference set's moments."""
    rows = eligible(spark, tables_dir)
    fit_rows = rows.filter(F.col("source_file") == REFERENCE_FILE)
    return features.standard_scale(rows, fit_rows).select("sample_id", *FEATURES, LABEL)


def pca_project(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Eligible samples projected on the reference set's top-k principal components."""
    rows = eligible(spark, tables_dir)
    return features.pca_project(rows, rows.filter(F.col("source_file") == REFERENCE_FILE), FEATURES, k)


def _split(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    return split.stratified_split(eligible(spark, tables_dir), seed=seed).cache()


def _held_out_predictions(spark: SparkSession, tables_dir: str, kind: str, params: dict | None,
                          seed: int) -> DataFrame:
    rows = _split(spark, tables_dir, seed)
    model = models.fit(rows.filter(F.col("split") == "train"), kind, params, seed=seed)
    test = rows.filter(F.col("split") == "test")
    return models.predict(model, test, keep=("sample_id", F.col(LABEL).alias("actual")))


def random_forest_model(spark: SparkSession, tables_dir: str, params: dict | None = None,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out predictions of the scaling-plus-forest model fitted on the training side."""
    return _held_out_predictions(spark, tables_dir, "rf", params, seed)


def gradient_boosting_model(spark: SparkSession, tables_dir: str, params: dict | None = None,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out predictions of the scaling, projection and boosting model fitted on the training side."""
    return _held_out_predictions(spark, tables_dir, "gb", params, seed)


def feature_importance(spark: SparkSession, tables_dir: str, params: dict | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """What the forest of :func:`random_forest_model` relies on, measured on the test side."""
    rows = _split(spark, tables_dir, seed)
    model = models.fit(rows.filter(F.col("split") == "train"), "rf", params, seed=seed)
    return permutation_importance(model, rows.filter(F.col("split") == "test"), seed=seed)


def retraining_backtest(spark: SparkSession, tables_dir: str, params: dict | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Past months replayed: a forest fitted once on the first month against one fitted anew on all earlier months.

    Both are tested on all samples of each later month, the month being that
    of arrival. With fewer than two months there are no rows.
    """
    rows = saved(eligible(spark, tables_dir).withColumn("month", F.trunc("received_at", "month")), "months")
    sizes = {r["month"]: r["count"] for r in rows.groupBy("month").count().orderBy("month").collect()}
    first, *later = sizes or [None]
    scored, frozen = None, None
    for month in later:
        retrained = models.fit(rows.filter(F.col("month") < F.lit(month)), "rf", params, seed=seed)
        frozen = frozen or retrained  # in the first tested month, all earlier months are the first one
        for name, model, seen in (("frozen", frozen, sizes[first]),
                                  ("retrained", retrained, sum(n for m, n in sizes.items() if m < month))):
            part = models.predict(model, rows.filter(F.col("month") == F.lit(month)), keep=(
                "month", F.lit(name).alias("model"), F.lit(seen).cast("long").alias("train_samples"), F.col(LABEL).alias("actual")))
            scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return spark.createDataFrame([], "month date, model string, train_samples bigint, test_samples bigint, "
                                         "r2_score double, rmse double, mae double")
    return regression_metrics(scored, ["month", "model", "train_samples"]).select(
        "month", "model", "train_samples", "test_samples", "r2_score", "rmse", "mae")


def list_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """Saved model folders under ``root``: name, path and total size in bytes (file contents are not read)."""
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
             .select("path", "length"))
    # The scheme may be spelled differently in listed paths, so only the folder's own name is looked for.
    name = F.regexp_extract(F.col("path"), "/" + re.escape(base.rsplit("/", 1)[-1]) + r"/([^/]+)/", 1)
    is_model = F.max(F.col("path").contains("/metadata/").cast("int")) == 1
    return (files.groupBy(name.alias("name")).agg(F.sum("length").alias("size_bytes"), is_model.alias("is_model"))
            .filter("is_model and name <> ''")
            .select("name", F.concat(F.lit(base + "/"), F.col("name")).alias("path"), "size_bytes"))


def model_artifact_listing(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save both scoring models, then list what the model folder holds."""
    root = model_dir or scratch_path(spark, "models")
    for kind, model in serving_models(spark, tables_dir).items():
        models.save_model(model, f"{root.rstrip('/')}/{_SAVED_NAMES[kind]}")
    return list_saved_models(spark, root)


def model_roundtrip(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                    seed: int = DEFAULT_SEED, store: str | None = None) -> DataFrame:
    """Fit the forest on all eligible rows, save, reload, and score the rows with both; records the saved models."""
    rows = eligible(spark, tables_dir).cache()
    model = models.fit(rows, "rf", seed=seed)
    root = model_dir or scratch_path(spark, "models")
    path = models.save_model(model, f"{root.rstrip('/')}/{MODEL_NAMES['rf']}")
    open_store(spark, store).write_snapshot("saved_models", list_saved_models(spark, root), uuid.uuid4().hex)
    reloaded = models.load_model(path)
    before = models.predict(model, rows, out="predicted_before")
    after = models.predict(reloaded, rows, out="predicted_after")
    return before.join(after, "sample_id")


def serving_models(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> dict:
    """Both scoring models fitted on all eligible rows, by request name."""
    rows = eligible(spark, tables_dir).cache()
    rows.count()
    # Boosting waits for many short jobs, whose gaps the forest's long tasks fill.
    with ThreadPoolExecutor(len(KNOWN_MODELS)) as pool:
        return dict(zip(KNOWN_MODELS, pool.map(lambda kind: models.fit(rows, kind, seed=seed), KNOWN_MODELS), strict=True))


def score_by_model(records: DataFrame, fitted: dict, keep: Sequence[str]) -> DataFrame:
    """Score each record with the model its ``model_used`` names (one narrow pass per model)."""
    out = None
    for kind, model in fitted.items():
        part = models.predict(model, records.filter(F.col("model_used") == kind), keep=[*keep, "model_used"],
                              out="prediction")
        out = part if out is None else out.unionByName(part)
    return out


def batch_predict(spark: SparkSession, tables_dir: str, fitted: dict | None = None,
                  store: str | None = None) -> DataFrame:
    """Score every in-bounds request record with the model it names; unknown names are reported."""
    records, _ = parse_records(read_table(spark, tables_dir, "score_requests"))
    valid = validate_ranges(records).filter("valid")
    known = valid.filter(F.col("model_name").isin(*KNOWN_MODELS)).withColumn("model_used", F.col("model_name"))
    unknown = valid.filter(~F.col("model_name").isin(*KNOWN_MODELS)).select(
        "request_id", "record_index", "model_name", F.lit("unknown_model").alias("reason"))
    open_store(spark, store).append_new("unknown_model_records", unknown, ["request_id", "record_index"])
    fitted = fitted or serving_models(spark, tables_dir)
    return score_by_model(known, fitted, ["request_id", "record_index"]).select(
        "request_id", "record_index", "model_used", "prediction")


def accepted_records(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of accepted requests with model_used, rejected requests with reason)."""
    verdicts = request_verdicts(requests)
    rejected = verdicts.filter(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")
    accepted = verdicts.filter(F.col("reason").isNull()).drop("reason")
    records, _ = parse_records(accepted.select("request_id", "received_at", "body", "model_used"),
                               keep=("received_at", "model_used"))
    return records, rejected


def score_requests_job(spark: SparkSession, tables_dir: str, fitted: dict | None = None,
                       out: str | None = None) -> DataFrame:
    """Parse, validate and score stored requests; predictions and rejections are written."""
    records, rejected = accepted_records(read_table(spark, tables_dir, "score_requests"))
    fitted = fitted or serving_models(spark, tables_dir)
    scored = score_by_model(records, fitted, ["request_id", "record_index", "received_at"]).select(
        "request_id", "record_index", "received_at", "model_used", "prediction")
    ts = open_store(spark, out)
    ts.append_new("rejected_requests", rejected, ["request_id"])
    return ts.append_new("predictions", scored, ["request_id", "record_index"])


def tune(spark: SparkSession, train: DataFrame, kind: str, grid: dict | None = None, folds: int = 10,
         seed: int = DEFAULT_SEED, parallelism: int = 4) -> tuple[DataFrame, dict, float]:
    """Cross-validated grid search: (cv results, best params, best score).

    Results are kept in the scratch folder under a hash of the training rows
    and the search, so that jobs which need the same search run it once.
    """
    grid = grid or (models.FOREST_GRID if kind == "rf" else models.BOOSTING_GRID)
    search = hashlib.sha256(json.dumps([kind, grid, folds, seed]).encode()).hexdigest()[:16]
    known = TrackingStore(spark, f"{checkpoint_root(spark)}/caskade/searches")
    name = f"{search}-{batch_id(train, 'sample_id', *FEATURES, LABEL)}"
    results = known.snapshot("cv_results", name)
    if results is None:
        scores = models.cross_validate(train, kind, grid, folds=folds, seed=seed, parallelism=parallelism)
        results = known.write_snapshot("cv_results", models.cv_results(spark, scores), name)
    params, score = models.best_point(results)
    return results, params, score


def _search_results(spark: SparkSession, tables_dir: str, kind: str, folds: int, seed: int, parallelism: int) -> DataFrame:
    rows = _split(spark, tables_dir, seed)
    results, _, _ = tune(spark, rows.filter(F.col("split") == "train"), kind, folds=folds, seed=seed, parallelism=parallelism)
    return results.orderBy("rank_test_score", "point").select(
        "params", "mean_test_score", "std_test_score", "rank_test_score", "mean_fit_time")


def cv_results(spark: SparkSession, tables_dir: str, folds: int = 10, seed: int = DEFAULT_SEED,
               parallelism: int = 4) -> DataFrame:
    """Cross-validated forest grid on the training side, best first."""
    return _search_results(spark, tables_dir, "rf", folds, seed, parallelism)


def cv_results_boosting(spark: SparkSession, tables_dir: str, folds: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cross-validated boosting grid on the training side, best first."""
    return _search_results(spark, tables_dir, "gb", folds, seed, 1)


@dataclass(frozen=True)
class Tuned:
    """A model refitted with the best parameters of a search, and its error on the test side."""

    kind: str
    model: PipelineModel
    params: dict
    cv_score: float
    metrics: dict


def _tune_and_test(spark: SparkSession, rows: DataFrame, kind: str, folds: int, seed: int, parallelism: int = 4,
                   grid: dict | None = None) -> Tuned:
    """Tune on the rows whose ``split`` is 'train', refit on all of them, and measure on those that are 'test'."""
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    _, params, score = tune(spark, train, kind, grid, folds, seed, parallelism)
    model = models.fit(train, kind, params, seed=seed)
    scored = models.predict(model, test, keep=("sample_id", F.col(LABEL).alias("actual")))
    return Tuned(kind, model, params, score, models.evaluate(scored))


def grid_search_cv(spark: SparkSession, tables_dir: str, folds: int = 10, seed: int = DEFAULT_SEED,
                   parallelism: int = 4) -> DataFrame:
    """Best grid point, its cross-validated score and the refit's test R², per model kind."""
    rows = _split(spark, tables_dir, seed)
    tuned = [_tune_and_test(spark, rows, kind, folds, seed, parallelism) for kind in MODEL_KINDS]
    return spark.createDataFrame([(MODEL_KINDS[t.kind], json.dumps(t.params), t.cv_score, t.metrics["r2_score"]) for t in tuned],
                                 "model string, best_params string, best_score double, test_r2 double")


def compare_models(spark: SparkSession, tables_dir: str, folds: int = 10, seed: int = DEFAULT_SEED,
                   parallelism: int = 4) -> DataFrame:
    """Tune and test both kinds on one split; the higher test R² wins (both on a tie)."""
    rows = _split(spark, tables_dir, seed)
    tuned = [_tune_and_test(spark, rows, kind, folds, seed, parallelism) for kind in MODEL_KINDS]
    best = max(t.metrics["r2_score"] for t in tuned)
    return spark.createDataFrame(
        [(MODEL_KINDS[t.kind], *[t.metrics[m] for m in ("r2_score", "rmse", "mae", "mse", "test_samples")],
          json.dumps(t.params), t.metrics["r2_score"] == best) for t in tuned],
        "model string, r2_score double, rmse double, mae double, mse double, test_samples bigint, "
        "best_params string, winner boolean")


@dataclass
class TrainingRecord:
    """What a training job puts into the store: one run, and for a completed one its results."""

    kind: str
    dag_id: str
    started: datetime.datetime
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


def _record_runs(spark: SparkSession, job: JobWriter, runs: Sequence[TrainingRecord], status: str,
                 versions: dict[str, int] | None = None) -> None:
    end = _now()
    rows = [(r.run_id, r.dag_id, f"train_{r.kind}", r.started, MODEL_NAMES[r.kind], str(versions[r.kind]) if versions else None,
             MODEL_KINDS[r.kind], "spark-mllib", status, (end - r.started).total_seconds(), r.started,
             end if status == "completed" else None, False, None, r.started, end) for r in runs]
    schema = ("run_id string, dag_id string, task_id string, execution_date timestamp_ntz, model_name string, "
              "model_version string, model_type string, framework string, training_status string, "
              "training_duration_seconds double, training_start_time timestamp_ntz, "
              "training_end_time timestamp_ntz, deployed boolean, deployment_stage string, "
              "created_at timestamp_ntz, updated_at timestamp_ntz")
    job.append("model_runs", spark.createDataFrame(rows, schema).select(*RUN_COLUMNS))


def _record_training(spark: SparkSession, ts: TrackingStore, registry: DataFrame, dataset: DataFrame,
                     trained: Sequence[tuple[TrainingRecord, Tuned]], settings: dict) -> dict[str, int]:
    """Save the models and record their runs, metrics, parameters, lineage and versions; the version of each kind.

    Readers of the store see all of a job's rows or none of them.
    """
    names = [MODEL_NAMES[r.kind] for r, _ in trained]
    top = {r.model_name: r.v for r in registry.filter(F.col("model_name").isin(names)).groupBy("model_name")
           .agg(F.max("version").alias("v")).collect()}
    versions = {r.kind: top.get(MODEL_NAMES[r.kind], 0) + 1 for r, _ in trained}
    at = _now()
    with ts.job() as job:
        for record, t in trained:
            models.save_model(t.model, f"{ts.root}/models/{MODEL_NAMES[record.kind]}/{versions[record.kind]}")
        metrics = [(r.run_id, name, float(value), "validation" if name == "cv_score" else "test", at) for r, t in trained
                   for name, value in ({m: t.metrics[m] for m in ("r2_score", "rmse", "mae", "mse")} | {"cv_score": t.cv_score}).items()]
        job.append("model_metrics", spark.createDataFrame(
            metrics, "run_id string, metric_name string, metric_value double, metric_type string, created_at timestamp_ntz"))
        params = [(r.run_id, name, value if isinstance(value, str) else json.dumps(value), "hyperparameter", at)
                  for r, t in trained for name, value in (t.params | settings).items()]
        job.append("model_parameters", spark.createDataFrame(
            params, "run_id string, param_name string, param_value string, param_type string, created_at timestamp_ntz"))
        job.append("data_lineage", dataset.withColumn("run_id", F.explode(F.array(*[F.lit(r.run_id) for r, _ in trained]))).select(
            "run_id", F.col("source_file").alias("dataset_path"), F.col("fingerprint").alias("dataset_hash"),
            F.explode(F.array(F.lit("train"), F.lit("test"))).alias("usage_type"), F.lit(at).cast("timestamp_ntz").alias("created_at")))
        added = spark.createDataFrame([(MODEL_NAMES[r.kind], versions[r.kind], "None", r.run_id, at) for r, _ in trained],
                                      "model_name string, version int, stage string, run_id string, creation_time timestamp_ntz")
        job.write_snapshot("model_registry", registry.unionByName(added, allowMissingColumns=True))
        _record_runs(spark, job, [r for r, _ in trained], "completed", versions)
    return versions


def train_job(spark: SparkSession, tables_dir: str, mode: str = "compare", store: str | None = None,
              folds: int = 10, seed: int = DEFAULT_SEED, parallelism: int = 4,
              grids: dict | None = None) -> DataFrame:
    """Load, validate, split, tune, evaluate, record, register and save; mode 'rf', 'gb' or 'compare'.

    The tracking store gets all rows of the job at once. A failure at any step
    leaves only a failed run there, and is raised again.
    """
    if mode not in ("rf", "gb", "compare"):
        raise ValueError(f"unknown mode {mode!r}")
    ts = open_store(spark, store)
    records = [TrainingRecord(kind, "train_job", _now()) for kind in (MODEL_KINDS if mode == "compare" else [mode])]
    try:
        samples = read_table(spark, tables_dir, "wine_samples")
        missing = [c for c in CHECKED_COLUMNS if c not in samples.columns]
        if missing:
            raise ValueError(f"missing required columns: {missing}")
        rows = split.stratified_split(quality.eligible_samples(samples), seed=seed).cache()
        sizes = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
        dataset = quality.dataset_fingerprint(samples.withColumn("source_file", F.lit(tables_dir)))
        trained = [(r, _tune_and_test(spark, rows, r.kind, folds, seed, parallelism, (grids or {}).get(r.kind))) for r in records]
        registry = ts.current("model_registry", read_table(spark, tables_dir, "model_registry"), ["model_name", "version"])
        versions = _record_training(spark, ts, registry, dataset, trained, {
            "train_samples": sizes["train"], "test_samples": sizes["test"], "cv_folds": folds, "seed": seed})
    except Exception:
        with ts.job() as job:
            _record_runs(spark, job, records, "failed")
        raise
    out = [(r.run_id, MODEL_NAMES[r.kind], MODEL_KINDS[r.kind], *[t.metrics[m] for m in ("r2_score", "rmse", "mae", "mse")],
            t.cv_score, t.metrics["test_samples"], sizes["train"], versions[r.kind]) for r, t in trained]
    return spark.createDataFrame(out, "run_id string, model_name string, model_type string, r2_score double, "
                                      "rmse double, mae double, mse double, cv_score double, test_samples bigint, "
                                      "train_samples bigint, model_version int")


def drift_retraining_job(spark: SparkSession, tables_dir: str, store: str | None = None, folds: int = 5,
                         seed: int = DEFAULT_SEED, parallelism: int = 4, grid: dict | None = None) -> DataFrame:
    """When arrived data has drifted, retrain on it and choose the model that does better on held-out arrivals.

    'current' is tuned and fitted on the reference samples, 'retrained' on
    these and four fifths of the arrivals; both are measured on the other
    arrivals. The retrained model is selected if it is at least as good by R²
    and by RMSE. Without drift nothing is trained and there are no rows. The
    store receives the decision and, as one job, the retraining run with its
    metrics, parameters and version; the retrained model is saved.
    """
    ts, samples = open_store(spark, store), read_table(spark, tables_dir, "wine_samples")
    schema = "model string, train_samples bigint, test_samples bigint, r2_score double, rmse double, mae double, selected boolean"
    decision = ts.write_snapshot("drift_decisions", drift.drift_decision(samples)).first()
    if decision.decision == "skip_retraining":
        return spark.createDataFrame([], schema)
    record = TrainingRecord("rf", "drift_retraining_job", _now())
    try:
        eligible_rows = saved(quality.eligible_samples(samples), "eligible")
        is_reference = F.col("source_file") == REFERENCE_FILE
        reference = eligible_rows.filter(is_reference).withColumn("split", F.lit("train"))
        arrivals = saved(split.stratified_split(eligible_rows.filter(~is_reference), seed=seed), "arrivals").select(*reference.columns)
        both = {"current": reference.unionByName(arrivals.filter("split = 'test'")), "retrained": reference.unionByName(arrivals)}
        tuned = {name: _tune_and_test(spark, rows, "rf", folds, seed, parallelism, grid) for name, rows in both.items()}
        sizes = {name: rows.filter("split = 'train'").count() for name, rows in both.items()}
        old, new = tuned["current"].metrics, tuned["retrained"].metrics
        better = new["r2_score"] >= old["r2_score"] and new["rmse"] <= old["rmse"]
        registry = ts.current("model_registry", read_table(spark, tables_dir, "model_registry"), ["model_name", "version"])
        dataset = quality.dataset_fingerprint(samples.withColumn("source_file", F.lit(tables_dir)))
        _record_training(spark, ts, registry, dataset, [(record, tuned["retrained"])], {
            "train_samples": sizes["retrained"], "test_samples": new["test_samples"], "cv_folds": folds, "seed": seed,
            "selected": better})
    except Exception:
        with ts.job() as job:
            _record_runs(spark, job, [record], "failed")
        raise
    return spark.createDataFrame([(name, sizes[name], t.metrics["test_samples"], *[t.metrics[m] for m in ("r2_score", "rmse", "mae")],
                                   (name == "retrained") == better) for name, t in tuned.items()], schema)


# Reference SQL (DuckDB dialect, tables as views) stating what the scaled samples are.
_MOMENTS = ", ".join(f"avg({f}) AS mean_{f}, coalesce(nullif(stddev_pop({f}), 0), 1) AS std_{f}" for f in FEATURES)
STANDARD_SCALE_SQL = f"""
WITH eligible AS (SELECT * FROM ({DEDUPLICATE_SAMPLES_SQL})
                  WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in CHECKED_COLUMNS)}),
moments AS (SELECT {_MOMENTS} FROM eligible WHERE source_file = '{REFERENCE_FILE}')
SELECT sample_id, {", ".join(f"({f} - mean_{f}) / std_{f} AS {f}" for f in FEATURES)}, {LABEL} FROM eligible, moments
"""
