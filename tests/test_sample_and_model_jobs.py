"""Jobs that curate samples, gather feedback, explain and replay models, and roll versions back."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from caskade.operators import monitoring, promotion as registry_moves, quality
from caskade.plans import profiling, promotion, training
from caskade.schema import FEATURE_BOUNDS, FEATURES
from caskade.sources.store import TrackingStore

FOREST = {"n_estimators": 10, "max_depth": 5}
MIDDLE = {f: (low + high) / 2 for f, (low, high) in FEATURE_BOUNDS.items()}


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2026, 1, n)


def test_curated_samples_are_stable_and_complete(spark, small_dir, scratch):
    curated = profiling.curate_samples_job(spark, small_dir, scratch)
    store, given = TrackingStore(spark, scratch), spark.read.parquet(f"{small_dir}/wine_samples.parquet")
    again, rejected = quality.curate_samples(curated)
    assert rejected.isEmpty() and again.exceptAll(curated).isEmpty() and again.count() == curated.count()
    quarantine = store.latest_snapshot("quarantined_samples")
    seen = curated.select("sample_id").union(quarantine.select("sample_id"))
    assert given.join(seen, "sample_id", "left_anti").isEmpty() and quarantine.filter("size(violations) = 0").isEmpty()
    assert store.read("training_requests").count() == 1


def test_bad_delivery_does_not_displace_a_good_one(spark):
    columns = ", ".join(f"{f} double" for f in FEATURES)
    rows = [(1, "a", " RosÉ ", day(1), *MIDDLE.values()), (1, "b", "red", day(2), *(MIDDLE | {"ph": float("nan")}).values()),
            (2, "b", "  ", day(2), *MIDDLE.values()), (3, "b", None, day(2), *(MIDDLE | {"ph": 9.0, "alcohol": None}).values())]
    samples = spark.createDataFrame(rows, f"sample_id long, source_file string, wine_color string, received_at timestamp_ntz, {columns}")
    curated, rejected = quality.curate_samples(samples)
    assert sorted((r.sample_id, r.source_file, r.wine_color) for r in curated.collect()) == [(1, "a", "rosé"), (2, "b", None)]
    assert sorted((r.sample_id, r.violations) for r in rejected.collect()) == [(1, ["ph"]), (3, ["ph", "alcohol"])]


def test_unfinished_and_recovered_tasks(spark):
    rows = [(1, "r", "a", "failed", 1, day(1), day(2)), (2, "r", "a", "success", 2, day(3), day(4)), (3, "r", "b", "failed", 1, None, None),
            (4, "s", "a", None, 1, day(1), day(2)), (5, "s", "b", "failed", 1, day(1), day(2)), (6, "t", "a", "skipped", 1, None, None)]
    runs = spark.createDataFrame([(i, "d", *r) for i, *r in rows], "task_run_id long, dag_id string, dag_run_id string, task_id string, "
                                 "state string, try_number int, start_date timestamp_ntz, end_date timestamp_ntz")
    found = {r.dag_run_id: tuple(r)[2:] for r in monitoring.workflow_run_history(runs).collect()}
    assert found == {"r": (2, 3, "failed", day(1), day(4), 3 * 86400.0, ["b"]), "s": (2, 2, "running", day(1), None, None, ["b"]),
                     "t": (1, 1, "success", None, None, None, [])}


def test_rollback_leaves_one_production_version(spark, scratch):
    versions = [("m", 1, "Archived", "r1"), ("m", 2, "archived", "r2"), ("m", 3, "Production", "r3"), ("m", 4, "Production", "r4"),
                ("m", 5, "Staging", "r5"), ("n", 1, "Archived", "r1"), ("n", 2, "Production", "r2"), ("o", 1, "Production", "r9")]
    log = [(1, "r2", 5.0), (2, "r4", 9.0), (2, "r4", 9.0), (3, "r1", 7.0), (4, "r4", float("nan")), (5, "r4", None)]
    tables = {
        "model_registry": spark.createDataFrame(versions, "model_name string, version int, stage string, run_id string"),
        "prediction_log": spark.createDataFrame([(*r, "ok", 5) for r in log], "prediction_id long, run_id string, predicted_quality double, "
                                                "status string, actual_quality int"),
        "training_runs": spark.createDataFrame([(f"r{i}", i > 2, None) for i in range(1, 6)], "run_id string, deployed boolean, deployment_stage string")}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/tables/{name}.parquet")
    found = {r.model_name: tuple(r)[1:] for r in promotion.rollback_models_job(spark, f"{scratch}/tables", f"{scratch}/store").collect()}
    assert found == {"m": (4, 2, 1, 1, 4.0, 0.0, True), "n": (2, 1, 1, 1, 0.0, 2.0, False), "o": (1, None, 0, 0, None, None, False)}
    store = TrackingStore(spark, f"{scratch}/store")
    stages = {(r.model_name, r.version): r.stage for r in store.latest_snapshot("model_registry").collect()}
    assert stages == {(m, v): s for m, v, s, _ in versions} | {("m", 2): "Production", ("m", 3): "Archived", ("m", 4): "Archived"}
    runs = {r.run_id: (r.deployed, r.deployment_stage) for r in store.latest_snapshot("model_runs").collect()}
    assert runs == {"r1": (False, None), "r2": (True, "production"), "r3": (False, "archived"), "r4": (False, "archived"), "r5": (True, None)}
    assert [r.run_id for r in store.read("deployment_notices").collect()] == ["r2"]
    few = registry_moves.rollback_decisions(tables["model_registry"], tables["prediction_log"], min_predictions=2)
    assert not few.filter("rolled_back").count()


def test_forest_importance(spark, small_dir):
    rows = training.feature_importance(spark, small_dir, FOREST).collect()
    assert sorted(r.feature for r in rows) == sorted(FEATURES) and len({r.test_r2 for r in rows}) == 1
    assert all(r.importance_rank == 1 + sum(o.importance > r.importance for o in rows) for r in rows)


def test_backtest_months_follow_each_other(spark, small_dir):
    rows = {(r.month, r.model): r for r in training.retraining_backtest(spark, small_dir, FOREST).collect()}
    months = sorted({m for m, _ in rows})
    sizes = dict(training.eligible(spark, small_dir).groupBy(F.trunc("received_at", "month")).count().collect())
    assert months == sorted(sizes)[1:] and len(rows) == 2 * len(months)
    seen = sizes[min(sizes)]
    for month in months:
        frozen, retrained = rows[month, "frozen"], rows[month, "retrained"]
        assert frozen.test_samples == retrained.test_samples == sizes[month]
        assert frozen.train_samples == sizes[min(sizes)] and retrained.train_samples == seen
        seen += sizes[month]
    first = months[0]
    assert rows[first, "frozen"].rmse == pytest.approx(rows[first, "retrained"].rmse, abs=1e-12)
