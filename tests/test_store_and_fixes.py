"""The tracking store, jobs that record their rows, the headed file reader, and cases with known answers."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from caskade.operators import history
from caskade.schema import FEATURES, REFERENCE_FILE
from caskade.sources.store import TrackingStore


def at(hour: int) -> datetime.datetime:
    return datetime.datetime(2026, 1, 1, hour)


def test_appends_and_snapshots_live_apart(spark, scratch):
    store = TrackingStore(spark, scratch)
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    assert store.read("t") is None and store.latest_snapshot("t") is None
    store.append_new("t", rows(1, 2), ["id"])
    store.write_snapshot("t", rows(7), "upsert-b")
    store.write_snapshot("t", rows(8), "status-a")
    store.append_new("t", rows(2, 3), ["id"])
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2, 3]
    assert [r.id for r in store.latest_snapshot("t").collect()] == [8]
    store.write_snapshot("t", rows(9), "upsert-b")  # a replay changes nothing
    assert [r.id for r in store.latest_snapshot("t").collect()] == [8]


@pytest.fixture()
def one_sided(spark):
    """A reference of one row and an arrived file whose features are all missing but alcohol."""
    columns = ", ".join(f"{c} double" for c in FEATURES)
    rows = [(REFERENCE_FILE, at(1), at(1), *[1.0] * 11, 5, "red"), ("a.csv", at(2), at(2), *[None] * 10, 2.0, None, None)]
    return spark.createDataFrame(rows, f"source_file string, measured_at timestamp_ntz, received_at timestamp_ntz, {columns}, quality int, wine_color string")


def test_ranks_and_newest_production_run(spark):
    runs = spark.createDataFrame(
        [("a", "m", "1", "production", "completed", at(1)), ("b", "m", "2", "production", "completed", at(2)),
         ("c", "m", "3", "staging", "completed", at(3)), ("d", "m", "4", "production", "failed", at(4))],
        "run_id string, model_name string, model_version string, deployment_stage string, training_status string, training_end_time timestamp_ntz")
    metrics = spark.createDataFrame(
        [(1, "a", "rmse", 0.5, at(1)), (2, "b", "rmse", 0.7, at(2)), (3, "c", "rmse", 0.7, at(3)), (4, "b", "r2_score", 0.2, at(2)),
         (5, "b", "r2_score", 0.4, at(2)), (6, "d", "rmse", 9.0, at(4))],
        "metric_id long, run_id string, metric_name string, metric_value double, created_at timestamp_ntz")
    ranks = {r.metric_id: r.performance_rank for r in history.model_performance_comparison(runs, metrics).collect()}
    assert ranks == {1: 3, 2: 1, 3: 1, 4: 2, 5: 1}
    newest, = history.latest_production_model(runs, metrics).collect()
    assert newest.run_id == "b" and newest.r2_score == pytest.approx(0.3) and newest.rmse == 0.7


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "w") as out:
        out.write(text)
