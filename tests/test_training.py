"""Tuning, training jobs and what they leave in the store, with small grids."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskade.functions.json_text import object_members
from caskade.operators import models
from caskade.plans import promotion, training
from caskade.sources.store import JobWriter, TrackingStore

FOREST = {"max_features": ["sqrt"], "max_depth": [3, 1]}
BOOSTING = {"n_estimators": [3, 6], "learning_rate": [0.1], "max_depth": [2, 3], "n_components": [4, 8]}


def _counts(store):
    tables = {t: store.read(t) for t in ("model_runs", "model_metrics", "model_parameters", "data_lineage")}
    tables["model_registry"] = store.latest_snapshot("model_registry")
    return {name: 0 if rows is None else rows.count() for name, rows in tables.items()}


def test_training_job_is_recorded_whole(spark, small_dir, scratch):
    store = TrackingStore(spark, scratch)
    grids = {"rf": FOREST, "gb": BOOSTING}
    done = training.train_job(spark, small_dir, "compare", scratch, folds=3, grids=grids).collect()
    n = training.eligible(spark, small_dir).count()
    given = spark.read.parquet(f"{small_dir}/model_registry.parquet")
    for row in done:
        assert row.test_samples == math.ceil(0.2 * n) and row.train_samples == n - row.test_samples
        assert row.rmse == pytest.approx(math.sqrt(row.mse))
        top = given.filter(F.col("model_name") == row.model_name).agg(F.max("version")).first()[0] or 0
        assert row.model_version == top + 1
        reloaded = models.load_model(f"{scratch}/models/{row.model_name}/{row.model_version}")
        assert models.predict(reloaded, training.eligible(spark, small_dir)).filter("predicted is null").count() == 0
    assert _counts(store) == {"model_runs": 2, "model_metrics": 10, "model_parameters": 14, "data_lineage": 4,
                              "model_registry": given.count() + 2}
    # The new versions can be deployed from the store that they were registered in.
    deployed = promotion.deploy_models_job(spark, small_dir, scratch)
    assert {r.run_id for r in done} <= {r.run_id for r in deployed.collect()}
    assert store.latest_snapshot("model_runs").filter(F.col("run_id").isin([r.run_id for r in done])).count() == 2


@pytest.fixture(scope="module")
def tuned(spark, small_dir):
    return training._tune_and_test(spark, training._split(spark, small_dir, 1), "gb", 3, 1, grid=BOOSTING)


@pytest.mark.parametrize("step", range(1, 6))
def test_failed_job_leaves_only_a_failed_run(spark, small_dir, scratch, monkeypatch, tuned, step):
    calls = []
    monkeypatch.setattr(training, "_tune_and_test", lambda *args: tuned)

    def failing(method):
        def write(self, table, rows):
            method(self, table, rows)
            calls.append(table)
            if len(calls) == step:
                raise OSError("disk lost")
        return write

    monkeypatch.setattr(JobWriter, "append", failing(JobWriter.append))
    monkeypatch.setattr(JobWriter, "write_snapshot", failing(JobWriter.write_snapshot))
    with pytest.raises(OSError, match="disk lost"):
        training.train_job(spark, small_dir, "gb", scratch, folds=3, grids={"gb": BOOSTING})
    store = TrackingStore(spark, scratch)
    assert _counts(store) == {"model_runs": 1, "model_metrics": 0, "model_parameters": 0, "data_lineage": 0, "model_registry": 0}
    assert store.read("model_runs").first().training_status == "failed"


def test_retraining_after_drift(spark, small_dir, scratch):
    rows = {r.model: r for r in training.drift_retraining_job(spark, small_dir, scratch, folds=3, grid=FOREST).collect()}
    old, new = rows["current"], rows["retrained"]
    eligible = training.eligible(spark, small_dir)
    assert new.train_samples + new.test_samples == eligible.count()
    assert old.train_samples == eligible.filter("source_file like 'reference/%'").count()
    assert old.test_samples == new.test_samples and old.selected != new.selected
    assert new.selected == (new.r2_score >= old.r2_score and new.rmse <= old.rmse)
    assert TrackingStore(spark, scratch).latest_snapshot("drift_decisions").first().decision == "trigger_retraining"


@pytest.mark.parametrize(("text", "members"), [
    ('{"a": 1.0, "b":0.10,"c":1e-05}', [("a", "1.0", True), ("b", "0.10", True), ("c", "1e-05", True)]),
    (' {"s":"x, \\"y\\"","t":true,"n":null,"l":[1, 2.50],"o":{ }} ',
     [("s", 'x, "y"', False), ("t", "true", False), ("n", "null", False), ("l", "[1, 2.50]", False), ("o", "{ }", False)]),
    ('{"a":1,"a":2}', [("a", "2", True)]), ("{}", []), ('{"a":1} x', []), ('{"a":NaN}', []), ('{"a":', []), ("[1]", []), ("", []), (None, []),
])
def test_json_members_stay_as_written(text, members):
    assert object_members(text) == members


def test_registry_moves_are_always_written(spark, small_dir, scratch):
    store, stages = TrackingStore(spark, scratch), lambda: dict(store.latest_snapshot("model_registry").groupBy("stage").count().collect())
    promotion.register_versions(spark, small_dir, scratch)
    before = store.latest_snapshot("model_registry").count()
    staged = promotion.stage_transitions(spark, small_dir, "staging", scratch).count()
    assert staged and stages()["staging"] >= staged
    moved = promotion.stage_transitions(spark, small_dir, "production", scratch)
    assert moved.filter("new_stage = 'production'").count() == stages()["production"]
    assert promotion.stage_transitions(spark, small_dir, "staging", scratch).count() > 0
    assert promotion.stage_transitions(spark, small_dir, "direct", scratch).count() > 0
    assert promotion.stage_transitions(spark, small_dir, "direct", scratch).count() == 0
    assert store.latest_snapshot("model_registry").count() <= before


def test_boosting_has_no_more_tasks_than_its_rows_need(spark, monkeypatch):
    class Counted:
        def fit(self, frame):
            return frame.rdd.getNumPartitions()

    monkeypatch.setattr(models, "pipeline_for", lambda *_: Counted())
    monkeypatch.setattr(models, "BOOSTING_PART_ROWS", 40)
    rows = spark.range(100).selectExpr("id AS sample_id", "1 AS quality")
    assert models.fit(rows, "gb") == 3
