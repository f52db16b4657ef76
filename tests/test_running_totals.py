"""Running totals, quantiles and registry jobs on small tables with known answers."""

from __future__ import annotations

import numpy as np
import pytest

from caskade.functions.distribution import exact_quantiles, running_totals
from caskade.operators import promotion, quality
from caskade.plans import promotion as jobs
from caskade.sources.store import TrackingStore


@pytest.mark.parametrize("per_bucket", [1, 7, 1000])
def test_running_totals_do_not_depend_on_bucket_size(spark, per_bucket):
    # One far outlier, as a marker for missing values would be; group b is smaller than most buckets.
    values = [("a", float(v), 1 + v % 3) for v in range(100)] + [("a", 1e12, 5), ("b", 2.0, 4), ("b", -1.0, 3)]
    rows = spark.createDataFrame(values, "g string, value double, n long")
    got = {(r.g, r.value): (r.cum_n, r.next_value)
           for r in running_totals(rows, ["g"], "value", ["n"], with_next=True, values_per_bucket=per_bucket).collect()}
    want = {}
    for g in "ab":
        ordered = sorted((v, n) for group, v, n in values if group == g)
        for i, (v, _) in enumerate(ordered):
            want[g, v] = (sum(n for _, n in ordered[:i + 1]), ordered[i + 1][0] if i + 1 < len(ordered) else None)
    assert got == want


def test_quantiles_match_numpy(spark):
    values = np.random.default_rng(3).normal(size=201).round(1)
    rows = spark.createDataFrame([("x", float(v)) for v in values], "feature string, value double")
    got = exact_quantiles(rows, ["feature"], {"p25": 0.25, "p90": 0.9}).first()
    assert got.p25 == pytest.approx(np.quantile(values, 0.25)) and got.p90 == pytest.approx(np.quantile(values, 0.9))


def test_different_values_are_counted_with_the_quantiles(spark):
    rows = spark.createDataFrame([("f", v, None) for v in (1.0, 1.0, 2.0, None, float("nan"))], "source_file string, a double, b double")
    longf = rows.filter("a < 5").selectExpr("source_file", "a value")
    assert exact_quantiles(longf, ["source_file"], {"median": 0.5}).first().unique_count == 2
    stats = {r.feature: r for r in quality.feature_statistics_by_file(rows, ["a", "b"]).collect()}
    assert [(stats[c].median, stats[c].null_count, stats[c].unique_count) for c in "ab"] == [(1.0, 2, 2), (None, 5, 0)]


def test_new_versions_count_on_in_order_of_end_time(spark):
    runs = spark.createDataFrame(
        [("r3", "m", "completed", "2026-01-03"), ("r2", "m", "completed", None), ("r1", "m", "failed", "2026-01-01"),
         ("r0", "m", "completed", "2026-01-01"), ("q1", "n", "completed", "2026-01-01")],
        "run_id string, model_name string, training_status string, end string").selectExpr(
        "run_id", "model_name", "training_status", "cast(end as timestamp_ntz) training_end_time")
    registry = spark.createDataFrame([("m", 4, "Production", "r0", "first")] * 2,
                                     "model_name string, version int, stage string, run_id string, description string") \
        .selectExpr("*", "cast(null as timestamp_ntz) creation_time")
    out = promotion.register_completed_runs(runs, registry)
    assert {(r.model_name, r.version, r.run_id, r.stage) for r in out.collect()} == {
        ("m", 4, "r0", "Production"), ("m", 5, "r2", "None"), ("m", 6, "r3", "None"), ("n", 1, "q1", "None")}
    assert out.count() == 4


def test_deployment_is_recorded_once_and_repeats_change_nothing(spark, small_dir, scratch):
    first = jobs.deploy_models_job(spark, small_dir, scratch)
    store = TrackingStore(spark, scratch)
    notices = store.read("deployment_notices").count()
    produced = first.filter("lower(stage) = 'production'").count()
    again = jobs.deploy_models_job(spark, small_dir, scratch)
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()
    assert produced > 0 and notices > 0 and store.read("deployment_notices").count() == notices
    deployed = store.read("deployment_notices").filter("subject = 'Model deployed'").select("run_id")
    marked = store.latest_snapshot("model_runs").filter("deployed and deployment_stage = 'production'")
    assert deployed.join(marked, "run_id", "left_anti").isEmpty()
