"""Queries without reference SQL: what must hold between their rows, the tables and other queries."""

from __future__ import annotations

import collections
import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caskade.operators import quality
from caskade.plans import drift, profiling, tracking, training
from caskade.schema import CHECKED_COLUMNS, FEATURE_BOUNDS, FEATURES, LABEL, REFERENCE_FILE, REQUEST_FIELDS
from tests.helpers import duck


def test_fingerprints_tell_contents_apart(spark):
    """Made-up files: the same rows in another order, one row twice, and odd values in place of a number."""
    def rows(file, values):
        return [(file, k, *([v] * len(FEATURES)), 5) for k, v in enumerate(values)]
    files = {"a": [1.0, 2.0, 3.0], "b": [3.0, 1.0, 2.0], "twice": [1.0, 2.0, 3.0, 3.0], "other": [1.0, 2.0, 2.0, 3.0],
             "null": [None, 2.0, 3.0], "nan": [math.nan, 2.0, 3.0], "zero": [0.0, 2.0, 3.0]}
    samples = spark.createDataFrame([row for file, values in files.items() for row in rows(file, values)], ", ".join(
        ["source_file string", "sample_id long", *(f"{f} double" for f in FEATURES), f"{LABEL} int"]))
    found = {r.source_file: r for r in quality.dataset_fingerprint(samples.repartition(5)).collect()}
    assert {file: r.row_count for file, r in found.items()} == {file: len(values) for file, values in files.items()}
    prints = {file: r.fingerprint for file, r in found.items()}
    assert prints["a"] == prints["b"] and prints["null"] == prints["nan"]
    assert len(set(prints.values())) == 5


def test_drift_verdicts_follow_from_the_tests(spark, small_dir, medium_dir):
    """Few reference rows are judged by p-values, many by distances; either way the score is that of the named test."""
    few = {r.feature: r for r in drift.drift_report(spark, small_dir).collect()}
    many = {r.feature: r for r in drift.drift_report(spark, medium_dir).collect()}
    assert set(few) == set(many) == {*CHECKED_COLUMNS, "wine_color"}
    p_values = {r.feature: r.p_value for r in drift.ks_drift(spark, small_dir).collect()}
    distances = {r.feature: r.distance for r in drift.wasserstein_drift(spark, medium_dir).collect()}
    for report, test, scores, drifts in ((few, "KS_test", p_values, lambda p: p <= 0.05),
                                         (many, "wasserstein", distances, lambda d: d >= 0.1)):
        named = {f: r for f, r in report.items() if r.test == test}
        assert set(FEATURES) <= set(named)
        for feature, row in named.items():
            assert row.score == pytest.approx(scores[feature]) and row.drift_detected == drifts(row.score)
        share = sum(r.drift_detected for r in report.values()) / len(report)
        assert {(round(r.drifted_share, 9), r.dataset_drift) for r in report.values()} == {(round(share, 9), share >= 0.5)}
    decision = drift.drift_decision(spark, small_dir).first()
    assert decision.ks_drifted == sum(p < 0.05 for p in p_values.values())
    overall = [r.psi for r in drift.psi_drift(spark, small_dir).collect() if r.feature in CHECKED_COLUMNS]
    assert decision.overall_psi == pytest.approx(np.mean(overall))
    assert decision.drift_detected == (decision.ks_drifted > 0 or decision.overall_psi > 0.2)
    assert decision.decision == ("trigger_retraining" if decision.drift_detected else "skip_retraining")


def test_approximate_profile_keeps_its_error(spark, medium_dir):
    samples = duck(medium_dir, "SELECT * FROM wine_samples")
    found = {r.feature: r for r in profiling.approx_feature_profile(spark, medium_dir).collect()}
    assert set(found) == set(CHECKED_COLUMNS)
    for feature, row in found.items():
        values = np.sort(samples[feature].dropna().to_numpy(float))
        assert row["count"] == len(values)
        assert row.approx_distinct == pytest.approx(len(np.unique(values)), rel=0.05)
        for q in (0.01, 0.05, 0.5, 0.95, 0.99):
            value = row[f"p{round(100 * q):02d}"]
            low, high = np.searchsorted(values, value), np.searchsorted(values, value, side="right")
            assert low < high and low - 0.01 * len(values) <= q * len(values) <= high + 0.01 * len(values)


def test_components_of_the_reference_set(spark, medium_dir):
    scaled = training.standard_scale(spark, medium_dir).toPandas().set_index("sample_id").sort_index()
    found = training.pca_project(spark, medium_dir).toPandas().set_index("sample_id").sort_index()
    reference = training.eligible(spark, medium_dir).filter(F.col("source_file") == REFERENCE_FILE).select("sample_id").toPandas()
    known = scaled.loc[reference["sample_id"], list(FEATURES)].to_numpy()
    _, vectors = np.linalg.eigh(np.cov(known, rowvar=False, bias=True))
    vectors = vectors[:, ::-1][:, :8]
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), range(8)])
    assert list(found.index) == list(scaled.index)
    np.testing.assert_allclose(found.to_numpy(), scaled[list(FEATURES)].to_numpy() @ vectors, atol=1e-6)


def _verdict(body):
    """Records of a request body and why it is refused, by the rules for scoring."""
    try:
        sent = json.loads(body)
    except ValueError:
        return 0, "parse"
    records = [sent["features"]] if sent.get("features") is not None else sent.get("features_list")
    if not records:
        return 0, "parse" if records is None else "empty"
    for record in records:
        for feature, (low, high) in FEATURE_BOUNDS.items():
            try:
                value = float(record.get(REQUEST_FIELDS[feature]))
            except (TypeError, ValueError):
                return 0, "range"
            if not low <= value <= high:
                return 0, "range"
    return (len(records), "accepted") if sent.get("model_name") in (None, "rf", "gb") else (0, "unknown_model")


def test_parameters_are_those_reported(spark, medium_dir):
    expected = {}
    for row in duck(medium_dir, "SELECT * FROM run_updates WHERE call = 'update_status' AND params_json IS NOT NULL").itertuples():
        expected |= {(row.update_id, name): value for name, value in json.loads(row.params_json).items()}
    found = tracking.log_parameters(spark, medium_dir).toPandas()
    assert not found.duplicated(["update_id", "param_name"]).any() and len(found) == len(expected)
    for row in found.itertuples():
        value = expected[row.update_id, row.param_name]
        assert row.param_value == value if isinstance(value, str) else json.loads(row.param_value) == value


@pytest.mark.parametrize(("job", "params"), [(training.random_forest_model, {"n_estimators": 20, "max_depth": 8}),
                                             (training.gradient_boosting_model, {"n_estimators": 20})])
def test_held_out_samples_are_predicted_once(spark, medium_dir, job, params):
    rows = training._split(spark, medium_dir, 123).select("sample_id", "split", LABEL).toPandas().set_index("sample_id")
    found = job(spark, medium_dir, params).toPandas().set_index("sample_id")
    test = rows[rows["split"] == "test"]
    assert sorted(found.index) == sorted(test.index)
    assert (found["actual"] == test.loc[found.index, LABEL]).all()
    assert 1 - ((found["actual"] - found["predicted"]) ** 2).mean() / found["actual"].var(ddof=0) > 0.1
    again = job(spark, medium_dir, params).toPandas().set_index("sample_id")
    pd.testing.assert_series_equal(again["predicted"].sort_index(), found["predicted"].sort_index())
