"""Forests of fully grown trees: what they learn, in one piece or in branches, and what a saved one predicts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from caskade.operators import models

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    ids = spark.range(3000).select(F.col("id").alias("sample_id"), *[F.abs(F.xxhash64("id", F.lit(f)) % 20).cast("double").alias(f) for f in FEATURES])
    return ids.withColumn("quality", F.when(F.col("a") > 3, F.col("b")).otherwise(-F.col("b")).cast("int")).cache()


def _scores(model, rows):
    return {r.sample_id: r.predicted for r in models.predict(model, rows).collect()}


def test_branches_and_whole_trees_learn_alike(spark, rows):
    pipeline = models.forest_pipeline(FEATURES, n_trees=20)
    whole = _scores(pipeline.fit(models.training_frame(rows)), rows)
    assert whole == _scores(pipeline.fit(models.training_frame(rows.repartition(5))), rows)
    scaler, grower = pipeline.getStages()
    branched = Pipeline(stages=[scaler, grower.copy({grower.branchRows: 500})]).fit(models.training_frame(rows))
    assert branched.stages[1].trees.count() > 20
    quality = {r.sample_id: r.quality for r in rows.collect()}
    for scores in (whole, _scores(branched, rows)):
        assert len(scores) == 3000 and np.mean([(scores[i] - q)**2 for i, q in quality.items()]) < 1


def test_saved_forest_predicts_the_same(rows, scratch):
    model = models.forest_pipeline(FEATURES, n_trees=5).fit(models.training_frame(rows))
    again = models.load_model(models.save_model(model, f"{scratch}/forest"))
    assert _scores(again, rows) == _scores(model, rows)
