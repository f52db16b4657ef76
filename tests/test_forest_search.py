"""Forest searches: all depths from one forest a fold, in one piece or in branches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskade.operators import  models

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def folds(spark):
    ids = spark.range(3000).select(F.col("id").alias("sample_id"), *[F.abs(F.xxhash64("id", F.lit(f)) % 20).cast("double").alias(f) for f in FEATURES])
    return ids.select("*", F.when(F.col("a") > 3, F.col("b")).otherwise(-F.col("b")).cast("double").alias("label"),
                      (F.col("sample_id") % 3).cast("int").alias("fold")).cache()


def test_depths_of_a_search_come_from_the_same_trees(folds, monkeypatch):
    fits = []
    monkeypatch.setattr(models, "RandomForestRegressor", lambda **settings: fits.append(settings))
    scores = models.cross_validate(folds.drop("fold", "label"), "rf", {"max_features": ["sqrt"], "max_depth": [None, 2, 1], "n_estimators": [10]},
                                   folds=3, features=FEATURES, label="a")
    assert not fits and sorted((s["point"], s["fold"]) for s in scores) == [(p, f) for p in range(3) for f in range(3)]
