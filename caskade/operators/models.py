"""Tree-ensemble regression pipelines on MLlib: fit, tune, score, save and reload.

Two pipelines are provided: z-scoring then a random forest, and z-scoring,
principal components, then gradient-boosted trees. Training rows are laid
out by a hash of the key and sorted inside partitions before fitting, so a
seeded fit gives the same model whatever the input's partitioning.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskade.operators import boosting, forest_search
from caskade.operators.features import ZScoreScaler
from caskade.operators.forest import FullForestRegressor
from caskade.operators.metrics import error_aggregates, r2_column
from caskade.operators.split import kfold_assign
from caskade.schema import DEFAULT_SEED, FEATURES, LABEL

# Parameter grids searched by default, as (name, values) in grid order.
FOREST_GRID: dict[str, list] = {
    "max_features": ["sqrt", "log2"],
    "max_depth": [None, 5, 3, 1],
}
BOOSTING_GRID: dict[str, list] = {
    "n_estimators": [50, 100, 150],
    "learning_rate": [0.05, 0.1, 0.15],
    "max_depth": [3, 5, 7],
    "n_components": [5, 8, 10],
}

# Training rows that one task of a boosting job goes through.
BOOSTING_PART_ROWS = 32_768


def grid_points(grid: dict[str, list]) -> list[dict]:
    """Grid points in grid order (the last parameter varies fastest)."""
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*grid.values())]


def features_per_split(setting, n_features: int) -> str:
    """MLlib feature-subset strategy for a per-split feature setting ('sqrt', 'log2', a count or None)."""
    if setting is None:
        return "all"
    if setting == "sqrt":
        return str(max(1, int(math.sqrt(n_features))))
    if setting == "log2":
        return str(max(1, int(math.log2(n_features))))
    return str(setting)


def forest_pipeline(features: Sequence[str] = FEATURES, n_trees: int = 100, max_depth: int | None = None,
                    max_features=None, seed: int = DEFAULT_SEED, max_bins: int = 32) -> Pipeline:
    """Z-scoring then a regression forest: MLlib's up to ``max_depth``, our own fully grown trees without one."""
    columns = {"featuresCol": "_scaled", "labelCol": "label", "predictionCol": "prediction", "numTrees": n_trees, "seed": seed}
    per_split = features_per_split(max_features, len(features))
    if max_depth is None:
        forest = FullForestRegressor(**columns, featuresPerSplit=len(features) if per_split == "all" else int(per_split))
    else:
        forest = RandomForestRegressor(**columns, maxDepth=int(max_depth), featureSubsetStrategy=per_split, maxBins=max_bins,
                                       maxMemoryInMB=128, cacheNodeIds=True)
    return Pipeline(stages=[ZScoreScaler(inputCols=list(features), outputCol="_scaled"), forest])


def boosting_pipeline(features: Sequence[str] = FEATURES, n_components: int = 8, n_trees: int = 100,
                      learning_rate: float = 0.1, max_depth: int = 3, seed: int = DEFAULT_SEED) -> Pipeline:
    """Z-scoring, principal components, then gradient-boosted regression trees.

    MLlib fits each tree to twice the residual of the squared loss, so the
    step size is half the learning rate to take steps of the intended size.
    """
    gbt = GBTRegressor(featuresCol="_pcs", labelCol="label", predictionCol="prediction", maxIter=n_trees,
                       maxDepth=max_depth, stepSize=learning_rate / 2.0, seed=seed)
    return Pipeline(stages=[ZScoreScaler(inputCols=list(features), outputCol="_scaled"),
                            PCA(k=n_components, inputCol="_scaled", outputCol="_pcs"), gbt])


def pipeline_for(kind: str, params: dict | None = None, features: Sequence[str] = FEATURES,
                 seed: int = DEFAULT_SEED) -> Pipeline:
    """Pipeline of ``kind`` ('rf' or 'gb') with grid-style parameter overrides."""
    p = params or {}
    if kind == "rf":
        return forest_pipeline(features, n_trees=p.get("n_estimators", 100),
                               max_depth=p.get("max_depth"),
                               max_features=p.get("max_features"), seed=seed)
    if kind == "gb":
        return boosting_pipeline(features, n_components=p.get("n_components", 8),
                                 n_trees=p.get("n_estimators", 100),
                                 learning_rate=p.get("learning_rate", 0.1),
                                 max_depth=p.get("max_depth", 3), seed=seed)
    raise ValueError(f"unknown model kind {kind!r}")


def training_frame(df: DataFrame, key: str = "sample_id", label: str = LABEL, n_parts: int | None = None) -> DataFrame:
    """Rows with a double ``label``, hash-partitioned by key and sorted, for reproducible fits."""
    n_parts = n_parts or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (df.withColumn("label", F.col(label).cast("double"))
            .repartition(n_parts, key).sortWithinPartitions(key))


def fit(train: DataFrame, kind: str = "rf", params: dict | None = None, features: Sequence[str] = FEATURES,
        key: str = "sample_id", label: str = LABEL, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit a pipeline on training rows. Fails on empty input."""
    if train.isEmpty():
        raise ValueError("cannot fit a model on an empty table")
    # Boosting runs several short jobs a tree, so their tasks must not be many more than the rows need.
    n_parts = -(-train.count() // BOOSTING_PART_ROWS) if kind == "gb" else None
    return pipeline_for(kind, params, features, seed).fit(training_frame(train, key, label, n_parts))


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("sample_id",),
            out: str = "predicted") -> DataFrame:
    """Score rows with a fitted pipeline; narrow, no shuffle."""
    return model.transform(rows).select(*keep, F.col("prediction").alias(out))


def evaluate(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> dict:
    """r2_score, mse, rmse, mae and test_samples in one aggregation. Fails on empty input."""
    row = scored.agg(*error_aggregates(F.col(actual).cast("double"), F.col(predicted).cast("double"))) \
        .select("n", "mse", "mae", r2_column(F.col("mse"), F.col("var"), F.col("n")).alias("r2")).first()
    if row is None or not row["n"]:
        raise ValueError("cannot evaluate on an empty table")
    return {"r2_score": row["r2"], "mse": row["mse"], "rmse": math.sqrt(row["mse"]), "mae": row["mae"],
            "test_samples": int(row["n"])}


def _forest_scores(data: DataFrame, points: list[dict], folds: int, seed: int, features: Sequence[str],
                   parallelism: int) -> list[tuple[int, int, float, float]]:
    """(point, fold, R², seconds) of forests; points that differ in depth alone are read from the same trees."""
    alike: dict[tuple[int, int], dict[int | None, list[int]]] = {}
    for i, p in enumerate(points):
        strategy = features_per_split(p.get("max_features"), len(features))
        per_split = len(features) if strategy == "all" else int(strategy)
        alike.setdefault((per_split, p.get("n_estimators", 100)), {}).setdefault(p.get("max_depth"), []).append(i)

    def grow(setting):
        (per_split, trees), by_depth = setting
        scores = forest_search.cross_validated_scores(data, features, list(by_depth), per_split, trees, seed)
        return [(i, fold, r2, seconds) for depth, fold, r2, seconds in scores for i in by_depth[depth]]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return [row for rows in pool.map(grow, alike.items()) for row in rows]


def cross_validate(train: DataFrame, kind: str, grid: dict[str, list], folds: int = 10,
                   seed: int = DEFAULT_SEED, features: Sequence[str] = FEATURES, key: str = "sample_id",
                   label: str = LABEL, parallelism: int = 4) -> list[dict]:
    """Fold scores of every grid point: dicts of point index, params, fold, r2 and fit seconds.

    Scaling and projection are fitted on the training side of each fold.
    Forests are grown once for all depths (:mod:`caskade.operators.forest_search`),
    boosted models all together (:mod:`caskade.operators.boosting`).
    """
    if train.isEmpty():
        raise ValueError("cannot tune a model on an empty table")
    points = grid_points(grid)
    data = training_frame(kfold_assign(train, k=folds, key=key, seed=seed), key, label).cache()
    if kind == "rf":
        scores = _forest_scores(data, points, folds, seed, features, parallelism)
    elif kind == "gb":
        whole = {"n_components": 8, "n_estimators": 100, "learning_rate": 0.1, "max_depth": 3}
        scores = boosting.cross_validated_scores(data, [whole | p for p in points], features)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    data.unpersist()
    return [{"point": i, "params": json.dumps(points[i]), "fold": f, "r2": r2, "fit_seconds": seconds}
            for i, f, r2, seconds in scores]


def cv_results(spark: SparkSession, fold_scores: list[dict]) -> DataFrame:
    """Per grid point: params, mean and population std of fold R², rank (ties share the lowest), mean fit time."""
    df = spark.createDataFrame([(r["point"], r["params"], r["fold"], float(r["r2"]), float(r["fit_seconds"]))
                                for r in fold_scores],
                               "point int, params string, fold int, r2 double, fit_seconds double")
    agg = df.groupBy("point", "params").agg(F.avg("r2").alias("mean_test_score"),
                                            F.stddev_pop("r2").alias("std_test_score"),
                                            F.avg("fit_seconds").alias("mean_fit_time"))
    rank = F.rank().over(Window.orderBy(F.col("mean_test_score").desc()))
    return agg.select("point", "params", "mean_test_score", "std_test_score", rank.cast("int").alias("rank_test_score"),
                      "mean_fit_time").orderBy("rank_test_score", "point")


def best_point(results: DataFrame) -> tuple[dict, float]:
    """Best grid point (highest mean score; the first in grid order wins ties) and its score."""
    row = results.orderBy(F.col("mean_test_score").desc(), "point").first()
    return json.loads(row["params"]), float(row["mean_test_score"])


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline to ``path`` (overwriting) and return the path."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved with :func:`save_model`."""
    return PipelineModel.load(path)
