"""Feature scaling and principal components, learned from fit rows only."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskade.schema import FEATURES


def fit_moments(df: DataFrame, cols: Sequence[str]) -> tuple[list[float], list[float]]:
    """Means and population standard deviations (0 replaced by 1) in one aggregation."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    if row is None or row["m0"] is None:
        raise ValueError("cannot learn scaling from an empty table")
    means = [float(row[f"m{i}"]) for i in range(len(cols))]
    scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(cols))]
    return means, scales


def scaled_columns(cols: Sequence[str], means: Sequence[float], scales: Sequence[float]) -> list[Column]:
    return [((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, m, s in zip(cols, means, scales)]


def standard_scale(df: DataFrame, fit_rows: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Z-score ``cols`` with means and population stds learned from ``fit_rows`` only."""
    means, scales = fit_moments(fit_rows, cols)
    scaled = dict(zip(cols, scaled_columns(cols, means, scales)))
    return df.select(*[scaled.get(c, F.col(c)) for c in df.columns])


class ZScoreModel(Model, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted z-scoring: a vector of (x - mean) / std computed with column expressions."""

    means = Param(Params._dummy(), "means", "per-column means", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "per-column divisors", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, means=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        exprs = scaled_columns(cols, self.getOrDefault(self.means), self.getOrDefault(self.scales))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.array(*exprs)))


class ZScoreScaler(Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and divide by the population standard deviation (1 for a constant column).

    MLlib's StandardScaler neither centres by default nor uses the population
    form, so this estimator learns both moments with one aggregation.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ZScoreModel:
        means, scales = fit_moments(dataset, self.getInputCols())
        return ZScoreModel(inputCols=self.getInputCols(), outputCol=self.getOutputCol(), means=means,
                           scales=scales)


def principal_components(scaled_fit_rows: DataFrame, cols: Sequence[str], k: int) -> np.ndarray:
    """Top-k unit eigenvectors (columns) of the covariance of ``cols``, largest loading made positive.

    The covariance matrix (one aggregation of pairwise moments) is the only
    thing brought to the driver; it is len(cols) squared numbers.
    """
    n = len(cols)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    row = scaled_fit_rows.agg(*[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((n, n))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order]
    for c in range(comps.shape[1]):
        if comps[np.argmax(np.abs(comps[:, c])), c] < 0:
            comps[:, c] = -comps[:, c]
    return comps


def pca_project(df: DataFrame, fit_rows: DataFrame, cols: Sequence[str] = FEATURES, k: int = 8,
                keep: Sequence[str] = ("sample_id",)) -> DataFrame:
    """Scale with fit-row moments, then project on the fit rows' top-k components as pc1..pck."""
    means, scales = fit_moments(fit_rows, cols)
    scaled = scaled_columns(cols, means, scales)
    scaled_fit = fit_rows.select(*scaled)
    comps = principal_components(scaled_fit, cols, k)
    z = df.select(*keep, *scaled)
    pcs = [sum((F.col(c) * float(comps[i, j]) for i, c in enumerate(cols)), F.lit(0.0)).alias(f"pc{j + 1}")
           for j in range(comps.shape[1])]
    return z.select(*keep, *pcs)
