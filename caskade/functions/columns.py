"""Column-level helpers: NaN handling, seeded hashing, latest-value folds."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

_EPOCH = datetime.datetime(1970, 1, 1)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL so that every statistic treats it as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace NaN by NULL in the floating-point columns among ``cols``."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: nan_to_null(c) for c in cols
                           if isinstance(types.get(c), (DoubleType, FloatType))})


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (monotone, zone independent)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH), c)


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of ``cols`` salted with ``seed``; fixes pseudo-random order reproducibly."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def latest_values(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                  order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys`` holding ``values`` of the row that is greatest in ``order``.

    A grouped ``max_by`` keeps the map-side partial aggregation, so a key that
    holds a large share of the rows is folded before the shuffle.
    """
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = F.max_by(F.struct(*values), order_key).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[f"_latest.{v}" for v in values])


def latest_metric_values(metrics: DataFrame) -> DataFrame:
    """(run_id, metric_name, metric_value): each run's latest value of each metric.

    Latest means the greatest ``created_at``; ties go to the larger ``metric_id``.
    """
    return latest_values(metrics, ["run_id", "metric_name"], ["metric_value"],
                         ["created_at", "metric_id"])


def metrics_wide(metrics: DataFrame, names: Sequence[str], how: str = "latest") -> DataFrame:
    """One row per run_id with one column per metric name.

    ``how='latest'`` keeps each metric's latest value; ``how='mean'`` averages
    every logged value of the name for the run.
    """
    wanted = metrics.filter(F.col("metric_name").isin(list(names)))
    if how == "latest":
        order = F.struct("created_at", "metric_id")
        aggs = [F.max_by(F.when(F.col("metric_name") == n, F.col("metric_value")),
                         F.when(F.col("metric_name") == n, order)).alias(n) for n in names]
    elif how == "mean":
        aggs = [F.avg(F.when(F.col("metric_name") == n, F.col("metric_value"))).alias(n)
                for n in names]
    else:
        raise ValueError(f"unknown fold {how!r}")
    return wanted.groupBy("run_id").agg(*aggs)
