"""Error measures of served predictions."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskade.functions.distribution import exact_quantiles


def distinct_predictions(log: DataFrame) -> DataFrame:
    """One row per prediction_id; repeated log rows are copies of one prediction.

    ``dropDuplicates`` plans a partial aggregation, so copies fold on the map side.
    """
    return log.dropDuplicates(["prediction_id"])


def labelled_predictions(log: DataFrame) -> DataFrame:
    """Distinct 'ok' predictions whose predicted and actual quality are both known."""
    return distinct_predictions(
        log.filter((F.col("status") == "ok") & F.col("predicted_quality").isNotNull()
                   & F.col("actual_quality").isNotNull()))


def r2_column(mse: Column, var_actual: Column, n: Column) -> Column:
    """1 - mse / var_pop(actual); 1 or 0 for a constant actual; NULL below two rows."""
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(var_actual == 0, F.when(mse == 0, 1.0).otherwise(0.0))
            .otherwise(1.0 - mse / var_actual))


def error_aggregates(actual: Column, predicted: Column, prefix: str = "") -> list[Column]:
    """Aggregates for n, mse, mae and the population variance of the actual values."""
    err = actual - predicted
    return [F.count(err).alias(f"{prefix}n"), F.avg(err * err).alias(f"{prefix}mse"),
            F.avg(F.abs(err)).alias(f"{prefix}mae"), F.var_pop(actual).alias(f"{prefix}var")]


def regression_metrics(scored: DataFrame, group_cols: Sequence[str] = ("model_name",),
                       actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per group: r2_score, mse, rmse, mae, test_samples in one aggregation. Fails on empty input."""
    agg = scored.groupBy(*group_cols).agg(
        *error_aggregates(F.col(actual).cast("double"), F.col(predicted).cast("double")))
    return agg.select(*group_cols, r2_column(F.col("mse"), F.col("var"), F.col("n")).alias("r2_score"),
                      "mse", F.sqrt("mse").alias("rmse"), "mae", F.col("n").alias("test_samples"))


def served_regression_metrics(log: DataFrame) -> DataFrame:
    """Per served model_name: R², MSE, RMSE, MAE and count over labelled predictions."""
    scored = labelled_predictions(log).select(
        "model_name", F.col("actual_quality").cast("double").alias("actual"),
        F.col("predicted_quality").alias("predicted"))
    return regression_metrics(scored)


def prediction_errors(log: DataFrame) -> DataFrame:
    """Per labelled prediction: actual, predicted, signed, absolute and squared error."""
    p = labelled_predictions(log)
    actual = F.col("actual_quality").cast("double")
    err = actual - F.col("predicted_quality")
    return p.select("prediction_id", actual.alias("actual"), F.col("predicted_quality").alias("predicted"),
                    err.alias("error"), F.abs(err).alias("absolute_error"), (err * err).alias("squared_error"))


def prediction_sample(log: DataFrame, n: int = 5) -> DataFrame:
    """The n labelled predictions with the smallest prediction_id and their absolute error (a top-n report)."""
    return (prediction_errors(log).select("prediction_id", "actual", "predicted", "absolute_error")
            .orderBy("prediction_id").limit(n))


def baseline_comparison(metrics: DataFrame, group_col: str = "model_name") -> DataFrame:
    """Compare each model's R² with always predicting the mean (R² 0); better only when strictly above."""
    return metrics.select(group_col, "r2_score", F.lit(0.0).alias("baseline_r2"),
                          (F.col("r2_score") - 0.0).alias("improvement"),
                          F.coalesce(F.col("r2_score") > 0, F.lit(False)).alias("better_than_baseline"))


def served_model_error(log: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Daily error per served model, counting only outcomes known at ``as_of``."""
    ok = distinct_predictions(log.filter(F.col("status") == "ok"))
    labelled = (F.col("predicted_quality").isNotNull() & F.col("actual_quality").isNotNull()
                & (F.col("actual_at") <= F.lit(as_of)))
    err = F.col("actual_quality") - F.col("predicted_quality")
    agg = ok.groupBy("model_name", F.to_date("predicted_at").alias("day")).agg(
        F.count_if(labelled).alias("n"), F.count(F.lit(1)).alias("_ok"),
        F.avg(F.when(labelled, F.abs(err))).alias("mae"),
        F.sqrt(F.avg(F.when(labelled, err * err))).alias("rmse"),
        F.avg(F.when(labelled, F.col("predicted_quality"))).alias("mean_predicted"),
        F.avg(F.when(labelled, F.col("actual_quality").cast("double"))).alias("mean_actual"))
    return agg.select("model_name", "day", "n", "mae", "rmse", "mean_predicted", "mean_actual",
                      (F.col("n") / F.col("_ok")).alias("labelled_share"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1e6


def median_by(df: DataFrame, group_cols: Sequence[str], value: Column, name: str) -> DataFrame:
    """Exact interpolated median of ``value`` per group, via distributed running totals."""
    longf = df.select(*group_cols, value.alias("value")).filter(F.col("value").isNotNull())
    return exact_quantiles(longf, group_cols, {name: 0.5}).drop("unique_count")
