"""Drift jobs: the reference file against arriving measurement rows."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from caskade.operators import drift
from caskade.sources.store import open_store
from caskade.sources.tables import read_table

END_OF_SPAN = datetime.datetime(2026, 7, 1)


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wine_samples")


def ks_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS test per column, reference set against all arrived rows."""
    return drift.ks_drift(_samples(spark, tables_dir))


def psi_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI per column and overall."""
    return drift.psi_drift(_samples(spark, tables_dir))


def drift_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain or skip, from the KS tests and the overall PSI."""
    return drift.drift_decision(_samples(spark, tables_dir))


def wasserstein_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled earth mover's distance per feature."""
    return drift.wasserstein_drift(_samples(spark, tables_dir))


def jensen_shannon_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jensen–Shannon distance for the categorical columns."""
    return drift.jensen_shannon_drift(_samples(spark, tables_dir))


def chi_square_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square goodness of fit for the categorical columns."""
    return drift.chi_square_drift(_samples(spark, tables_dir))


def proportion_z_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-proportion z-test of the red-wine share."""
    return drift.proportion_z_drift(_samples(spark, tables_dir))


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column test choice, verdicts and the dataset verdict."""
    return drift.drift_report(_samples(spark, tables_dir))


def log_drift_events(spark: SparkSession, tables_dir: str, as_of: datetime.datetime = END_OF_SPAN,
                     store: str | None = None) -> DataFrame:
    """Drift event rows per arrived file; appended to the store's data_drift_events table."""
    events = drift.log_drift_events(_samples(spark, tables_dir), as_of)
    return open_store(spark, store).append_new("data_drift_events", events, ["dataset", "feature_name", "drift_metric", "detection_timestamp"])


def weekly_drift_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI per column and arrival week."""
    return drift.weekly_drift_trend(_samples(spark, tables_dir))
