"""Split jobs over the eligible training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskade.operators import quality, split
from caskade.schema import DEFAULT_SEED
from caskade.sources.tables import read_table


def eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivery per sample with the label and all features present."""
    return quality.eligible_samples(read_table(spark, tables_dir, "wine_samples"))


def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Class-share train/test split: sample_id, quality, split."""
    return split.stratified_split(eligible(spark, tables_dir), test_size=test_size, seed=seed) \
        .select("sample_id", "quality", "split")


def random_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Plain train/test split with an exact test size: sample_id, split."""
    return split.random_split(eligible(spark, tables_dir), test_size=test_size, seed=seed) \
        .select("sample_id", "split")


def kfold_assign(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cross-validation folds: sample_id, fold."""
    return split.kfold_assign(eligible(spark, tables_dir), k=k, seed=seed).select("sample_id", "fold")


def ordered_split(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """Arrival-order cut of all measurement rows into reference and current windows."""
    rows = read_table(spark, tables_dir, "wine_samples").select(
        "sample_id", "source_file", "received_at", "measured_at")
    out = split.ordered_split(rows, ["received_at", "measured_at", "sample_id", "source_file"], fraction)
    return out.select("sample_id", "source_file", "received_at", "period")
