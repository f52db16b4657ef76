"""Measurement-table jobs: quality reports, profiles, fingerprints, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskade.operators import quality
from caskade.schema import FEATURE_BOUNDS
from caskade.sources.store import open_store
from caskade.sources.tables import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wine_samples")


def deduplicate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivery of every sample."""
    return quality.deduplicate_samples(_samples(spark, tables_dir))


def dataset_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report per delivered file."""
    return quality.dataset_quality_report(_samples(spark, tables_dir))


def feature_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every feature and the label over all measurements."""
    return quality.feature_statistics(_samples(spark, tables_dir))


def feature_statistics_by_file(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Per-file statistics; appended to the store's feature_statistics table."""
    stats = quality.feature_statistics_by_file(_samples(spark, tables_dir))
    return open_store(spark, store).append_new("feature_statistics", stats, ["source_file", "feature"])


def approx_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quantiles and distinct counts over all measurements."""
    return quality.approx_feature_profile(_samples(spark, tables_dir))


def dataset_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content fingerprint per delivered file."""
    return quality.dataset_fingerprint(_samples(spark, tables_dir))


def quality_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label distribution of unique samples, reference against incoming."""
    return quality.quality_distribution(_samples(spark, tables_dir))


def curate_samples_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Publish one checked, current row per sample, ready for training.

    The store receives the curated table, every rejected row with the features
    that are at fault, and a request for training, all at once.
    """
    ts = open_store(spark, store)
    curated, rejected = quality.curate_samples(_samples(spark, tables_dir))
    request = spark.range(1).select(F.lit("curated_samples").alias("dataset"), F.lit("samples curated").alias("reason"),
                                    F.localtimestamp().alias("requested_at"))
    with ts.job() as job:
        job.write_snapshot("curated_samples", curated)
        job.write_snapshot("quarantined_samples", rejected)
        job.append("training_requests", request)
    return ts.latest_snapshot("curated_samples")


# Reference SQL (DuckDB dialect, tables as views) stating what the profiling queries return.
_REST = ["wine_color", "measured_at", "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar",
         "chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
         "quality"]

_LATEST = f"""
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY received_at DESC, source_file,
                           {", ".join(c + " NULLS FIRST" for c in _REST)}) = 1
"""

DEDUPLICATE_SAMPLES_SQL = f"SELECT * FROM wine_samples {_LATEST}"

CURATE_SAMPLES_SQL = f"""
SELECT * REPLACE (nullif(lower(trim(wine_color)), '') AS wine_color) FROM (
  SELECT * FROM wine_samples WHERE {" AND ".join(f"{f} BETWEEN {lo} AND {hi}" for f, (lo, hi) in FEATURE_BOUNDS.items())} {_LATEST})
"""

QUALITY_DISTRIBUTION_SQL = f"""
WITH latest AS ({DEDUPLICATE_SAMPLES_SQL}),
g AS (SELECT CASE WHEN source_file = 'reference/quality_reference_v3.csv' THEN 'reference' ELSE 'incoming' END
             AS sample_group, quality FROM latest WHERE quality IS NOT NULL)
SELECT sample_group, quality, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY sample_group) AS share
FROM g GROUP BY sample_group, quality
"""

_CHECKED = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
            "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol", "quality"]
_LONG = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS feature, CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS value "
    f"FROM wine_samples" for c in _CHECKED)

FEATURE_STATISTICS_SQL = f"""
SELECT feature, 'numerical' AS feature_type, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, max(value) AS max, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS unique_count
FROM ({_LONG}) GROUP BY feature
"""

FEATURE_STATISTICS_BY_FILE_SQL = f"""
SELECT source_file, feature, 'numerical' AS feature_type, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       stddev_samp(value) AS std_dev, min(value) AS min_value, max(value) AS max_value,
       count(*) - count(value) AS null_count, count(DISTINCT value) AS unique_count
FROM ({_LONG}) GROUP BY source_file, feature
"""

_NULLS = " + ".join(f"(CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN 1 ELSE 0 END)" for c in _CHECKED)
_CLEAN = ", ".join(f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c} END AS {c}" for c in _CHECKED)

DATASET_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT source_file, {_CLEAN} FROM wine_samples),
d AS (SELECT source_file, count(*) AS k FROM (SELECT DISTINCT * FROM c) GROUP BY source_file),
s AS (SELECT source_file, count(*) AS n_rows, sum({_NULLS})
             AS missing_cells,
             {", ".join(f"count({c}) AS nn_{c}" for c in _CHECKED)} FROM c GROUP BY source_file)
SELECT s.source_file, n_rows, ({" + ".join(f"(nn_{c} > 0)::INT" for c in _CHECKED)})::INTEGER AS n_columns,
       missing_cells, n_rows - d.k AS duplicate_rows,
       list_filter([{", ".join(f"CASE WHEN nn_{c} = 0 THEN '{c}' END" for c in _CHECKED)}], lambda x: x IS NOT NULL)
         AS missing_columns,
       missing_cells = 0 AND n_rows = d.k AND len(list_filter([{", ".join(f"CASE WHEN nn_{c} = 0 THEN '{c}' END" for c in _CHECKED)}], lambda x: x IS NOT NULL)) = 0
         AS is_valid
FROM s JOIN d USING (source_file)
"""
