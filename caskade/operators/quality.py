"""Validation, de-duplication and profiling of measurement tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskade.functions.columns import epoch_micros, nan_to_null, seeded_hash, with_nan_as_null
from caskade.functions.distribution import exact_quantiles
from caskade.schema import CHECKED_COLUMNS, FEATURE_BOUNDS, FEATURES, LABEL, REFERENCE_FILE


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """One row per sample_id: its latest delivery, ties by the smallest source_file.

    Rows still tied are compared on their remaining values (NULL first), so
    the pick is deterministic even when such rows differ. A grouped
    ``min_by`` folds repeats on the map side before the shuffle, so a sample
    delivered many times never gathers in one task. Values are copied
    unchanged, NaN included.
    """
    cols = [c for c in samples.columns if c != "sample_id"]
    rest = [c for c in cols if c not in ("received_at", "source_file")]
    order = F.struct((-epoch_micros("received_at")).alias("k"), F.col("source_file").alias("f"),
                     F.struct(*rest).alias("r"))
    return (samples.groupBy("sample_id")
            .agg(F.min_by(F.struct(*cols), order).alias("_row"))
            .select("sample_id", *[F.col(f"_row.{c}").alias(c) for c in cols]))


def eligible_samples(samples: DataFrame, features: Sequence[str] = FEATURES,
                     label: str = LABEL) -> DataFrame:
    """Training rows: latest delivery per sample with the label and every feature present (NaN is missing)."""
    latest = deduplicate_samples(samples)
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & nan_to_null(f).isNotNull()
    return latest.filter(cond)


def dataset_quality_report(samples: DataFrame, file_col: str = "source_file",
                           checked: Sequence[str] = CHECKED_COLUMNS) -> DataFrame:
    """Per file: rows, populated columns, missing cells, duplicate rows, all-null columns, verdict.

    Rows are first folded into distinct rows per file (map-side combine), so
    duplicate counting and the per-file totals run on the reduced table.
    """
    clean = with_nan_as_null(samples.select(file_col, *checked), checked)
    distinct_rows = clean.groupBy(file_col, *checked).agg(F.count(F.lit(1)).alias("_cnt"))
    aggs = [F.sum("_cnt").alias("n_rows"), F.sum(F.col("_cnt") - 1).alias("duplicate_rows")]
    for c in checked:
        aggs.append(F.sum(F.when(F.col(c).isNull(), F.col("_cnt")).otherwise(0)).alias(f"_null_{c}"))
    per_file = distinct_rows.groupBy(file_col).agg(*aggs)
    all_null = [F.col(f"_null_{c}") == F.col("n_rows") for c in checked]
    missing_columns = F.array_compact(F.array(*[F.when(m, F.lit(c)) for m, c in zip(all_null, checked)]))
    missing_cells = sum((F.col(f"_null_{c}") for c in checked), F.lit(0))
    n_columns = sum((F.when(m, 0).otherwise(1) for m in all_null), F.lit(0))
    return per_file.select(
        file_col, F.col("n_rows").cast("long").alias("n_rows"), n_columns.cast("int").alias("n_columns"),
        missing_cells.cast("long").alias("missing_cells"),
        F.col("duplicate_rows").cast("long").alias("duplicate_rows"),
        missing_columns.alias("missing_columns"),
        ((missing_cells == 0) & (F.col("duplicate_rows") == 0) & (F.size(missing_columns) == 0))
        .alias("is_valid"))


def _base_profile(longf: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Statistics that tasks add up before the shuffle; different values, which they can't, come with the quantiles."""
    return longf.groupBy(*groups).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.count_if(F.col("value").isNull()).alias("null_count"))


def _long_with_nulls(samples: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    casted = samples.select(*keys, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    return casted.unpivot(list(keys), list(cols), "feature", "value")


def feature_statistics(samples: DataFrame, cols: Sequence[str] = CHECKED_COLUMNS) -> DataFrame:
    """Per column: count, mean, sample std, min, exact quartiles, max, nulls and distinct values.

    All columns are unpivoted into one long table, so one aggregation serves
    every column; quartiles come from distributed running totals of value
    counts rather than from collecting a column's values.
    """
    longf = _long_with_nulls(samples, cols, [])
    base = _base_profile(longf, ["feature"])
    quart = exact_quantiles(longf.filter(F.col("value").isNotNull()), ["feature"],
                            {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return (base.join(quart, "feature", "left")
            .select("feature", F.lit("numerical").alias("feature_type"), "count", "mean", "std",
                    "min", "p25", "median", "p75", "max", "null_count", F.coalesce("unique_count", F.lit(0)).alias("unique_count")))


def feature_statistics_by_file(samples: DataFrame, cols: Sequence[str] = CHECKED_COLUMNS,
                               file_col: str = "source_file") -> DataFrame:
    """Per file and column: mean, median, sample std, range, nulls and distinct values."""
    longf = _long_with_nulls(samples, cols, [file_col])
    base = _base_profile(longf, [file_col, "feature"])
    med = exact_quantiles(longf.filter(F.col("value").isNotNull()), [file_col, "feature"],
                          {"median": 0.5})
    return (base.join(med, [file_col, "feature"], "left")
            .select(file_col, "feature", F.lit("numerical").alias("feature_type"), "mean", "median",
                    F.col("std").alias("std_dev"), F.col("min").alias("min_value"),
                    F.col("max").alias("max_value"), "null_count", F.coalesce("unique_count", F.lit(0)).alias("unique_count")))


def approx_feature_profile(samples: DataFrame, cols: Sequence[str] = CHECKED_COLUMNS,
                           accuracy: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """Per column: exact count, approximate 1/5/50/95/99th percentiles and distinct count.

    One pass of mergeable sketches (quantile summaries and HyperLogLog++),
    so the cost stays linear and the shuffle carries one sketch per task.
    """
    longf = _long_with_nulls(samples, cols, [])
    probs = [0.01, 0.05, 0.5, 0.95, 0.99]
    prof = longf.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", probs, accuracy).alias("_p"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    return prof.select(
        "feature", "count",
        *[F.col("_p")[i].alias(name) for i, name in enumerate(["p01", "p05", "p50", "p95", "p99"])],
        F.when(F.col("count") > 0, F.col("approx_distinct")).cast("long").alias("approx_distinct"))


def dataset_fingerprint(samples: DataFrame, file_col: str = "source_file",
                        cols: Sequence[str] = CHECKED_COLUMNS) -> DataFrame:
    """Per file: row count and an order-independent fingerprint of its rows as a multiset.

    Each row gets two independent 64-bit hashes over its values and null
    flags (NaN counts as null); the fingerprint is the MD5 of the row count
    and the exact decimal sums of both hashes, so it does not depend on row
    order or partitioning, and repeating a row changes it.
    """
    clean = with_nan_as_null(samples.select(file_col, *cols), cols)
    parts = []
    for c in cols:
        parts += [F.col(c), F.isnull(F.col(c))]
    h1 = seeded_hash(17, *parts).cast("decimal(38,0)")
    h2 = seeded_hash(40_503, *parts).cast("decimal(38,0)")
    per_file = clean.groupBy(file_col).agg(F.count(F.lit(1)).alias("row_count"),
                                           F.sum(h1).alias("_s1"), F.sum(h2).alias("_s2"))
    fp = F.md5(F.concat_ws("|", F.col("row_count").cast("string"), F.col("_s1").cast("string"),
                           F.col("_s2").cast("string")))
    return per_file.select(file_col, "row_count", fp.alias("fingerprint"))


def quality_distribution(samples: DataFrame, reference_file: str = REFERENCE_FILE) -> DataFrame:
    """Count and share of each label among unique labelled samples, reference vs incoming."""
    latest = deduplicate_samples(samples).filter(F.col(LABEL).isNotNull())
    grp = F.when(F.col("source_file") == reference_file, "reference").otherwise("incoming")
    counts = latest.groupBy(grp.alias("sample_group"), LABEL).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("sample_group"))
    return counts.select("sample_group", LABEL, "n", share.alias("share"))


def range_violations(bounds: dict[str, tuple[float, float]] = FEATURE_BOUNDS) -> Column:
    """Names of the features that are NULL, NaN or outside inclusive bounds, in bounds order."""
    return F.array_compact(F.array(*[F.when(F.col(f).isNull() | ~F.col(f).between(lo, hi), F.lit(f))
                                     for f, (lo, hi) in bounds.items()]))


def curate_samples(samples: DataFrame, bounds: dict[str, tuple[float, float]] = FEATURE_BOUNDS) -> tuple[DataFrame, DataFrame]:
    """(one current row per sample, rejected rows with their ``violations``).

    Rows are checked before the latest delivery is chosen, so that a bad
    delivery never displaces a good earlier one. Colours lose surrounding
    spaces and capitals; an empty one becomes NULL.
    """
    checked = samples.withColumn("violations", range_violations(bounds))
    current = deduplicate_samples(checked.filter(F.size("violations") == 0).select(*samples.columns))
    colour = F.nullif(F.lower(F.trim("wine_color")), F.lit(""))
    return (current.withColumn("wine_color", colour).select(*samples.columns), checked.filter(F.size("violations") > 0))


def validate_ranges(records: DataFrame, bounds: dict[str, tuple[float, float]] = FEATURE_BOUNDS,
                    request_col: str = "request_id") -> DataFrame:
    """Tag each record with the features that are NULL or outside inclusive bounds.

    Adds ``violations`` (feature names in bounds order), ``valid`` and
    ``request_valid`` (every record of the request valid; a request is
    accepted or refused whole).
    """
    tagged = records.withColumn("violations", range_violations(bounds))
    tagged = tagged.withColumn("valid", F.size("violations") == 0)
    return tagged.withColumn("request_valid",
                             F.bool_and("valid").over(Window.partitionBy(request_col)))
