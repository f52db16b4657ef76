"""Long-format values, value counts and distributed running totals.

Drift tests and exact quantiles need cumulative counts over the sorted
distinct values of each column. All columns are unpivoted into one long
table, so one aggregation and one shuffle serve every column. Repeated
values collapse into value counts before any ordering, so a value held by a
large share of rows costs one row. Running totals then run inside value
buckets cut at each group's own quantiles, so no large group is sorted in a
single task and far outliers don't make the buckets uneven.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskade.functions.columns import nan_to_null
from caskade.session import saved

# Distinct values one bucket of a running total should hold at most.
VALUES_PER_BUCKET = 1_000_000


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` into (keys..., feature, value), NaN and NULL dropped."""
    casted = df.select(*keys, *[F.col(c).cast(value_type).alias(c) for c in cols])
    longf = casted.unpivot(list(keys), list(cols), "feature", "value")
    if value_type in ("double", "float"):
        longf = longf.withColumn("value", nan_to_null("value"))
    return longf.filter(F.col("value").isNotNull())


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   sum_cols: Sequence[str], with_next: bool = False,
                   tiebreak: Sequence[str] = (),
                   values_per_bucket: int = VALUES_PER_BUCKET, is_saved: bool = False) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over the group's rows up to this one in order.

    Rows are ordered by the numeric ``order_col`` then ``tiebreak``, which
    together must order the group's rows totally. With ``with_next`` the
    next row's order value is added as ``next_value``. The rows are read several
    times, so they are written first unless ``is_saved`` says that they already are.
    """
    groups = list(group_cols)
    df = df if is_saved else saved(df, "running-totals")
    n_buckets = max(1, -(-df.count() // values_per_bucket))
    if n_buckets == 1:  # no group can fill more than one bucket
        ordered = Window.partitionBy(*groups).orderBy(order_col, *tiebreak)
        upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = df.withColumns({f"cum_{c}": F.sum(c).over(upto) for c in sum_cols})
        return out.withColumn("next_value", F.lead(order_col).over(ordered)) if with_next else out
    cuts = F.percentile_approx(order_col, [i / n_buckets for i in range(1, n_buckets + 1)])
    large = F.count(F.lit(1)) > values_per_bucket
    bounds = df.groupBy(*groups).agg(F.when(large, cuts).alias("_cuts"))
    bucket = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < F.col(order_col))), F.lit(0))
    keyed = df.join(bounds, groups).withColumn("_b", F.greatest(bucket, F.lit(0))).drop("_cuts")
    totals = keyed.groupBy(*groups, "_b").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols], F.min(order_col).alias("_bmin"))
    prior = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_b",
        *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
        F.lead("_bmin").over(Window.partitionBy(*groups).orderBy("_b")).alias("_next_bmin"))
    inside = Window.partitionBy(*groups, "_b").orderBy(order_col, *tiebreak)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = keyed.join(offsets, [*groups, "_b"])
    out = out.withColumns({f"cum_{c}": F.col(f"_o_{c}") + F.sum(c).over(upto) for c in sum_cols})
    if with_next:
        out = out.withColumn("next_value", F.coalesce(F.lead(order_col).over(inside),
                                                      F.col("_next_bmin")))
    return out.drop("_b", "_next_bmin", *[f"_o_{c}" for c in sum_cols])


def exact_quantiles(longf: DataFrame, group_cols: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles with linear interpolation at position (n-1)*q of the sorted values.

    ``longf`` holds (groups..., value) rows; the result has one row per group,
    one column per name in ``probs``, and the number of different values as
    ``unique_count``. Work runs on value counts and
    distributed running totals; no group's values are collected in one place.
    """
    groups = list(group_cols)
    counts = saved(longf.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("cnt")), "value-counts")
    sizes = counts.groupBy(*groups).agg(F.sum("cnt").alias("_n"))
    ranked = running_totals(counts, groups, "value", ["cnt"], is_saved=True).join(sizes, groups)
    position = {name: (F.col("_n") - 1) * F.lit(float(q)) for name, q in probs.items()}

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("cum_cnt") - F.col("cnt") <= rank) & (rank < F.col("cum_cnt")), F.col("value")))

    around = ranked.groupBy(*groups, "_n").agg(
        F.count(F.lit(1)).alias("unique_count"),
        *[value_at(F.floor(at)).alias(f"_below_{name}") for name, at in position.items()],
        *[value_at(F.ceil(at)).alias(f"_above_{name}") for name, at in position.items()])
    return around.select(*groups, "unique_count", *[
        (F.col(f"_below_{name}") + (F.col(f"_above_{name}") - F.col(f"_below_{name}")) * (at - F.floor(at))).alias(name)
        for name, at in position.items()])
