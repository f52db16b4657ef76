"""Distributed connected components of a graph given as links between ids.

Alternates the two star contractions of Kiveris et al. (2014): every node
hands its larger neighbours, then its smaller ones, to the smallest node it
knows. A few rounds turn any component into a star around its smallest id.
Minimums are folded before the shuffle and joined back, so a node that holds
a third of all links is never gathered in one task. Each round is written to
the shared checkpoint folder, which keeps plans short and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskade.session import scratch_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared scratch folder and read back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(links: DataFrame, larger: bool) -> DataFrame:
    near = (links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            if larger else links)
    least = near.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("low", "src"))
    moved = near.join(least, "src")
    if larger:
        out = moved.filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        out = (moved.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
               .unionByName(least.select("src", F.col("low").alias("dst"))))
    return out.filter(F.col("src") > F.col("dst")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that ``links`` (src, dst) ties to another; component is its smallest reachable id.

    Repeated links, links in either direction and links of an id to itself
    are allowed; nulls are ignored. No links give no rows.
    """
    current = written(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                      .filter((F.col("src") != F.col("dst"))).distinct(), "links")
    before = _fingerprint(current)
    while before[0]:
        current = written(_star(_star(current, True), False), "links")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(roots)
