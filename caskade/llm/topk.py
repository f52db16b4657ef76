"""Exact top-k search by integer inner product over a pivot-distance index.

One more component makes all vectors equally long, so that the largest inner
product is the smallest distance. Every vector is keyed by its nearest pivot
and its distance to it; each pivot's distances are cut into annuli. A query
first searches the annulus it falls into, which gives a score to beat, and
then only those annuli that the triangle inequality leaves open. Annuli and
queries are cut into blocks of bounded size that meet in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskade.llm.components import written
from caskade.llm.grouped import whole_groups
from caskade.llm.vectors import is_usable, list_matrix, matrix, packed

TOP = 20
SCALE = 64
# Pivots (a fixed number of vectors, chosen by a hash of their id) and annuli of each; their product bounds the index's head.
PIVOTS, ANNULI = 16, 4
# Vectors of an annulus, and queries, that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 4096
# Queries scored at a time, so that their scores against a full block take 32 MB.
_SCORED = 512

_KEYED = "vec_id long, vector binary, pivot int, distance double, norm long"


def _scaled(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = np.floor(scale * list_matrix(batch.column(1))).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), packed(whole), pa.array((whole * whole).sum(axis=1))],
                                         ["vec_id", "vector", "norm"])


def _distances(vectors: np.ndarray, lifts: np.ndarray, pivots: np.ndarray, longest: int) -> np.ndarray:
    """Distances to the pivots after the added component: ``lifts`` for the vectors, the missing length for pivots."""
    lengths = (pivots * pivots).sum(axis=1)
    inner = vectors @ pivots.T + np.outer(lifts, np.sqrt(longest - lengths))
    return np.sqrt(np.maximum((vectors * vectors).sum(axis=1)[:, None] + (lifts**2)[:, None] + longest - 2 * inner, 0))


def _keyed(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = matrix(batch.column(1), "<i8").astype(np.float64)
            apart = _distances(vectors, np.sqrt(longest - batch.column(2).to_numpy()), pivots, longest)
            near = apart.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(near.astype(np.int32)), pa.array(apart.min(axis=1)),
                 batch.column(2)], ["vec_id", "vector", "pivot", "distance", "norm"])


def _routed(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, longest: int, rings: dict[str, np.ndarray],
            rest: bool) -> Iterator[pa.RecordBatch]:
    """Queries with the annuli to search: the nearest one, or the ``rest`` that may hold a score of at least ``floor``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = matrix(batch.column(1), "<i8").astype(np.float64)
        apart = _distances(vectors, np.zeros(len(vectors)), pivots, longest)[:, rings["pivot"]]
        least = np.maximum(np.maximum(rings["low"] - apart, apart - rings["high"]), 0)
        nearest = np.lexsort((rings["low"][None, :] + 0 * apart, apart, least))[:, 0]
        if rest:
            # The bound is a double, so a score that it misses by rounding alone stays in.
            best = ((vectors * vectors).sum(axis=1)[:, None] + longest - least**2) / 2
            floor = batch.column(2).to_numpy(zero_copy_only=False).astype(np.float64)
            at, ring = np.nonzero((best * (1 + 1e-9) + 1 >= floor[:, None]) | np.isnan(floor)[:, None])
            at, ring = at[ring != nearest[at]], ring[ring != nearest[at]]
        else:
            at, ring = np.arange(len(vectors)), nearest
        taken = batch.take(pa.array(at))
        yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(rings["ring"][ring])],
                                         ["vec_id", "vector", "floor", "ring"])


def _searched(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    for rows, bounds in whole_groups(batches, "task", 4096):
        ids, asks = rows.column("vec_id").to_numpy(), rows.column("asks").to_numpy(zero_copy_only=False)
        floor = rows.column("floor").to_numpy(zero_copy_only=False).astype(np.float64)
        floor[np.isnan(floor)] = -np.inf
        out = [(np.zeros(0, np.int64),) * 3]
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            vectors = matrix(rows.column("vector").slice(i, j - i), "<i8")
            if np.abs(vectors).max() < 1 << 20:  # products of doubles are exact then, and much faster
                vectors = vectors.astype(np.float64)
            queries, stored = i + np.flatnonzero(asks[i:j]), i + np.flatnonzero(~asks[i:j])
            if not len(queries) or not len(stored):
                continue
            candidates = vectors[stored - i].T
            scored = ((query, own) for at in range(0, len(queries), _SCORED)
                      for query, own in zip(queries[at:at + _SCORED], vectors[queries[at:at + _SCORED] - i] @ candidates, strict=True))
            for query, own in scored:
                held = np.flatnonzero((own >= floor[query]) & (ids[stored] != ids[query]))
                if len(held) > 4 * top:  # all that tie with the last place stay for the order by id
                    held = held[own[held] >= np.partition(own[held], -top)[-top]]
                best = held[np.lexsort((ids[stored[held]], -own[held]))[:top]]
                out.append((np.full(len(best), ids[query]), ids[stored[best]], own[best].astype(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)],
                                         ["query_id", "vec_id", "score"])


def _search(index: DataFrame, sizes: DataFrame, routed: DataFrame, query_blocks: int, top: int,
            block_rows: int) -> DataFrame:
    """Best vectors of each routed query in each block of the annuli it is routed to."""
    blocks = F.ceil(F.col("n") / block_rows)
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    task = F.xxhash64("ring", "block", "part").alias("task")
    stored = (index.join(F.broadcast(sizes), "ring").withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
              .withColumn("part", each(F.lit(query_blocks).cast("long")))
              .select(task, "vec_id", "vector", F.lit(None).cast("long").alias("floor"), F.lit(False).alias("asks")))
    asked = (routed.join(F.broadcast(sizes), "ring").withColumn("block", each(blocks))
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)))
             .select(task, "vec_id", "vector", "floor", F.lit(True).alias("asks")))
    return stored.unionByName(asked).repartition("task").sortWithinPartitions("task").mapInArrow(
        partial(_searched, top=top), "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, vector_col: str = "embedding", id_col: str = "vec_id",
                 top: int = TOP, scale: int = SCALE, block_rows: int = BLOCK_ROWS,
                 block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """Per query its ``top`` best other vectors: query_id, rank (from 1), vec_id, score; ties go to the smaller id.

    Components count as ``floor(scale * x)`` and the score is their inner
    product. Queries are the rows where ``is_query`` holds; every row is
    searched. Null and empty vectors, and those with null or non-finite
    components, take no part; the others must have the same length. Fewer
    vectors than ``top`` give fewer rows, and a table without usable vectors
    gives none. Ids are taken to be unique.
    """
    spark = vectors.sparkSession
    known = vectors.filter(is_usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(vector_col, lambda x: x.cast("double")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    whole = known.select("vec_id", "v").mapInArrow(partial(_scaled, scale=scale), "vec_id long, vector binary, norm long")
    longest = whole.agg(F.max("norm")).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()
    pivots = np.array([np.frombuffer(row.vector, "<i8") for row in chosen], float)
    keyed = whole.mapInArrow(partial(_keyed, pivots=pivots, longest=longest), _KEYED)
    edges = keyed.groupBy("pivot").agg(F.percentile_approx(
        "distance", [i / ANNULI for i in range(1, ANNULI)]).alias("edges"))
    index = written(keyed.join(F.broadcast(edges), "pivot").withColumn("ring", (F.col("pivot") * ANNULI + F.size(
        F.filter("edges", lambda e: e < F.col("distance")))).cast("int")).drop("edges", "norm"), "index")
    rings = index.groupBy("ring").agg(F.min("pivot").alias("pivot"), F.min("distance").alias("low"),
                                      F.max("distance").alias("high"), F.count(F.lit(1)).alias("n")).collect()
    sizes = spark.createDataFrame([(r.ring, r.n) for r in rings], "ring int, n long")
    head = {name: np.array([r[name] for r in rings]) for name in ("ring", "pivot", "low", "high")}
    head["ring"] = head["ring"].astype(np.int32)

    queries = index.join(known.filter("asks").select("vec_id"), "vec_id", "left_semi").select("vec_id", "vector")
    parts = max(1, -(-queries.count() // block_queries))
    route = partial(_routed, pivots=pivots, longest=longest, rings=head)
    schema = "vec_id long, vector binary, floor long, ring int"
    near = written(_search(index, sizes, queries.withColumn("floor", F.lit(None).cast("long"))
                           .mapInArrow(partial(route, rest=False), schema), parts, top, block_rows), "nearest")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    floors = near.withColumn("place", place).filter(F.col("place") == top).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    others = _search(index, sizes, queries.join(floors, "vec_id", "left").select("vec_id", "vector", "floor")
                     .mapInArrow(partial(route, rest=True), schema), parts, top, block_rows)
    return (near.unionByName(others).withColumn("rank", place).filter(F.col("rank") <= top)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
