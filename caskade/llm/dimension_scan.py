"""Approximate nearest neighbours by inner product with an adaptive scan of dimensions.

One more component makes all stored vectors equally long, so that the largest
inner product is the smallest distance. Vectors are dealt into lists around
centres, and a query is compared with the lists nearest to it. Both sides are
rotated at random and compared one block of columns after the other: a
candidate is given up as soon as its partial distance is too large for a
vector within the query's radius, by a test with a known rate of error. Only
the candidates that pass all tests are scored exactly.

The centres and the number of lists to search come from a bounded sample; every
vector is in the index. Lists are packed or cut into blocks of bounded size,
so a list that holds a third of all vectors is searched by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskade.llm.components import written
from caskade.llm.grouped import whole_groups
from caskade.llm.vectors import is_usable, list_matrix, matrix, packed

TOP = 20
# Share of the nearest neighbours, measured on the sample, that the searched lists must hold.
RECALL = 0.96
# Chance of each test to give up a candidate that lies just within the radius.
ERROR = 0.001
# The sample that the centres are fitted on: its size in bytes, and the rows that stand for one list.
SAMPLE_BYTES, ROWS_A_LIST = 1 << 23, 64
LISTS = 256
# Stored vectors, and queries, that meet in one task; columns and queries compared at a time.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 4096
COLUMNS, SLICE = 16, 256
# Pairs of vectors whose columns are gathered at a time.
PAIRS = 1 << 16


@dataclass(frozen=True)
class Plan:
    """What every task needs to know: the rotation, the lists, and where their blocks are."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    # Largest share of the squared radius that a neighbour's first columns may take up, by column block.
    shares: np.ndarray
    first: np.ndarray
    parts: np.ndarray

    def rotated(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """The vectors with the added component, which is 0 for queries, after the rotation."""
        missing = np.maximum(self.longest - (vectors * vectors).sum(axis=1), 0) if stored else np.zeros(len(vectors))
        return np.column_stack((vectors, np.sqrt(missing))) @ self.rotation

    def nearest_lists(self, rotated: np.ndarray, count: int) -> np.ndarray:
        return np.argsort(_apart(rotated, self.centres), axis=1, kind="stable")[:, :count]


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def _fit(sample: np.ndarray, longest: float, top: int) -> Plan:
    """Centres by k-means, and the number of lists that hold the wanted share of the sample's own neighbours."""
    rng = np.random.default_rng(7)
    width = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
    bounds = np.minimum(np.arange(COLUMNS, width + COLUMNS, COLUMNS), width)
    shares = np.array([1.0 if b == width else np.quantile(rng.beta(b / 2, (width - b) / 2, 1 << 17), 1 - ERROR) for b in bounds])
    plan = Plan(longest, rotation, np.zeros((0, width)), 0, shares, np.zeros(0, int), np.zeros(0, int))
    stored = plan.rotated(sample, True)
    different = np.unique(stored, axis=0)
    centres = different[rng.permutation(len(different))[:max(1, min(LISTS, len(sample) // ROWS_A_LIST))]]
    for _ in range(8):
        own = _apart(stored, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, stored)
        counts = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)

    asked = np.arange(min(len(sample), SLICE))
    scores = sample[asked] @ sample.T
    scores[asked, asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :min(top, len(sample) - 1)]
    own = _apart(stored, centres).argmin(axis=1)
    order = np.argsort(_apart(plan.rotated(sample[asked], False), centres), axis=1)
    place = np.argsort(order, axis=1)[asked[:, None], own[best]]
    probes = int(np.quantile(place, RECALL, method="higher")) + 1 if place.size else 1
    return Plan(longest, rotation, centres, probes, shares, plan.first, plan.parts)


def _placed(plan: Plan, counts: np.ndarray, block_rows: int) -> Plan:
    """The plan with each list's first block and number of blocks: small lists share one, large ones are cut."""
    first, parts = np.zeros(len(counts), int), np.maximum(-(-counts // block_rows), 1)
    block = held = 0
    for i, count in enumerate(counts):
        if held and held + count > block_rows:
            block, held = block + 1, 0
        first[i] = block
        if parts[i] > 1:
            block, held = block + int(parts[i]), 0
        else:
            held += int(count)
    return Plan(plan.longest, plan.rotation, plan.centres, plan.probes, plan.shares, first, parts)


def _plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = list_matrix(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), packed(vectors), pa.array((vectors * vectors).sum(axis=1)),
                                          batch.column(2)], ["vec_id", "vector", "norm", "asks"])


def _listed(batches: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            own = plan.nearest_lists(plan.rotated(matrix(batch.column(1), "<f8"), True), 1)[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(own.astype(np.int32))],
                                             ["vec_id", "vector", "asks", "list"])


def _routed(batches: Iterator[pa.RecordBatch], plan: Plan, home: bool) -> Iterator[pa.RecordBatch]:
    """Queries with the blocks to search: one of their nearest list, or all others that hold a searched list."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = plan.nearest_lists(plan.rotated(matrix(batch.column(1), "<f8"), False), plan.probes)
        ids = batch.column(0).to_numpy()
        homes = plan.first[lists[:, 0]] + ids % plan.parts[lists[:, 0]]
        if home:
            at, block = np.arange(len(ids)), homes
        else:
            wanted = np.zeros((len(ids), int((plan.first + plan.parts).max())), bool)
            for k in range(int(plan.parts.max())):
                inside = k < plan.parts[lists]
                wanted[np.nonzero(inside)[0], (plan.first[lists] + k)[inside]] = True
            wanted[np.arange(len(ids)), homes] = False
            at, block = np.nonzero(wanted)
        yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, pa.array(block.astype(np.int32))],
                                         ["vec_id", "vector", "floor", "block"])


def _survivors(queries: np.ndarray, stored: list[np.ndarray], open_: np.ndarray, radius: np.ndarray,
               shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) pairs of ``open_`` whose distance stays within the query's squared radius.

    While many pairs are open, a column block is one matrix product; then only
    the columns of open pairs are read.
    """
    far = np.zeros(open_.shape)
    done = 0
    while done < len(stored) and (done == 0 or 8 * np.count_nonzero(open_) > open_.size):
        far += _apart(queries[:, done * COLUMNS:(done + 1) * COLUMNS], stored[done])
        open_ &= far <= radius[:, None] * shares[done]
        done += 1
    at, row = np.nonzero(open_)
    left = far[at, row]
    for k in range(done, len(stored)):
        own = queries[:, k * COLUMNS:(k + 1) * COLUMNS]
        for i in range(0, len(at), PAIRS):
            gap = stored[k][row[i:i + PAIRS]] - own[at[i:i + PAIRS]]
            left[i:i + PAIRS] += np.einsum("ij,ij->i", gap, gap)
        keep = left <= radius[at] * shares[k]
        at, row, left = at[keep], row[keep], left[keep]
    return at, row


def _scanned(batches: Iterator[pa.RecordBatch], plan: Plan, top: int, home: bool) -> Iterator[pa.RecordBatch]:
    """The ``top`` best stored vectors of each query in each task's block.

    In its ``home`` block a query meets every vector, which gives it a radius;
    elsewhere it scans the searched lists adaptively within that radius.
    """
    for rows, bounds in whole_groups(batches, "task", 4096):
        ids, asks = rows.column("vec_id").to_numpy(), rows.column("asks").to_numpy(zero_copy_only=False)
        floors = rows.column("floor").to_numpy(zero_copy_only=False).astype(np.float64)
        lists = rows.column("list").to_numpy(zero_copy_only=False)
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            vectors = matrix(rows.column("vector").slice(i, j - i), "<f8")
            stored = np.flatnonzero(~asks[i:j])
            rotated = plan.rotated(vectors[stored], True)
            columns = [np.ascontiguousarray(rotated[:, k:k + COLUMNS]) for k in range(0, rotated.shape[1], COLUMNS)]
            for asked in np.array_split(np.flatnonzero(asks[i:j]), max(1, -(-int(asks[i:j].sum()) // SLICE))):
                if not len(asked) or not len(stored):
                    continue
                others = ids[i + asked][:, None] != ids[i + stored]
                if home:
                    scores = np.where(others, vectors[asked] @ vectors[stored].T, -np.inf)
                    least = np.partition(scores, -top)[:, -top] if len(stored) > top else np.full(len(asked), -np.inf)
                    at, row = np.nonzero(others & (scores >= (least - 1e-9 * plan.longest)[:, None]))
                else:
                    queries = plan.rotated(vectors[asked], False)
                    searched = np.zeros((len(asked), len(plan.centres)), bool)
                    np.put_along_axis(searched, plan.nearest_lists(queries, plan.probes), True, axis=1)
                    floor = np.where(np.isnan(floors[i + asked]), -np.inf, floors[i + asked])
                    radius = ((queries * queries).sum(axis=1) + plan.longest - 2 * floor) + 1e-9 * plan.longest
                    at, row = _survivors(queries, columns, others & searched[:, lists[i + stored].astype(int)], radius, plan.shares)
                score = np.concatenate([np.zeros(0), *((vectors[asked[at[k:k + PAIRS]]] * vectors[stored[row[k:k + PAIRS]]])
                                                       .sum(axis=1) for k in range(0, len(at), PAIRS))])
                order = np.lexsort((ids[i + stored[row]], -score, at))
                at, row, score = at[order], row[order], score[order]
                best = np.arange(len(at)) - np.searchsorted(at, at) < top
                out.append((ids[i + asked[at[best]]], ids[i + stored[row[best]]], score[best]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)],
                                         ["query_id", "vec_id", "score"])


def _search(index: DataFrame, queries: DataFrame, plan: Plan, parts: int, top: int, home: bool) -> DataFrame:
    routed = queries.mapInArrow(partial(_routed, plan=plan, home=home), "vec_id long, vector binary, floor double, block int")
    task = lambda part: (F.col("block").cast("long") * parts + part).alias("task")
    stored = index.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).select(
        task(F.col("part")), "vec_id", "vector", F.lit(None).cast("double").alias("floor"), "list", F.lit(False).alias("asks"))
    asked = routed.select(task(F.pmod(F.xxhash64("vec_id"), F.lit(parts))), "vec_id", "vector", "floor",
                          F.lit(None).cast("int").alias("list"), F.lit(True).alias("asks"))
    return stored.unionByName(asked).repartition("task").sortWithinPartitions("task").mapInArrow(
        partial(_scanned, plan=plan, top=top, home=home), "query_id long, vec_id long, score double")


def near_products(vectors: DataFrame, is_query: Column, vector_col: str = "embedding", id_col: str = "vec_id",
                  top: int = TOP, block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """Per query the ``top`` largest inner products found: query_id, rank (from 1), vec_id, score; ties go to the smaller id.

    Queries are the rows where ``is_query`` holds; every row is indexed, and
    rows with the query's own id are no candidates. Scores are inner products
    of the vectors as given, in double precision. Rows without an id and null,
    empty and zero vectors, and those with null or non-finite components, take
    no part; the others must have the same length. Fewer vectors than ``top``
    give fewer rows, and a table without usable vectors gives none.
    """
    usable = F.col(id_col).isNotNull() & is_usable(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0)
    plain = vectors.filter(usable).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(vector_col, lambda x: x.cast("double")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).mapInArrow(_plain, "vec_id long, vector binary, norm double, asks boolean")
    longest, size = plain.agg(F.max("norm"), F.max(F.octet_length("vector"))).first()
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = plain.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(ROWS_A_LIST, SAMPLE_BYTES // size)).select("vector").collect()
    plan = _fit(np.array([np.frombuffer(row.vector, "<f8") for row in chosen]), longest, top)

    listed = written(plain.mapInArrow(partial(_listed, plan=plan), "vec_id long, vector binary, asks boolean, list int"), "lists")
    counts = np.zeros(len(plan.centres), int)
    for row in listed.groupBy("list").count().collect():  # one row a list
        counts[row["list"]] = row["count"]
    plan = _placed(plan, counts, block_rows)
    places = vectors.sparkSession.createDataFrame([(i, int(f), int(p)) for i, (f, p) in enumerate(zip(plan.first, plan.parts, strict=True))],
                                                  "list int, first int, parts int")
    index = listed.join(F.broadcast(places), "list").select(
        "vec_id", "vector", "list", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int").alias("block"))
    queries = listed.filter("asks").select("vec_id", "vector")
    parts = max(1, -(-queries.count() // block_queries))

    near = written(_search(index, queries.withColumn("floor", F.lit(None).cast("double")), plan, parts, top, True), "home-blocks")
    floors = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= top, F.min("score")).alias("floor"))
    others = _search(index, queries.join(floors, "vec_id", "left").select("vec_id", "vector", "floor"), plan, parts, top, False)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (near.unionByName(others).withColumn("rank", place).filter(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
