"""Near-duplicate embeddings by random-hyperplane sign hashing, confirmed by exact cosine.

A table's key is the side of each of its random hyperplanes that a vector lies
on; near vectors share a key in some table. Equal vectors collapse before
hashing and count by their number. A bucket compares its vectors in blocks, so
that a large one spreads over tasks, and hands on counts and one link per
vector, never its pairs. A pair that meets in several tables counts in the
first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskade.llm.components import connected_components, written
from caskade.llm.grouped import whole_groups
from caskade.llm.vectors import is_usable, list_matrix, matrix, packed

# 24 tables of 16 planes miss a pair of cosine 0.98 with a chance of 4 in 100,000.
TABLES, PLANES = 24, 16
MIN_COSINE = 0.98
# Vectors of a bucket that one task compares with as many others.
BLOCK_ROWS = 2048
# Of these, compared with the whole other block at a time.
_COMPARED = 256

_SEED = 20_240_229


def sign_keys(vectors: np.ndarray, tables: int = TABLES, planes: int = PLANES) -> np.ndarray:
    """(vectors, tables): for each table the signs against its hyperplanes, read as an integer."""
    normals = np.random.default_rng(_SEED).standard_normal((vectors.shape[1], tables * planes))
    sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return (sides * (1 << np.arange(planes))).sum(axis=2).astype(np.uint16 if planes <= 16 else np.int64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
            vectors = list_matrix(rows.column(1))
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # else squares may leave the range
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            keys = sign_keys(vectors)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), packed(vectors), packed(keys),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * TABLES),
                                          pa.array(keys.reshape(-1).astype(np.int32)))], ["rep", "vector", "keys", "bucket_keys"])


def _local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of ``n`` rows over the links a-b."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == before).all():
            return low


def _compared(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "task", 4096):
            reps, copies = rows.column("rep").to_numpy(), rows.column("copies").to_numpy()
            table, right = rows.column("table").to_numpy(), rows.column("right").to_numpy(zero_copy_only=False)
            across = rows.column("across").to_numpy(zero_copy_only=False)
            out = []
            for i, j in zip(bounds[:-1], bounds[1:], strict=True):
                if j - i < 2:
                    continue
                vectors = matrix(rows.column("vector").slice(i, j - i), "<f8")
                keys = matrix(rows.column("keys").slice(i, j - i), "<u2")
                one = np.flatnonzero(~right[i:j]) if across[i] else np.arange(j - i)
                two = np.flatnonzero(right[i:j]) if across[i] else one
                pairs = [(np.zeros(0, np.int64),) * 2]
                for at in range(0, len(one), _COMPARED):
                    a, b = np.nonzero(vectors[one[at:at + _COMPARED]] @ vectors[two].T >= min_cosine)
                    a, b = one[at + a], two[b]
                    first = (keys[a, :table[i]] != keys[b, :table[i]]).all(axis=1) & (across[i] | (a < b))
                    pairs.append((a[first], b[first]))
                a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
                if not len(a):
                    continue
                links = np.bincount(a, copies[i + b], j - i) + np.bincount(b, copies[i + a], j - i)
                linked = np.flatnonzero(links)
                out.append((reps[i + linked], links[linked].astype(np.int64), reps[i + _local_groups(j - i, a, b)[linked]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)],
                                                 ["rep", "links", "near"])
    return run


def near_duplicate_vectors(vectors: DataFrame, vector_col: str = "embedding", id_col: str = "vec_id",
                           within_col: str = "label", min_cosine: float = MIN_COSINE,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per vector: id, n_links (others of at least ``min_cosine``) and component, the smallest id reachable.

    Only vectors with the same, non-null ``within_col`` and as many components
    are compared. Null, empty and zero vectors and those with null or
    non-finite components link with nothing. Ids are taken to be unique.
    """
    v = F.col(vector_col)
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(within_col).alias("within"),
                           F.transform(v, lambda x: x.cast("double")).alias("vector"))
    usable = F.col("within").isNotNull() & is_usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    known = named.filter(usable).withColumn("vector_key", F.md5(F.to_json(F.struct("within", "vector"))))
    same = written(known.groupBy("vector_key").agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("within").alias("within"),
        F.first("vector").alias("vector")), "vectors")
    hashed = written(same.select("rep", "vector").mapInArrow(
        _hashed, "rep long, vector binary, keys binary, bucket_keys array<int>")
        .join(same.select("rep", "copies", "within"), "rep"), "hashed")
    # Vectors of different length share no bucket.
    spread = hashed.select("rep", "within", F.length("vector").alias("size"), F.posexplode("bucket_keys").alias("table", "key"))
    bucket = ["within", "size", "table", "key"]
    shared = spread.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / block_rows)
    members = (spread.join(shared, bucket).withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("rep", F.col("table"), (F.col("block") > F.col("other")).alias("right"),
                       (F.col("block") != F.col("other")).alias("across"),
                       F.xxhash64(*bucket, F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    found = written(members.join(hashed.select("rep", "copies", "vector", "keys"), "rep").repartition("task")
                    .sortWithinPartitions("task").mapInArrow(_compared(min_cosine), "rep long, links long, near long"), "links")
    groups = connected_components(found.select(F.col("rep").alias("src"), F.col("near").alias("dst")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    reps = (same.select("vector_key", "rep", "copies").join(counts, "rep", "left")
            .join(groups.withColumnRenamed("id", "rep"), "rep", "left")
            .select("vector_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "rep").alias("component")))
    keyed = named.withColumn("vector_key", F.when(usable, F.md5(F.to_json(F.struct("within", "vector")))))
    return (keyed.select("id", "vector_key").join(reps, "vector_key", "left")
            .select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
