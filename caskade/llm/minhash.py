"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets.

One permutation places every shingle on a ring; a second one, shifted along
the ring by k, ranks it for coordinate k, so two permutations give the whole
signature (Li & Li, C-MinHash). Documents that agree in a band of coordinates
are candidates; a link needs the stated Jaccard similarity of the full sets.

Equal sets collapse to one representative before banding. The members of a band
bucket are first compared with its smallest one only, which joins most near
copies at one comparison each. In buckets that still hold several groups, the
members outside the largest group are then compared with all others, in blocks
of bounded size. So no pair that could join two groups is left out, and the
members of a large group are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskade.llm.components import connected_components, written
from caskade.llm.grouped import whole_groups
from caskade.llm.textbytes import mix64, shingles, text_blocks, utf8_buffer, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 75  # of the union that two sets must share
# 32 bands of 4 coordinates miss a pair of similarity 0.75 with a chance of 5 in a million.
BANDS, ROWS = 32, 4
# Members of a bucket outside its largest group, and others, that meet in one task: so many texts, or so many shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 1 << 21

_RING_PART = 1 << 16  # shingles ranked at a time, to stay in the processor's cache


def _rank(ring: np.ndarray, shift: int, room: np.ndarray) -> np.ndarray:
    """The second permutation of the ring, shifted by ``shift``: a bijective scramble of 32-bit integers."""
    x = np.add(ring, np.uint32(shift), out=room[0][:len(ring)])
    y = room[1][:len(ring)]
    for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        np.right_shift(x, np.uint32(bits), out=y)
        np.bitwise_xor(x, y, out=x)
        np.multiply(x, np.uint32(factor), out=x)
    np.right_shift(x, np.uint32(16), out=y)
    return np.bitwise_xor(x, y, out=x)


def circulant_signatures(hashes: np.ndarray, bounds: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Signatures (sets, size) of the non-empty sets ``hashes[bounds[i]:bounds[i + 1]]``."""
    ring = (mix64(hashes) >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(bounds) - 1, size), 0xFFFFFFFF, np.uint32)
    room = np.empty((2, _RING_PART), np.uint32)
    for at in range(0, len(ring), _RING_PART):
        part = ring[at:at + _RING_PART]
        i = int(np.searchsorted(bounds, at, side="right")) - 1
        j = int(np.searchsorted(bounds, at + len(part), side="left"))
        cuts = np.maximum(bounds[i:j] - at, 0)
        for k in range(size):
            np.minimum(out[i:j, k], np.minimum.reduceat(_rank(part, k, room), cuts), out=out[i:j, k])
    return out


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sets = [np.unique(hashes[bounds[i]:bounds[i + 1]]) for i in range(len(bounds) - 1)]
    return (np.concatenate(sets) if sets else hashes), np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=int)))


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(i, j, hashes, bounds) for runs of texts [i, j): their sets of distinct shingles."""
    data, offsets = utf8_buffer(texts)
    for i, j in text_blocks(offsets):
        words, first = word_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        yield i, j, *_distinct(*shingles(words, first, width))


def signatures(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
               width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: id, n_shingles, set_key (equal sets, equal key) and its band keys (null for an empty set)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, hashes, bounds in shingle_sets(batch.column(1), width):
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                keys, bands = np.zeros((len(counts), 2), np.uint64), np.zeros((len(full), BANDS), np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    keys[full, 0] = np.add.reduceat(mix64(hashes), starts)
                    keys[full, 1] = np.add.reduceat(mix64(hashes ^ np.uint64(0x5BD1E995)), starts)
                    marks = circulant_signatures(hashes, np.append(starts, len(hashes))).astype(np.uint64)
                    bands += np.arange(1, BANDS + 1, dtype=np.uint64)
                    for r in range(ROWS):
                        bands = mix64(bands ^ marks[:, r::ROWS])
                ends = np.zeros(len(counts) + 1, np.int32)
                ends[1:] = np.cumsum(counts > 0) * BANDS
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64)),
                                                 mask=pa.array(counts == 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(counts.astype(np.int64)),
                     pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(counts), [None, pa.py_buffer(keys)])
                     .cast(pa.binary()), lists], ["id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, n_shingles long, set_key binary, bands array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full shingle sets are similar enough."""
    def one_set(text: pa.Array) -> np.ndarray:
        found = [hashes for _, _, hashes, _ in shingle_sets(text, width)]
        return found[0] if found else np.zeros(0, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, None
        for batch in batches:
            keep, dst = np.zeros(batch.num_rows, bool), batch.column(1).to_numpy()
            for i, j, hashes, bounds in shingle_sets(batch.column(2), width):
                for row in range(i, j):
                    if dst[row] != last:  # the join leaves the rows of a pivot together
                        last, pivot = dst[row], one_set(batch.column(3).slice(row, 1))
                    own = hashes[bounds[row - i]:bounds[row - i + 1]]
                    low, high = sorted((len(own), len(pivot)))
                    if 100 * low < percent * high:
                        continue
                    at = np.searchsorted(pivot, own)
                    at[at == len(pivot)] = 0
                    both = int((pivot[at] == own).sum())
                    keep[row] = 100 * both >= percent * (len(own) + len(pivot) - both)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["src", "dst"]).filter(pa.array(keep))

    own = texts.select(F.col("id").alias("src"), F.col("text").alias("src_text"))
    other = texts.select(F.col("id").alias("dst"), F.col("text").alias("dst_text"))
    return (pairs.join(own, "src").join(other, "dst").select("src", "dst", "src_text", "dst_text")
            .mapInArrow(run, "src long, dst long"))


def _linked_groups(percent: int, width: int):
    """Links between different groups inside a task: members that ask against those that don't, or all against all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "task", 256):
            found = [(hashes, np.diff(starts)) for _, _, hashes, starts in shingle_sets(rows.column("text").combine_chunks(), width)]
            hashes, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
            first = np.concatenate(([0], np.cumsum(sizes)))
            ids, groups = rows.column("rep").to_numpy(), rows.column("component").to_numpy()
            asks = rows.column("asks").to_numpy(zero_copy_only=False)
            out = [(np.zeros(0, np.int64),) * 2]
            for i, j in zip(bounds[:-1], bounds[1:], strict=True):
                names, shingle = np.unique(hashes[first[i]:first[j]], return_inverse=True)
                starts, held = first[i:j] - first[i], np.zeros(len(names), np.int64)
                others = ~asks[i:j] if not asks[i:j].all() else asks[i:j]
                for row in np.flatnonzero(asks[i:j]):
                    own = shingle[starts[row]:starts[row] + sizes[i + row]]
                    held[own] = 1
                    both = np.add.reduceat(held[shingle], starts)
                    held[own] = 0
                    near = 100 * both >= percent * (len(own) + sizes[i:j] - both)
                    near = np.flatnonzero(near & others & (groups[i:j] != groups[i + row]))
                    out.append((np.full(len(near), ids[i + row]), ids[i + near]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["src", "dst"])
    return run


def _open_tasks(members: DataFrame, groups: DataFrame, block_rows: int, block_shingles: int) -> DataFrame:
    """Members of buckets that hold several groups, dealt to the tasks that compare them."""
    named = members.join(groups.withColumnRenamed("id", "rep"), "rep", "left").select(
        "bucket", "rep", "n_shingles", F.coalesce("component", "rep").alias("component"))
    sizes = named.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    several = sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component", "shingles")).alias("most"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))
    blocks = lambda n, shingles: F.greatest(F.ceil(n / block_rows), F.ceil(shingles / block_shingles))
    several = several.filter(F.col("n") > F.col("most.n")).select(
        "bucket", F.col("most.component").alias("largest"), blocks(F.col("most.n"), F.col("most.shingles")).alias("inside"),
        blocks(F.col("n") - F.col("most.n"), F.col("shingles") - F.col("most.shingles")).alias("outside"))
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    asks = F.col("component") != F.col("largest")
    dealt = named.join(several, "bucket").select(
        "*", asks.alias("outer"), F.pmod(F.xxhash64("rep"), F.when(asks, F.col("outside")).otherwise(F.col("inside"))).alias("block"))
    # (block of outer members, what it meets, number of that block, whether the row asks there)
    task = lambda outer, kind, other, ask: F.struct(outer.alias("a"), F.lit(kind).alias("kind"), other.alias("b"), ask.alias("asks"))
    own, yes, no = F.col("block"), F.lit(True), F.lit(False)
    with_inner = F.transform(numbers("inside"), lambda k: task(own, "inner", k, yes))
    with_outer = F.transform(numbers("outside"), lambda k: task(F.least(own, k), "outer", F.greatest(own, k), own <= k))
    inner = F.transform(numbers("outside"), lambda k: task(k, "inner", own, no))
    return dealt.withColumn("at", F.explode(F.when(F.col("outer"), F.concat(with_inner, with_outer)).otherwise(inner))).select(
        F.xxhash64("bucket", "at.a", "at.kind", "at.b").alias("task"), "rep", "component", "at.asks")


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
                    block_rows: int = BLOCK_ROWS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per document: id, n_shingles and component, the smallest id reachable over links (itself included).

    Documents link when their sets of distinct ``width``-word shingles share
    at least ``percent`` hundredths of their union. A text with fewer words is
    one shingle; an empty or null text has none and links with nothing.
    Rows with a null id are left out; ids are taken to be unique.
    """
    docs = docs.filter(F.col(id_col).isNotNull())
    marks = written(signatures(docs, text_col, id_col, width), "signatures")
    own = marks.filter("n_shingles > 0")
    same = own.groupBy("set_key").agg(F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands"),
                                     F.first("n_shingles").alias("n_shingles"))
    spread = same.select("rep", "n_shingles", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.min("rep").alias("low"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = written(spread.join(shared, "bucket"), "buckets")
    wanted = members.select(F.col("rep").alias("id")).distinct()
    texts = written(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .join(wanted, "id", "left_semi"), "candidates")

    stars = members.filter("rep > low").select(F.col("rep").alias("src"), F.col("low").alias("dst")).distinct()
    links = written(_confirmed(stars, texts, width, percent), "confirmed")
    tasks = written(_open_tasks(members, connected_components(links), block_rows, block_shingles), "open")
    more = (tasks.join(texts.withColumnRenamed("id", "rep"), "rep").repartition("task").sortWithinPartitions("task")
            .select("task", "rep", "component", "asks", "text").mapInArrow(_linked_groups(percent, width), "src long, dst long"))
    groups = connected_components(links.unionByName(more))
    reps = same.select("set_key", "rep").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    return (marks.select("id", "n_shingles", "set_key")
            .join(reps.select("set_key", F.coalesce("component", "rep").alias("component")), "set_key", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))
