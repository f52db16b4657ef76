"""The trie of conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns.
Every turn is hashed with its number, and the running sums of a conversation's
hashes name its prefixes, so nodes come from one aggregation.

Totals are passed up by time-forward processing: nodes are read deepest level
first, and each sends its totals to its parent through a priority queue that
spills to disk. Conversations are cut into shards by ranges of their order in
the trie. A node whose conversations all lie in one shard is settled there;
the few that reach over a border of shards, at most one a level and border,
are settled afterwards from the totals that the shards' roots send them.
"""

from __future__ import annotations

import hashlib
import heapq
import tempfile
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskade.functions.distribution import running_totals
from caskade.llm.components import written
from caskade.llm.schemas import extended

# Turns of a conversation that decide its place among the shards.
ORDER_TURNS = 64
# Messages that a queue holds in memory.
QUEUE_MESSAGES = 500_000
# Conversation ids that are joined into one piece of text before hashing.
IDS_A_PIECE = 1024

_SMALLEST = -(1 << 63)
_HASH = "decimal(38,0)"


class SpillingQueue:
    """A priority queue of equally long tuples of 64-bit integers, smallest first.

    Beyond ``limit`` tuples it writes a sorted run to an unnamed temporary
    file and merges the runs when they are read.
    """

    def __init__(self, width: int, limit: int = QUEUE_MESSAGES):
        self.width, self.limit, self.waiting, self.runs = width, limit, [], []

    def push(self, item: tuple[int, ...]) -> None:
        heapq.heappush(self.waiting, item)
        if len(self.waiting) > self.limit:
            file = tempfile.TemporaryFile()
            np.array(sorted(self.waiting), np.int64).tofile(file)
            file.seek(0)
            self.waiting = []
            self._advance(self._read(file))

    def _read(self, file) -> Iterator[tuple[int, ...]]:
        with file:
            while len(block := np.fromfile(file, np.int64, 4096 * self.width)):
                yield from map(tuple, block.reshape(-1, self.width).tolist())

    def _advance(self, run: Iterator[tuple[int, ...]]) -> None:
        head = next(run, None)
        if head is not None:
            heapq.heappush(self.runs, (head, id(run), run))

    def pop_until(self, key: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        """Take out, in order, every tuple that begins with ``key`` or with something smaller."""
        while True:
            spilled = bool(self.runs) and (not self.waiting or self.runs[0][0] < self.waiting[0])
            if not spilled and not self.waiting:
                return
            head = self.runs[0][0] if spilled else self.waiting[0]
            if head[:len(key)] > key:
                return
            if spilled:
                self._advance(heapq.heappop(self.runs)[2])
            else:
                heapq.heappop(self.waiting)
            yield head


def _settled(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Nodes with the totals of their subtrees, then what is to be sent to parents elsewhere.

    Rows come by shard, deepest level first, messages from elsewhere before
    the node that they are for.
    """
    names = ["shard", "up", "conv_id", "is_node", "parent_conv_id", "is_inner", "n_children", "n_leaves", "saved_tokens"]
    queue, shard, schema, sent = SpillingQueue(5, limit), None, None, {}
    children = leaves = saved = 0
    for batch in batches:
        schema = batch.schema
        totals = []
        for own, up, conv, is_node, parent, inner, *given in zip(*[batch.column(n).to_pylist() for n in names], strict=True):
            if own != shard:
                queue, shard = SpillingQueue(5, limit), own
            if not is_node:
                children, leaves, saved = children + given[0], leaves + given[1], saved + given[2]
                totals.append((0, 0, 0))
                continue
            saved += given[2]
            for message in queue.pop_until((up, conv)):
                children, leaves, saved = children + message[2], leaves + message[3], saved + message[4]
            leaves = leaves or 1
            totals.append((children, leaves, saved))
            if inner:
                queue.push((up + 1, parent, 1, leaves, saved))
            elif parent is not None:
                before = sent.get((up + 1, parent), (0, 0, 0))
                sent[up + 1, parent] = (before[0] + 1, before[1] + leaves, before[2] + saved)
            children = leaves = saved = 0
        columns = list(batch.columns)
        for i, name in enumerate(names[-3:]):
            columns[schema.get_field_index(name)] = pa.array([t[i] for t in totals], pa.int64())
        yield pa.RecordBatch.from_arrays(columns, schema=schema).filter(batch.column(schema.get_field_index("is_node")))
    if sent:
        rows = [{"up": up, "conv_id": conv, "is_node": False, "n_children": n, "n_leaves": m, "saved_tokens": s}
                for (up, conv), (n, m, s) in sent.items()]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for the pieces of each node, which are read in order and never held together."""
    node, digest = None, None
    names = ["depth", "high", "low", "ends_sha256"]

    def closed(done: list) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.decimal128(38), pa.decimal128(38), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done, strict=True), kinds, strict=True)], names)

    for batch in batches:
        done = []
        for *own, piece in zip(*[batch.column(n).to_pylist() for n in (*names[:3], "ids")], strict=True):
            if own == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(piece.encode())
        if done:
            yield closed(done)
    if node:
        yield closed([(*node, digest.hexdigest())])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) with turns numbered from 1.

    Turns without a number come first; equal numbers go by role, then text. A
    null role or text is empty, and rows without a conv_id are left out. A
    conversation that holds most of the turns is numbered by many tasks.
    """
    ordered = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(_SMALLEST)).alias("at"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("n"))
    return running_totals(ordered, ["conv_id"], "at", ["n"], tiebreak=["role", "text"]).select(
        "conv_id", F.col("cum_n").cast("long").alias("turn"), "role", "text")


def _prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """A row for every prefix of every conversation: its depth and name, its parent's name, and the bytes of its last text."""
    hashed = numbered_turns(turns).select(
        "conv_id", "turn", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("turn", "role", "text").alias("own"),
        F.xxhash64("turn", "role", "text").cast(_HASH).alias("high"), F.xxhash64("text", "turn", "role", F.lit(1)).cast(_HASH).alias("low"))
    named = running_totals(hashed, ["conv_id"], "turn", ["high", "low"]).select(
        "conv_id", F.col("turn").alias("depth"), F.col("cum_high").cast(_HASH).alias("high"), F.col("cum_low").cast(_HASH).alias("low"),
        (F.col("cum_high") - F.col("high")).cast(_HASH).alias("parent_high"),
        (F.col("cum_low") - F.col("low")).cast(_HASH).alias("parent_low"), "n_bytes", "own")
    zero, none = F.lit(0).cast(_HASH), F.lit(None).cast(_HASH)
    roots = members.select("conv_id", F.lit(0).cast("long").alias("depth"), zero.alias("high"), zero.alias("low"),
                           none.alias("parent_high"), none.alias("parent_low"), F.lit(0).cast("long").alias("n_bytes"),
                           F.lit(0).cast("long").alias("own"))
    return written(named.unionByName(roots), "prefixes")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, queue_messages: int = QUEUE_MESSAGES) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the textless root (depth 0) on.

    ``turns`` has conv_id, turn, role and text, ordered as in
    :func:`numbered_turns`; ``conversations`` may add ids (conv_id) of
    conversations without turns. A node is named by its smallest member and its
    depth: conv_id, depth, parent_conv_id (null for the root), n_convs (members),
    n_children, n_leaves (childless nodes in the subtree, itself included),
    saved_tokens (over the subtree, the bytes of each node's last text for
    every member but one) and ends_sha256 (of the ids, ascending and joined by
    commas, of the members that end here). No conversations give no rows.
    """
    spark = turns.sparkSession
    members = turns.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        members = members.unionByName(conversations.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")))
    prefixes = _prefixes(turns, members.distinct())
    name = ["depth", "high", "low"]

    begins = F.when((F.col("depth") > 0) & (F.col("depth") <= ORDER_TURNS), F.struct("depth", "own"))
    whole = prefixes.groupBy("conv_id").agg(F.sort_array(F.collect_list(begins)).alias("path"),
                                            F.max(F.struct(*name)).alias("end"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = written(whole.repartitionByRange(parts, "path", "conv_id").select(
        "conv_id", "end.*", F.spark_partition_id().alias("shard")), "shards")

    pieces = placed.groupBy(*name, F.floor(F.col("conv_id") / IDS_A_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = pieces.repartition(*name).sortWithinPartitions(*name, "piece").select(*name, "ids").mapInArrow(
        _digests, f"depth long, high {_HASH}, low {_HASH}, ends_sha256 string")

    nodes = written(prefixes.join(placed.select("conv_id", "shard"), "conv_id").groupBy(*name).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.max("parent_high").alias("parent_high"), F.max("parent_low").alias("parent_low"),
        F.when(F.min("shard") == F.max("shard"), F.min("shard")).otherwise(-1).alias("shard")), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("shard").alias("parent_shard"))
    empty = F.sha2(F.lit("").cast("binary"), 256)
    rows = (nodes.join(parents, ["depth", "parent_high", "parent_low"], "left").join(ends, name, "left").select(
        "shard", (-F.col("depth")).alias("up"), "conv_id", F.lit(True).alias("is_node"), "parent_conv_id",
        F.coalesce(F.col("parent_shard") == F.col("shard"), F.lit(False)).alias("is_inner"),
        F.lit(0).cast("long").alias("n_children"), F.lit(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"), "n_convs",
        F.coalesce("ends_sha256", empty).alias("ends_sha256")))
    rows = written(rows, "tree")
    order = ["shard", "up", "conv_id", "is_node"]
    settle = lambda tree: tree.sortWithinPartitions(*order).mapInArrow(partial(_settled, limit=queue_messages), extended(tree, ""))
    inner = written(settle(rows.filter("shard >= 0").repartition("shard")), "settled")
    # What reaches over borders: few nodes, whatever the number of conversations.
    top = settle(rows.filter("shard < 0").unionByName(inner.filter(~F.col("is_node")).withColumn("shard", F.lit(-1))).coalesce(1))
    return inner.filter("is_node").unionByName(top.filter("is_node")).select(
        "conv_id", (-F.col("up")).alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
