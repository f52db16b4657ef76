"""Periodic runs, conversation tries and the dimension scan against plain versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskade.llm import dimension_scan, periodic_runs, prefix_trie


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = max(j, i + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def _plain_collapsed(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def test_runs_equal_plain_search(spark):
    # Texts are made up of few different words, so that they repeat by chance and by construction.
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "é " * 9, "x\x0by z " * 6, "b " * 3000]
    for _ in range(60):
        words = [str(rng.randrange(rng.choice([2, 3, 40]))) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(3)):
            unit = [str(rng.randrange(40)) for _ in range(rng.randrange(1, 70))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 9)[:rng.randrange(9 * len(unit))]
        texts.append("  ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.find_runs(table).collect()}
    split = lambda text: [w.decode() for w in (text or "").encode().split()]
    for i, text in enumerate(texts):
        words = split(text)
        runs = _plain_runs(words)
        assert [(r.start, r.period, r.length) for r in found[i].runs] == runs
        assert found[i].n_words == len(words) and found[i].collapsed == _plain_collapsed(words, runs)
    assert sum(len(r.runs) for r in found.values()) > 30
    assert periodic_runs.find_runs(table.filter("doc_id < 0")).count() == 0


def _plain_trie(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for path in nodes:
        if path:
            children.setdefault(path[:-1], []).append(path)
    out = {}
    for path in sorted(nodes, key=len, reverse=True):
        own = (len(nodes[path]) - 1) * len(path[-1][1].encode()) if path else 0
        below = [out[child] for child in children.get(path, [])]
        ends = ",".join(map(str, sorted(c for c in nodes[path] if len(conversations[c]) == len(path))))
        out[path] = (min(nodes[path]), len(path), min(nodes[path[:-1]]) if path else None, len(nodes[path]), len(below),
                     sum(b[5] for b in below) or 1, own + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("queue", [2, 1000])
def test_trie_equals_plain_one(spark, queue):
    # Turns are made up: few different ones, so that conversations share beginnings, and many copies of one conversation.
    rng = random.Random(4)
    rows = [(conv, turn, rng.choice(["user", "bot"]), rng.choice(["hi", "née", "ok"])) for conv in range(80)
            for turn in range(rng.randrange(1, 7))]
    rows += [(conv, turn, "user", f"copy {turn}") for conv in range(1000, 3500, 25) for turn in range(4)]
    rows += [(90, None, None, "later"), (90, None, None, None), (90, 1, "user", None), (90, 1, "user", None), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    silent = spark.createDataFrame([(95,), (3,), (None,)], "conv_id long")
    conversations = {95: []}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None),
                                         key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    found = prefix_trie.build_trie(turns, silent, queue_messages=queue).collect()
    assert sorted(map(tuple, found), key=str) == _plain_trie(conversations)
    assert prefix_trie.build_trie(turns.filter("conv_id < 0")).count() == 0


def test_spilling_queue_keeps_order():
    rng = random.Random(5)
    items = [(rng.randrange(9), rng.randrange(99)) for _ in range(500)]
    queue = prefix_trie.SpillingQueue(2, limit=7)
    for item in items:
        queue.push(item)
    assert list(queue.pop_until((3,))) == sorted(i for i in items if i[0] <= 3)
    queue.push((5, -1))
    assert list(queue.pop_until((9,))) == sorted([*(i for i in items if i[0] > 3), (5, -1)])


def _nearest(rows, queries, top):
    vectors, ids = np.array([v for _, v in rows], np.float32).astype(float), np.array([i for i, _ in rows])
    out = {}
    for q in queries:
        scores = (vectors * vectors[ids == q][0]).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:top]
        out[int(q)] = [(int(ids[k]), float(scores[k])) for k in order]
    return out


def test_dimension_scan_finds_neighbours(spark):
    # A third of the vectors are copies of one; the others lie around 30 centres and differ in length.
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((30, 24))
    rows = [(i, (centres[i % 30] + 0.4 * rng.standard_normal(24)).tolist()) for i in range(4000)]
    rows += [(i, centres[0].tolist()) for i in range(4000, 6000)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23]
    table = spark.createDataFrame(rows + [(9000 + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])],
                                  "vec_id long, embedding array<float>").repartition(5)
    found = {}
    for r in dimension_scan.near_products(table, F.col("vec_id") % 50 == 0, top=10, block_rows=300, block_queries=50).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = _nearest(rows, range(0, 6000, 50), 10)
    assert found.keys() == expected.keys()
    hits = sum(len({v for _, v, _ in found[q]} & {v for v, _ in best}) for q, best in expected.items())
    assert hits >= 0.95 * 10 * len(expected)
    scores = {(q, v): s for q, best in _nearest(rows, expected, len(rows)).items() for v, s in best}
    for q, best in found.items():
        assert [rank for rank, _, _ in sorted(best)] == list(range(1, 11))
        assert all(abs(scores[q, v] - s) < 1e-12 for _, v, s in best)
        assert [(-s, v) for _, v, s in sorted(best)] == sorted((-s, v) for _, v, s in best)


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 6)], "vec_id long, embedding array<float>")
    found = dimension_scan.near_products(table, F.col("vec_id") == 2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(5, 11.0), (4, 9.0), (3, 7.0), (1, 3.0)]
    assert dimension_scan.near_products(table.filter("vec_id > 9"), F.lit(True)).count() == 0
