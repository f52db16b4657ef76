"""Exact removal of long byte strings that a corpus holds more than once.

Equal strings have equal anchors: in every string of the given length, the
run of 32 bytes with the smallest hash. Neighbouring places of a text that
have equal anchors form a stretch; only stretches whose anchor occurs at
another place can hold a repeat. These are brought together by anchor, a suffix array of the
different ones is built in two stages, and places whose suffixes share enough
with a neighbour in it are repeats. Nothing but hashes of anchors and the
stretches that may repeat is shuffled by content.

An anchor with very many stretches is dealt over several tasks. What is alone
there may still repeat in another one, so such tasks also hand on a digest
of each string, and these are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskade.llm.grouped import whole_groups
from caskade.llm.ranges import without_ranges
from caskade.llm.suffixes import equal_starts, repeated_starts
from caskade.llm.textbytes import mix64, utf8_buffer

LENGTH = 200
# Stretches of one anchor that a task takes.
STRETCHES = 20_000
# Parts into which the stretches of an anchor fall when it is looked up, at most 64.
PARTS = 32

_ANCHOR = 32
_PLACES = 1 << 17  # places worked on at a time; their number fills the low bits of a ranked hash
_LOW = np.uint64(_PLACES * 2 - 1)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each place on."""
    eights = np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))
    h = eights * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    for step, factor in ((8, 0xD6E8FEB86659FD93), (16, 0xA0761D6478BD642F)):
        h = h[:-step] * np.uint64(factor) + h[step:]
        h ^= h >> np.uint64(29)
    return mix64(h)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(starts, sizes, anchors, places): runs of places whose next ``length`` bytes lie in one text and have equal anchors.

    ``places`` tells at how many places the anchor stands in the stretch: many
    where a text repeats one character, which is still one stretch.
    """
    width = length - _ANCHOR + 1
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for at in range(0, len(data) - length + 1, _PLACES):
        part = data[at:at + _PLACES + length - 1]
        hashes = anchor_hashes(part)
        low = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first place wins
        span = 1
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        low = np.minimum(low[:len(low) - width + span], low[width - span:])
        starts = np.arange(at, at + len(low))
        ends = offsets[np.searchsorted(offsets, starts, side="right")]
        inside = starts + length <= ends
        moved, new = np.ones(len(low), bool), np.ones(len(low), bool)
        moved[1:] = low[1:] != low[:-1]
        new[1:] = ((low[1:] & ~_LOW) != (low[:-1] & ~_LOW)) | (ends[1:] != ends[:-1])
        heads = np.flatnonzero(new)
        sizes, places = np.add.reduceat(inside, heads), np.add.reduceat((moved | new) & inside, heads)
        some = sizes > 0
        out.append((starts[heads[some]], sizes[some], low[heads[some]] & ~_LOW, places[some]))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def _anchored(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            starts, sizes, anchors, places = stretches(data, offsets, length)
            text = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array((starts - offsets[text]).astype(np.int32)),
                 pa.array(sizes.astype(np.int32)), pa.array(anchors.view(np.int64)), pa.array(places.astype(np.int32))],
                ["id", "start", "size", "anchor", "places"])
    return run


def _cut_out(length: int):
    """The bytes of each listed stretch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            lists = batch.column(2)
            found = lists.flatten()
            starts, sizes, task, split = (found.field(k) for k in range(4))
            of = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            first = offsets[of] + starts.to_numpy()
            last = first + sizes.to_numpy() + length - 1
            view = memoryview(np.ascontiguousarray(data))
            pieces = pa.array([bytes(view[i:j]) for i, j in zip(first.tolist(), last.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([task, split, batch.column(0).take(pa.array(of)), starts, pieces],
                                             ["task", "split", "id", "start", "piece"])
    return run


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)


def _joined(pieces: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces as one array, where a string of ``length`` bytes may start in it, and where each piece ends."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(piece) for piece in pieces], dtype=int)
    wanted = np.ones(len(data), bool)
    for end in ends.tolist():
        wanted[end - length + 1:end] = False
    return data, wanted, ends


def _mark(piece: bytes, place: int, length: int) -> bytes:
    return hashlib.blake2b(piece[place:place + length], digest_size=16).digest()


# Both take the rows that hold each piece, the rows' columns and the bounds of groups, and list (id, from, to, mark).

def _all_copies(known: dict[bytes, list], ids: list, starts: list, split: list, bounds: np.ndarray, length: int) -> list:
    """Ranges of strings found twice; of split groups also digests of strings, open or as a sign of one."""
    # Where all pieces of an anchor are equal, every string in them repeats: there is nothing to sort.
    group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    kinds = np.bincount(group[[own[0] for own in known.values()]], minlength=len(bounds) - 1)
    varied = [piece for piece, own in known.items() if kinds[group[own[0]]] > 1 or len(own) == 1]
    data, wanted, ends = _joined(varied, length)
    found = repeated_starts(data, wanted, length)
    flags = {piece: found[end - len(piece):end - length + 1] for piece, end in zip(varied, ends.tolist(), strict=True)}
    out = []
    for piece, own in known.items():
        again = flags.get(piece)
        if len(own) > 1:
            again = np.ones(len(piece) - length + 1, bool)
        for i, j in _runs(again):
            out += [(ids[row], starts[row] + i, starts[row] + j + length - 1, None) for row in own]
        if split[own[0]]:
            for place, twice in enumerate(again.tolist()):
                mark, at = _mark(piece, place, length), starts[own[0]] + place
                out.append((None, None, None, mark) if twice else (ids[own[0]], at, at + length, mark))
    return out


def _later_copies(known: dict[bytes, list], ids: list, starts: list, split: list, bounds: np.ndarray, length: int) -> list:
    """Ranges of strings that also start earlier; of split groups also the earliest of each string, with its digest."""
    data, wanted, ends = _joined(list(known), length)
    firsts = [min(own, key=lambda row: (ids[row], starts[row])) for own in known.values()]
    begins = np.append(0, ends[:-1])
    of = np.repeat(np.arange(len(ends)), ends - begins)
    texts = np.array([ids[row] for row in firsts], np.int64)[of]
    places = (np.array([starts[row] for row in firsts], np.int64) - begins)[of] + np.arange(len(data))
    strings = equal_starts(data, wanted, length)
    order = np.lexsort((places, texts, strings))
    order = order[strings[order] >= 0]
    earliest = np.zeros(len(data), bool)
    earliest[order[np.flatnonzero(np.diff(strings[order], prepend=-1))]] = True
    out = []
    for (piece, own), first, begin in zip(known.items(), firsts, begins.tolist(), strict=True):
        stays = earliest[begin:begin + len(piece) - length + 1]
        out += [(ids[first], starts[first] + i, starts[first] + j + length - 1, None) for i, j in _runs(~stays)]
        out += [(ids[row], starts[row], starts[row] + len(piece), None) for row in own if row != first]
        if split[first]:
            out += [(ids[first], starts[first] + place, starts[first] + place + length, _mark(piece, place, length))
                    for place in np.flatnonzero(stays).tolist()]
    return out


def _repeats(length: int, keep_first: bool):
    """Byte ranges of the strings that go, and what split groups hand on about the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "task", 8192):
            known: dict[bytes, list] = {}
            for row, piece in enumerate(rows.column("piece").to_pylist()):
                known.setdefault(piece, []).append(row)
            ids, starts, split = (rows.column(name).to_pylist() for name in ("id", "start", "split"))
            out = (_later_copies if keep_first else _all_copies)(known, ids, starts, split, bounds, length)
            columns = zip(*out, strict=True) if out else [()] * 4
            kinds_of = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds_of, strict=True)],
                                             ["id", "from", "to", "mark"])
    return run


def drop_repeated_strings(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH,
                          stretches_each: int = STRETCHES, whole_characters: bool = False, keep_first: bool = False) -> DataFrame:
    """Per document: id, n_bytes, removed (ascending byte ranges ``from``, ``to``), kept (the other bytes) and row.

    A byte goes if it lies in a string of ``length`` bytes (a multiple of 8,
    at least 40) that also starts at another place of any text, the same one
    included. Texts are judged as they came, as UTF-8. Null texts are empty,
    rows with a null id are left out, and ids are taken to be unique. A cut
    may fall inside a character, so ``kept`` is binary; ``whole_characters``
    keeps such characters whole. With ``keep_first``, a string counts only if
    it also starts earlier, in a text with a smaller id or further ahead in
    the same one, so that one copy stays; of a text that repeats itself
    without a gap, the first period stays. ``row`` is a struct of the document's other
    columns, whatever their names.
    """
    others = [F.col(c) for c in docs.columns if c not in (id_col, text_col)]
    others = (F.struct(*others) if others else F.lit(None).cast("int")).alias("row")
    texts = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), others)
    found = texts.filter(F.octet_length("text") >= length).select("id", "text").mapInArrow(
        _anchored(length), "id long, start int, size int, anchor long, places int").withColumn(
        "part", F.pmod(F.xxhash64("start", "id"), F.lit(PARTS)).cast("int"))
    # The bits of ``held`` tell in which parts an anchor occurs: a frequent one is looked up by many tasks, each with its part.
    again = found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.sum("places").alias("all"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("held"))
    again = again.filter("all > 1").select("anchor", "n", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("held", part) == 1)).alias("part"))
    parts = F.ceil(F.col("n") / stretches_each)
    shared = found.join(again, ["anchor", "part"]).select(
        "id", F.struct("start", "size",
                       F.xxhash64("anchor", F.pmod(F.xxhash64("id", "start"), parts)).alias("task"),
                       (parts > 1).alias("split")).alias("stretch"))
    lists = shared.groupBy("id").agg(F.collect_list("stretch").alias("stretches"))
    # With the same columns here and at the end, both joins read the texts from one shuffle.
    pieces = texts.join(lists, "id").select("id", "text", "stretches", "row").mapInArrow(
        _cut_out(length), "task long, split boolean, id long, start int, piece binary")
    ranges = pieces.repartition("task").sortWithinPartitions("task").mapInArrow(
        _repeats(length, keep_first), "id long, from int, to int, mark binary")
    # A digest comes at most once from each task of an anchor, so few rows share one.
    own = F.coalesce("mark", F.concat(F.lit("-"), F.col("id"), F.lit("-"), F.col("from")).cast("binary"))
    alike = Window.partitionBy(own)
    seen = F.row_number().over(alike.orderBy("id", "from")) if keep_first else F.count(F.lit(1)).over(alike)
    ranges = ranges.withColumn("seen", seen).filter(
        "id is not null and (mark is null or seen > 1)")
    cuts = ranges.groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    return without_ranges(texts.join(cuts, "id", "left"), whole_characters).select("id", "n_bytes", "removed", "kept", "row")
