"""Removal of lines and sentences that a corpus has said before.

Every line with words is a unit, however short. A line of several sentences is
also cut after the punctuation that ends them, so that a sentence is found
inside other lines. Units are compared by a digest of their words, so that case
and spacing don't matter. The earliest unit of each digest stays; every later
one is removed, with its place in the original text on record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskade.llm.ranges import without_ranges
from caskade.llm.textbytes import lower_ascii, mix64, not_space, span_hashes, text_blocks, utf8_buffer, word_bounds

# Shorter sentences inside a line are everyday phrases and stay; no six words are shorter.
LEAST_CHARS = 11


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(starts, ends, first, closes): words as of :func:`word_bounds`, and which of them end a sentence.

    The marks that end a sentence in scripts without spaces (。！？) end a word as well.
    """
    starts, ends, first = word_bounds(data, offsets)
    last = data[ends - 1]
    closes = (last == 0x2E) | (last == 0x21) | (last == 0x3F)  # . ! ?
    one, two, three = data[:-2], data[1:-1], data[2:]
    marks = np.flatnonzero((one == 0xE3) & (two == 0x80) & (three == 0x82)
                           | (one == 0xEF) & (two == 0xBC) & ((three == 0x81) | (three == 0x9F))) + 3
    if len(marks):
        ended = np.concatenate((ends[closes], marks))
        inner = marks[marks < len(data)]
        starts = np.union1d(starts, inner[not_space(data[inner])])
        ends, first = np.union1d(ends, marks), np.searchsorted(starts, offsets)
        closes = np.isin(ends, ended)
    return starts, ends, first, closes


def unit_digests(data: np.ndarray, offsets: np.ndarray, least_chars: int = LEAST_CHARS) -> tuple[np.ndarray, ...]:
    """(text, start, end, digest, second digest) of each unit; ``end`` is where the next word begins.

    Units are all lines, and the sentences of at least ``least_chars`` characters in lines of several.
    """
    starts, ends, first, closes = _words(data, offsets)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    breaks = np.concatenate(([0], np.cumsum(data == 0x0A)))
    opens_line = np.append(True, breaks[starts[1:]] > breaks[ends[:-1]])
    opens_line[first[:-1][first[:-1] < len(starts)]] = True
    words = span_hashes(lower_ascii(data), starts, ends - starts)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = chars[ends] - chars[starts] + 1  # with the space after the word

    def units(heads: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
        text = np.searchsorted(first, heads, side="right") - 1
        place = (np.arange(len(starts)) - np.repeat(heads, np.diff(heads, append=len(starts)))).astype(np.uint64)
        one = np.add.reduceat(mix64(words + place * np.uint64(0x9E3779B97F4A7C15)), heads)
        two = np.add.reduceat(mix64(words ^ mix64(place + np.uint64(1))), heads)
        stop = np.minimum(np.append(starts[heads[1:]], len(data)), offsets[text + 1])
        return tuple(x[wanted] for x in (text, starts[heads], stop, one, two))

    lines = np.flatnonzero(opens_line)
    heads = np.flatnonzero(opens_line | np.append(True, closes[:-1]))
    whole = opens_line[heads] & np.append(opens_line[heads[1:]], True)
    sentences = units(heads, ~whole & (np.add.reduceat(chars, heads) - 1 >= least_chars))
    return tuple(np.concatenate(x) for x in zip(units(lines, np.ones(len(lines), bool)), sentences, strict=True))


def _units(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            for i, j in text_blocks(offsets):
                text, start, stop, one, two = unit_digests(
                    data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], least_chars)
                base = (offsets[i:j] - offsets[i])[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                     batch.column(0).take(pa.array(i + text)), pa.array((start - base).astype(np.int32)),
                     pa.array((stop - base).astype(np.int32))], ["one", "two", "id", "from", "to"])
    return run


def drop_repeated_units(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                        least_chars: int = LEAST_CHARS) -> DataFrame:
    """Per document: id, n_bytes, removed (byte ranges ``from``, ``to`` of the text as it came) and kept (the rest).

    The earliest unit is that of the smallest id, and within a text the first.
    A removed unit takes the white space after it along. Null and empty texts
    stay empty. Ids are taken to be unique and not null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    units = texts.mapInArrow(_units(least_chars), "one long, two long, id long, from int, to int")
    place = F.struct("id", "from")
    known = units.groupBy("one", "two").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = units.join(known, ["one", "two"]).filter(place > F.col("earliest"))
    ranges = later.groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    return without_ranges(texts.join(ranges, "id", "left"))
