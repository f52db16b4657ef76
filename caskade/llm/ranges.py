"""Texts without byte ranges that were found in them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caskade.llm.schemas import extended
from caskade.llm.textbytes import utf8_buffer


def _shrunk(part: dict, inside: np.ndarray, first: int) -> dict:
    """The range without characters that it covers only in part."""
    start, end = part["from"], part["to"]
    while inside[first + start]:
        start += 1
    while end > start and inside[first + end]:
        end -= 1
    return {"from": start, "to": end}


def _kept(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8_buffer(batch.column(1))
        # True where a place lies inside a character.
        inside = np.append((data & 0xC0) == 0x80, False) if whole_characters else None
        view, kept, spans = memoryview(np.ascontiguousarray(data)), [], []
        for row, ranges in enumerate(batch.column(2).to_pylist()):
            first, last = int(offsets[row]), int(offsets[row + 1])
            merged: list[dict] = []
            for part in sorted(ranges or (), key=lambda r: r["from"]):
                if merged and part["from"] <= merged[-1]["to"]:
                    merged[-1]["to"] = max(merged[-1]["to"], part["to"])
                else:
                    merged.append(part)
            if whole_characters:
                merged = [part for part in (_shrunk(part, inside, first) for part in merged) if part["from"] < part["to"]]
            edges = [0, *(x for part in merged for x in (part["from"], part["to"])), last - first]
            kept.append(b"".join(view[first + a:first + b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append(merged)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[3:], batch.column(0), pa.array(np.diff(offsets)), pa.array(spans, pa.list_(pa.struct(
                [("from", pa.int32()), ("to", pa.int32())]))), pa.array(kept, pa.binary())],
            [*batch.schema.names[3:], "id", "n_bytes", "removed", "kept"])


def without_ranges(texts: DataFrame, whole_characters: bool = False) -> DataFrame:
    """From (id, text, ranges, ...): the other columns, then id, n_bytes, removed and kept.

    ``ranges`` is an array of byte ranges (``from``, ``to``) in any order, or
    null; ``removed`` has them merged and ascending, ``kept`` the other bytes
    of the text. With ``whole_characters``, a character that a range covers in
    part stays, so that ``kept`` is text again. A null text is empty.
    """
    others = [c for c in texts.columns if c not in ("id", "text", "ranges")]
    schema = extended(texts.select(*others), "id long, n_bytes long, removed array<struct<from:int,to:int>>, kept binary")
    return texts.select("id", "text", "ranges", *others).mapInArrow(
        partial(_kept, whole_characters=whole_characters), schema)
