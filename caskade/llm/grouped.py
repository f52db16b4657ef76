"""Whole groups of rows inside a task, without one call per group and without holding a partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """(rows, bounds) from batches sorted by the integer column ``key``: group g is rows bounds[g] to bounds[g + 1].

    Rows are handed on once the last group among them is complete and at least
    ``least_rows`` are waiting.
    """
    waiting: list[pa.RecordBatch] = []
    count = 0

    def cut(rows: pa.Table) -> np.ndarray:
        keys = rows.column(key).to_numpy()
        return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        count += batch.num_rows
        ends = batch.column(batch.schema.get_field_index(key))
        if count < least_rows or waiting[0].column(batch.schema.get_field_index(key))[0] == ends[-1]:
            continue
        rows = pa.Table.from_batches(waiting)
        bounds = cut(rows)
        yield rows.slice(0, bounds[-2]), bounds[:-1]
        waiting, count = rows.slice(bounds[-2]).to_batches(), len(rows) - int(bounds[-2])
    if waiting:
        rows = pa.Table.from_batches(waiting)
        yield rows, cut(rows)
