"""Two-stage suffix sorting, and which places of a text start a string that also starts elsewhere.

Only suffixes smaller than their successor are sorted directly. Every other
suffix follows from its successor, which one scan over the buckets of first
characters finds already in place (Itoh & Tanaka, 1999).
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The places where ``wanted`` holds, in the order of their suffixes' first ``depth`` bytes."""
    n = len(data)
    changes = np.flatnonzero(np.diff(data.astype(np.int16), append=-1))
    run = np.searchsorted(changes, np.arange(n))
    rises = np.diff(data.astype(np.int16), append=-1)[changes] > 0
    direct = rises[run]  # smaller than the successor: the next other byte is larger
    # A place that follows from its successor needs all places up to the next directly sorted one.
    places = np.arange(n)
    ahead = np.minimum.accumulate(np.where(direct, places, n - 1)[::-1])[::-1]
    marks = np.bincount(places[wanted], minlength=n + 1) - np.bincount(ahead[wanted] + 1, minlength=n + 1)
    needed = np.cumsum(marks)[:n] > 0
    text = data.tobytes().decode("latin-1")  # one character a byte
    first = sorted(np.flatnonzero(needed & direct).tolist(), key=lambda i: text[i:i + depth])
    first = np.array(first, np.int64)
    bounds = np.searchsorted(data[first], np.arange(257))
    induced = needed & ~direct
    coming: list[list[np.ndarray]] = [[] for _ in range(256)]
    if induced[n - 1]:  # the end of the data is its smallest successor
        coming[data[n - 1]].append(np.array([n - 1]))
    out = []
    for byte in np.unique(data[needed]).tolist():
        parts = coming[byte]
        latest = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        parts = [latest]
        while len(latest):  # a run of one byte follows from its own end
            latest = latest[latest > 0] - 1
            latest = latest[induced[latest] & (data[latest] == byte)]
            parts.append(latest)
        bucket = np.concatenate((*parts, first[bounds[byte]:bounds[byte + 1]]))
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[induced[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        heads = np.flatnonzero(np.diff(data[before].astype(np.int16), prepend=-1))
        for part in np.split(before, heads[1:]) if len(before) else ():
            coming[data[part[0]]].append(part)
    order = np.concatenate(out) if out else np.zeros(0, np.int64)
    return order[wanted[order]]


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """What each suffix in ``order`` shares with the one before it, in whole eights of bytes up to ``depth``."""
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
    shared = np.zeros(len(order), np.int64)
    alike = np.arange(1, len(order))
    last = len(data)
    for at in range(0, depth, 8):
        a, b = order[alike - 1] + at, order[alike] + at
        equal = eights[np.minimum(a, last)] == eights[np.minimum(b, last)]
        alike = alike[equal]
        shared[alike] = min(at + 8, depth)
    return shared


def equal_starts(data: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """A number for each wanted place, equal where the next ``length`` bytes are; -1 at other places.

    ``length`` is a multiple of 8 and every wanted place has that many bytes.
    """
    out = np.full(len(data), -1, np.int64)
    if wanted.any():
        order = sorted_suffixes(data, wanted, length)
        out[order] = np.cumsum(common_prefixes(data, order, length) < length) - 1
    return out


def repeated_starts(data: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """True at the wanted places whose next ``length`` bytes also start at another wanted place."""
    strings = equal_starts(data, wanted, length) + 1
    often = np.bincount(strings) > 1
    often[:1] = False
    return often[strings]
