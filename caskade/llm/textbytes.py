"""Texts of an Arrow batch as one byte buffer, and hashes of their words.

Text operators look at every byte of a corpus. Working on the batch's UTF-8
buffer with NumPy keeps that near memory speed and needs no Python string per
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes worked on at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15  # 2^64 over the golden ratio


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): text i is ``bytes[offsets[i]:offsets[i + 1]]``; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
                                  else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if wide else np.int32
    offs = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offs[0]:offs[-1]], offs - offs[0]


def text_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs [i, j) of whole texts of about ``limit`` bytes."""
    n, i = len(offsets) - 1, 0
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1
        j = min(n, max(j, i + 1))
        yield i, j
        i = j


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)


def not_space(data: np.ndarray) -> np.ndarray:
    """True for every byte but space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != 32) & ((data - np.uint8(9)) > 4)


def letters(data: np.ndarray) -> np.ndarray:
    """True for a-z, A-Z and the bytes of non-ASCII characters."""
    return (((data | np.uint8(32)) - np.uint8(97)) < 26) | (data >= 128)


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                inside=not_space) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): word j is data[starts[j]:ends[j]]; text i has words first[i] to first[i + 1]."""
    word = inside(data)
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = word[cuts]
    stops[cuts - 1] = word[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``data[start:start + length]``, read eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    out = lengths.astype(np.uint64) * np.uint64(_BASE)
    todo, at, left = slice(None), starts, lengths
    while len(left):
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        part = eights[at] & _LOW_BYTES[keep >> np.uint64(3)]
        out[todo] = mix64(out[todo] ^ part)
        longer = np.flatnonzero(left > 8)
        todo = longer if isinstance(todo, slice) else todo[longer]
        at, left = at[longer] + 8, left[longer] - 8
    return out


_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_PLACES = np.array([pow(_BASE | 1, k + 1, 1 << 64) for k in range(64)], np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the hash of every word, ASCII letters in either case alike; text i has first[i] to first[i + 1]."""
    starts, ends, first = word_bounds(data, offsets)
    return span_hashes(lower_ascii(data), starts, ends - starts), first


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of every run of ``width`` words; a shorter text that has words gives one run of all of them."""
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    sums = padded[:len(words)] * _PLACES[0]
    for k in range(1, width):
        sums += padded[k:len(words) + k] * _PLACES[k]
    starts = np.ones(len(words), bool)
    for k in range(1, width):  # the last width - 1 words of a text start no run, unless it is the text's first word
        at = first[1:] - k
        starts[at[at > first[:-1]]] = False
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[first[i]:first[i + 1]]
        sums[first[i]] = (own * _PLACES[:len(own)]).sum() + np.uint64(len(own))
    return mix64(sums[starts]), bounds
