"""Runs of words that repeat with one period, found by block convolution.

A run of period q and at least 4q words holds, at the scale of the largest
power of two B up to q, a whole aligned block of B words that occurs again q
words later. At each scale, every block is therefore convolved with the
2B words after it: the sum of squared differences at a distance
is 0 only where the block occurs again. The sums are exact in a prime field,
by number-theoretic transforms, and directly for short blocks. Each distance
found is a seed that is extended both ways to the whole run.

Documents are worked on in bounded blocks of whole texts, inside the task
that reads them; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caskade.llm.schemas import extended
from caskade.llm.textbytes import mix64, span_hashes, text_blocks, utf8_buffer, word_bounds

# A run has at least so many periods and so many words.
PERIODS, LEAST_WORDS = 4, 6
# A prime below 2^31 with a root of unity for every transform of up to 2^27 numbers, and a generator of its field.
PRIME, GENERATOR = np.uint64(2013265921), 31
# The second field for comparing stretches of words.
OTHER_PRIME = np.uint64(2147483647)
# Blocks shorter than this are compared directly.
SHORTEST = 16
# Numbers transformed at a time.
SLICE = 1 << 16


def _mod(x: np.ndarray, prime: np.uint64 = PRIME) -> np.ndarray:
    return x - (x // prime) * prime  # division by a constant is much faster than %


def _powers(base: int, count: int, prime: np.uint64 = PRIME) -> np.ndarray:
    out = np.ones(max(count, 1), np.uint64)
    done = 1
    while done < count:
        more = min(done, count - done)
        out[done:done + more] = _mod(out[:more] * np.uint64(pow(base, done, int(prime))), prime)
        done += more
    return out


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the length is a power of two.

    Decimation in frequency one way and in time the other, so that the order
    of bits, which a product of transforms doesn't need, is never restored.
    """
    count, size = rows.shape
    root = pow(GENERATOR, (int(PRIME) - 1) // size, int(PRIME))
    spans = [size >> k for k in range(size.bit_length() - 1)]
    for span in reversed(spans) if inverse else spans:
        step = pow(root, size // span, int(PRIME))
        twiddles = _powers(pow(step, -1, int(PRIME)) if inverse else step, span // 2)
        pairs = rows.reshape(count, size // span, 2, span // 2)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        out = np.empty_like(pairs)
        if inverse:
            high = _mod(high * twiddles)
            out[:, :, 0], out[:, :, 1] = low + high, low + (PRIME - high)
        else:
            out[:, :, 0], out[:, :, 1] = low + high, _mod((low + (PRIME - high)) * twiddles)
        out = np.where(out >= PRIME, out - PRIME, out)
        rows = out.reshape(count, size)
    return _mod(rows * np.uint64(pow(size, -1, int(PRIME)))) if inverse else rows


def _products(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of products of each block with its window from every place: [i, d] is sum of block[i, j] * window[i, d + j]."""
    size = windows.shape[1]
    turned = np.zeros_like(windows)
    turned[:, 0] = blocks[:, 0]
    turned[:, size - blocks.shape[1] + 1:] = blocks[:, :0:-1]
    return _transform(_mod(_transform(turned) * _transform(windows)), inverse=True)


def _next_occurrence(values: np.ndarray) -> np.ndarray:
    """How many places after each value the same value comes again; past the end where it doesn't."""
    order = np.argsort(values, kind="stable")
    again = values[order[1:]] == values[order[:-1]]
    out = np.full(len(values), len(values))
    out[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return out


def _seeds(values: np.ndarray, later: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, distance) wherever the aligned block of ``width`` at ``place`` occurs again ``width`` to 2 ``width`` - 1 later.

    A block with a word that doesn't come again so soon (``later``) can't, and isn't convolved.
    """
    count = len(values)
    places = np.arange(0, count - 2 * width + 1, width)
    places = places[later[:len(places) * width].reshape(-1, width).max(axis=1) < 2 * width]
    if width < SHORTEST:
        for apart in range(width, 2 * width):
            own = places[places + apart + width <= count][:, None] + np.arange(width)
            same = own[((values[own] - values[own + apart]) == 0).all(axis=1), 0]
            yield same, np.full(len(same), apart)
        return
    squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mod(values * values))))
    padded = np.concatenate((values, np.zeros(2 * width, np.uint64)))
    inside, rows = np.arange(2 * width), max(1, SLICE // (2 * width))
    for i in range(0, len(places), rows):
        own = places[i:i + rows]
        shifts = own[:, None] + width + inside[:width]
        ends = np.minimum(shifts + width, count)
        total = _mod(squares[own + width] - squares[own])[:, None] + _mod(squares[ends] - squares[np.minimum(shifts, count)])
        products = _products(padded[own[:, None] + inside[:width]], padded[own[:, None] + width + inside])[:, :width]
        row, shift = np.nonzero((shifts + width <= count) & (_mod(total) == _mod(2 * products)))
        yield own[row], shift + width


class _Stretches:
    """Compares stretches of words by fingerprints in two prime fields."""

    def __init__(self, hashes: np.ndarray):
        self.fields = []
        for prime, base in ((PRIME, 1234567891), (OTHER_PRIME, 987654323)):
            powers = _powers(base, len(hashes) + 1, prime)
            terms = _mod(_mod(mix64(hashes ^ prime), prime) * powers[:len(hashes)], prime)
            self.fields.append((prime, powers, np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))))

    def same(self, start: np.ndarray, apart: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``start`` equal those ``apart`` later."""
        out = np.ones(len(start), bool)
        for prime, powers, sums in self.fields:
            first = _mod(sums[start + length] - sums[start], prime)
            second = _mod(sums[start + apart + length] - sums[start + apart], prime)
            out &= _mod(first * powers[apart], prime) == second
        return out

    def reach(self, start: np.ndarray, apart: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
        """How many words from (or, going ``back``, before) ``start`` equal those ``apart`` later, up to ``limit``."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = self.same(start - middle if back else start, apart, middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def _found(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs in the words of several texts, text i having words first[i] to first[i + 1]: rows of start, length, period."""
    counts = np.diff(first)
    stretches, runs = _Stretches(hashes), [np.zeros((0, 3), np.int64)]
    values, later = _mod(mix64(hashes)), _next_occurrence(hashes)
    # Of a run that holds each word: its end and its period.
    run_end, run_period = np.zeros(len(hashes), np.int64), np.ones(len(hashes), np.int64)
    width = 1
    while len(counts) and PERIODS * width <= counts.max():
        long_enough = np.repeat(counts >= max(PERIODS * width, LEAST_WORDS), counts)
        places = np.flatnonzero(long_enough)
        for at, apart in _seeds(values[places], later[places], width):
            # A block and its copy must lie in one text.
            begin, text = places[at], np.searchsorted(first, places[at], side="right") - 1
            whole = begin + apart + width <= first[text + 1]
            # Within a known run, a multiple of its period leads to that run again.
            whole &= (run_end[begin] < begin + apart + width) | (apart % run_period[begin] != 0)
            begin, apart, text = begin[whole], apart[whole], text[whole]
            after = stretches.reach(begin, apart, first[text + 1] - begin - apart, back=False)
            before = stretches.reach(begin, apart, begin - first[text], back=True)
            found = np.column_stack((begin - before, before + after + apart, apart))
            runs.append(np.unique(found[found[:, 1] >= np.maximum(PERIODS * apart, LEAST_WORDS)], axis=0))
            for start, length, period in runs[-1].tolist():
                longer = np.flatnonzero(run_end[start:start + length] < start + length) + start
                run_end[longer], run_period[longer] = start + length, period
        width *= 2
    # A multiple of the period has the same stretch; the smallest one counts.
    all_runs = np.concatenate(runs)
    all_runs = all_runs[np.lexsort((all_runs[:, 2], all_runs[:, 1], all_runs[:, 0]))]
    new = np.ones(len(all_runs), bool)
    new[1:] = (all_runs[1:, :2] != all_runs[:-1, :2]).any(axis=1)
    all_runs = all_runs[new]
    return all_runs[np.lexsort((all_runs[:, 2], all_runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words but for those that repeat an earlier period of a run, joined by one space."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        kept[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        data, offsets = utf8_buffer(batch.column(0))
        n_words, runs, texts = [], [], []
        for i, j in text_blocks(offsets):
            own, cuts = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            starts, ends, first = word_bounds(own, cuts)
            found = _found(span_hashes(own, starts, ends - starts), first)
            edges = np.searchsorted(found[:, 0], first)
            for k in range(j - i):
                mine = found[edges[k]:edges[k + 1]] - [first[k], 0, 0]
                words = own[cuts[k]:cuts[k + 1]].tobytes().split()
                texts.append(_collapsed(words, mine) if len(mine) else b" ".join(words))
                runs.append([{"start": a, "length": b, "period": c} for a, b, c in mine.tolist()])
            n_words += np.diff(first).tolist()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(n_words, pa.int64()), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
            [*batch.schema.names[1:], "n_words", "runs", "collapsed"])


def find_runs(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The other columns of ``texts``, then n_words, runs and collapsed.

    Words are what stands between ASCII white space, numbered from 0. A run is
    a stretch of words with smallest period q, at least 4q and at least 6 words
    long, that can't be made longer; ``runs`` has start, length and period of
    each, by start, then period. ``collapsed`` is the text with only the first
    period of every run, its words joined by one space. A null text is empty:
    it has no words and no runs. Other columns must not be called n_words,
    runs or collapsed; wrap them in a struct if they are.
    """
    others = [c for c in texts.columns if c != text_col]
    schema = extended(texts.select(*others), "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return texts.select(text_col, *others).mapInArrow(_scan, schema)
