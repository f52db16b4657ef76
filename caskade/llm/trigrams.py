"""Boolean trigram queries derived from regular expressions, and a trigram index to answer them.

A query is ``True`` (any text may match), a trigram, or ``("and" | "or", parts)``
in the manner of Cox's code search: every text that the expression matches
satisfies the query. Letters count in lower case, so one index serves rules
with and without case.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser

import numpy as np

# Alternatives followed as whole strings; past this many, their trigrams are taken and the strings let go.
_MAX_STRINGS = 64


def _join(kind: str, parts: list) -> object:
    """The parts under one operator, simplified: a part that always holds settles an 'or' and adds nothing to an 'and'."""
    if kind == "or" and any(p is True for p in parts):
        return True
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    return True if not parts else parts[0] if len(parts) == 1 else (kind, tuple(parts))


def _needs(strings: set[str]) -> object:
    """The query of a text that holds one of ``strings``; one that asks for more than another is left out."""
    grams = {s: {s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(strings)}
    least = [s for s in grams if not any(grams[t] < grams[s] for t in grams)]
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in least])


def _strings(op, arg) -> set[str] | None:
    """All strings that one parsed item matches, in lower case, or None if they are many."""
    if op is ops.LITERAL:
        return {chr(arg).lower()} if arg < 128 else None
    if op is ops.IN and all(o is ops.LITERAL and a < 128 for o, a in arg):
        return {chr(a).lower() for _, a in arg}
    if op is ops.MAX_REPEAT and arg[1] == 1:
        inner = _exact(arg[2])
        return None if inner is None else inner | ({""} if arg[0] == 0 else set())
    if op is ops.SUBPATTERN:
        return _exact(arg[3])
    if op is ops.BRANCH:
        found = [_exact(b) for b in arg[1]]
        return None if None in found else set().union(*found)
    return None


def _exact(items) -> set[str] | None:
    known = {""}
    for op, arg in items:
        more = _strings(op, arg)
        if more is None or len(known) * len(more) > _MAX_STRINGS:
            return None
        known = {a + b for a in known for b in more}
    return known


def _query(items) -> object:
    parts, known = [], {""}
    for op, arg in items:
        more = _strings(op, arg)
        if more is not None and len(known) * len(more) <= _MAX_STRINGS:
            known = {a + b for a in known for b in more}
            continue
        parts.append(_needs(known))
        known = {""}
        if more is not None:
            known = more
        elif op is ops.SUBPATTERN:
            parts.append(_query(arg[3]))
        elif op is ops.BRANCH:
            parts.append(_join("or", [_query(b) for b in arg[1]]))
        elif op is ops.MAX_REPEAT and arg[0] > 0:
            parts.append(_query(arg[2]))
    return _join("and", [*parts, _needs(known)])


def trigram_query(pattern: re.Pattern) -> object:
    """The trigrams that every match of ``pattern`` holds, as a Boolean query; True if it has none that it must hold."""
    return _query(_parser.parse(pattern.pattern, pattern.flags))


def trigrams_of(query: object) -> set[str]:
    if query is True:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(trigrams_of, query[1]))


class TrigramIndex:
    """Posting lists (ascending text numbers) of chosen trigrams over the texts of one byte buffer."""

    def __init__(self, wanted: set[str]):
        self.codes = {t: int.from_bytes(t.encode()[:3], "little") for t in wanted}
        self.used = np.zeros(1 << 24, bool)
        self.used[list(self.codes.values())] = True

    def postings(self, lowered: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Texts that hold each trigram; ``lowered`` has ASCII letters in lower case."""
        if len(lowered) < 3:
            return {t: np.zeros(0, np.int64) for t in self.codes}
        codes = lowered[:-2].astype(np.uint32)
        codes |= lowered[1:-1].astype(np.uint32) << np.uint32(8)
        codes |= lowered[2:].astype(np.uint32) << np.uint32(16)
        at = np.flatnonzero(self.used[codes])
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[text + 1]
        codes, text = codes[at][inside], text[inside]
        return {t: np.unique(text[codes == code]) for t, code in self.codes.items()}


def answer(query: object, postings: dict[str, np.ndarray], n_texts: int) -> np.ndarray:
    """Numbers of the texts that satisfy ``query``."""
    if query is True:
        return np.arange(n_texts)
    if isinstance(query, str):
        return postings[query]
    found = [answer(part, postings, n_texts) for part in query[1]]
    out = found[0]
    for more in found[1:]:
        out = np.intersect1d(out, more, assume_unique=True) if query[0] == "and" else np.union1d(out, more)
    return out
