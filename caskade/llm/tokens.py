"""Token ids of texts by the tokenizers library, with a store of the pieces already encoded.

Text repeats its words, and pieces between blanks are encoded independently
of each other. Each worker keeps the ids of the pieces it has met; only new
ones go through the library, many at a time, and its offsets tell whose ids
are whose.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Bytes that the known pieces of one worker may take before they are let go.
STORE_BYTES = 200_000_000
_ENTRY_BYTES = 190
# Characters encoded together.
_BLOCK_CHARS = 1 << 20

Cutter = Callable[[str], list[str]]


def between_blanks(text: str) -> list[str]:
    """Pieces for tokenizers that drop white space: cut at spaces, tabs and line ends."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def lower_between_blanks(text: str) -> list[str]:
    """The same for tokenizers that lower-case, so that a word is one piece in either case."""
    if "<|" not in text:  # the names of special tokens count only as they are written
        text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # ASCII letters only
    return between_blanks(text)


class StoredTokenizer:
    """A tokenizer that looks up pieces it has encoded before; ids are little-endian 32-bit integers in bytes."""

    def __init__(self, tokenizer: Tokenizer, cut: Cutter, room: int = STORE_BYTES):
        self.tokenizer, self.cut, self.room = tokenizer, cut, room
        self.known: dict[str, bytes] = {"": b""}
        self.size = 0

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        blank = [p for p in pieces if p[0].isspace() and p.isspace()]
        self.known.update((p, self._ids(p)) for p in blank)
        if blank:
            pieces = [p for p in pieces if p not in self.known]
        if not pieces:
            return
        # A line end before and after keeps a piece apart from its neighbours.
        found = self.tokenizer.encode("\n".join(pieces), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        at = np.fromiter((start for start, _ in found.offsets), np.int64, len(ids))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(lengths + 1) - lengths - 1
        first, last = np.searchsorted(at, starts), np.searchsorted(at, starts + lengths)
        self.known.update((p, ids[i:j].tobytes()) for p, i, j in zip(pieces, first.tolist(), last.tolist(), strict=True))
        self.size += int(lengths.sum()) + 4 * len(ids) + _ENTRY_BYTES * len(pieces)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if self.size > self.room:
            self.known, self.size = {"": b""}, 0
        cut = [self.cut(text) for text in texts]
        new = set().union(*cut).difference(self.known)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


_loaded: dict[tuple, StoredTokenizer] = {}


def stored_tokenizer(key: tuple, make: Callable[[], Tokenizer], cut: Cutter, room: int = STORE_BYTES) -> StoredTokenizer:
    """The worker's tokenizer of this key, made at first use."""
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        _loaded[key] = StoredTokenizer(make(), cut, room)
    return _loaded[key]


def tokenizer_path(folder: str | None, name: str) -> str:
    """The path of a vocabulary file; the folder is the one that TOKENIZER_DIR names on the worker unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_runs(texts: pa.Array, tokenizer: StoredTokenizer) -> Iterator[tuple[int, int, list[bytes]]]:
    """(i, j, ids) for runs of texts [i, j); a null text has no ids."""
    i, run, size = 0, [], 0
    for j, text in enumerate(texts, 1):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= _BLOCK_CHARS or j == len(texts):
            yield i, j, tokenizer.encode(run)
            i, run, size = j, [], 0
