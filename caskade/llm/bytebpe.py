"""Byte-level BPE: texts to token ids and back, without loss.

The vocabulary is a rank file: a token's bytes and its rank. The tokenizers
library works on characters, so each byte stands for one printable character;
decoding goes back from ids to bytes. A token may hold part of a character,
so bytes are joined before they are read as text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from caskade.llm.schemas import extended
from caskade.llm.tokens import encoded_runs, stored_tokenizer, tokenizer_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Less than usual, as workers that decode often run beside those that encode.
_STORE_BYTES = 120_000_000

# White space as the split pattern has it; Python's own class also has the separators 1C to 1F.
_BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Pieces with all characters but white space taken as one kind: the split pattern never joins two of them.
_PIECES = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on, in byte order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def rank_tokenizer(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that joins, again and again, the neighbours whose joined bytes have the lowest rank."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    names = byte_characters()
    named = ["".join(names[b] for b in token) for token in tokens]
    # Any two tokens that make a third may be joined, in the order of what they make.
    merges = [(named[ranks[token[:cut]]], named[ranks[token[cut:]]]) for token in tokens
              for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={name: rank for rank, name in enumerate(named)}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False, use_regex=False)])
    return tokenizer


def encode(docs: DataFrame, text_col: str = "text", vocabulary: str = "byte_bpe_multi_50k.tiktoken",
           folder: str | None = None, offsets: bool = False) -> DataFrame:
    """``docs`` without its text but with ``ids``, its tokens in order; null and empty texts have none.

    With ``offsets``, ``ends`` has the byte at which each token ends in the
    UTF-8 text. Existing columns of these names are replaced.
    """
    added = ["ids", "ends"] if offsets else ["ids"]
    rest = [c for c in docs.columns if c not in (text_col, *added)]
    schema = extended(docs.select(*rest), ", ".join(f"{name} array<int>" for name in added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path(folder, vocabulary)
        tokenizer = stored_tokenizer((path, "bytes"), lambda: rank_tokenizer(read_ranks(path)), _PIECES.findall, _STORE_BYTES)
        lengths = np.array([len(t) for t in read_ranks(path)]) if offsets else None
        for batch in batches:
            for i, j, found in encoded_runs(batch.column(len(rest)), tokenizer):
                bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in found]))).astype(np.int32)
                ids = np.frombuffer(b"".join(found), "<i4")
                lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))]
                if offsets:
                    ends = np.concatenate(([0], np.cumsum(lengths[ids])))
                    ends = ends[1:] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
                    lists.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(ends.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(i, j - i) for k in range(len(rest))), *lists], names=schema.names)

    return docs.select(*rest, text_col).mapInArrow(run, schema)


def decode(tokens: DataFrame, ids_col: str = "ids", vocabulary: str = "byte_bpe_multi_50k.tiktoken",
           folder: str | None = None) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``ids`` stand for; null ids count as none.

    ``decoded`` casts to the text. Ids that were cut inside a character leave
    an incomplete one at the end, which only the bytes show faithfully.
    """
    rest = [c for c in tokens.columns if c != "decoded"]
    schema = extended(tokens.select(*rest), "decoded binary")
    place = rest.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = read_ranks(tokenizer_path(folder, vocabulary))
        for batch in batches:
            lists = batch.column(place)
            decoded = [b"".join(map(table.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                       for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=schema.names)

    return tokens.select(*rest).mapInArrow(run, schema)
