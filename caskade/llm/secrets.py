"""Secrets in texts: rules are matched only where a trigram index says that they can match.

Every run of texts gets a small inverted index of the trigrams that the rules
ask for, as search engines keep one per segment: the index is built, asked and
dropped where the texts lie, so nothing is shuffled. Each rule's Boolean
query picks candidate texts and its expression verifies them. A rule without
mandatory trigrams reads every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskade.llm.schemas import extended
from caskade.llm.textbytes import lower_ascii, text_blocks, utf8_buffer
from caskade.llm.trigrams import TrigramIndex, answer, trigram_query, trigrams_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how many characters ``group`` must have for a match to count."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


# Kinds in the order in which spans that start at the same place are listed.
ASSIGNED = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                12, 2, True)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 18)
HEX_STRING = Rule("hex", r"[0-9a-f]{16,}", 16)
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_STRING)
# A key ends at its END line, whatever stands between: header lines, or line breaks written as \\n. Without one before the
# next key, it goes as far as its characters do.
_PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
                r"|(?:[A-Za-z0-9+/=\s]|\\[nr])*)")
RULES = (*BASE_RULES,
         Rule("private_key", _PRIVATE_KEY, 27),
         Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
         Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]+", 40))

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: array of (kind, start, end) in code points, end exclusive, by start then rule order.

    Matches of a rule are the leftmost ones that don't overlap, less those
    that are too short. Null and empty texts have an empty array. All columns
    are kept; one named ``secrets`` is replaced.
    """
    rules = tuple(rules)
    schema = extended(docs.drop("secrets"), "secrets array<struct<kind:string,start:int,end:int>>")
    place = docs.drop("secrets").columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(rank, rule, rule.compiled()) for rank, rule in enumerate(rules)]
        queries = {rule.kind: trigram_query(pattern) for _, rule, pattern in compiled}
        index = TrigramIndex(set().union(*map(trigrams_of, queries.values())))
        for batch in batches:
            texts = batch.column(place)
            data, offsets = utf8_buffer(texts)
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for i, j in text_blocks(offsets):
                postings = index.postings(lower_ascii(data[offsets[i]:offsets[j]]), offsets[i:j + 1] - offsets[i])
                for rank, rule, pattern in compiled:
                    for row in answer(queries[rule.kind], postings, j - i):
                        text = texts[i + int(row)].as_py()
                        if text:
                            found[i + row] += [(m.start(), rank, m.end()) for m in pattern.finditer(text)
                                               if m.end(rule.group) - m.start(rule.group) >= rule.least]
            spans = [[{"kind": rules[rank].kind, "start": start, "end": end} for start, rank, end in sorted(own)]
                     for own in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, _SPANS)], names=schema.names)

    return docs.drop("secrets").mapInArrow(run, schema)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with the spans in ``secrets`` replaced by ``mask`` in the text; overlapping spans count as one."""
    text, spans = F.col(text_col), F.col("secrets")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    done = F.aggregate(spans, start, lambda acc, s: F.when(s.end <= acc.at, acc).otherwise(F.struct(
        F.concat(acc.text, F.when(s.start >= acc.at, F.concat(F.substring(text, acc.at + 1, s.start - acc.at), F.lit(mask)))
                 .otherwise(F.lit(""))).alias("text"), s.end.alias("at"))))
    whole = F.concat(done.text, F.substring(text, done.at + 1, F.length(text)))
    return docs.withColumn(text_col, F.when(F.size(spans) > 0, whole).otherwise(text))
