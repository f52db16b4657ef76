"""Token sequences of equal length: texts are tokenised, laid end to end and cut into windows.

The place of a text in the corpus-wide stream is a two-pass prefix sum: tasks
write their texts' tokens with the running total inside the task, then the
totals of the tasks are summed up in task order. No text is tokenised twice
and no order is computed over documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caskade.llm.tokens import encoded_runs, lower_between_blanks, stored_tokenizer, tokenizer_path
from caskade.session import scratch_path

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2


def token_stream(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", end_id: int = END_OF_TEXT,
                 vocabulary: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Per document: doc_id, ids (little-endian 32-bit, with ``end_id``), n_tokens, task, and tokens before it there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_path(folder, vocabulary)
        tokenizer = stored_tokenizer((path,), lambda: Tokenizer.from_file(path), lower_between_blanks)
        task, before, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for i, j, ids in encoded_runs(batch.column(1), tokenizer):
                counts = np.fromiter((len(x) // 4 + 1 for x in ids), np.int64, j - i)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array([x + end for x in ids], pa.binary()), pa.array(counts),
                     pa.array(np.full(j - i, task, np.int64)), pa.array(starts)],
                    ["doc_id", "ids", "n_tokens", "task", "before"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, ids binary, n_tokens long, task long, before long")


def pack(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = SEQUENCE_TOKENS,
         end_id: int = END_OF_TEXT, vocabulary: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``length`` tokens; only the last sequence may be short.

    Columns: doc_id, start (the document's tokens before the piece), length,
    ids (little-endian 32-bit), doc_tokens, sequence_id, offset (in the
    sequence). A null or empty text is its end token alone; repeated ids are
    documents of their own. No documents give no rows.
    """
    path = scratch_path(docs.sparkSession, "tokens")
    stream = token_stream(docs, text_col, id_col, end_id, vocabulary, folder)
    stream.write.option("compression", "zstd").parquet(path)
    stored = docs.sparkSession.read.schema(stream.schema).parquet(path)
    # One row for each task of the first pass, so small enough to send to every executor.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("task").agg(F.sum("n_tokens").alias("n")).select(
        "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    first, last = F.col("place"), F.col("place") + F.col("n_tokens") - 1
    windows = F.sequence(F.floor(first / length), F.floor(last / length))
    cut = (stored.join(F.broadcast(totals), "task").withColumn("place", F.col("base") + F.col("before"))
           .withColumn("sequence_id", F.explode(windows))
           .withColumn("start", F.greatest(F.col("sequence_id") * length - F.col("place"), F.lit(0)))
           .withColumn("end", F.least((F.col("sequence_id") + 1) * length - F.col("place"), F.col("n_tokens"))))
    size = F.col("end") - F.col("start")
    return cut.select(
        "doc_id", "start", size.alias("length"),
        F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"), "sequence_id",
        (F.col("place") + F.col("start") - F.col("sequence_id") * length).alias("offset"))
