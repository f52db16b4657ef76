"""From raw documents to training sequences, one written stage after the other.

Each stage takes (spark, docs, tables_dir) and works on what the stage before
it kept: toxic documents go, one document of each group of near copies stays,
passages that the rest still shares stay only where they stand first, secrets
are masked, and the texts are tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskade.llm import minhash, packing, secrets, substrings, toxicity
from caskade.llm.components import written
from caskade.sources.tables import read_table


def _wrapped(docs: DataFrame) -> DataFrame:
    """doc_id, text and the other columns as one, so that none of them clashes with a new column."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _with_text(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of :func:`_wrapped` with ``text`` as it is now, in the columns of ``docs``."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return texts.select(*[new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_severity(_wrapped(docs), model).filter(~F.col("toxic")).select(
        *[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    kept = minhash.near_duplicates(docs).filter("id = component").select(F.col("id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that stand earlier in the corpus too; characters stay whole."""
    left = substrings.drop_repeated_strings(_wrapped(docs), whole_characters=True, keep_first=True)
    return _with_text(left.select(F.col("kept").cast("string").alias("text"), F.col("row.row").alias("row")), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mark."""
    return _with_text(secrets.redact(secrets.find_secrets(_wrapped(docs))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4,096."""
    return packing.pack(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("shared passages", cut_shared_passages),
          ("secrets", mask_secrets), ("packing", pack_sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared scratch folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
