"""The operators on the stored tables ``documents``, ``labels``, ``embeddings`` and ``pages``.

Every job takes (spark, tables_dir), reads whole tables and returns one row
per document, vector, page or piece. Digests let two runs be compared without
their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskade.llm import (bytebpe, dimension_scan, hyperplanes, minhash, packing, periodic_runs, secrets, sitetree, substrings,
                         topk, toxicity, units)
from caskade.sources.tables import read_table


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    base = F.filter("secrets", lambda s: s.kind.isin(kinds))
    counts = [F.array_size(F.array_remove(F.transform("secrets", lambda s: s.kind == F.lit(kind)), False)).cast("long")
              .alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to; the smallest id of a group is kept."""
    groups = minhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best other vectors for every twentieth embedding."""
    return topk.top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines and sentences that an earlier document, or they themselves, already had."""
    left = units.drop_repeated_units(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.to - r["from"])
    return left.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), "removed",
                       F.col("kept").cast("string").alias("text"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 4,096 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of each document, from a model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_severity(docs.select("doc_id", "text"), model).drop("text")


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes that the corpus holds more than once."""
    left = substrings.drop_repeated_strings(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.to - r["from"])
    return left.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    texts = sitetree.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level tokens and of the text decoded from them."""
    tokens = bytebpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return bytebpe.decode(tokens).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each embedding to near copies of its label, and the group that they make."""
    groups = hyperplanes.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def close_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors found for every twentieth embedding."""
    return dimension_scan.near_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def word_runs(docs: DataFrame) -> DataFrame:
    """Of the documents (doc_id, text): how many runs of words each has, the one with most periods, and digests.

    Runs with as many periods go by start, then period. ``runs_sha256`` digests
    every run and ``collapsed_sha256`` the text without the repeats.
    """
    # Whole numbers decide which of two runs has more periods.
    most = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    found = periodic_runs.find_runs(docs.select("doc_id", "text")).withColumn("most", F.when(F.size("runs") > 0, most))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.lit(1000) * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
