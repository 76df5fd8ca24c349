"""A training corpus out of raw documents.

Each stage takes all documents that the one before it kept and writes what it keeps
before the next one starts, so a failed run is repeated from the last stage at most.
The last stage returns the place of every document piece in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing, quality_rules, secret_scan, simhash, suffix_dedup
from tidemark.llm.queries import tokenizer_file
from tidemark.sources.tables import read_table, scratch_path


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail a rule of the default policy."""
    return quality_rules.apply_policy(quality_rules.rule_ledger(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the least doc_id of each group of near-duplicates."""
    others = simhash.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts what an earlier document has too; characters cut in two go as a whole, and so do emptied documents."""
    cut = suffix_dedup.without_repeats(docs.drop("n_chars"), as_text=True)
    cut = cut.where("n_removed = 0 or kept <> ''")
    return _with_text(cut, F.when(F.col("text").isNotNull(), F.col("kept"))).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts a marker in place of each credential."""
    return _with_text(docs, secret_scan.redact(F.col("text"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences; one row per piece."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`; intermediate tables go to the shared work folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
