"""Each operator applied to the tables of one folder, with its production settings.

The queries read `documents` or `pages` as a whole and return one row per
document or page unless they say otherwise. Long results (ids, kept texts) are returned as
digests, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (block_dedup, byte_bpe, fill_middle, packing, quality_rules, secret_scan, simhash, suffix_dedup,
                          token_counts, warc)
from tidemark.sources.tables import read_table, scratch_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each line of each document; one row per line."""
    return token_counts.section_counts(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.tiktoken"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the default policy's verdict."""
    ledger = quality_rules.rule_ledger(documents(spark, tables_dir))
    return ledger.select("row.doc_id", "m.*", "failed",
                         (~quality_rules.passes("length-and-repeats")).alias("base_failed"),
                         quality_rules.passes().alias("kept"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of each text by the multilingual byte-level vocabulary, and the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode(documents(spark, tables_dir), ranks, decoded=True)
    return coded.select(
        "doc_id", F.floor(F.octet_length("tokens.ids") / 4).alias("n_tokens"),
        _digest(F.col("tokens.ids")).alias("ids_sha256"), _digest(F.col("tokens.decoded")).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens; one row per piece."""
    pieces = packing.token_pieces(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each text: counts by kind, and the spans as `kind:start:end`."""
    found = secret_scan.scan_secrets(documents(spark, tables_dir)).select("doc_id", "secrets")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, _digest(listed(of("assign", "access", "hex"))).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each text, in hexadecimal, and the least doc_id of its near-duplicates."""
    return simhash.near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def texts_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text without the 50-byte strings that an earlier document has."""
    return suffix_dedup.without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", _digest(F.col("kept")).alias("kept_sha256"))


def texts_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's words without the 50-word passages that an earlier document has."""
    return block_dedup.without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all pages, read back from a web archive written under the work folder."""
    folder = scratch_path(spark, "pages-warc")
    warc.write_archive(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "bundle", "frame", "start", "size")


def fill_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text as a fill-in-the-middle example, and the text restored from that example."""
    made = fill_middle.with_examples(documents(spark, tables_dir))
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.col("example_sha256").alias("output_sha256"),
                       _digest(fill_middle.restored(F.col("example"), F.col("form"))).alias("restored_sha256"))
