"""Jobs over a data folder: each operator applied to its whole table, with digests of what it makes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitrail.llm import (
    bpe, clusters, filter_audit, language, line_dedup, packing, quality_rules, repeated_strings, simhash, token_files, warc,
)
from entitrail.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("web-1").alias("kept"),
        "failed",
    )


def line_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages of lines seen before are gone."""
    report = line_dedup.passage_report(_table(spark, data_dir, "documents"))
    return report.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once strings of 200 bytes that occur twice are gone."""
    found = repeated_strings.repeated_strings(_table(spark, data_dir, "documents"), length=200)
    return found.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 token ids, similar documents together."""
    pieces = packing.packed_sequences(_table(spark, data_dir, "documents"), word_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ids = bpe.encoded(_table(spark, data_dir, "documents"), word_tokenizer())
    return ids.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record gives it back."""
    return warc.archived_pages(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are held out."""
    docs = _table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    model = language.fit(docs.where(~F.col("held_out")).select("text", "lang"))
    return language.predict(docs, model, ["doc_id", "held_out"])


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids as the written files give them back."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, word_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after ten rounds with eight centroids."""
    return clusters.clustered(_table(spark, data_dir, "embeddings"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source in all 120 orders."""
    return filter_audit.audit_text_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
