"""From raw documents to training sequences, one written table per stage.

A stage takes ``(spark, docs, data_dir)`` and gives the next one's documents.
All but the last keep the columns of ``documents``, so stages can be left out
or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entitrail.llm import line_dedup, packing, quality_rules, queries, repeated_strings, simhash
from entitrail.session import written


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Only documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages of lines that an earlier document has."""
    return line_dedup.drop_repeated_passages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without strings of 200 bytes that occur more than once."""
    return repeated_strings.drop_repeated_strings(docs, length=200)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, similar documents together."""
    return packing.packed_sequences(docs, queries.word_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("repeated strings", without_repeated_strings),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
