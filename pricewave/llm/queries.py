"""The corpus operators over whole tables; each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewave.llm.decontaminate import benchmark_leaks
from pricewave.llm.filter_audit import filter_counters, filter_interactions
from pricewave.llm.hard_negatives import hard_negatives
from pricewave.llm.language_model import score_texts
from pricewave.llm.mixing import mix_sources
from pricewave.llm.packing import pack_pieces, tokenized_pieces
from pricewave.llm.personal import find_personal_data
from pricewave.llm.repetition import with_repetition
from pricewave.llm.shards import assign_shards
from pricewave.llm.simhash import near_duplicates
from pricewave.llm.substrings import remove_repeated_bytes, remove_repeated_words
from pricewave.sources.readers import table_path

SHARDS = 40
#: Micro-batches in which the filter audit takes in the documents.
AUDIT_BATCHES = 4


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 contiguous shards of nearly equal bytes."""
    placed = assign_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, their similarity and the word where it begins."""
    found = benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that the sources reach their tempered weights."""
    return mix_sources(_table(spark, tables_dir, "documents").select("doc_id", "source", "text")).select("doc_id", "source", "mixing.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def repetition_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's repeated wording and whether the quality rules keep it."""
    return with_repetition(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "repetition.*")


def without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 20-word runs that start earlier in the corpus."""
    return remove_repeated_words(_table(spark, tables_dir, "documents")).drop("kept").withColumnRenamed("id", "doc_id")


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document has."""
    return remove_repeated_bytes(_table(spark, tables_dir, "documents")).drop("kept").withColumnRenamed("id", "doc_id")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under word frequencies and under the language model."""
    return score_texts(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds emails, IP addresses, card and phone numbers."""
    return find_personal_data(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens; ``TOKENIZER_DIR`` names the tokenizers' folder."""
    pieces = tokenized_pieces(_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_pieces(pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove, per language, order and step; documents arrive in micro-batches."""
    docs = _table(spark, tables_dir, "documents")
    files = -(-len(docs.inputFiles()) // AUDIT_BATCHES)
    # Braces make the path a pattern: only then may a streamed table be a single file.
    arriving = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", max(1, files)).parquet(table_path(tables_dir, "{documents}"))
    buckets = 1 + docs.count() // 256
    return filter_interactions(filter_counters(arriving, _table(spark, tables_dir, "labels"), buckets=buckets))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row first moves to the next of ten labels, as a known share of wrong ones."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_table(spark, tables_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
