"""From raw documents to training shards: each stage reads what the one before it kept.

``STAGES`` lists the stages in order. A stage takes the session, its documents
and the folder of the input tables, and returns the documents it keeps, with the
columns that it got; the last one adds the shard.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewave.llm.columns import BROADCAST_ROWS, free_name
from pricewave.llm.decontaminate import benchmark_leaks
from pricewave.llm.lineage import settled
from pricewave.llm.mixing import mix_sources
from pricewave.llm.repetition import with_repetition
from pricewave.llm.shards import with_shards
from pricewave.llm.simhash import near_duplicates
from pricewave.sources.readers import table_path
from pricewave.sources.warehouse import checkpoint_dir

SHARDS = 40


def keep_varied(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the rules on length and repeated wording. Missing and empty texts fail them; repeated rows share their fate."""
    figures = free_name(docs, "_repetition")
    return with_repetition(docs, into=figures).where(f"{figures}.kept").select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, one row: the one with the smallest id, or any if none has one.

    Ids may repeat or be missing, so rows are told apart by a number of their own. It is stored with them, as
    numbering them again could give other numbers.
    """
    path, row = f"{checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}", free_name(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows.select(row, "text"), id=row).select(F.col("id").alias(row), "component")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component").agg(F.min_by(row, order).alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, told apart by their texts: ids may repeat or be missing."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    key = free_name(docs, "_text")
    told = docs.withColumn(key, F.xxhash64("text"))
    leaks = benchmark_leaks(told.select(key, "text"), items, id=key).select(F.col("id").alias(key)).distinct()
    # Counting first allows a small set to be sent to the texts instead of dealing them out.
    leaks = settled(leaks)
    return told.join(F.broadcast(leaks) if leaks.count() <= BROADCAST_ROWS else leaks, key, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks for. Documents without a source are one; without a word they follow their block."""
    used = mix_sources(docs.withColumn("_columns", F.struct(*docs.columns)).select("doc_id", "source", "text", "_columns"))
    return used.select(F.explode(F.array_repeat("_columns", F.col("mixing.copies"))).alias("_columns")).select("_columns.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the shard that each belongs to; a missing text has no bytes. A column named ``shard`` is replaced."""
    return with_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_varied),
    ("near duplicates", keep_first_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored in the checkpoint folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
