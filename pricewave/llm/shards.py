"""Contiguous shards of nearly equal size, cut from global prefix sums of text bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricewave.llm.columns import free_name
from pricewave.llm.lineage import settled

#: Bytes that each row takes besides its text.
ROW_BYTES = 16


def assign_shards(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text", row_bytes: int = ROW_BYTES) -> DataFrame:
    """One row per document, in id order: ``id, size, text_crc32, shard, slot``.

    Ids are put in order over all partitions; each partition's total gives the
    bytes before it, and with the running sum inside the partition every
    document knows the bytes before itself. Shards are cut where this prefix sum
    passes equal parts of the total, so each holds a contiguous range of ids and
    is off its target by at most one document. ``slot`` counts a shard's rows
    from 0 without gaps.

    Only ids, sizes and checksums are shuffled, never texts. Rows with the same
    id (or none, which come first) are ordered by size and checksum and can be
    dealt to several partitions and shards. A missing text has no bytes and the
    checksum 0. An empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id).alias("id"), (F.octet_length(content) + F.lit(row_bytes)).cast("long").alias("size"), F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"))
    order = ["id", "size", "text_crc32", "tie"]
    placed = settled(rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("part_size"), F.count(F.lit(1)).alias("part_rows"))
    before = totals.select(
        "part",
        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("part_size").over(W.partitionBy()).alias("total"),
    )
    here = W.partitionBy("part").orderBy(*order[:3], "tie").rowsBetween(W.unboundedPreceding, 0)
    middle = F.col("size_before") + F.sum("size").over(here) - F.col("size") / 2
    numbered = placed.join(before, "part").select(
        "id", "size", "text_crc32",
        F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(here) - 1).alias("row"),
    )
    starts = numbered.groupBy("shard").agg(F.min("row").alias("start"))
    return numbered.join(starts, "shard").select("id", "size", "text_crc32", "shard", (F.col("row") - F.col("start")).alias("slot"))


def with_shards(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` and the ``shard`` that ``assign_shards`` gives each document.

    The driver gets the last id, size and checksum of each shard; every document
    is placed by comparing it with these, so texts are not shuffled. Rows equal
    in all three stay together. A column already named ``shard`` is replaced.
    """
    key = F.struct("id", "size", "text_crc32")
    all_cuts, place = free_name(docs, "_cuts"), free_name(docs, "_own")
    ends = assign_shards(docs, shards, id, text).groupBy("shard").agg(F.max(key).alias("end"))
    cuts = settled(ends.select(F.struct("end", "shard").alias("cut")).groupBy().agg(F.sort_array(F.collect_list("cut")).alias(all_cuts)))
    content = F.coalesce(F.col(text), F.lit(""))
    own = F.struct(F.col(id).alias("id"), (F.octet_length(content) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"))
    placed = docs.drop("shard").crossJoin(F.broadcast(cuts)).withColumn(place, own)
    return placed.withColumn("shard", F.filter(all_cuts, lambda cut: cut.end >= F.col(place))[0]["shard"]).drop(all_cuts, place)
