"""Dealing rows over tasks so that each task holds little."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt(rows: DataFrame, *keys: str, in_order: bool = False) -> DataFrame:
    """The rows hashed by ``keys`` into as many partitions as ``spark.sql.shuffle.partitions`` says.

    With ``in_order`` each partition has a range of keys instead; Spark then reads
    the rows twice, first to find the ranges.

    Without a number Spark joins partitions until they have a certain compressed
    size. Quotes and facts compress so well that grouping or sorting such a
    partition takes several times its size in memory, and spills.
    """
    deal = rows.repartitionByRange if in_order else rows.repartition
    return deal(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
