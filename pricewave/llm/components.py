"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.llm.lineage import settled

#: A node's neighbours are dealt to this many parts, one bit each in a long.
PARTS = 64


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node that it reaches.

    ``links`` has the columns ``a`` and ``b``. Each step hangs every node's
    larger neighbours, then its smaller ones, below its smallest neighbour,
    until only stars are left; the number of steps grows with the logarithm of
    the longest path. Smallest neighbours are aggregated before the shuffle, and
    a node's neighbours learn of theirs in ``PARTS`` parts, so a node with very
    many links is spread over many tasks. Each step is checkpointed.
    """
    star = settled(_ordered(links).distinct())
    size = _signature(star)
    while size[0]:
        star = settled(_hang(_hang(star, True), False).distinct())
        before, size = size, _signature(star)
        if size == before:
            break
    members = star.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select("component", "component").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _hang(star: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    sides = star.union(star.select("b", "a")) if larger else star
    wanted = F.col("b") > F.col("a") if larger else F.lit(True)
    part = F.pmod(F.hash("b"), F.lit(PARTS))
    used = F.bit_or(F.when(wanted, F.call_function("shiftleft", F.lit(1).cast("long"), part)).otherwise(F.lit(0).cast("long")))
    lowest = sides.groupBy("a").agg(F.min("b").alias("low"), used.alias("used")).select("a", F.least("a", "low").alias("low"), "used")
    told = lowest.select("a", "low", F.explode(F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.getbit("used", i) == 1)).alias("part"))
    moved = sides.where(wanted).withColumn("part", part).join(told, ["a", "part"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
    kept = moved if larger else moved.union(lowest.select("a", F.col("low").alias("b")))
    return _ordered(kept)


def _signature(star: DataFrame) -> tuple[int, int]:
    """Number of links and a checksum that does not depend on their order."""
    row = star.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
    return row[0], row[1]
