"""Fault injection: corrupt prices and append repeated rows to test the ingest.

Two selection modes:

* ``hashed`` picks each row by a seeded hash of its values. It needs no
  shuffle, gives the same output on any partitioning or row order, and the
  counts are close to ``rate`` but not exact.
* ``exact`` corrupts exactly ``k = max(1, floor(n * rate))`` rows per raw file
  (``floor(k / 2)`` get price 0, the rest -1) and appends exactly
  ``round(n * rate / 2)`` copies per file, chosen by a seeded hash. Counts per
  range of hashes decide for nearly all rows. Only rows in the ranges where a
  choice ends are ranked, with :func:`with_rank`, as distinct rows weighted by
  their number of copies; :func:`expand_copies` generates their copies again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewave.schemas import FAULT_RATE

#: Resolution of the hash buckets used to rank rows within a group: 2**12 buckets.
_BUCKET_BITS = 12
#: A row standing for more copies than this is generated by several tasks.
_CHUNK = 100_000
_SCALE = 1_000_000


def _row_hash(seed: int, cols: Sequence[Column]) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def _bucket(order_key: str) -> Column:
    """The bucket of a 64-bit hash: its top bits, in the order of the hashes."""
    return F.shiftright(F.col(order_key), 64 - _BUCKET_BITS)


def _bucket_counts(units: DataFrame, group: str, order_key: str, weight: str) -> DataFrame:
    """Per group ``_g`` and bucket ``_b``: ``_n``, the group's units, and ``_earlier``, those in buckets before it."""
    per_group = Window.partitionBy("_g")
    running = per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # A missing group is a group of its own.
    return (
        units.groupBy(F.struct(F.col(group)).alias("_g"), _bucket(order_key).alias("_b"))
        .agg(F.sum(weight).alias("_cnt"))
        .select("_g", "_b", F.sum("_cnt").over(per_group).alias("_n"), F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_earlier"))
    )


def with_rank(
    df: DataFrame, units: DataFrame, group: str, order_key: str, weight: str, before: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``_n``, the units in the row's group, and ``before``, how many of them come before the row.

    Each row stands for ``weight`` units, ordered by a 64-bit hash in
    ``order_key``, then by ``tie_break``. ``units`` has the same groups, keys and
    weights. Its counts by the key's top bits give the units before each bucket;
    only inside a bucket (one of some thousands in a group) are rows ranked. Rows and
    counts meet on group and bucket, so a group with most of the rows is dealt
    over all tasks.

    ``df`` may lack some buckets of ``units``. Where it has only a part of one,
    ``before`` still lies within that bucket.
    """
    counts = _bucket_counts(units, group, order_key, weight)
    in_bucket = Window.partitionBy("_g", "_b").orderBy(order_key, *tie_break).rowsBetween(Window.unboundedPreceding, 0)
    ranked = df.drop("_n").withColumn("_g", F.struct(F.col(group))).withColumn("_b", _bucket(order_key))
    ranked = ranked.withColumn("_own", F.sum(weight).over(in_bucket) - F.col(weight))
    return ranked.join(counts, ["_g", "_b"]).withColumn(before, F.col("_earlier") + F.col("_own")).drop("_g", "_b", "_own", "_earlier")


def expand_copies(df: DataFrame, count: str, chunk: int = _CHUNK) -> DataFrame:
    """One row per copy: a row standing for ``count`` copies becomes that many rows, with ``_i`` = 0..count-1.

    Copies are generated in chunks of at most ``chunk`` rows, and chunks are
    spread over tasks before they are expanded, so a row standing for a third
    of all rows is not generated by a single task.
    """
    n = F.col(count).cast("long")
    chunked = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long")))
    )
    spread = chunked.repartition(*[c for c in df.columns if c != count], "_chunk")
    first = F.col("_chunk") * F.lit(chunk)
    last = F.least(first + F.lit(chunk), n) - 1
    return spread.withColumn("_i", F.explode(F.sequence(first, last))).drop("_chunk")


def inject_faults_hashed(
    quotes: DataFrame, rate: float = FAULT_RATE, seed: int = 42, selector: Column | None = None
) -> DataFrame:
    """Corrupt about ``rate`` of the prices and append about ``rate / 2`` repeated rows.

    Each row's fate is a function of its values and the seed, so the output is
    the same on any partitioning or row order. About half of the corrupted rows
    get price 0 and the rest -1. ``selector`` may replace the seeded hash with
    any column uniform on ``[0, 1)`` (useful for a reproducible check).
    """
    cols = list(quotes.columns)
    u = selector if selector is not None else (
        F.pmod(_row_hash(seed, [F.col(c) for c in cols]), F.lit(_SCALE)) / F.lit(float(_SCALE))
    )
    half = F.pmod(_row_hash(seed + 1, [F.col(c) for c in cols]), F.lit(2)) == 0
    faulty = quotes.withColumn(
        "price",
        F.when(u < F.lit(rate), F.when(half, F.lit(0.0)).otherwise(F.lit(-1.0))).otherwise(F.col("price")),
    )
    copy_u = F.pmod(_row_hash(seed + 2, [F.col(c) for c in cols]), F.lit(_SCALE)) / F.lit(float(_SCALE))
    copies = faulty.where(copy_u < F.lit(rate / 2))
    return faulty.unionByName(copies)


def inject_faults_exact(
    quotes: DataFrame, rate: float = FAULT_RATE, seed: int = 42, group: str = "source_file"
) -> DataFrame:
    """Corrupt exactly ``max(1, floor(n * rate))`` prices per raw file and append exact copies.

    In each file of ``n`` rows the chosen rows are the lowest by a seeded hash of
    their values; the first ``floor(k / 2)`` of them get price 0 and the rest -1.
    Then ``round(n * rate / 2)`` rows of the corrupted file (half to even), chosen
    with another seed, are appended. The choice depends on the rows alone, not on
    where or how they are stored.

    Identical rows are interchangeable, so they are counted in the one shuffle of
    the quotes. Small tables of counts then give, for each file, the bucket of
    hashes in which each choice ends. Rows in other buckets are chosen or not as
    a whole and go straight to the output. The few in these buckets, and rows with
    very many copies, are ranked.
    """
    cols = quotes.columns
    hashes = [_row_hash(seed + i, [F.col(c) for c in cols]).alias(f"_u{i}") for i in range(2)]
    counted = quotes.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).select("*", *hashes)
    corrupt = F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(rate)))
    zero = F.floor(corrupt / 2)
    repeated = F.bround(F.col("_n") * F.lit(rate) / F.lit(2.0), 0).cast("long")

    def last_bucket(quota: Column) -> Column:
        return F.max(F.when(F.col("_earlier") < quota, F.col("_b")))

    ends = _bucket_counts(counted, group, "_u0", "_c").groupBy("_g").agg(last_bucket(corrupt).alias("_corrupt_end"), last_bucket(zero).alias("_zero_end"))
    ends = ends.join(_bucket_counts(counted, group, "_u1", "_c").groupBy("_g").agg(last_bucket(repeated).alias("_copy_end")), "_g")
    # One row for each raw file, so it is broadcast.
    placed = counted.withColumn("_g", F.struct(F.col(group))).join(F.broadcast(ends), "_g").drop("_g")
    b0, b1 = _bucket("_u0"), _bucket("_u1")
    split = (F.col("_c") > _CHUNK) | b0.eqNullSafe(F.col("_corrupt_end")) | b0.eqNullSafe(F.col("_zero_end")) | b1.eqNullSafe(F.col("_copy_end"))

    price = F.when(b0 < F.col("_zero_end"), F.lit(0.0)).when(b0 < F.col("_corrupt_end"), F.lit(-1.0)).otherwise(F.col("price"))
    times = F.when(b1 < F.col("_copy_end"), F.lit(2)).otherwise(F.lit(1)) * F.col("_c").cast("int")
    alike = placed.where(~split).select(*[price.alias(c) if c == "price" else F.col(c) for c in cols], F.explode(F.array_repeat(F.lit(0), times)).alias("_again"))

    ranked = placed.where(split).select(*counted.columns)
    ranked = with_rank(ranked, counted, group, "_u0", "_c", "_before0", cols)
    ranked = with_rank(ranked, counted, group, "_u1", "_c", "_before1", cols)

    def units(quota: Column, before: str) -> Column:
        return F.least(F.greatest(quota - F.col(before), F.lit(0)), F.col("_c"))

    chosen = ranked.select(
        *cols,
        "_c",
        units(corrupt, "_before0").alias("_corrupt"),
        units(zero, "_before0").alias("_zero"),
        units(repeated, "_before1").alias("_copy"),
    )
    price = (
        F.when(F.col("_i") < F.col("_zero"), F.lit(0.0))
        .when(F.col("_i") < F.col("_corrupt"), F.lit(-1.0))
        .otherwise(F.col("price"))
    )
    times = F.when(F.col("_i") < F.col("_copy"), F.lit(2)).otherwise(F.lit(1))
    rows = expand_copies(chosen, "_c").withColumn("price", price)
    return alike.select(*cols).unionByName(rows.select(*cols, F.explode(F.array_repeat(F.lit(0), times)).alias("_again")).select(*cols))
