"""Mix sources to target weights: tempered token shares, realised by whole passes and part of a random pass."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricewave.llm.columns import BROADCAST_ROWS
from pricewave.llm.lineage import settled

#: Each source is dealt to this many blocks, which are passed in a random order.
BLOCKS = 512
#: Halvings of the exponent's range.
STEPS = 50

_WORD = r"[^\x20\x09-\x0D]+"


def tempered(tokens: list[int], exponent: float) -> list[float]:
    """Weights in proportion to token shares raised to the exponent: 1 keeps the shares, 0 makes all equal."""
    total = sum(tokens)
    raw = [(t / total) ** exponent if t else 0.0 for t in tokens]
    return [r / sum(raw) for r in raw]


def mixing_exponent(tokens: list[int], budget: float, evenness: float, max_passes: float) -> float:
    """The largest exponent whose weights are even enough, raised where sources would repeat too often.

    ``evenness`` is the weights' entropy as a share of its largest value.
    ``max_passes`` limits how often a source's tokens may be used to fill
    ``budget``; it comes first where both can't be met. It can't go below the
    passes that a budget beyond the corpus needs of every source.
    """
    filled = [t for t in tokens if t]
    if len(filled) < 2:
        return 1.0

    def even(exponent: float) -> bool:
        return -sum(w * math.log(w) for w in tempered(filled, exponent)) >= evenness * math.log(len(filled))

    def repeats(exponent: float) -> bool:
        return max(budget * w / t for w, t in zip(tempered(filled, exponent), filled)) > max_passes

    return max(_largest(even), _largest(repeats))


def _largest(holds) -> float:
    """By bisection, where a condition that holds from 0 on stops to hold, 0 to 1."""
    if holds(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return high if low else 0.0


def mix_sources(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", budget: int | None = None, evenness: float = 0.97, max_passes: float = 1.5, seed: int = 7
) -> DataFrame:
    """All columns of ``docs`` and a struct ``mixing``: ``weight`` of the source, ``tokens`` of the text, ``copies`` to use.

    Sources are weighted by ``mixing_exponent`` over their word counts and fill
    ``budget`` tokens (by default as many as there are). A source gets all of its
    documents once for each whole pass. The rest comes from a random order of its
    blocks, and in the block where it ends from a random order of its documents,
    so realised weights are off by one document at most (or the copies of one
    row, which go together).

    Documents without a source are a source of their own. Texts without a word
    use no tokens and follow their block. An empty table stays empty, and a
    column already named ``mixing`` is replaced. One row per block is handled, so
    a source with most of the rows is no burden. These rows are sent to the texts
    if they are few enough; only with hundreds of sources are texts shuffled. The
    driver gets one row per source.
    """
    drawn = F.xxhash64(F.col(id), F.lit(seed))
    block = F.pmod(drawn, F.lit(BLOCKS)).cast("int")
    order = F.xxhash64(drawn)
    tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")
    rows = settled(docs.select(F.col(source).alias("from"), block.alias("block"), order.alias("order"), tokens.alias("tokens")))
    blocks = settled(rows.groupBy("from", "block").agg(F.sum("tokens").alias("tokens")))
    totals = blocks.groupBy("from").agg(F.sum("tokens").alias("total")).orderBy("from").collect()
    if not totals:
        return docs.drop("mixing").withColumn("mixing", F.expr("named_struct('weight', 0D, 'tokens', 0L, 'copies', 0)"))
    sizes = [row["total"] for row in totals]
    budget = sum(sizes) if budget is None else budget
    weights = tempered(sizes, mixing_exponent(sizes, budget, evenness, max_passes)) if sum(sizes) else [1 / len(sizes)] * len(sizes)
    shares = [(row["from"], weight, *divmod(round(budget * weight), max(1, row["total"]))) for row, weight in zip(totals, weights)]
    quotas = docs.sparkSession.createDataFrame(shares, f"source {dict(rows.dtypes)['from']}, weight double, passes long, rest long")

    shuffled = W.partitionBy("from").orderBy(F.xxhash64("block", F.lit(seed)), "block").rowsBetween(W.unboundedPreceding, 0)
    plan = blocks.withColumn("until", F.sum("tokens").over(shuffled)).join(quotas, F.col("from").eqNullSafe(F.col("source"))).select(
        "from", "block", "weight", "passes", (F.col("rest") - F.col("until") + F.col("tokens")).alias("room"), (F.col("until") <= F.col("rest")).alias("whole")
    )
    ends = plan.where("NOT whole AND room > 0").select(F.col("from").alias("f"), F.col("block").alias("b"), "room")
    running = W.partitionBy("from", "block").orderBy("order").rangeBetween(W.unboundedPreceding, 0)
    last = rows.join(ends, F.col("from").eqNullSafe(F.col("f")) & (F.col("block") == F.col("b"))).withColumn("until", F.sum("tokens").over(running)).where("until <= room")
    cuts = last.groupBy("f", "b").agg(F.max("order").alias("cut"))
    plan = settled(
        plan.join(cuts, F.col("from").eqNullSafe(F.col("f")) & (F.col("block") == F.col("b")), "left")
        .select(F.struct("from", "block", "weight", "passes", "whole", "cut").alias("_plan"))
    )
    if len(totals) * BLOCKS <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    placed = docs.drop("mixing").join(plan, F.col(source).eqNullSafe(F.col("_plan.from")) & (block == F.col("_plan.block")))
    extra = F.col("_plan.whole") | F.coalesce(order <= F.col("_plan.cut"), F.lit(False))
    mixing = F.struct(F.col("_plan.weight").alias("weight"), tokens.alias("tokens"), (F.col("_plan.passes") + extra.cast("int")).cast("int").alias("copies"))
    return placed.withColumn("mixing", mixing).drop("_plan")
