"""Which SKUs pull the overall index, and a monthly price level without a base month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions import fisher, month_start, round_half_up
from pricewave.operators.matching import matched_skus
from pricewave.schemas import CATEGORY, OVERALL, OVERALL_ID

_SUMS = ("l_num", "l_den", "p_num", "p_den")


def index_drivers(fact: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the ``top`` SKUs whose absence would change the overall year-over-year index most.

    ``influence`` is the day's index minus the index without any pair of that
    SKU; a positive one raises the index. The four component sums are additive,
    so the index without a SKU follows from the day's sums less its own. They are
    kept as decimals: taking away all that there is leaves exactly 0, and such
    SKUs, without which the index is undefined, are left out. Equal influences
    go by the smaller id. Each task keeps only its own ``top`` SKUs of a day
    before they are compared, so a day with very many SKUs is no burden.
    """
    own = matched_skus(fact).where("one_per_sku").select("date", "sku_id", *[F.col(f"sku_{c}").alias(c) for c in _SUMS])
    # One row per day: bounded by the calendar, so it is broadcast.
    totals = own.groupBy("date").agg(*[F.sum(c).alias(f"all_{c}") for c in _SUMS])
    with_it = fisher(*[F.col(f"all_{c}").cast("double") for c in _SUMS])
    without = fisher(*[(F.col(f"all_{c}") - F.col(c)).cast("double") for c in _SUMS])
    rows = own.join(F.broadcast(totals), "date").select("date", "sku_id", round_half_up(with_it - without, 6).alias("influence"))
    order = Window.partitionBy("date").orderBy(F.abs("influence").desc(), "sku_id")
    ranked = rows.where("influence IS NOT NULL").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("date", "rank", "sku_id", "influence")


def price_level_monthly(fact: DataFrame) -> DataFrame:
    """Monthly price level per category and overall, each series' first month being 100.

    Every month is compared with every other by a Fisher index over the items (a
    SKU in a category) sold in both, at their average price of the month. The
    level is the geometric mean of all ways from the first month over one other
    month, so neither a base month nor a chain of months distorts it. ``links``
    counts these ways; without any the level is NULL.

    An item's months are bounded by the calendar. They are paired inside its row
    and summed per category before anything is shuffled again.
    """
    months = fact.groupBy("sku_id", "category_id", month_start("date").alias("month")).agg(
        F.sum("sales").cast("double").alias("q"), F.sum(F.col("price").cast("double") * F.col("sales")).alias("value")
    )
    sold = months.where("q > 0 AND value > 0").select("sku_id", "category_id", F.struct("month", (F.col("value") / F.col("q")).alias("p"), "q").alias("m"))
    items = sold.groupBy("sku_id", "category_id").agg(F.collect_list("m").alias("months"))
    pairs = items.select("category_id", "months", F.explode("months").alias("a")).select("category_id", "a", F.explode("months").alias("b"))
    per_category = pairs.groupBy("category_id", F.col("a.month").alias("a"), F.col("b.month").alias("b")).agg(
        F.sum(F.expr("b.p * a.q")).alias("l_num"),
        F.sum(F.expr("a.p * a.q")).alias("l_den"),
        F.sum(F.expr("b.p * b.q")).alias("p_num"),
        F.sum(F.expr("a.p * b.q")).alias("p_den"),
    )
    overall = per_category.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in _SUMS])
    series = ["dimension", "dimension_id"]
    levels = per_category.select(F.lit(CATEGORY).alias("dimension"), F.col("category_id").cast("string").alias("dimension_id"), "a", "b", *_SUMS)
    levels = levels.unionByName(overall.select(F.lit(OVERALL).alias("dimension"), F.lit(OVERALL_ID).alias("dimension_id"), "a", "b", *_SUMS))
    steps = levels.select(*series, "a", "b", F.log(fisher(*_SUMS) / 100).alias("step"))
    first = F.min("a").over(Window.partitionBy(*series))
    starts = steps.withColumn("first", first).where("a = first").select(*series, F.col("b").alias("a"), F.col("step").alias("start"))
    return (
        steps.join(starts, [*series, "a"], "left")
        .groupBy(F.col("b").alias("month"), *series)
        .agg((100 * F.exp(F.avg(F.col("start") + F.col("step")))).alias("index_value"), F.count("start").cast("int").alias("links"))
    )
