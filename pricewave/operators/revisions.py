"""How complete and how final the index is: revisions by late files, coverage, and prices repaired before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions import fisher, geometric_mean, plus_years, quote_day, round_half_up
from pricewave.operators.clean import valid_quotes
from pricewave.operators.matching import matched_revisions
from pricewave.operators.quality import file_month_index
from pricewave.schemas import CATEGORY, OVERALL, OVERALL_ID, PRICE_DECIMAL

#: A price this many times above or below its neighbours is wrong.
WRONG_FACTOR = 5


def index_revisions(quotes: DataFrame) -> DataFrame:
    """Per day and level, the year-over-year change first published, the final one and their difference.

    A date is first published from the files up to its own month. So its current
    prices come from quotes that were on time, and its base prices, a year older,
    from quotes at most twelve months late. A change is NULL where the index did
    not exist. The quotes are grouped once for all three states of a day's price.
    """
    day = quote_day("change_date")
    late = file_month_index("source_file") - (F.year(day) * 12 + F.month(day))
    valid = valid_quotes(quotes.withColumn("_late", late), keep=("_late",))
    states = []
    for name, known in (("", F.lit(True)), ("own_", F.col("_late") <= 0), ("base_", F.col("_late") <= 12)):
        states.append(round_half_up(geometric_mean(F.when(known, F.col("price"))), 4).alias(f"{name}price"))
        states.append(F.sum(F.when(known, F.col("sales"))).alias(f"{name}sales"))
    sums = [f"{state}{c}" for state in ("first_", "") for c in ("l_num", "l_den", "p_num", "p_den")]
    total = [F.sum(c).alias(c) for c in sums]
    by_category = matched_revisions(valid.groupBy("sku_id", "category_id", "date").agg(*states)).groupBy("date", "category_id").agg(*total)
    overall = by_category.groupBy("date").agg(*total).select("date", F.lit(OVERALL).alias("dimension"), F.lit(OVERALL_ID).alias("dimension_id"), *sums)
    levels = overall.unionByName(by_category.select("date", F.lit(CATEGORY).alias("dimension"), F.col("category_id").cast("string").alias("dimension_id"), *sums))
    first, final = (round_half_up(fisher(*columns) - 100, 4) for columns in (sums[:4], sums[4:]))
    changes = levels.select("date", "dimension", "dimension_id", first.alias("first_pct"), final.alias("final_pct"))
    revision = (F.col("final_pct") - F.col("first_pct")).cast("decimal(18,4)")
    return changes.where("first_pct IS NOT NULL OR final_pct IS NOT NULL").withColumn("revision", revision)


def match_coverage(fact: DataFrame) -> DataFrame:
    """Per day and level, fact rows and sales value, and how much of both has a price a year earlier.

    A row with two bases counts once; ``coverage`` is NULL where nothing was sold.
    """
    keys = ["date", "sku_id", "category_id"]
    bases = fact.select(plus_years("date").alias("date"), *keys[1:]).distinct().withColumn("_base", F.lit(True))
    value = F.col("price").cast("double") * F.col("sales")
    has = F.col("_base").isNotNull()
    by_category = fact.join(bases, keys, "left").groupBy("date", "category_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(has).alias("matched"),
        F.sum(value).alias("value"),
        F.sum(F.when(has, value).otherwise(0.0)).alias("matched_value"),
    )
    sums = ["facts", "matched", "value", "matched_value"]
    overall = by_category.groupBy("date").agg(*(F.sum(c).alias(c) for c in sums)).select("date", F.lit(OVERALL).alias("dimension"), F.lit(OVERALL_ID).alias("dimension_id"), *sums)
    rows = by_category.select("date", F.lit(CATEGORY).alias("dimension"), F.col("category_id").cast("string").alias("dimension_id"), *sums).unionByName(overall)
    return rows.withColumn("coverage", F.when(F.col("value") != 0, F.col("matched_value") / F.col("value")))


def repaired_facts(fact: DataFrame, factor: int = WRONG_FACTOR) -> DataFrame:
    """Fact rows with ``original_price``, and wrong prices replaced by the typical one (``repaired`` true).

    Typical is the median of the row's own price and those of up to three fact
    rows before and after it. A row is wrong at ``factor`` times it or more, or at
    that part of it or less. Medians use stored prices only, so a lasting change
    of the price level is kept. One window per SKU and category, bounded by the
    calendar.
    """
    around = Window.partitionBy("sku_id", "category_id").orderBy("date").rowsBetween(-3, 3)
    ordered = F.array_sort(F.collect_list("price").over(around))
    lower = F.element_at("_near", F.floor((F.size("_near") + 1) / 2).cast("int"))
    upper = F.element_at("_near", F.floor(F.size("_near") / 2).cast("int") + 1)
    twice = F.col("_twice")
    wrong = (twice > 0) & ((F.col("price") * 2 >= twice * factor) | (F.col("price") * 2 * factor <= twice))
    typical = F.round((twice / 2).cast("decimal(20,5)"), 4).cast(PRICE_DECIMAL)
    near = fact.withColumn("_near", ordered).withColumn("_twice", lower + upper).withColumn("repaired", wrong)
    return near.select(
        "date", "sku_id", "category_id", F.when(F.col("repaired"), typical).otherwise(F.col("price")).alias("price"), "sales", F.col("price").alias("original_price"), "repaired"
    )
