"""Products that come back under a new SKU, and the price rises that such relaunches hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions import round_half_up
from pricewave.operators.clean import valid_quotes

#: Most days between a SKU's last day on sale and the first of the one that continues it.
RELAUNCH_DAYS = 60


def plain_title(name: Column | str) -> Column:
    """A title without differences of case and spacing; NULL if nothing is left."""
    text = F.regexp_replace(F.upper(name), r"[\s\p{Z}\x0B\x85]+", " ")
    return F.nullif(F.trim(text), F.lit(""))


def relaunched_skus(master: DataFrame, days: int = RELAUNCH_DAYS) -> DataFrame:
    """SKUs that continue an earlier one: ``sku_id`` and ``first_id``, where its chain begins.

    A SKU continues another of the same category and title that went off sale 1
    to ``days`` days before it was listed, if neither has a further candidate.
    SKUs without a category or title, and those that went off sale before they
    were listed, take no part. ``master`` has one row per SKU.

    Listings and delistings are counted per day first. Windows over these days
    then tell who has a single candidate, so a title that very many SKUs share
    costs one row a day, and no pairs are formed.
    """
    product = ["category_id", "title"]
    known = master.select("sku_id", "category_id", plain_title("name").alias("title"), "listed_on", "delisted_on").where(
        "category_id IS NOT NULL AND title IS NOT NULL AND listed_on IS NOT NULL AND (delisted_on IS NULL OR delisted_on >= listed_on)"
    )
    events = F.explode(F.array(F.struct(F.col("listed_on").alias("on"), F.lit(True).alias("new")), F.struct(F.col("delisted_on").alias("on"), F.lit(False).alias("new"))))
    daily = (
        known.select("sku_id", *product, events.alias("e"))
        .where("e.on IS NOT NULL")
        .groupBy(*product, F.unix_date("e.on").alias("day"))
        .agg(
            F.count_if("e.new").alias("listed"),
            F.min(F.when(F.col("e.new"), F.col("sku_id"))).alias("sku_id"),
            F.count_if(~F.col("e.new")).alias("ended"),
            F.min(F.when(~F.col("e.new"), F.col("sku_id"))).alias("ended_id"),
        )
    )
    line = Window.partitionBy(*product).orderBy("day")
    after, earlier = line.rangeBetween(1, days), line.rangeBetween(-days, -1)
    followed = daily.withColumn("followers", F.when(F.col("ended") > 0, F.sum("listed").over(after)))
    # With a single candidate before a listing, the smallest values before it are that candidate's.
    links = (
        followed.withColumn("candidates", F.sum("ended").over(earlier))
        .withColumn("former_id", F.min("ended_id").over(earlier))
        .withColumn("rivals", F.min("followers").over(earlier))
        .where("listed = 1 AND candidates = 1 AND rivals = 1")
    )
    # A product has at most one link a day, so its links fit one row, in which chains are followed.
    chains = links.groupBy(*product).agg(F.array_sort(F.collect_list(F.struct("day", "sku_id", "former_id"))).alias("links"))
    first = "map_concat(found, map(link.sku_id, coalesce(try_element_at(found, link.former_id), link.former_id)))"
    found = F.expr(f"aggregate(links, cast(map() AS map<bigint, bigint>), (found, link) -> {first})")
    return chains.select(F.explode(found).alias("sku_id", "first_id"))


def relaunch_facts(quotes: DataFrame, master: DataFrame, days: int = RELAUNCH_DAYS) -> DataFrame:
    """Daily fact rows in which a relaunched product keeps the id of its first SKU.

    Quotes of two SKUs of a chain on one day and category form one row. Quotes
    are summed per SKU and day before they meet the chains, so a SKU with very
    many quotes is no burden.
    """
    key = ["sku_id", "category_id", "date"]
    daily = valid_quotes(quotes).groupBy(*key).agg(F.sum(F.log("price")).alias("logs"), F.count(F.lit(1)).alias("quotes"), F.sum("sales").alias("sales"))
    named = daily.join(relaunched_skus(master, days), "sku_id", "left").withColumn("sku_id", F.coalesce("first_id", "sku_id"))
    price = F.exp(F.sum("logs") / F.sum("quotes"))
    return named.groupBy(*key).agg(round_half_up(price, 4).alias("price"), F.sum("sales").alias("sales")).select("date", "sku_id", "category_id", "price", "sales")
