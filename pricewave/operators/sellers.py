"""What sellers do to prices: buyers who move between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewave.functions import month_start
from pricewave.operators.clean import valid_quotes
from pricewave.operators.indices import index_levels, period_components

_SERIES = ["date", "dimension", "dimension_id"]


def seller_shift(quotes: DataFrame) -> DataFrame:
    """Monthly year-over-year change of what buyers paid, with the part that comes from changing sellers.

    ``paid_index`` follows each product's average price whoever sells it,
    ``same_seller_index`` each product at each seller. ``shift`` is their ratio,
    below 1 where buyers moved to cheaper sellers. Both are Fisher indices over
    the items sold in a month and the same month a year earlier. The last two are
    NULL where no seller's item was sold in both. Quotes without sales don't count.
    """
    item = ["seller_id", "sku_id", "category_id", "date"]
    sold = valid_quotes(quotes, keep=("seller_id",)).where("sales > 0").withColumn("date", month_start("date"))
    monthly = sold.groupBy(*item).agg(F.sum("sales").alias("sales"), F.sum(F.col("price") * F.col("sales")).alias("value"))

    def index(product: Column, name: str) -> DataFrame:
        items = monthly.groupBy("date", product.alias("sku_id"), "category_id").agg(F.sum("sales").alias("sales"), F.sum("value").alias("value"))
        priced = items.withColumn("price", F.col("value") / F.col("sales"))
        return index_levels(period_components(priced, 12)).select(*_SERIES, F.col("index_value").alias(name))

    paid = index(F.col("sku_id"), "paid_index").where("paid_index IS NOT NULL")
    same = index(F.struct("seller_id", "sku_id"), "same_seller_index")
    return paid.join(same, _SERIES, "left").select(
        F.col("date").alias("month"), "dimension", "dimension_id", "paid_index", "same_seller_index", (F.col("paid_index") / F.col("same_seller_index")).alias("shift")
    )
