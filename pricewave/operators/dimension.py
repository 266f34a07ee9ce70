"""The product dimension: one name per SKU, rebuilt from ids.

The raw listing title is never read. A SKU that moved category keeps the
category of its latest fact day (the larger id on a tie), a replace-on-write
rule that needs only a per-SKU ``max`` of ``(date, category_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.functions import category_name, month_key, product_name
from pricewave.schemas import SKU_ID_OFFSET


def _named(df: DataFrame, offset: int) -> DataFrame:
    return df.select(
        "sku_id",
        product_name("sku_id", offset).alias("name"),
        "category_id",
        category_name("category_id").alias("category_name"),
    )


def product_categories(fact: DataFrame, offset: int = SKU_ID_OFFSET) -> DataFrame:
    """Distinct (SKU, category) pairs of the facts with synthesized names; a moved SKU gives two rows."""
    return _named(fact.select("sku_id", "category_id").distinct(), offset)


def latest_by_month(fact: DataFrame) -> DataFrame:
    """Per SKU and month, the latest fact day and its category: all that :func:`product_dim` needs, month by month."""
    latest = fact.groupBy("sku_id", month_key("date")).agg(F.max(F.struct("date", "category_id")).alias("_latest"))
    return latest.select("sku_id", "_latest.*")


def product_dim(fact: DataFrame, offset: int = SKU_ID_OFFSET) -> DataFrame:
    """One row per SKU: the category of its latest fact date, larger id on a tie.

    ``fact`` may be the facts or their :func:`latest_by_month`.
    """
    latest = fact.groupBy("sku_id").agg(F.max(F.struct("date", "category_id")).alias("_latest"))
    return _named(latest.select("sku_id", F.col("_latest.category_id").alias("category_id")), offset)
