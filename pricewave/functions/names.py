"""Synthesized display names of products and categories.

The raw listing title is never used: names are rebuilt from the ids, so one SKU
always has one name however its titles were spelled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewave.schemas import CATEGORY_NAME_PREFIX, PRODUCT_NAME_PREFIX, SKU_ID_OFFSET


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_name(sku_id: Column | str, offset: int = SKU_ID_OFFSET) -> Column:
    """Product name: the product prefix followed by ``sku_id - offset`` in decimal."""
    return F.concat(F.lit(PRODUCT_NAME_PREFIX), (_col(sku_id) - F.lit(offset)).cast("string"))


def category_name(category_id: Column | str) -> Column:
    """Category name: the category prefix followed by the id in decimal."""
    return F.concat(F.lit(CATEGORY_NAME_PREFIX), _col(category_id).cast("string"))
