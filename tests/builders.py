"""Small DataFrames built inline for unit tests.

All quotes, prices, titles and dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewave.schemas import QUOTES_SCHEMA


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def quotes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw quotes from ``(product_id, category_id, price, change_date, sales[, source_file])`` tuples."""
    full = []
    for r in rows:
        pid, cat, price, day, sales = r[:5]
        src = r[5] if len(r) > 5 else "bronze/2025-05.csv"
        full.append((pid, cat, f"item {pid}", price, day, sales, src))
    return spark.createDataFrame(full, QUOTES_SCHEMA)


def fact(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Daily facts from ``(sku_id, category_id, date, price, sales)`` tuples."""
    df = spark.createDataFrame(
        [(d(day), sku, cat, float(price), int(sales)) for sku, cat, day, price, sales in rows],
        "date date, sku_id bigint, category_id bigint, price double, sales bigint",
    )
    return df.withColumn("price", F.col("price").cast("decimal(18,4)"))


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}
