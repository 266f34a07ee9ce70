"""Deliver SKU-level results as compressed CSV files, apart by category and month, with a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.functions import category_name, month_key
from pricewave.operators.dimension import product_dim
from pricewave.operators.indices import sku_yoy
from pricewave.sources.csv_records import CSV_OPTIONS
from pricewave.sources.sinks import write_table
from pricewave.sources.warehouse import Warehouse

COLUMNS = "date DATE, sku_id BIGINT, name STRING, category_id BIGINT, category_name STRING, yoy_pct DECIMAL(18,4)"


def export_sku_results(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write every SKU's year-over-year change with its product name, and return the manifest.

    Files lie in ``sku_export/files/category=<id>/month=<yyyyMM>``, so that each
    category and month can be fetched alone; large ones have several files, each
    with a header. Names come from the product dimension; the category is the
    one under which a row was indexed, even if the SKU has moved since. A run
    replaces the whole former export. The manifest counts what the files hold,
    read back after writing, and is stored beside them.
    """
    spark, path = fact.sparkSession, warehouse.path("sku_export/files")
    named = sku_yoy(fact).withColumn("sku_id", F.col("dimension_id").cast("long")).join(product_dim(fact).select("sku_id", "name"), "sku_id", "left")
    rows = named.select("date", "sku_id", "name", "category_id", category_name("category_id").alias("category_name"), "yoy_pct", F.col("category_id").alias("category"), month_key("date").alias("month"))
    writer = rows.repartitionByRange("category", "month", "sku_id", "date").sortWithinPartitions("category", "month", "sku_id", "date").write.mode("overwrite")
    writer = writer.options(**CSV_OPTIONS, header="true", compression="gzip", dateFormat="yyyy-MM-dd", partitionOverwriteMode="static")
    writer.partitionBy("category", "month").csv(path)
    written = spark.read.schema(f"{COLUMNS}, category BIGINT, month STRING").options(**CSV_OPTIONS, header="true", dateFormat="yyyy-MM-dd").csv(path)
    manifest = written.groupBy("category_id", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("sku_id").alias("skus"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    write_table(manifest, warehouse.path("sku_export/manifest"))
    return spark.read.parquet(warehouse.path("sku_export/manifest"))
