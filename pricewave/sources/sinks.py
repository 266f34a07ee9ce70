"""Writers for every stored table. Every sink overwrites; none appends.

Monthly tables (facts, index results) are partitioned by ``month`` (``yyyyMM``)
with a static overwrite, so a month that disappeared from the input disappears
from the table too. Rows are range-partitioned on month and sort keys before the
write, so each task writes a contiguous run into few month folders, a large day
is spread over many tasks, and files are sorted for Parquet min/max pruning.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewave.functions import month_key
from pricewave.schemas import CATEGORY, DIM_COLUMNS, FACT_COLUMNS, FISHER_YOY, OVERALL, RESULT_COLUMNS
from pricewave.sources.csv_records import CSV_OPTIONS
from pricewave.sources.warehouse import checkpoint_dir


def monthly_layout(df: DataFrame, sort_keys: list[str]) -> DataFrame:
    """Add ``month`` and lay rows out for a month-partitioned write (range on month and sort keys)."""
    with_month = df.withColumn("month", month_key("date"))
    return with_month.repartitionByRange("month", *sort_keys).sortWithinPartitions("month", *sort_keys)


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "overwrite") -> None:
    """Write Parquet (zstd); with ``partition_by`` the overwrite is static (whole table replaced)."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(partition_by)
    writer.parquet(path)


def write_fact(fact: DataFrame, path: str, in_order: bool = False) -> None:
    """Store ``fact_price_daily`` partitioned by month, sorted by date, category and SKU.

    Facts whose partitions are ``in_order`` already, each a range of days, are not shuffled again.
    """
    keys = ["date", "category_id", "sku_id"]
    fact = fact.select(*FACT_COLUMNS)
    rows = fact.withColumn("month", month_key("date")).sortWithinPartitions("month", *keys) if in_order else monthly_layout(fact, keys)
    write_table(rows, path, "month")


def write_result(result: DataFrame, path: str) -> None:
    """Store ``index_result`` partitioned by month, sorted by level, member and date."""
    rows = monthly_layout(result.select(*RESULT_COLUMNS), ["dimension", "dimension_id", "date"])
    write_table(rows, path, "month")


def replace_months(rows: DataFrame, path: str, sort_keys: list[str], emptied: Iterable[str] = ()) -> None:
    """Replace the months that ``rows`` have, and leave no row in the months ``emptied``; other months stay."""
    writer = monthly_layout(rows, sort_keys).write.mode("overwrite").option("compression", "zstd")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    for month in emptied:
        write_table(rows.sparkSession.createDataFrame([], rows.schema), f"{path}/month={month}")


def write_dim(dim: DataFrame, path: str) -> None:
    """Store ``dim_product`` (one row per SKU), replacing the previous table."""
    write_table(dim.select(*DIM_COLUMNS).sortWithinPartitions("sku_id"), path)


def write_export(rows: DataFrame, path: str, single_file: bool = True) -> None:
    """Write the export as gzip-compressed CSV with a header; NULL is an empty field.

    With ``single_file`` the file ``path`` is joined from parts written in
    parallel: gzip files one after the other are one valid gzip file, so the
    compressed bytes are only copied and no task sees all rows. Otherwise
    ``path`` is a folder of part files, each with a header; choose this for
    exports too large to be one file.
    """
    parts = f"{path}.parts-{uuid.uuid4().hex}" if single_file else path
    writer = rows.write.mode("overwrite").option("header", not single_file).option("compression", "gzip")
    writer = writer.option("dateFormat", "yyyy-MM-dd").option("nullValue", "")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(parts)
    if single_file:
        _join_gzip(rows.sparkSession, parts, path, ",".join(rows.columns) + "\n")


def _join_gzip(spark: SparkSession, parts: str, path: str, header: str) -> None:
    """Join the gzip files in the folder ``parts``, which was just written, behind a header, and remove the folder."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    folder = hadoop.fs.Path(parts)
    fs = folder.getFileSystem(conf)
    out = fs.create(hadoop.fs.Path(path), True)
    try:
        out.write(gzip.compress(header.encode("utf-8")))
        for file in sorted(status.getPath().toString() for status in fs.listStatus(folder)):
            if file.endswith(".gz"):
                part = fs.open(hadoop.fs.Path(file))
                try:
                    hadoop.io.IOUtils.copyBytes(part, out, conf, False)
                finally:
                    part.close()
    finally:
        out.close()
    fs.delete(folder, True)


def write_monthly_csv(quotes: DataFrame, path: str, columns: list[str]) -> None:
    """Write raw quotes as headed CSV, one folder ``month=YYYY-MM`` per arrival month.

    The month comes from the ``source_file`` name. Values are written as they
    are: no trimming, NULL as an empty field, NaN and infinities as text.
    There is no shuffle: each task writes its rows into the folders of the
    months it holds (raw rows arrive grouped by file, so mostly one or two),
    and a month holding a large share of the rows is written by many tasks.
    """
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    rows = quotes.select(*columns, month.alias("month"))
    writer = rows.write.mode("overwrite").option("header", "true").option("nullValue", "")
    writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("month")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def replace_dates(
    existing: DataFrame | None,
    fresh: DataFrame,
    dates: DataFrame,
    path: str,
    levels: tuple[str, ...] = (OVERALL, CATEGORY),
    index_type: str = FISHER_YOY,
) -> DataFrame:
    """Replace the rows of the given dates, levels and index type in a month-partitioned result table.

    ``existing`` is the stored table (or ``None`` if there is none yet),
    ``fresh`` the recomputed rows and ``dates`` the dates being replaced. Only
    the months holding those dates are rewritten (dynamic partition overwrite);
    stored rows of a replaced date that is now undefined disappear, while its
    rows of other levels and index types (such as SKU rows) stay. If a month
    would be left with no rows at all, the whole table is rewritten instead,
    since an empty output cannot replace a partition. Merged rows are
    checkpointed first, so the write never reads the files it replaces.
    Returns the merged rows of the rewritten months.
    """
    checkpoint_dir(fresh.sparkSession)
    wanted = dates.select("date").distinct()
    months = wanted.select(month_key("date").alias("month")).distinct()
    fresh = fresh.select(*RESULT_COLUMNS)
    if existing is None:
        merged = fresh.checkpoint(eager=True)
        write_result(merged, path)
        return merged
    stored = existing.select(*RESULT_COLUMNS).withColumn("month", month_key("date"))
    old = wanted.select("date", F.explode(F.array(*map(F.lit, levels))).alias("dimension"), F.lit(index_type).alias("index_type"))
    replaced = ["date", "dimension", "index_type"]
    kept = stored.join(months, "month", "left_semi").join(old, replaced, "left_anti").drop("month")
    merged = kept.unionByName(fresh).checkpoint(eager=True)
    merged_months = merged.select(month_key("date").alias("month")).distinct()
    emptied = stored.select("month").distinct().join(months, "month", "left_semi").join(
        merged_months, "month", "left_anti"
    )
    if emptied.limit(1).count():
        whole = stored.drop("month").join(old, replaced, "left_anti").unionByName(fresh)
        write_result(whole.checkpoint(eager=True), path)
        return merged
    replace_months(merged, path, ["dimension", "dimension_id", "date"])
    return merged
