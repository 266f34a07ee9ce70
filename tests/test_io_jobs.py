"""Sources, sinks and jobs: CSV round trips, header binding, exports, refresh, window updates."""

from __future__ import annotations

import csv
import gzip
import os

import pytest
from pyspark.sql import functions as F

from pricewave import plans
from pricewave.operators import clean, indices
from pricewave.schemas import QUOTE_COLUMNS, QUOTES_SCHEMA, RAW_QUOTE_COLUMNS
from pricewave.sources import readers, sinks
from pricewave.sources.readers import read_quotes, read_quotes_csv, read_result, table_path
from tests.builders import d, quotes
from tests.compare import mismatches
from tests.conftest import data_dir


def _odd_quotes(spark):
    # Made-up listing titles that stress CSV quoting: commas, quotes, spaces, Unicode, empty and NULL.
    rows = [
        (1, 100, ' lead and trail ', 2.0, "2025-05-01", 1, "bronze/2025-05.csv"),
        (2, 100, 'comma, "quoted" title', float("nan"), "20250502", 2, "bronze/2025-05.csv"),
        (3, 100, "全角　空格 Crème", float("inf"), "2025-05-03T09:30:13", 3, "bronze/2025-06.csv"),
        (4, 100, "", float("-inf"), None, 4, "bronze/2025-06.csv"),
        (5, 100, None, None, "2025-06-01 10:00:00", 5, "bronze/2025-06.csv"),
        (5, 100, None, None, "2025-06-01 10:00:00", 5, "bronze/2025-06.csv"),
    ]
    return spark.createDataFrame(rows, QUOTES_SCHEMA)


def test_monthly_csv_round_trip_keeps_values(spark, warehouse):
    q = _odd_quotes(spark)
    counts = {r["month"]: r["rows"] for r in plans.write_raw_monthly_csv(q, warehouse.path("bronze")).collect()}
    assert counts == {"2025-05": 2, "2025-06": 4}
    folders = sorted(p for p in os.listdir(warehouse.path("bronze")) if p.startswith("month="))
    assert folders == ["month=2025-05", "month=2025-06"]
    back = read_quotes_csv(spark, warehouse.path("bronze") + "/*/*.csv", source_file=False)
    got = [tuple(r) for r in back.collect()]
    want = [tuple(r) for r in q.select(*RAW_QUOTE_COLUMNS).collect()]
    assert not mismatches(got, want, rel=0, abs_tol=0)


def test_csv_binds_columns_by_header_name(spark, warehouse):
    q = quotes(spark, [(1, 100, 2.0, "2025-05-01", 1), (1, 100, 8.0, "2025-05-01", 2), (2, 100, 3.0, "2025-05-02", 4)])
    root = warehouse.path("csv")
    for i, cols in enumerate([list(RAW_QUOTE_COLUMNS), list(reversed(RAW_QUOTE_COLUMNS))]):
        part = q.where(F.col("product_id") == i + 1).select(*cols)
        part.coalesce(1).write.option("header", "true").csv(f"{root}/part{i}")
    back = read_quotes_csv(spark, [f"{root}/part0", f"{root}/part1"])
    facts = sorted((r["sku_id"], round(float(r["price"]), 4), r["sales"]) for r in clean.fact_rows(back).collect())
    assert facts == [(1, 4.0, 3), (2, 3.0, 4)]


def test_negative_sales_fail_the_ingest_before_writing(spark, warehouse):
    q = quotes(spark, [(1, 100, 2.0, "2025-05-01", -3)])
    with pytest.raises(clean.InvalidQuotesError):
        plans.ingest_quotes(q, warehouse)
    assert not os.path.exists(warehouse.fact)


def test_ingest_writes_month_partitions_and_overwrites(spark, warehouse):
    q = quotes(spark, [(1, 100, 2.0, "2025-05-01", 1), (1, 100, 2.0, "2025-06-01", 1)])
    plans.ingest_quotes(q, warehouse)
    assert {p for p in os.listdir(warehouse.fact) if p.startswith("month=")} == {"month=202505", "month=202506"}
    plans.ingest_quotes(quotes(spark, [(1, 100, 2.0, "2025-06-01", 1)]), warehouse)
    assert {p for p in os.listdir(warehouse.fact) if p.startswith("month=")} == {"month=202506"}
    assert spark.read.parquet(warehouse.fact).count() == 1


def test_export_is_one_gzip_csv_that_reads_back(spark, warehouse):
    hist = spark.read.parquet(table_path(data_dir("sf0.01"), "yoy_history"))
    rows = plans.export_index_csv(hist, warehouse)
    with gzip.open(warehouse.path("export/index_result.csv"), "rt", encoding="utf-8", newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["date", "dimension", "dimension_id", "yoy_pct"]
    back = [(day, level, member, float(pct) if pct else None) for day, level, member, pct in lines[1:]]
    assert not mismatches(back, [tuple(r) for r in rows.collect()], rel=0, abs_tol=0)
    assert os.listdir(warehouse.path("export")) in (["index_result.csv"], [".index_result.csv.crc", "index_result.csv"], ["index_result.csv", ".index_result.csv.crc"])
    assert rows.where(F.isnan("yoy_pct")).count() == 0


def test_window_update_replaces_only_window_dates(spark, warehouse):
    q = read_quotes(spark, table_path(data_dir("sf0.01"), "quotes"))
    fact = plans.ingest_quotes(q, warehouse)
    full = plans.compute_yoy_index(fact, warehouse)
    before = sorted(tuple(r) for r in full.collect())
    # Replace February 2029 with values computed from February facts only.
    window = plans.index_for_window(fact, warehouse, "2029-02-01", "2029-02-28")
    got = sorted(tuple(r) for r in window.collect())
    assert got == sorted(t for t in before if d("2029-02-01") <= t[0] <= d("2029-02-28"))
    after = sorted(tuple(r) for r in read_result(spark, warehouse.result).collect())
    assert after == before


def test_window_update_drops_dates_that_became_undefined(spark, warehouse):
    rows = [(1, 100, 10.0, "2028-03-01", 1), (1, 100, 11.0, "2029-03-01", 1), (1, 100, 12.0, "2029-04-01", 1),
            (1, 100, 13.0, "2028-04-01", 1)]
    fact = plans.ingest_quotes(quotes(spark, rows), warehouse)
    plans.compute_yoy_index(fact, warehouse)
    assert read_result(spark, warehouse.result).where(F.col("date") == "2029-03-01").count() == 2
    zero = quotes(spark, [(1, 100, 10.0, "2028-03-01", 0), (1, 100, 11.0, "2029-03-01", 0),
                          (1, 100, 12.0, "2029-04-01", 1), (1, 100, 13.0, "2028-04-01", 1)])
    new_fact = clean.fact_rows(zero).checkpoint()
    plans.index_for_window(new_fact, warehouse, "2029-03-01", "2029-03-31")
    stored = read_result(spark, warehouse.result)
    assert stored.where(F.col("date") == "2029-03-01").count() == 0
    assert stored.where(F.col("date") == "2029-04-01").count() == 2


def test_compute_index_stores_alerts_and_result(spark, warehouse):
    q = read_quotes(spark, table_path(data_dir("sf0.01"), "quotes"))
    fact = plans.ingest_quotes(q, warehouse)
    stored = plans.compute_yoy_index(fact, warehouse)
    expected = indices.yoy_index(fact)
    assert stored.count() == expected.count()
    assert spark.read.parquet(warehouse.alerts).columns == ["date", "prev_date", "yoy_pct", "prev_yoy_pct", "delta"]
    assert stored.where(F.month("date").eqNullSafe(2) & (F.dayofmonth("date") == 29)).count() == 0


def test_quarantine_is_stored(spark, warehouse):
    q = read_quotes(spark, table_path(data_dir("sf0.001"), "quotes"))
    stored = plans.quarantine_quotes(q, warehouse)
    assert stored.count() == clean.rejected_quotes(q).count() > 0
    assert stored.columns == list(QUOTE_COLUMNS) + ["reason"]


def test_readers_table_path():
    assert readers.table_path("/data/x/", "quotes") == "/data/x/quotes.parquet"
    assert sinks.write_table is not None


def test_index_job_can_store_the_sku_level(spark, warehouse):
    q = read_quotes(spark, table_path(data_dir("sf0.001"), "quotes"))
    fact = plans.ingest_quotes(q, warehouse)
    stored = plans.compute_yoy_index(fact, warehouse, include_sku=True)
    levels = {r["dimension"]: r["count"] for r in stored.groupBy("dimension").count().collect()}
    assert levels["sku"] == indices.sku_yoy(fact).count()
    assert levels["overall"] + levels["category"] == indices.yoy_index(fact).count()
