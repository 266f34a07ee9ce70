"""Stored tables at their edges: short histories, partial updates, large days, and feeds with other columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricewave import plans
from pricewave.operators import clean, revisions
from pricewave.sources import sinks
from pricewave.sources.readers import read_quotes_csv, read_result
from tests.builders import quotes

TWO_YEARS = [(1, 100, 2.0, "2025-05-01", 1), (1, 100, 3.0, "2026-05-01", 1), (2, 200, 5.0, "2025-05-01", 2), (2, 200, 5.0, "2026-05-01", 2)]


def test_ingest_of_invalid_quotes_gives_an_empty_table(spark, warehouse):
    assert plans.ingest_quotes(quotes(spark, [(1, 100, 0.0, "2025-05-01", 1)]), warehouse).count() == 0


def test_window_update_keeps_sku_rows(spark, warehouse):
    fact = plans.ingest_quotes(quotes(spark, TWO_YEARS), warehouse)
    before = sorted(tuple(r) for r in plans.compute_yoy_index(fact, warehouse, include_sku=True).collect())
    plans.index_for_window(fact, warehouse, "2026-05-01", "2026-05-01")
    assert sorted(tuple(r) for r in read_result(spark, warehouse.result).collect()) == before


def test_window_update_keeps_rows_of_a_table_without_a_column(spark, warehouse):
    fact = plans.ingest_quotes(quotes(spark, TWO_YEARS), warehouse)
    stored = plans.compute_yoy_index(fact, warehouse).withColumn("date", F.date_sub("date", 30)).withColumn("month", F.lit("202604"))
    stored.drop("mom_pct").write.mode("append").partitionBy("month").parquet(warehouse.path("old"))
    plans.index_for_window(fact, type(warehouse)(warehouse.root + "/x"), "2026-05-01", "2026-05-01")
    existing = read_result(spark, warehouse.path("old"))
    dates = spark.sql("SELECT date'2026-05-01' AS date")
    sinks.replace_dates(existing, read_result(spark, warehouse.result), dates, warehouse.path("old"))
    assert read_result(spark, warehouse.path("old")).count() == 6


def test_a_large_day_is_written_by_several_tasks(spark):
    day = spark.range(0, 200_000, 1, 8).select(F.lit("2025-05-01").cast("date").alias("date"), F.col("id").alias("sku_id"), F.lit(1).alias("category_id"))
    spread = sinks.monthly_layout(day, ["date", "category_id", "sku_id"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) >= 4 and max(sizes) < 100_000


def _write(folder, name, text):
    path = folder / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_csv_feed_with_other_columns_and_line_breaks(spark, tmp_path):
    # Made-up feed: a note with a comma, quotes and a line break, and a second price that must be ignored.
    head = "shop,product_id,note,category_id,list_price,price,change_date,sales\n"
    files = [
        _write(tmp_path, "a.csv", head + 'x,1,"one, ""two""\n3,4",100,9.5,2.0,2025-05-01,7\n'),
        _write(tmp_path, "b.csv", "sales,price,change_date,category_id,product_id,shop,note,list_price\n" + "8,3.0,2025-05-02,100,2,y,,1\n"),
    ]
    rows = sorted(tuple(r) for r in read_quotes_csv(spark, files, source_file=False).collect())
    assert rows == [(1, 100, 2.0, "2025-05-01", 7), (2, 100, 3.0, "2025-05-02", 8)]


def test_revision_by_a_late_quote(spark):
    rows = quotes(spark, TWO_YEARS[:2] + [(1, 100, 12.0, "2026-05-01", 1)])
    month = F.when(F.col("price") == 12, "2026-06").otherwise(F.substring("change_date", 1, 7))
    found = revisions.index_revisions(rows.withColumn("source_file", F.concat(F.lit("bronze/"), month, F.lit(".csv")))).collect()
    assert {(r["dimension"], float(r["first_pct"]), float(r["final_pct"]), float(r["revision"])) for r in found} == {("overall", 50.0, 200.0, 150.0), ("category", 50.0, 200.0, 150.0)}


def test_coverage_counts_rows_with_a_base(spark, warehouse):
    fact = plans.ingest_quotes(quotes(spark, TWO_YEARS + [(3, 100, 4.0, "2026-05-01", 2)]), warehouse)
    rows = {(str(r["date"]), r["dimension_id"]): tuple(r)[3:] for r in revisions.match_coverage(fact).collect()}
    assert rows[("2026-05-01", "ALL")] == (3, 2, 21.0, 13.0, 13 / 21)
    assert rows[("2026-05-01", "100")] == (2, 1, 11.0, 3.0, 3 / 11)
    assert rows[("2025-05-01", "200")] == (1, 0, 10.0, 0.0, 0.0)


def test_repair_of_a_feed_in_cents(spark, warehouse):
    prices = [2.0, 2.0, 200.0, 2.1, 2.1, 2.1, 2.1, 30.0, 30.0, 30.0, 30.0]
    fact = plans.ingest_quotes(quotes(spark, [(1, 100, p, f"2025-05-{i + 1:02d}", 1) for i, p in enumerate(prices)]), warehouse)
    rows = sorted(plans.repair_facts(fact, warehouse).collect(), key=lambda r: r["date"])
    assert [float(r["price"]) for r in rows] == [2.0, 2.0, 2.1, 2.1, 2.1, 2.1, 2.1, 30.0, 30.0, 30.0, 30.0]
    assert [r["repaired"] for r in rows] == [i == 2 for i in range(11)]


def test_checked_facts_are_shuffled_once(spark, warehouse, monkeypatch):
    written, write = [], sinks.write_table
    monkeypatch.setattr(sinks, "write_table", lambda rows, *args: (written.append(rows), write(rows, *args)))
    raw = quotes(spark, [(i % 3, 1, 2.0 + i, f"2027-0{1 + i % 4}-0{1 + i % 5}", i) for i in range(60)])
    stored = plans.write_checked_facts(raw, warehouse)
    plan = written[0]._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1
    assert sorted(stored.collect()) == sorted(clean.fact_rows(raw).collect())
