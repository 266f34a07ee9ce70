"""Whole queries over a few rows, with results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import gzip

import pytest

from pricewave import queries
from pricewave.schemas import HISTORY_SCHEMA
from tests.builders import d, quotes

MAY_1, MAY_2 = d("2026-05-01"), d("2026-05-02")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [
        (1, 100, 2.0, "2025-05-01", 1),
        (1, 100, 2.0, "2025-05-02", 1),
        (1, 100, 3.0, "2026-05-01", 1),
        (1, 100, 2.5, "2026-05-02", 1),
        (2, 200, 4.0, "2025-05-01", 3),
        (2, 300, 6.0, "2026-05-01", 3),
        (3, 100, 4.0, "2025-05-01", 2),
        (3, 100, 8.0, "2026-05-02", 1),
    ]
    quotes(spark, rows).write.parquet(f"{path}/quotes.parquet")
    history = [
        (MAY_1, "overall", "ALL", "fisher_yoy", 110.0, 10.0, 0.0),
        (MAY_1, "overall", "ALL", "fisher_yoy", 110.0, 10.0, 0.0),
        (MAY_1, "overall", "ALL", "fisher_yoy", 140.0, 40.0, 0.0),
        (MAY_1, "overall", "ALL", "fisher_yoy", 140.0, float("nan"), 0.0),
        (MAY_1, "overall", "ALL", "jevons", 190.0, 90.0, 0.0),
        (MAY_1, "sku", "1", "fisher_yoy", 105.0, 5.0, 0.0),
        (MAY_2, "category", "100", "fisher_yoy", 100.0, None, 0.0),
    ]
    spark.createDataFrame(history, HISTORY_SCHEMA).write.parquet(f"{path}/yoy_history.parquet")
    skus = [(1, 100, 100_000.0, 3), (2, None, 5.0, 1), (3, 100, None, 1)]
    spark.createDataFrame(skus, "sku_id long, category_id long, list_price double, base_sales long").write.parquet(f"{path}/sku_master.parquet")
    rates = [(100, d("2025-05-01"), None), (100, d("2026-05-01"), 0.5), (100, d("2026-05-01"), 0.5)]
    spark.createDataFrame(rates, "category_id long, rate_date date, annual_rate double").write.parquet(f"{path}/category_rates.parquet")
    return path


def _rows(df, *columns):
    return sorted(tuple(float(v) if type(v).__name__ == "Decimal" else v for v in r) for r in df.select(*columns).collect())


def test_month_summary(spark, warehouse, folder):
    found = queries.fact_month_summary(spark, folder, warehouse)
    assert _rows(found, "month", "rows", "skus", "days", "sales") == [("202505", 4, 3, 2, 7), ("202605", 4, 3, 2, 6)]


def test_pairs_across_categories(spark, folder):
    found = _rows(queries.yoy_pairs_any_category(spark, folder), "date", "sku_id", "category_id", "base_category_id", "p0", "q0", "p1", "q1")
    assert found == [(MAY_1, 1, 100, 100, 2.0, 1, 3.0, 1), (MAY_1, 2, 300, 200, 4.0, 3, 6.0, 3), (MAY_2, 1, 100, 100, 2.0, 1, 2.5, 1)]


def test_index_over_filled_days(spark, folder):
    # 1 May: L = (3*1 + 4*2) / (2*1 + 4*2), P = 3 / 2; 2 May: L = 2.5 / 2, P = (2.5 + 8) / (2 + 4).
    want = [100 * (1.1 * 1.5) ** 0.5, 100 * (1.25 * 1.75) ** 0.5]
    found = _rows(queries.filled_yoy_index(spark, folder), "dimension", "date", "index_value")
    assert found == [(level, day, round(v, 6)) for level in ("category", "overall") for day, v in zip((MAY_1, MAY_2), want)]


def test_daily_change(spark, folder):
    found = queries.yoy_daily_change(spark, folder).where("delta IS NOT NULL")
    assert _rows(found, "date", "dimension", "yoy_pct", "prev_date", "delta") == [(MAY_2, level, 25.0, MAY_1, -25.0) for level in ("category", "overall")]


def test_projected_index_clamps_the_rate(spark, folder):
    # A rate of 0.5 counts as 0.02: 100,000 * (1 + 0.02 / 365) = 100,005.4795.
    found = _rows(queries.projected_index(spark, folder), "date", "dimension", "index_value")
    assert [(day, level) for day, level, _ in found] == [(MAY_1, "category"), (MAY_1, "overall")]
    assert [v for *_, v in found] == pytest.approx([100.0054795] * 2, abs=1e-9)


def test_daily_means_count_repeats_and_skip_missing_values(spark, folder):
    assert _rows(queries.resample_daily(spark, folder), "dimension", "bucket", "yoy_pct") == [("overall", MAY_1, 20.0), ("sku", MAY_1, 5.0)]


def test_report_and_its_export(spark, warehouse, folder):
    assert [tuple(r) for r in queries.report_yoy(spark, folder, warehouse).collect()] == [("Overall", MAY_1, 20.0)]
    with gzip.open(warehouse.path("export/index_result.csv"), "rt", encoding="utf-8") as file:
        lines = file.read().splitlines()
    assert lines[0] == "date,dimension,dimension_id,yoy_pct" and len(lines) == 8
    assert sorted(lines[1:])[-1] == "2026-05-02,category,100," and "2026-05-01,overall,ALL," in lines


def test_drivers_of_the_index(spark, folder):
    # On each day SKU 1 alone has pairs; without it the index is undefined.
    assert queries.index_drivers(spark, folder).count() == 0


def test_monthly_level(spark, folder):
    # Category 100: SKU 1 from 2.00 to 2.75, SKU 3 from 4.00 to 8.00. L = (2*2.75 + 2*8) / (2*2 + 2*4), P = (2*2.75 + 8) / (2*2 + 4).
    found = _rows(queries.price_level_monthly(spark, folder).where("dimension_id = '100'"), "month", "index_value", "links")
    assert [(month, links) for month, _, links in found] == [(d("2025-05-01"), 2), (MAY_1, 2)]
    assert [v for _, v, _ in found] == pytest.approx([100.0, 100 * (21.5 / 12 * 13.5 / 8) ** 0.5])
