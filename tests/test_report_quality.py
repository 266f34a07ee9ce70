"""Report resampling, jump check, stored-series repairs, quotes audits, dimension and panels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricewave.operators import dimension, panel, quality, report
from pricewave.schemas import HISTORY_SCHEMA
from tests.builders import d, fact, quotes
from tests.metrics import broadcast_rows, shuffled_rows


def _history(spark, rows):
    full = [(d(day), dim, did, itype, 100.0, y, 0.0) for day, dim, did, itype, y in rows]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def test_monthly_mean_of_a_series(spark):
    h = _history(spark, [("2027-05-01", "overall", "ALL", "fisher_yoy", 10.0),
                         ("2027-05-15", "overall", "ALL", "fisher_yoy", 20.0)])
    (row,) = report.resample(h, "M").collect()
    assert row["bucket"] == d("2027-05-01") and row["yoy_pct"] == pytest.approx(15.0)


def test_series_stay_separate(spark):
    h = _history(spark, [("2027-05-01", "overall", "ALL", "fisher_yoy", 10.0),
                         ("2027-05-01", "category", "100", "fisher_yoy", 30.0)])
    assert report.resample(h, "M").count() == 2


def test_weekly_skips_nan_and_starts_on_monday(spark):
    h = _history(spark, [("2027-05-01", "overall", "ALL", "fisher_yoy", float("nan")),
                         ("2027-05-02", "overall", "ALL", "fisher_yoy", 5.0)])
    (row,) = report.resample(h, "W").collect()
    assert row["bucket"] == d("2027-04-26") and row["yoy_pct"] == 5.0


def test_sunday_and_monday_fall_in_different_weeks(spark):
    h = _history(spark, [("2027-05-02", "overall", "ALL", "fisher_yoy", 1.0),
                         ("2027-05-03", "overall", "ALL", "fisher_yoy", 2.0)])
    assert sorted(r["bucket"] for r in report.resample(h, "W").collect()) == [d("2027-04-26"), d("2027-05-03")]


def test_resample_uses_only_fisher_rows_and_counts_repeats(spark):
    h = _history(spark, [("2027-05-01", "overall", "ALL", "fisher_yoy", 1.0),
                         ("2027-05-01", "overall", "ALL", "fisher_yoy", 1.0),
                         ("2027-05-02", "overall", "ALL", "fisher_yoy", 4.0),
                         ("2027-05-02", "overall", "ALL", "jevons", 100.0),
                         ("2027-05-03", "overall", "ALL", "fisher_yoy", None)])
    (row,) = report.resample(h, "W").collect()
    assert row["yoy_pct"] == pytest.approx(2.0)


def test_chart_labels_and_order(spark):
    h = _history(spark, [("2027-05-03", "category", "7", "fisher_yoy", 1.0),
                         ("2027-05-03", "overall", "ALL", "fisher_yoy", 2.0),
                         ("2027-05-03", "sku", "290000000001", "fisher_yoy", 3.0)])
    rows = report.chart_series(report.resample(h, "W")).collect()
    assert [r["label"] for r in rows] == ["Cat 7", "Overall"]


def test_jump_alert_and_null_hiding(spark):
    days = ["2027-05-01", "2027-05-02", "2027-05-03", "2027-05-04", "2027-05-06"]
    series = spark.createDataFrame(list(zip([d(x) for x in days], [0.0, 50.0, 101.0, None, 300.0])),
                                   "date date, yoy_pct double")
    alerts = quality.jump_alerts(series).collect()
    assert [r["date"] for r in alerts] == [d("2027-05-03")]
    assert alerts[0]["prev_date"] == d("2027-05-02") and alerts[0]["delta"] == pytest.approx(51.0)
    (m,) = quality.max_jump(series).collect()
    assert m["max_jump"] == pytest.approx(51.0) and m["alert"] is True


def test_max_jump_without_deltas(spark):
    series = spark.createDataFrame([(d("2027-05-01"), 1.0)], "date date, yoy_pct double")
    (m,) = quality.max_jump(series).collect()
    assert m["max_jump"] is None and m["alert"] is False


def test_series_gaps(spark):
    h = _history(spark, [("2027-05-01", "overall", "ALL", "fisher_yoy", 1.0),
                         ("2027-05-02", "overall", "ALL", "fisher_yoy", 1.0),
                         ("2027-05-02", "overall", "ALL", "fisher_yoy", 1.0),
                         ("2027-05-06", "overall", "ALL", "fisher_yoy", None),
                         ("2027-05-07", "overall", "ALL", "fisher_yoy", 1.0)])
    (gap,) = quality.index_series_gaps(h).collect()
    assert (gap["gap_start"], gap["gap_end"], gap["days"]) == (d("2027-05-03"), d("2027-05-05"), 3)


def test_dedupe_counts_copies_and_conflicts(spark):
    nan = float("nan")
    h = _history(spark, [("2027-05-01", "overall", "ALL", "fisher_yoy", nan),
                         ("2027-05-01", "overall", "ALL", "fisher_yoy", nan),
                         ("2027-05-02", "overall", "ALL", "fisher_yoy", 1.0),
                         ("2027-05-02", "overall", "ALL", "fisher_yoy", 2.0)])
    rows = quality.dedupe_index_history(h).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["date"], []).append(r)
    assert len(by_day[d("2027-05-01")]) == 1 and by_day[d("2027-05-01")][0]["copies"] == 2
    assert not by_day[d("2027-05-01")][0]["conflict"]
    assert len(by_day[d("2027-05-02")]) == 2 and all(r["conflict"] for r in by_day[d("2027-05-02")])


def test_duplicate_rows_treat_null_and_nan_as_equal(spark):
    q = quotes(spark, [(1, 100, float("nan"), None, 1), (1, 100, float("nan"), None, 1), (1, 100, 2.0, None, 1)])
    (row,) = quality.duplicate_rows(q).collect()
    assert row["copies"] == 2


def test_late_quotes_and_audit(spark):
    q = quotes(spark, [(1, 100, 2.0, "2025-05-31", 1, "bronze/2025-07.csv"),
                       (1, 100, 2.0, "2025-07-01", 1, "bronze/2025-07.csv"),
                       (2, 100, -1.0, "2025-07-02", 1, "bronze/2025-07.csv"),
                       (2, 100, 3.0, None, 1, "bronze/2025-07.csv"),
                       (2, 100, 3.0, "2025-07-02T10:00:00", 1, "bronze/2025-07.csv"),
                       (2, 100, 4.0, "2025-07-02", 1, "bronze/2025-07.csv")])
    late = quality.late_quotes(q).collect()
    assert [(r["date"], r["months_late"]) for r in late] == [(d("2025-05-31"), 2)]
    (a,) = quality.ingest_audit(q).collect()
    assert (a["raw_rows"], a["bad_price_rows"], a["null_date_rows"], a["valid_rows"], a["fact_keys"]) == (6, 1, 1, 4, 3)
    (c,) = quality.raw_file_count(q).collect()
    assert (c["files"], c["rows"]) == (1, 6)


def test_raw_file_count_of_nothing(spark):
    (c,) = quality.raw_file_count(quotes(spark, []).where(F.lit(False))).collect()
    assert (c["files"], c["rows"]) == (0, 0)


def test_category_changes_and_dimension(spark):
    f = fact(spark, [(290000000007, 1101010003, "2026-05-01", 10, 5), (290000000007, 1101010004, "2027-05-01", 12, 5),
                     (290000000007, 1101010004, "2027-05-02", 12, 5), (290000000008, 1101010003, "2027-05-01", 1, 1)])
    changes = {r["category_id"]: r for r in quality.sku_category_changes(f).collect()}
    assert set(changes) == {1101010003, 1101010004} and changes[1101010004]["days"] == 2
    dims = {r["sku_id"]: r for r in dimension.product_dim(f).collect()}
    assert dims[290000000007]["category_id"] == 1101010004
    assert dims[290000000007]["name"] == "商品_7" and dims[290000000007]["category_name"] == "类目1101010004"
    assert dimension.product_categories(f).count() == 3


def test_dimension_tie_on_latest_date_takes_larger_category(spark):
    f = fact(spark, [(1, 5, "2027-05-01", 1, 1), (1, 9, "2027-05-01", 1, 1), (1, 12, "2027-04-01", 1, 1)])
    (row,) = dimension.product_dim(f).collect()
    assert row["category_id"] == 9


def test_forward_fill_carries_last_price(spark):
    f = fact(spark, [(1, 100, "2027-05-01", 10, 5), (1, 100, "2027-05-04", 12, 2), (1, 200, "2027-05-02", 3, 1)])
    rows = sorted(panel.forward_fill(f).collect(), key=lambda r: (r["category_id"], r["date"]))
    got = [(r["category_id"], r["date"].day, float(r["price"]), r["sales"], r["filled"]) for r in rows]
    assert got == [(100, 1, 10.0, 5, False), (100, 2, 10.0, 0, True), (100, 3, 10.0, 0, True),
                   (100, 4, 12.0, 2, False), (200, 2, 3.0, 1, False)]


def test_compound_prices_include_first_day(spark):
    skus = spark.createDataFrame([(1, 7, "x", 100.0, 1.0, d("2025-01-01"), None)],
                                 "sku_id bigint, category_id bigint, name string, list_price double, "
                                 "base_sales double, listed_on date, delisted_on date")
    rates = spark.createDataFrame([(7, d("2025-05-01"), 3.65), (7, d("2025-05-02"), 7.3), (7, d("2025-05-03"), 0.0),
                                   (7, d("2025-05-03"), 0.0)], "category_id bigint, rate_date date, annual_rate double")
    rows = panel.project_prices(skus, rates, "2025-05-01", "2025-05-31", bounds=None).orderBy("date").collect()
    assert [r["price"] for r in rows] == pytest.approx([101.0, 103.02, 103.02])


def test_projection_clamps_rates_and_skips_bad_skus(spark):
    skus = spark.createDataFrame([(1, 7, 100.0), (2, None, 5.0), (3, 7, 0.0), (4, 7, None)],
                                 "sku_id bigint, category_id bigint, list_price double")
    rates = spark.createDataFrame([(7, d("2025-05-01"), 0.5), (7, d("2025-05-02"), None), (7, d("2025-05-03"), -1.0)],
                                  "category_id bigint, rate_date date, annual_rate double")
    rows = panel.project_prices(skus, rates, "2025-05-01", "2025-05-31").orderBy("date").collect()
    assert {r["sku_id"] for r in rows} == {1}
    assert [r["price"] for r in rows] == pytest.approx([round(100 * (1 + 0.02 / 365), 4)] * 3)


def test_sku_price_jumps_and_daily_share(spark):
    f = fact(spark, [(1, 100, "2027-03-13", 10, 1), (1, 100, "2027-03-14", 1000, 1), (1, 100, "2027-03-16", 10, 1),
                     (2, 100, "2027-03-13", 4, 1), (2, 100, "2027-03-14", 4.5, 1), (1, 200, "2027-03-14", 1, 1)])
    jumps = sorted((r["date"], r["ratio"]) for r in quality.sku_price_jumps(f).collect())
    assert jumps == [(d("2027-03-14"), 100.0), (d("2027-03-16"), 0.01)]
    share = {r["date"]: (r["compared"], r["jumps"]) for r in quality.daily_jump_share(f).collect()}
    assert share == {d("2027-03-14"): (2, 1), d("2027-03-16"): (1, 1)}


def test_projection_moves_months_not_days(spark):
    # Made-up master and rates: 40 SKUs of one category over a year.
    skus = spark.range(40).selectExpr("id AS sku_id", "1L AS category_id", "10.0D AS list_price")
    rates = spark.sql("SELECT 1L AS category_id, explode(sequence(DATE'2025-05-01', DATE'2026-04-30')) AS rate_date, 0.01D AS annual_rate")
    prices = panel.project_prices(skus, rates, "2025-05-01", "2026-04-30")
    assert prices.count() == 40 * 365
    assert broadcast_rows(prices) == 0 and shuffled_rows(prices) < 3_000
