"""Cleaning raw quotes: validity, collapse to daily rows, day parsing, Jevons level."""

from __future__ import annotations

import math

import pytest

from pricewave.functions import jevons
from pricewave.operators import clean
from tests.builders import d, quotes


def _prices(spark, values):
    return spark.createDataFrame([(v,) for v in values], "price double")


@pytest.mark.parametrize(
    "values, expected",
    [([2.0, 8.0], 4.0), ([2.0, 8.0, 0.0, -5.0], 4.0), ([0.0, -1.0], None)],
)
def test_jevons_ignores_unusable_prices(spark, values, expected):
    got = _prices(spark, values).agg(jevons("price").alias("j")).first()["j"]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, rel=1e-9)


def test_bad_prices_dropped_before_grouping(spark):
    q = quotes(spark, [(1, 100, 0.0, "2025-05-01", 10), (1, 100, -5.0, "2025-05-01", 10), (1, 100, 4.0, "2025-05-01", 10)])
    rows = clean.clean_quotes(q).collect()
    assert len(rows) == 1
    assert rows[0]["price"] == pytest.approx(4.0) and rows[0]["sales"] == 10


def test_quotes_collapse_to_geometric_mean_and_summed_sales(spark):
    q = quotes(spark, [(1, 100, 2.0, "2025-05-01", 10), (1, 100, 8.0, "2025-05-01", 20)])
    (row,) = clean.clean_quotes(q).collect()
    assert row["price"] == pytest.approx(4.0, rel=1e-9) and row["sales"] == 30


def test_nan_null_and_infinite_prices_are_dropped(spark):
    q = quotes(
        spark,
        [
            (1, 100, float("nan"), "2025-05-01", 10),
            (1, 100, None, "2025-05-01", 10),
            (1, 100, float("inf"), "2025-05-01", 10),
            (1, 100, 4.0, "2025-05-01", 10),
        ],
    )
    (row,) = clean.clean_quotes(q).collect()
    assert row["price"] == pytest.approx(4.0) and row["sales"] == 10


def test_times_of_day_and_files_fall_into_one_day(spark):
    q = quotes(
        spark,
        [
            (1, 100, 2.0, "2025-05-01T09:00:00", 1, "bronze/2025-05.csv"),
            (1, 100, 8.0, "2025-05-01 17:00:00", 1, "bronze/2025-06.csv"),
            (1, 100, 4.0, "20250501", 1, "bronze/2025-06.csv"),
        ],
    )
    (row,) = clean.clean_quotes(q).collect()
    assert row["date"] == d("2025-05-01")
    assert row["price"] == pytest.approx(4.0, rel=1e-9) and row["sales"] == 3


def test_exact_repeats_are_summed_not_removed(spark):
    q = quotes(spark, [(1, 100, 5.0, "2025-05-01", 10), (1, 100, 5.0, "2025-05-01", 10)])
    (row,) = clean.clean_quotes(q).collect()
    assert row["price"] == pytest.approx(5.0) and row["sales"] == 20


def test_large_price_is_stored_without_overflow(spark):
    q = quotes(spark, [(1, 100, 104999.91, "2025-05-01", 1)])
    (row,) = clean.fact_rows(q).collect()
    assert float(row["price"]) == pytest.approx(104999.91)


def test_stored_price_rounds_half_up_to_four_decimals(spark):
    q = quotes(spark, [(1, 100, 1.00005, "2025-05-01", 1), (2, 100, 2.00004, "2025-05-01", 1)])
    got = {r["sku_id"]: float(r["price"]) for r in clean.fact_rows(q).collect()}
    assert got == {1: 1.0001, 2: 2.0}


def test_rejected_and_valid_partition_the_input(spark):
    rows = [
        (1, 100, None, "2025-05-01", 1),
        (1, 100, float("nan"), "2025-05-01", 1),
        (1, 100, float("-inf"), "2025-05-01", 1),
        (1, 100, 0.0, "2025-05-01", 1),
        (1, 100, 3.0, None, 1),
        (1, 100, 3.0, "2025-05-01", 1),
    ]
    q = quotes(spark, rows)
    reasons = [r["reason"] for r in clean.rejected_quotes(q).orderBy("price").collect()]
    assert sorted(reasons) == sorted(["null_price", "nan_price", "infinite_price", "non_positive_price", "null_date"])
    assert clean.valid_quotes(q).count() + clean.rejected_quotes(q).count() == len(rows)


def test_check_quotes_fails_on_negative_sales_or_missing_ids(spark):
    with pytest.raises(clean.InvalidQuotesError):
        clean.check_quotes(quotes(spark, [(1, 100, 3.0, "2025-05-01", -1)]))
    with pytest.raises(clean.InvalidQuotesError):
        clean.check_quotes(quotes(spark, [(None, 100, 3.0, "2025-05-01", 1)]))
    clean.check_quotes(quotes(spark, [(1, 100, 3.0, "2025-05-01", 0)]))


def test_jevons_level_counts_usable_quotes(spark):
    q = quotes(spark, [(1, 100, 2.0, "2025-05-01", 1), (2, 100, 8.0, "2025-05-01", 1), (3, 100, -1.0, "2025-05-01", 1),
                       (4, 200, 0.0, "2025-05-01", 1)])
    got = {r["category_id"]: r for r in clean.jevons_price_level(q).collect()}
    assert got[100]["jevons"] == pytest.approx(4.0) and got[100]["quotes"] == 2
    assert got[200]["jevons"] is None and got[200]["quotes"] == 0


def test_geometric_mean_stays_within_group_range(spark):
    q = quotes(spark, [(1, 100, p, "2025-05-01", 1) for p in (1.5, 7.25, 99.0, 3.0)])
    (row,) = clean.clean_quotes(q).collect()
    assert 1.5 <= row["price"] <= 99.0
    assert not math.isnan(row["price"])
