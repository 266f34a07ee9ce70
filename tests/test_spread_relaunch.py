"""Standard errors, price change percentiles, relaunched SKUs and moves between sellers. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pricewave.operators import matching, relaunch, sellers, spread
from tests.builders import by_key, d, fact, quotes


def test_equal_price_changes_have_no_error_and_a_single_sku_has_none_to_tell(spark):
    rows = [(sku, 100 if sku < 4 else 200, day, price * sku, sku) for sku in (1, 2, 3, 4) for day, price in (("2025-05-01", 2), ("2026-05-01", 3))]
    found = by_key(spread.index_standard_error(fact(spark, rows)).collect(), "dimension_id")
    assert {k[0]: (r["index_value"], r["skus"], r["standard_error"]) for k, r in found.items()} == {
        "ALL": (Decimal("150.000000"), 4, Decimal("0.0000")),
        "100": (Decimal("150.000000"), 3, Decimal("0.0000")),
        "200": (Decimal("150.000000"), 1, None),
    }


def test_error_is_unknown_if_the_index_hangs_on_one_sku(spark):
    rows = [(1, 100, "2025-05-01", 2, 5), (1, 100, "2026-05-01", 3, 5), (2, 100, "2025-05-01", 2, 0), (2, 100, "2026-05-01", 4, 0)]
    assert {(r["skus"], r["standard_error"]) for r in spread.index_standard_error(fact(spark, rows)).collect()} == {(2, None)}


def test_percentiles_reach_exactly_half_of_the_value(spark):
    # Values a year earlier: 5, 3 and 2; a price that fell to 0 counts, one without earlier sales does not.
    changes = [(1, 1, 5, 0), (2, 1, 3, 1), (3, 1, 2, 2), (4, 1, 0, 9)]
    rows = [(sku, 100, "2025-05-01", old, sales) for sku, old, sales, _ in changes] + [(sku, 100, "2026-05-01", new, 1) for sku, _, _, new in changes]
    found = by_key(spread.price_change_distribution(matching.yoy_pairs(fact(spark, rows))).collect(), "dimension_id")[("ALL",)]
    assert tuple(found)[3:] == (3, 0.0, 0.0, 0.0, 100.0, 200.0, 0.2, 0.5)


def test_relaunches_chain_and_doubtful_ones_are_left_alone(spark):
    skus = [
        (1, 100, " Red　mug ", "2025-01-01", "2025-03-01"),
        (2, 100, "red  MUG", "2025-03-02", "2025-05-01"),
        (3, 100, "Red Mug", "2025-06-30", None),
        (4, 100, "bowl", "2025-01-01", "2025-03-01"),
        (5, 100, "bowl", "2025-03-05", None),
        (6, 100, "bowl", "2025-03-05", None),
        (7, 100, "cup", "2025-01-01", "2025-03-01"),
        (8, 100, "cup", "2025-05-01", None),
        (9, 100, "  ", "2025-01-01", "2025-03-01"),
        (10, 100, "", "2025-03-05", None),
        (11, None, "pot", "2025-01-01", "2025-03-01"),
        (12, None, "pot", "2025-03-05", None),
        (13, 100, "jar", "2025-04-01", "2025-03-01"),
        (14, 100, "jar", "2025-03-05", None),
        (15, 100, "pan", "2025-01-01", "2025-03-01"),
        (16, 100, "pan", "2025-01-01", "2025-03-01"),
        (17, 100, "pan", "2025-03-05", None),
    ]
    dated = [(*s[:3], d(s[3]), s[4] and d(s[4])) for s in skus]
    master = spark.createDataFrame(dated, "sku_id long, category_id long, name string, listed_on date, delisted_on date")
    assert {tuple(r) for r in relaunch.relaunched_skus(master).collect()} == {(2, 1), (3, 1)}
    sold = quotes(spark, [(1, 100, 2.0, "2025-03-01", 1), (2, 100, 8.0, "2025-03-01", 2), (5, 100, 3.0, "2025-03-05", 1)])
    found = relaunch.relaunch_facts(sold, master).collect()
    assert {(r["sku_id"], float(r["price"]), r["sales"]) for r in found} == {(1, 4.0, 3), (5, 3.0, 1)}


def test_buyers_who_move_to_a_cheaper_seller_pay_less_at_equal_prices(spark):
    schema = "seller_id long, product_id long, category_id long, price double, change_date string, sales long"
    rows = [(seller, 1, 100, 10.0 * seller, day, sales) for seller, day, sales in ((1, "2025-05-03", 1), (2, "2025-05-04", 3), (1, "2026-05-05", 3), (2, "20260506", 1))]
    found = by_key(sellers.seller_shift(spark.createDataFrame(rows, schema)).collect(), "dimension_id")[("ALL",)]
    assert found["month"] == d("2026-05-01")
    assert abs(found["same_seller_index"] - 100) < 1e-9 and abs(found["shift"] - 12.5 / 17.5) < 1e-9
    alone = spark.createDataFrame([r for r in rows if r[0] == 1], schema)
    assert all(abs(r["shift"] - 1) < 1e-12 for r in sellers.seller_shift(alone).collect())
