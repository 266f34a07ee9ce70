"""Index arithmetic: Fisher, Laspeyres, Paasche, Jevons, matching rules and levels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricewave.functions import fisher, fisher_components_agg
from pricewave.operators import drivers, indices, matching, quality, spread
from tests.builders import d, fact
from tests.metrics import grouped_rows, shuffled_rows

TWO_CATEGORIES = [
    (1, 100, "2026-05-01", 10, 5),
    (1, 100, "2027-05-01", 12, 4),
    (2, 200, "2026-05-01", 20, 10),
    (2, 200, "2027-05-01", 19, 12),
]


def _fisher_of_pairs(spark, pairs):
    df = spark.createDataFrame(pairs, "p0 double, q0 bigint, p1 double, q1 bigint")
    sums = df.agg(*fisher_components_agg())
    return sums.select(fisher("l_num", "l_den", "p_num", "p_den").alias("f")).first()["f"]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(10.0, 5, 10.0, 5), (20.0, 5, 20.0, 5)], 100.0),
        ([(10.0, 5, 20.0, 5), (20.0, 5, 40.0, 5)], 200.0),
        ([(10.0, 5, 12.0, 5), (20.0, 5, 20.0, 0)], 113.137085),
    ],
)
def test_fisher_of_pairs(spark, pairs, expected):
    assert _fisher_of_pairs(spark, pairs) == pytest.approx(expected, abs=1e-6)


def test_panel_yoy_ten_to_twelve_is_twenty_percent(spark):
    f = fact(spark, [(1, 100, "2026-05-01", 10, 5), (1, 100, "2027-05-01", 12, 5)])
    (row,) = indices.panel_yoy(f).collect()
    assert row["date"] == d("2027-05-01") and row["yoy_pct"] == pytest.approx(20.0, abs=1e-6)


def test_no_prior_year_gives_no_rows(spark):
    f = fact(spark, [(1, 100, "2026-05-01", 10, 5)])
    assert indices.panel_yoy(f).count() == 0
    assert indices.yoy_index(f).count() == 0


def test_overall_weights_categories_by_components(spark):
    comps = indices.yoy_components(fact(spark, TWO_CATEGORIES))
    cat = {r["category_id"]: r["index_value"] for r in indices.category_yoy(comps).collect()}
    assert cat[100] == pytest.approx(120.0) and cat[200] == pytest.approx(95.0)
    (ov,) = indices.overall_components(comps).collect()
    assert (ov["l_num"], ov["l_den"], ov["p_num"], ov["p_den"]) == pytest.approx((250, 250, 276, 280))
    (o,) = indices.overall_yoy(comps).collect()
    assert o["index_value"] == pytest.approx(99.283145, abs=1e-6)


def test_leap_day_base_moves_to_28_february(spark):
    f = fact(
        spark,
        [
            (1, 100, "2027-02-28", 10, 1),
            (1, 100, "2028-02-28", 10, 1),
            (1, 100, "2028-02-29", 20, 1),
            (1, 100, "2029-02-28", 30, 1),
        ],
    )
    comps = {r["date"]: r for r in indices.yoy_components(f).collect()}
    assert set(comps) == {d("2028-02-28"), d("2029-02-28")}
    c = comps[d("2029-02-28")]
    assert (c["pairs"], c["l_num"], c["l_den"], c["p_num"], c["p_den"]) == pytest.approx((2, 60, 30, 60, 30))
    res = {(r["date"], r["dimension"]): float(r["index_value"]) for r in indices.yoy_index(f).collect()}
    assert res[(d("2028-02-28"), "overall")] == 100.0
    assert res[(d("2029-02-28"), "overall")] == 200.0
    assert not any(k[0] == d("2028-02-29") for k in res)
    pairs = matching.yoy_pairs(f).where(F.col("date") == "2029-02-28").collect()
    assert sorted(r["base_date"] for r in pairs) == [d("2028-02-28"), d("2028-02-29")]


def test_zero_weights_undefined_category_still_feeds_overall(spark):
    f = fact(
        spark,
        [
            (1, 100, "2026-05-01", 10, 0),
            (1, 100, "2027-05-01", 12, 5),
            (2, 200, "2026-05-01", 20, 5),
            (2, 200, "2027-05-01", 20, 5),
        ],
    )
    res = {(r["dimension"], r["dimension_id"]): float(r["index_value"]) for r in indices.yoy_index(f).collect()}
    assert ("category", "100") not in res
    assert res[("category", "200")] == 100.0
    assert res[("overall", "ALL")] == pytest.approx(103.279556, abs=1e-6)
    undefined = indices.undefined_index_rows(indices.yoy_components(f)).collect()
    assert [(r["dimension"], r["dimension_id"]) for r in undefined] == [("category", "100")]


def test_category_move_breaks_within_category_match_only(spark):
    f = fact(spark, [(1, 100, "2026-05-01", 10, 5), (1, 200, "2027-05-01", 12, 5)])
    assert indices.yoy_index(f).count() == 0
    (row,) = indices.panel_yoy(f).collect()
    assert row["index_value"] == pytest.approx(120.0)
    (gap,) = quality.category_move_gap(indices.overall_yoy(indices.yoy_components(f)), indices.panel_yoy(f)).collect()
    assert gap["category_index"] is None and gap["panel_index"] == pytest.approx(120.0)


def test_listed_categories_leave_others_out_of_overall(spark):
    res = {(r["dimension"], r["dimension_id"]): float(r["index_value"])
           for r in indices.yoy_index(fact(spark, TWO_CATEGORIES), categories=[100]).collect()}
    assert res == {("overall", "ALL"): 120.0, ("category", "100"): 120.0}


def test_stored_result_rounding_and_labels(spark):
    rows = indices.yoy_index(fact(spark, TWO_CATEGORIES)).collect()
    ov = [r for r in rows if r["dimension"] == "overall"][0]
    assert ov["dimension_id"] == "ALL" and ov["index_type"] == "fisher_yoy"
    assert str(ov["index_value"]) == "99.283145" and str(ov["yoy_pct"]) == "-0.7169"
    assert float(ov["mom_pct"]) == 0.0


def test_formulas_fisher_lies_between_laspeyres_and_paasche(spark):
    rows = indices.index_formulas(indices.yoy_components(fact(spark, TWO_CATEGORIES))).collect()
    for r in rows:
        lo, hi = sorted([r["laspeyres"], r["paasche"]])
        assert lo - 1e-9 <= r["fisher"] <= hi + 1e-9


def test_single_pass_sums_equal_join_sums(spark):
    rows = TWO_CATEGORIES + [(3, 100, "2027-02-28", 7, 3), (3, 100, "2028-02-28", 8, 2), (3, 100, "2028-02-29", 9, 1),
                 (3, 100, "2029-02-28", 10, 4), (4, 200, "2027-02-28", 5, 0), (4, 200, "2028-02-28", 6, 2)]
    f = fact(spark, rows)
    a = {(r["date"], r["category_id"]): r for r in indices.fisher_components(matching.yoy_pairs(f)).collect()}
    b = {(r["date"], r["category_id"]): r for r in indices.yoy_components(f).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("pairs", "l_num", "l_den", "p_num", "p_den"):
            assert a[k][c] == pytest.approx(b[k][c], rel=1e-12)


def test_swapping_periods_gives_reciprocal(spark):
    fwd = [(1, 100, "2026-05-01", 10, 5), (1, 100, "2027-05-01", 12, 4), (2, 100, "2026-05-01", 3, 7),
           (2, 100, "2027-05-01", 4, 9)]
    swapped = [(1, 100, "2026-05-01", 12, 4), (1, 100, "2027-05-01", 10, 5), (2, 100, "2026-05-01", 4, 9),
               (2, 100, "2027-05-01", 3, 7)]
    a = indices.overall_yoy(indices.yoy_components(fact(spark, fwd))).first()["index_value"]
    b = indices.overall_yoy(indices.yoy_components(fact(spark, swapped))).first()["index_value"]
    assert a * b == pytest.approx(100.0 * 100.0, rel=1e-12)


def test_scaling_current_prices_scales_the_index(spark):
    base = [(1, 100, "2026-05-01", 10, 5), (2, 100, "2026-05-01", 3, 7)]
    cur = [(1, 100, "2027-05-01", 12, 4), (2, 100, "2027-05-01", 4, 9)]
    doubled = [(s, c, day, 2 * p, q) for s, c, day, p, q in cur]
    a = indices.overall_yoy(indices.yoy_components(fact(spark, base + cur))).first()["index_value"]
    b = indices.overall_yoy(indices.yoy_components(fact(spark, base + doubled))).first()["index_value"]
    assert b == pytest.approx(2 * a, rel=1e-12)


def test_month_over_month_clamps_to_month_end(spark):
    f = fact(spark, [(1, 100, "2027-01-28", 10, 1), (1, 100, "2027-01-31", 10, 1), (1, 100, "2027-02-28", 15, 1),
                     (1, 100, "2027-03-31", 15, 1)])
    rows = {(r["date"], r["dimension"]): r for r in indices.fisher_mom(f).collect()}
    feb = rows[(d("2027-02-28"), "overall")]
    assert float(feb["index_value"]) == 150.0 and float(feb["mom_pct"]) == 50.0 and feb["yoy_pct"] is None
    assert (d("2027-03-31"), "overall") not in rows


def test_jevons_yoy_ignores_sales(spark):
    f = fact(spark, [(1, 100, "2026-05-01", 10, 0), (1, 100, "2027-05-01", 20, 0), (2, 100, "2026-05-01", 10, 9),
                     (2, 100, "2027-05-01", 5, 1)])
    rows = {r["dimension"]: r for r in indices.jevons_yoy(f).collect()}
    assert float(rows["overall"]["index_value"]) == 100.0 and rows["overall"]["index_type"] == "jevons"


def test_sku_index_is_price_ratio_with_one_pair(spark):
    f = fact(spark, [(1, 100, "2026-05-01", 10, 3), (1, 100, "2027-05-01", 13, 2), (2, 100, "2026-05-01", 4, 0),
                     (2, 100, "2027-05-01", 5, 0)])
    rows = indices.sku_yoy(f).collect()
    assert [(r["dimension_id"], float(r["index_value"])) for r in rows] == [("1", 130.0)]


def test_index_for_dates_equals_full_index_on_those_dates(spark):
    rows = [(1, 100, "2027-02-28", 10, 1), (1, 100, "2028-02-28", 10, 1), (1, 100, "2028-02-29", 20, 1),
            (1, 100, "2029-02-28", 30, 1), (2, 200, "2028-03-01", 5, 2), (2, 200, "2029-03-01", 6, 2)]
    f = fact(spark, rows)
    dates = spark.createDataFrame([(d("2029-02-28"),), (d("2029-03-01"),)], "date date")
    part = sorted(tuple(r) for r in indices.index_for_dates(f, dates).collect())
    full = sorted(tuple(r) for r in indices.yoy_index(f).where(F.col("date") >= "2029-02-28").collect())
    assert part == full and len(part) == 4


def test_repartitioning_changes_nothing(spark):
    from pricewave.operators import clean
    from pricewave.sources.readers import read_quotes, table_path
    from tests.conftest import data_dir

    q = read_quotes(spark, table_path(data_dir("sf0.001"), "quotes"))
    a = sorted(tuple(r) for r in indices.yoy_index(clean.fact_rows(q.coalesce(1))).collect())
    b = sorted(tuple(r) for r in indices.yoy_index(clean.fact_rows(q.repartition(7, "name"))).collect())
    assert len(a) == len(b) and a == b


def test_category_contributions_add_up_to_overall_change(spark):
    rows = TWO_CATEGORIES + [(3, 300, "2026-05-01", 7, 2), (3, 300, "2027-05-01", 9, 3)]
    comps = indices.yoy_components(fact(spark, rows))
    parts = indices.category_contributions(comps).collect()
    (overall,) = indices.overall_yoy(comps).collect()
    assert len(parts) == 3
    assert sum(r["contribution"] for r in parts) == pytest.approx(overall["yoy_pct"], abs=1e-9)
    assert all(r["overall_yoy_pct"] == pytest.approx(overall["yoy_pct"]) for r in parts)


def test_single_category_contributes_everything(spark):
    comps = indices.yoy_components(fact(spark, TWO_CATEGORIES[:2]))
    (row,) = indices.category_contributions(comps).collect()
    assert row["contribution"] == pytest.approx(20.0) and row["overall_yoy_pct"] == pytest.approx(20.0)


def test_null_keys_never_match(spark):
    df = spark.createDataFrame(
        [(d("2026-05-01"), None, 100, 10.0, 5), (d("2027-05-01"), None, 100, 12.0, 5),
         (d("2026-05-01"), 7, None, 10.0, 5), (d("2027-05-01"), 7, None, 12.0, 5)],
        "date date, sku_id bigint, category_id bigint, price double, sales bigint",
    )
    assert indices.yoy_components(df).count() == 0
    assert indices.panel_yoy(df).count() == 1
    assert matching.yoy_pairs(df).count() == 0


def test_monthly_contributions_add_up_to_mean_overall_change(spark):
    rows = [(1, 100, "2026-05-01", 10, 5), (1, 100, "2027-05-01", 12, 4), (2, 200, "2026-05-01", 20, 10),
            (2, 200, "2027-05-01", 19, 12), (1, 100, "2026-05-02", 10, 5), (1, 100, "2027-05-02", 11, 5)]
    comps = indices.yoy_components(fact(spark, rows))
    monthly = indices.monthly_contributions(indices.category_contributions(comps)).collect()
    overall = [r["yoy_pct"] for r in indices.overall_yoy(comps).collect()]
    assert sum(r["contribution"] for r in monthly) == pytest.approx(sum(overall) / len(overall), abs=1e-9)
    assert {r["days"] for r in monthly} == {2}


def test_fisher_between_laspeyres_and_paasche_on_real_quotes(spark):
    from pyspark.sql import functions as F

    from pricewave import queries
    from tests.conftest import data_dir

    df = queries.index_formulas(spark, data_dir("sf0.01")).where(F.col("fisher").isNotNull())
    lo = F.least("laspeyres", "paasche") * F.lit(1 - 1e-12)
    hi = F.greatest("laspeyres", "paasche") * F.lit(1 + 1e-12)
    assert df.count() > 1000
    assert df.where((F.col("fisher") < lo) | (F.col("fisher") > hi)).count() == 0


def test_years_are_matched_without_groups_in_memory(spark):
    # Made-up facts: 20 SKUs, each day from 27 February 2028 to 2 March 2029.
    facts = spark.sql("""SELECT explode(sequence(DATE'2028-02-27', DATE'2029-03-02')) AS date, id AS sku_id, 1L AS category_id,
                         CAST(2 AS DECIMAL(18,4)) AS price, 3L AS sales FROM range(20)""")
    matched = matching.matched_sums(facts)
    assert {(r["date"], r["pairs"]) for r in matched.collect()} == {(d("2029-02-27"), 1), (d("2029-02-28"), 2), (d("2029-03-01"), 1), (d("2029-03-02"), 1)}
    assert grouped_rows(matched) == 0


def test_both_matchings_and_months_are_matched_without_groups_in_memory(spark):
    # Made-up facts: each day from 27 January 2027 to 2 April 2029; SKU 0 changes its category, once within a day.
    facts = spark.sql("""SELECT date, id AS sku_id, category_id, CAST(1 + dayofyear(date) * (id + category_id) % 7 AS DECIMAL(18,4)) AS price, 1L + day(date) % 3 AS sales
                         FROM (SELECT id, explode(sequence(DATE'2027-01-27', DATE'2029-04-02')) AS date FROM range(3))
                         JOIN (SELECT explode(array(1L, 2L)) AS category_id) ON category_id = 1 AND (id > 0 OR date <= '2028-06-01') OR category_id = 2 AND id = 0 AND date >= '2028-06-01'""")
    sums = ["l_num", "l_den", "p_num", "p_den"]
    both = matching.matched_both_ways(facts)
    assert grouped_rows(both) == 0

    def listed(months, same_category):
        pairs = matching.match_periods(facts, months, same_category).groupBy("date", "sku_id").agg(*fisher_components_agg())
        return {(r["date"], r["sku_id"]): [r[c] for c in sums] for r in pairs.collect()}

    rows = both.collect()
    within = {(r["date"], r["sku_id"]): [r[f"within_{c}"] for c in sums] for r in rows if r["within_l_num"] is not None}
    assert within == listed(12, True) and len(within) < len(rows)
    assert {(r["date"], r["sku_id"]): [r[c] for c in sums] for r in rows} == listed(12, False)
    for months in (1, 11, 13):
        matched = matching.matched_sums(facts, months, same_category=False)
        assert grouped_rows(matched) == 0
        assert {(r["date"], r["sku_id"]): [r[c] for c in sums] for r in matched.collect()} == listed(months, False)


@pytest.mark.parametrize("query", [spread.index_standard_error, drivers.index_drivers])
def test_single_skus_are_left_out_without_groups_in_memory(spark, query):
    # Made-up facts: 2,000 SKUs on three days of two years; every fourth is listed in two categories.
    facts = spark.sql("""SELECT make_date(year, 5, day) AS date, id AS sku_id, category_id, CAST(1 + (id * day + year) % 7 AS DECIMAL(18,4)) AS price, 1 + id % 3 AS sales
                         FROM range(2000) JOIN (SELECT explode(array(2027, 2028)) AS year) JOIN (SELECT explode(array(1, 2, 3)) AS day)
                         JOIN (SELECT explode(array(1L, 2L)) AS category_id) ON category_id = 1 OR id % 4 = 0""")
    found = query(facts)
    # Days and series are grouped, SKUs are not.
    assert grouped_rows(found) < 1000
    # The facts go through one shuffle before the day's sums, and their sums through one more at most.
    assert shuffled_rows(found) < 15_000 + 2 * 7_500 + 1000
