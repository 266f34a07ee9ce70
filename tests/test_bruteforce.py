"""Brute-force checks: random small panels against a pure-Python pair enumeration."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pricewave.operators import indices
from pricewave.sources.readers import  table_path


def _plus_year(day: dt.date) -> dt.date:
    try:
        return day.replace(year=day.year + 1)
    except ValueError:
        return day.replace(year=day.year + 1, day=28)


def _random_panel(seed: int):
    # Made-up panel: a few SKUs over two leap-year boundaries, some moving category.
    rng = random.Random(seed)
    start = dt.date(2027, 2, 20)
    rows = {}
    for sku in range(1, 9):
        for offset in range(0, 760):
            if rng.random() < 0.35:
                continue
            day = start + dt.timedelta(days=offset)
            if day.month not in (2, 3):
                continue
            cat = 100 + (sku % 3) + (1 if (sku == 5 and day.year >= 2028) else 0)
            rows[(sku, cat, day)] = (round(rng.uniform(1, 50), 4), rng.choice([0, 1, 2, 5, 9]))
    return [(day, sku, cat, p, q) for (sku, cat, day), (p, q) in rows.items()]


def _brute_components(rows):
    by_key = {(sku, cat, day): (p, q) for day, sku, cat, p, q in rows}
    comps = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0.0])
    for (sku, cat, base_day), (p0, q0) in by_key.items():
        cur = by_key.get((sku, cat, _plus_year(base_day)))
        if cur is None:
            continue
        p1, q1 = cur
        c = comps[(_plus_year(base_day), cat)]
        c[0] += 1
        c[1] += p1 * q0
        c[2] += p0 * q0
        c[3] += p1 * q1
        c[4] += p0 * q1
    return comps


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_brute_force(spark, seed):
    rows = _random_panel(seed)
    df = spark.createDataFrame(rows, "date date, sku_id bigint, category_id bigint, price double, sales bigint")
    got = {(r["date"], r["category_id"]): r for r in indices.yoy_components(df).collect()}
    want = _brute_components(rows)
    assert set(got) == set(want)
    for k, (n, ln, ld, pn, pd) in want.items():
        r = got[k]
        assert r["pairs"] == n
        assert (r["l_num"], r["l_den"], r["p_num"], r["p_den"]) == pytest.approx((ln, ld, pn, pd), rel=1e-12)
