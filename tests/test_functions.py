"""Column functions against plain-Python references on random inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pricewave.functions import is_valid_price, month_key, plus_years, quote_day, round_half_up, week_start


def test_quote_day_parses_every_form(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(400):
        day = dt.date(2025, 5, 1) + dt.timedelta(days=rng.randrange(1500))
        t = f"{rng.randrange(24):02d}:{rng.randrange(60):02d}:{rng.randrange(60):02d}"
        text = rng.choice([day.isoformat(), day.strftime("%Y%m%d"), f"{day.isoformat()}T{t}", f"{day.isoformat()} {t}"])
        rows.append((text, day))
    df = spark.createDataFrame(rows, "text string, want date")
    got = df.select(quote_day("text").alias("got"), "want").collect()
    assert all(r["got"] == r["want"] for r in got)


def test_round_half_up_matches_decimal(spark):
    rng = random.Random(5)
    values = [round(rng.uniform(0, 1000), rng.choice([4, 5, 6, 7])) for _ in range(500)]
    values += [1.00005, 2.00015, 0.12345, 2.5e-5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_up("v", 4)).collect()]
    want = [Decimal(repr(v)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.date(2028, 2, 29),), (dt.date(2027, 5, 2),), (dt.date(2027, 5, 3),)], "d date")
    rows = df.select(plus_years("d").alias("y"), month_key("d").alias("m"), week_start("d").alias("w")).collect()
    assert [r["y"] for r in rows] == [dt.date(2029, 2, 28), dt.date(2028, 5, 2), dt.date(2028, 5, 3)]
    assert [r["m"] for r in rows] == ["202802", "202705", "202705"]
    assert [r["w"] for r in rows] == [dt.date(2028, 2, 28), dt.date(2027, 4, 26), dt.date(2027, 5, 3)]


def test_price_validity_never_null(spark):
    vals = [None, float("nan"), float("inf"), float("-inf"), 0.0, -1.0, 1e-9, 3.5]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    got = [r[0] for r in df.select(is_valid_price("p")).collect()]
    assert got == [False, False, False, False, False, False, True, True]
