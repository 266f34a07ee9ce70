"""Dense daily panels: forward fill of missing days and projected price paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions import is_valid_price


def forward_fill(fact: DataFrame) -> DataFrame:
    """One row per calendar day from each (SKU, category)'s first to last fact date.

    A quoted day keeps its price and sales (``filled`` false); a missing day
    carries the price of the nearest earlier fact row with sales 0 (``filled``
    true). Each fact row expands over the days up to its successor, so the work
    is one window per (SKU, category), bounded by the calendar, and an explode.
    """
    w = Window.partitionBy("sku_id", "category_id").orderBy("date")
    spans = fact.select(
        "date", "sku_id", "category_id", "price", "sales", F.lead("date").over(w).alias("_next")
    )
    last_day = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    days = spans.select(
        "sku_id",
        "category_id",
        "price",
        "sales",
        F.col("date").alias("_first"),
        F.explode(F.sequence(F.col("date"), last_day)).alias("date"),
    )
    filled = F.col("date") != F.col("_first")
    return days.select(
        "date",
        "sku_id",
        "category_id",
        "price",
        F.when(filled, F.lit(0).cast("long")).otherwise(F.col("sales")).alias("sales"),
        filled.alias("filled"),
    )


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def category_growth(
    rates: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    bounds: tuple[float, float] | None = (0.0, 0.02),
) -> DataFrame:
    """Cumulative price factor per category and day from daily annual rates.

    Identical rate rows count once. The factor of a day is
    ``1 + clamp(annual_rate, bounds) / 365`` (1 when the rate is NULL) and the
    cumulative factor multiplies all days up to and including that day. The
    table is one row per category and day, independent of the number of SKUs.
    """
    lo_d, hi_d = _as_date(start), _as_date(end)
    r = F.col("annual_rate")
    clamped = r if bounds is None else F.least(F.greatest(r, F.lit(bounds[0])), F.lit(bounds[1]))
    factor = F.when(r.isNull(), F.lit(1.0)).otherwise(F.lit(1.0) + clamped / F.lit(365.0))
    daily = (
        rates.where(F.col("rate_date").between(F.lit(lo_d), F.lit(hi_d)))
        .select("category_id", F.col("rate_date").alias("date"), "annual_rate")
        .distinct()
        .select("category_id", "date", factor.alias("factor"))
    )
    w = Window.partitionBy("category_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("category_id", "date", F.product("factor").over(w).alias("growth"))


def project_prices(
    sku_master: DataFrame,
    rates: DataFrame,
    start: dt.date | str = "2025-05-01",
    end: dt.date | str = "2028-05-31",
    bounds: tuple[float, float] | None = (0.0, 0.02),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Daily projected price per SKU: list price times its category's cumulative factor.

    ``keep`` names further ``sku_master`` columns to carry on every row (such
    as ``base_sales`` for weights), so no later join back to the master is needed.

    SKUs without a category or without a usable list price are left out;
    listing dates are ignored. Days without a rate row give no row. Prices are
    rounded half up to 4 decimals. SKUs are spread over the months of the span and
    meet the growth of their category on category and month; a month becomes days
    only after that. So a category with very many SKUs is dealt over many keys, and
    the rows that are shuffled are months, not days.
    """
    first, last = (F.trunc(F.lit(_as_date(d)), "month") for d in (start, end))
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    skus = sku_master.where(F.col("category_id").isNotNull() & is_valid_price("list_price")).select(
        "sku_id", "category_id", "list_price", *keep, F.explode(months).alias("_month")
    )
    growth = category_growth(rates, start, end, bounds).groupBy("category_id", F.trunc("date", "month").alias("_month"))
    growth = growth.agg(F.collect_list(F.struct("date", "growth")).alias("_days"))
    # The planner takes the spread SKUs for as small as the master and would broadcast them.
    joined = skus.join(growth.hint("shuffle_hash"), ["category_id", "_month"])
    return joined.select("sku_id", "category_id", "list_price", *keep, F.inline("_days")).select(
        "sku_id",
        "category_id",
        "date",
        F.round(F.col("list_price") * F.col("growth"), 4).alias("price"),
        *keep,
    )
