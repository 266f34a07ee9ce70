"""Price indices over matched pairs: Fisher, Laspeyres, Paasche and Jevons.

The plan for the daily index is::

    fact -> matched_sums (pair sums per SKU and day, one shuffle, no join)
         -> components per (date, category)
         -> category rows  +  overall rows (components summed per date)

Components are four additive sums, so the overall index is a second, tiny
aggregate over the per-category components (a hand-written partial and final
aggregate). The component table has one row per day and category, so everything
after the first aggregate is small whatever the size of the panel. Functions
taking a table of pairs (``fisher_components``) serve the pair listing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions import fisher, fisher_components_agg, ratio, round_half_up
from pricewave.operators.matching import matched_both_ways, matched_sums
from pricewave.schemas import (
    CATEGORY,
    FISHER_MOM,
    FISHER_YOY,
    JEVONS,
    OVERALL,
    OVERALL_ID,
    SKU,
)

_SUMS = ("l_num", "l_den", "p_num", "p_den")


def restrict_categories(fact: DataFrame, categories: Iterable[int] | None) -> DataFrame:
    """Keep only facts of the listed categories; ``None`` keeps all.

    Applied before matching, so unlisted categories leave the overall index too.
    """
    if categories is None:
        return fact
    return fact.where(F.col("category_id").isin([int(c) for c in categories]))


def fisher_components(pairs: DataFrame) -> DataFrame:
    """``pairs, l_num, l_den, p_num, p_den`` per (date, category_id) from a table of pairs.

    A row is kept even when its sums are 0; both bases of a 28 February after a
    leap year count.
    """
    return pairs.groupBy("date", "category_id").agg(*fisher_components_agg())


def period_components(fact: DataFrame, months: int = 12) -> DataFrame:
    """The same components per (date, category_id), computed from the panel in one pass.

    Equivalent to ``fisher_components(match_periods(fact, months))`` but built
    on :func:`matched_sums`, so the panel is read and shuffled once and no
    pair is ever materialized.
    """
    per_sku = matched_sums(fact, months, same_category=True)
    return per_sku.groupBy("date", "category_id").agg(
        F.sum("pairs").alias("pairs"), *[F.sum(c).alias(c) for c in _SUMS]
    )


def overall_components(components: DataFrame) -> DataFrame:
    """Per-date sums of the category components, including categories whose own index is undefined."""
    return components.groupBy("date").agg(
        F.sum("pairs").alias("pairs"), *[F.sum(c).alias(c) for c in _SUMS]
    )


def _with_index(df: DataFrame) -> DataFrame:
    return df.withColumn("index_value", fisher(*_SUMS))


def category_yoy(components: DataFrame) -> DataFrame:
    """Daily Fisher index per category; undefined (0 denominator) rows omitted."""
    return (
        _with_index(components)
        .where(F.col("index_value").isNotNull())
        .select("date", "category_id", "index_value", (F.col("index_value") - 100).alias("yoy_pct"))
    )


def overall_yoy(components: DataFrame) -> DataFrame:
    """Daily Fisher index over all categories from summed components; undefined days omitted."""
    return (
        _with_index(overall_components(components))
        .where(F.col("index_value").isNotNull())
        .select("date", "index_value", (F.col("index_value") - 100).alias("yoy_pct"))
    )


def components_by_level(components: DataFrame) -> DataFrame:
    """Overall and category components in one table.

    Columns ``date, dimension, dimension_id, pairs, l_num, l_den, p_num, p_den``:
    ``('overall', 'ALL')`` rows from the per-date sums, ``('category', id)`` rows as given.
    """
    cats = components.select(
        "date",
        F.lit(CATEGORY).alias("dimension"),
        F.col("category_id").cast("string").alias("dimension_id"),
        "pairs",
        *_SUMS,
    )
    overall = overall_components(components).select(
        "date", F.lit(OVERALL).alias("dimension"), F.lit(OVERALL_ID).alias("dimension_id"), "pairs", *_SUMS
    )
    return overall.unionByName(cats)


def index_levels(components: DataFrame) -> DataFrame:
    """Unrounded Fisher index of every overall and category row; NULL where undefined."""
    return _with_index(components_by_level(components))


def store_result(levels: DataFrame, index_type: str = FISHER_YOY, change: str = "yoy") -> DataFrame:
    """Rows of the stored result table from unrounded ``index_value`` per level.

    Undefined rows are dropped. ``index_value`` is rounded half up to 6
    decimals; the change (``index - 100``) is rounded from the unrounded index to
    4 decimals and stored as ``yoy_pct`` (``change='yoy'``, ``mom_pct`` 0) or as
    ``mom_pct`` (``change='mom'``, ``yoy_pct`` NULL).
    """
    pct = round_half_up(F.col("index_value") - 100, 4)
    zero = F.lit(0).cast("decimal(18,4)")
    none = F.lit(None).cast("decimal(18,4)")
    yoy, mom = (pct, zero) if change == "yoy" else (none, pct)
    return levels.where(F.col("index_value").isNotNull()).select(
        "date",
        "dimension",
        "dimension_id",
        F.lit(index_type).alias("index_type"),
        round_half_up("index_value", 6).alias("index_value"),
        yoy.alias("yoy_pct"),
        mom.alias("mom_pct"),
    )


def yoy_components(fact: DataFrame, categories: Iterable[int] | None = None) -> DataFrame:
    """Year-over-year components per (date, category) of a fact panel."""
    return period_components(restrict_categories(fact, categories), 12)


def yoy_index(fact: DataFrame, categories: Iterable[int] | None = None) -> DataFrame:
    """Stored-form daily year-over-year Fisher index per category and overall.

    ``categories`` restricts the facts before matching (default: all).
    """
    return store_result(index_levels(yoy_components(fact, categories)), FISHER_YOY, "yoy")


def overall_series(components: DataFrame) -> DataFrame:
    """The unrounded overall year-over-year series, one entry per date with pairs.

    ``yoy_pct`` is NULL where the index is undefined; this is what the jump check reads.
    """
    return _with_index(overall_components(components)).select(
        "date", (F.col("index_value") - 100).alias("yoy_pct")
    )


def index_formulas(components: DataFrame) -> DataFrame:
    """Laspeyres, Paasche and Fisher side by side per day, overall and per category.

    A ratio with a 0 denominator is NULL; Fisher needs both. Rows where both
    ratios are NULL are omitted.
    """
    levels = components_by_level(components)
    las = F.lit(100.0) * ratio("l_num", "l_den")
    paa = F.lit(100.0) * ratio("p_num", "p_den")
    return (
        levels.select("date", "dimension", "dimension_id", las.alias("laspeyres"), paa.alias("paasche"))
        .where(F.col("laspeyres").isNotNull() | F.col("paasche").isNotNull())
        .withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche")))
    )


def undefined_index_rows(components: DataFrame) -> DataFrame:
    """Levels with matched pairs but no defined index (``l_den`` or ``p_den`` is 0)."""
    return components_by_level(components).where((F.col("l_den") == 0) | (F.col("p_den") == 0)).select(
        "date", "dimension", "dimension_id", "pairs", "l_den", "p_den"
    )


def panel_yoy(fact: DataFrame) -> DataFrame:
    """Daily Fisher index of the whole panel, SKUs matched on id alone (category ignored).

    One row per date with pairs; the index is NULL (row kept) when a denominator is 0.
    """
    per_sku = matched_sums(fact, 12, same_category=False)
    sums = per_sku.groupBy("date").agg(*[F.sum(c).alias(c) for c in _SUMS])
    return _with_index(sums).select("date", "index_value", (F.col("index_value") - 100).alias("yoy_pct"))


def both_matchings(fact: DataFrame) -> DataFrame:
    """Per date, the overall index with SKUs matched within their category and with SKUs matched on id alone.

    ``category_index`` equals :func:`overall_yoy`, ``panel_index`` :func:`panel_yoy`; either is NULL where undefined.
    """
    within = [f"within_{c}" for c in _SUMS]
    sums = matched_both_ways(fact, 12).groupBy("date").agg(*[F.sum(c).alias(c) for c in (*within, *_SUMS)])
    return sums.select("date", fisher(*within).alias("category_index"), fisher(*_SUMS).alias("panel_index"))


def sku_yoy(fact: DataFrame) -> DataFrame:
    """Fisher index for every SKU and day, stored form, dimension ``'sku'``.

    A SKU-day has one pair, or two on 28 February after a leap year; a 0
    denominator (no sales in either year) omits the row.
    """
    per_sku = matched_sums(fact, 12, same_category=True)
    return (
        _with_index(per_sku)
        .where(F.col("index_value").isNotNull())
        .select(
            "date",
            F.lit(SKU).alias("dimension"),
            F.col("sku_id").cast("string").alias("dimension_id"),
            "category_id",
            F.lit(FISHER_YOY).alias("index_type"),
            round_half_up("index_value", 6).alias("index_value"),
            round_half_up(F.col("index_value") - 100, 4).alias("yoy_pct"),
            F.lit(0).cast("decimal(18,4)").alias("mom_pct"),
        )
    )


def jevons_yoy(fact: DataFrame) -> DataFrame:
    """Unweighted Jevons year-over-year index per category and overall, stored form.

    ``100 * exp(mean(ln(p1 / p0)))`` over the pairs, each pair weighing the same;
    sales are ignored. The mean of logs is carried as a sum and a count so the
    overall level is again a partial and final aggregate.
    """
    per_cat = matched_sums(fact, 12, same_category=True).groupBy("date", "category_id").agg(
        F.sum("sum_log").alias("sum_log"), F.sum("pairs").alias("pairs")
    )
    overall = per_cat.groupBy("date").agg(F.sum("sum_log").alias("sum_log"), F.sum("pairs").alias("pairs"))
    levels = overall.select(
        "date", F.lit(OVERALL).alias("dimension"), F.lit(OVERALL_ID).alias("dimension_id"), "sum_log", "pairs"
    ).unionByName(
        per_cat.select(
            "date",
            F.lit(CATEGORY).alias("dimension"),
            F.col("category_id").cast("string").alias("dimension_id"),
            "sum_log",
            "pairs",
        )
    )
    levels = levels.withColumn("index_value", F.lit(100.0) * F.exp(F.col("sum_log") / F.col("pairs")))
    return store_result(levels, JEVONS, "yoy")


def fisher_mom(fact: DataFrame, categories: Iterable[int] | None = None) -> DataFrame:
    """Month-over-month Fisher index per category and overall, stored form.

    Bases move forward one calendar month; the change goes to ``mom_pct`` and
    ``yoy_pct`` is NULL.
    """
    comps = period_components(restrict_categories(fact, categories), 1)
    return store_result(index_levels(comps), FISHER_MOM, "mom")


def index_for_dates(fact: DataFrame, dates: DataFrame, categories: Iterable[int] | None = None) -> DataFrame:
    """Stored-form year-over-year rows for the given current dates only.

    ``dates`` has one column ``date``. The panel is cut to those dates and to
    their base days one calendar year earlier (both 28 and 29 February for a
    28 February after a leap year) with an equi-semi-join, so the work is
    proportional to the dates asked for. The date set is bounded by the
    calendar (a few thousand days at most).
    """
    wanted = dates.select("date").distinct()
    back = F.add_months("date", -12)
    candidates = wanted.select(
        F.col("date").alias("_c"), F.explode(F.array(back, F.date_add(back, 1))).alias("date")
    )
    bases = candidates.where(F.add_months("date", 12) == F.col("_c")).select("date")
    needed = wanted.unionByName(bases).distinct()
    # A set of distinct dates is bounded by the calendar (366 a year), so it is broadcast.
    panel = restrict_categories(fact, categories).join(F.broadcast(needed), "date", "left_semi")
    per_sku = matched_sums(panel, 12, same_category=True).join(F.broadcast(wanted), "date", "left_semi")
    comps = per_sku.groupBy("date", "category_id").agg(
        F.sum("pairs").alias("pairs"), *[F.sum(c).alias(c) for c in _SUMS]
    )
    return store_result(index_levels(comps), FISHER_YOY, "yoy")


def projected_index(prices: DataFrame) -> DataFrame:
    """Year-over-year Fisher index over projected price paths, unrounded.

    ``prices`` carries each SKU's typical daily sales (``base_sales``), which
    weigh it in both years. Pairs are the same SKU and category one calendar
    year apart, as for facts.
    """
    projected = prices.select("date", "sku_id", "category_id", "price", F.col("base_sales").alias("sales"))
    levels = index_levels(period_components(projected, 12))
    return levels.where(F.col("index_value").isNotNull()).select(
        "date", "dimension", "dimension_id", "index_value", (F.col("index_value") - 100).alias("yoy_pct")
    )


def category_contributions(components: DataFrame) -> DataFrame:
    """Exact additive split of the overall Fisher change into category contributions.

    With overall sums ``A = l_den, B = l_num, C = p_den, D = p_num`` and the
    Fisher quantity index ``Q = sqrt((C / A) * (D / B))``, category ``c``
    contributes (in percentage points of the overall ``yoy_pct``)::

        100 * ((B_c - A_c) + (D_c - C_c) / Q) / (A + C / Q)

    which weights each SKU's price relative by ``p0 * (q0 + q1 / Q)``; the
    contributions of a date add up to the overall change exactly. Dates whose
    overall index is undefined have no rows. The overall sums are put beside each
    category's in one pass, so the components, and the panel under them, are
    computed once.
    """
    day = Window.partitionBy("date")
    sums = zip(("_B", "_A", "_D", "_C"), _SUMS, strict=True)
    with_q = components.select("date", "category_id", *_SUMS, *[F.sum(c).over(day).alias(name) for name, c in sums])
    with_q = with_q.withColumn("_Q", F.sqrt(ratio("_C", "_A") * ratio("_D", "_B"))).where(F.col("_Q").isNotNull() & (F.col("_Q") > 0))
    num = (F.col("l_num") - F.col("l_den")) + (F.col("p_num") - F.col("p_den")) / F.col("_Q")
    den = F.col("_A") + F.col("_C") / F.col("_Q")
    return with_q.select(
        "date",
        "category_id",
        (F.lit(100.0) * num / den).alias("contribution"),
        (fisher("_B", "_A", "_D", "_C") - 100).alias("overall_yoy_pct"),
    )


def monthly_contributions(daily: DataFrame) -> DataFrame:
    """Category contributions per calendar month, adding up to the month's mean overall change.

    ``daily`` is the output of :func:`category_contributions`. A category's
    monthly contribution is the sum of its daily contributions divided by the
    number of days of the month with an overall index (a day a category has no
    pairs counts as 0 for it), so the categories of a month add up exactly to
    the mean overall ``yoy_pct`` of that month's days.
    """
    first = F.row_number().over(Window.partitionBy("date").orderBy("category_id")) == 1
    with_month = daily.withColumn("bucket", F.trunc("date", "month")).withColumn("_day_pct", F.when(first, F.col("overall_yoy_pct")))
    per_cat = with_month.groupBy("bucket", "category_id").agg(
        F.sum("contribution").alias("_sum"), F.count("_day_pct").alias("_days"), F.sum("_day_pct").alias("_pct")
    )
    month = Window.partitionBy("bucket")
    days = F.sum("_days").over(month)
    return per_cat.select(
        "bucket",
        "category_id",
        (F.col("_sum") / days).alias("contribution"),
        (F.sum("_pct").over(month) / days).alias("overall_yoy_pct"),
        days.alias("days"),
    )
