"""Matching each daily fact row with the same SKU one period earlier.

The base row moves forward; the current date never moves back. A base on
29 February lands on 28 February one year later, so that day has two base rows
(both counted) and 29 February itself never has a base. There is no fallback
to a nearby day: a SKU missing on either day drops out.

Two forms:

* :func:`match_periods` lists the pairs: one equi-join of the panel with
  itself on ``(sku_id[, category_id], date)`` after shifting the base side.
  Both sides are fact-sized, so it is left to the planner (sort-merge or
  shuffled hash join, with AQE); keys are unique per side after the daily
  collapse, so a hot SKU cannot skew it.
* :func:`matched_sums` gives the sums over pairs that every index needs
  without building the pairs: one shuffle of the panel by SKU and a grouping
  inside each partition.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions import plus_months
from pricewave.operators.dealing import dealt

#: Numbers for the days of a month, two for each, and room behind them.
_MONTH = 128


def _panel(fact: DataFrame) -> DataFrame:
    return fact.select(
        "date",
        "sku_id",
        "category_id",
        F.col("price").cast("double").alias("price"),
        "sales",
    )


def match_periods(fact: DataFrame, months: int = 12, same_category: bool = True) -> DataFrame:
    """Pairs of a current fact row with the same SKU ``months`` calendar months earlier.

    With ``same_category`` (the production rule) the category must agree and the
    output is ``date, sku_id, category_id, base_date, p0, q0, p1, q1``. Without it
    the SKU alone matches, and ``base_category_id`` is added after ``base_date``.
    """
    keys = ["sku_id", "category_id"] if same_category else ["sku_id"]
    # The null checks the join would infer are applied once, before the split, so both
    # sides keep one identical subtree and the panel is computed and shuffled once.
    panel = _panel(fact).withColumn("_next", plus_months("date", months))
    panel = panel.where(F.col("date").isNotNull() & F.col("_next").isNotNull())
    for k in keys:
        panel = panel.where(F.col(k).isNotNull())
    base = panel.select(
        F.col("_next").alias("date"),
        "sku_id",
        F.col("category_id").alias("base_category_id"),
        F.col("date").alias("base_date"),
        F.col("price").alias("p0"),
        F.col("sales").alias("q0"),
    )
    cur = panel.select(
        "date", "sku_id", "category_id", F.col("price").alias("p1"), F.col("sales").alias("q1")
    )
    if same_category:
        base = base.withColumnRenamed("base_category_id", "category_id")
        pairs = cur.join(base, ["date", "sku_id", "category_id"], "inner")
        return pairs.select("date", "sku_id", "category_id", "base_date", "p0", "q0", "p1", "q1")
    pairs = cur.join(base, ["date", "sku_id"], "inner")
    return pairs.select(
        "date", "sku_id", "category_id", "base_date", "base_category_id", "p0", "q0", "p1", "q1"
    )


def yoy_pairs(fact: DataFrame) -> DataFrame:
    """Year-over-year pairs within the same category."""
    return match_periods(fact, 12, same_category=True)


def yoy_pairs_any_category(fact: DataFrame) -> DataFrame:
    """Year-over-year pairs on the SKU alone, whatever the category."""
    return match_periods(fact, 12, same_category=False)


def mom_pairs(fact: DataFrame) -> DataFrame:
    """Month-over-month pairs within the same category.

    The base moves forward one calendar month, clamping to the month end: 28
    February collects bases of 28 to 31 January, and 29 to 31 March get none in a
    common year.
    """
    return match_periods(fact, 1, same_category=True)


def matched_sums(fact: DataFrame, months: int = 12, same_category: bool = True) -> DataFrame:
    """Sums over matched pairs per current date and SKU (and category), without a join.

    The rows of a SKU (and category) are put in order of their days, and each day
    looks back at its base days, ``months`` calendar months earlier (``add_months``,
    so 28 February also looks at a 29 February). Every pair sum factors into sums
    over the two sides::

        pairs = n1 * n0          l_num = sum(p1) * sum(q0)   l_den = n1 * sum(p0*q0)
        p_num = n0 * sum(p1*q1)  p_den = sum(p0) * sum(q1)
        sum ln(p1/p0) = n0 * sum(ln p1) - n1 * sum(ln p0)

    The panel is first hash-partitioned by SKU (and category): a SKU's rows are
    bounded by the calendar, so no partition is skewed by a hot SKU, and the rest
    runs inside each partition with no further exchange. The panel is thus read
    once and shuffled once as narrow fact rows, where a self-join reads it
    twice and shuffles both sides. A task holds its fact rows once, without groups
    of sums for each. Days without a base row are dropped: they have no pair.

    Columns: ``date, sku_id[, category_id], pairs, l_num, l_den, p_num, p_den, sum_log``.
    """
    keys = ["sku_id", "category_id"] if same_category else ["sku_id"]
    sides, first = _sides(months, keys)
    days = _narrow(fact, months, keys, keys).select("date", *keys, *sides, first).where("_first AND n0 > 0")
    return days.select("date", *keys, *_pair_sums())


def matched_skus(fact: DataFrame, months: int = 12) -> DataFrame:
    """The four index sums per date, SKU and category, with those of the SKU over all its categories of the date.

    Columns: ``date, sku_id, category_id, l_num`` and so on, ``sku_l_num`` and so
    on, and ``one_per_sku``, true in one row for each date and SKU. Sums are
    decimals, so that one taken from a total leaves exactly the rest. The panel
    is dealt by SKU, so it is shuffled once, and no groups are kept in memory.
    """
    keys, names = ["sku_id", "category_id"], ("l_num", "l_den", "p_num", "p_den")
    sides, first = _sides(months, keys)
    days = _narrow(fact.where("category_id IS NOT NULL"), months, keys, ["sku_id"]).select("date", *keys, *sides, first).where("_first AND n0 > 0")
    sums = days.select("date", *keys, *_pair_sums()).select("date", *keys, *[F.col(c).cast("decimal(38,4)").alias(c) for c in names])
    same_day = Window.partitionBy("sku_id", "date").orderBy("category_id")
    whole = same_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return sums.select("*", *[F.sum(c).over(whole).alias(f"sku_{c}") for c in names], (F.row_number().over(same_day) == 1).alias("one_per_sku"))


def matched_both_ways(fact: DataFrame, months: int = 12) -> DataFrame:
    """The four index sums per date and SKU, matched within the category and on the SKU alone.

    Columns: ``date, sku_id``, ``within_l_num`` and so on for pairs within a
    category (NULL if there are none), and ``l_num`` and so on for pairs of any
    categories. The panel is read and shuffled once, by SKU. Inside each partition
    it is put in order per category, then per SKU.
    """
    names = ("l_num", "l_den", "p_num", "p_den")
    within = [f"within_{c}" for c in names]
    sums = [c for c, name in zip(_pair_sums(), ("pairs", *names, "sum_log"), strict=True) if name in names]
    sides, first = _sides(months, ["sku_id", "category_id"])
    rows = _narrow(fact, months, ["sku_id", "category_id"], ["sku_id"]).select("*", *sides, first)
    paired = F.col("_first") & (F.col("n0") > 0) & F.col("category_id").isNotNull()
    rows = rows.select("date", "sku_id", "_day", "p", "q", *[F.when(paired, c).alias(name) for c, name in zip(sums, within, strict=True)])
    sides, first = _sides(months, ["sku_id"])
    same_day = Window.partitionBy("sku_id").orderBy("_day").rangeBetween(0, 0)
    days = rows.select("date", "sku_id", *sides, first, *[F.sum(c).over(same_day).alias(c) for c in within])
    return days.where("_first AND n0 > 0").select("date", "sku_id", *within, *sums)


def matched_revisions(fact: DataFrame, months: int = 12) -> DataFrame:
    """The four index sums per date, SKU and category, from prices as first published and from final ones.

    ``fact`` has ``price, sales`` as they are now, ``own_price, own_sales`` as known
    when their day was published, and ``base_price, base_sales`` as known when the
    day ``months`` later was; NULL where there was no quote yet. Columns: ``date,
    sku_id, category_id``, ``first_l_num`` and so on (NULL without a pair), and
    ``l_num`` and so on. The panel is read, shuffled and put in order once.
    """
    keys, names = ["sku_id", "category_id"], ("l_num", "l_den", "p_num", "p_den")
    known = {"own_p": "own_price", "own_q": "own_sales", "base_p": "base_price", "base_q": "base_sales"}
    rows = _narrow(fact, months, keys, keys, known)
    final, first = _sides(months, keys)
    published, _ = _sides(months, keys, ("own_p", "own_q"), ("base_p", "base_q"))
    sums = [c for c, name in zip(_pair_sums(), ("pairs", *names, "sum_log"), strict=True) if name in names]
    days = rows.select("date", *keys, F.struct(*published).alias("_published"), F.struct(*final).alias("_final"), first).where("_first AND _final.n0 > 0")
    days = days.select("date", *keys, "_final", "_published.*")
    paired = (F.col("n1") > 0) & (F.col("n0") > 0)
    days = days.select("date", *keys, *[F.when(paired, c).alias(f"first_{name}") for c, name in zip(sums, names, strict=True)], "_final.*")
    return days.select("date", *keys, *[f"first_{name}" for name in names], *sums)


def _narrow(fact: DataFrame, months: int, keys: list[str], dealt_by: list[str], more: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """Keys, date, price ``p``, sales ``q``, ``more`` and the day's number of the facts that can match, dealt by ``dealt_by``."""
    # Like an equi-join, a NULL key or date never matches (grouping alone would pair NULLs).
    present = F.col("date").isNotNull()
    for k in dealt_by:
        present = present & F.col(k).isNotNull()
    values = {"p": "price", "q": "sales", **more}
    # Decimals and whole numbers take less room in the shuffle than doubles do.
    narrow = fact.where(present).select(*keys, "date", *[F.col(c).alias(name) for name, c in values.items()])
    number = (12 * F.year("date") + F.month("date")) * _MONTH + 2 * F.day("date")
    if months == 12:
        # 29 February takes the second number of 28 February, whose base it is a year later.
        number = number - F.when((F.month("date") == 2) & (F.day("date") == 29), 1).otherwise(0)
    return dealt(narrow, *dealt_by).select(*keys, "date", *[F.col(name).cast("double").alias(name) for name in values], number.alias("_day"))


def _sides(months: int, keys: list[str], current: tuple[str, str] = ("p", "q"), bases: tuple[str, str] = ("p", "q")) -> tuple[list[Column], Column]:
    """Counts and sums over the rows of a row's own day and over its base rows, and whether it is the ``_first`` of its day.

    Where the two sides take price and sales from different columns, rows without a price don't count.
    """
    ordered = Window.partitionBy(*keys).orderBy("_day")
    back = -months * _MONTH
    own, base = ordered.rangeBetween(0, 0), ordered.rangeBetween(back, back + 1)
    # Days that the later month lacks are bases of its last day: up to three, and over a year only 29 February.
    longer = None if months == 12 else ordered.rangeBetween(back, back + 6)
    sides = []
    for side, columns in ((1, current), (0, bases)):
        p, q = map(F.col, columns)
        for name, value in ((f"n{side}", None), (f"s_p{side}", p), (f"s_q{side}", q), (f"s_p{side}q{side}", p * q), (f"s_lnp{side}", F.log(p))):
            total = F.sum(value) if value is not None else F.count(F.lit(1) if current == bases else p)
            over = total.over(own if side else base)
            if longer is not None and not side:
                over = F.when(F.col("date") == F.last_day("date"), total.over(longer)).otherwise(over)
            sides.append(over.alias(name))
    return sides, (~F.col("_day").eqNullSafe(F.lag("_day").over(ordered))).alias("_first")


def _pair_sums() -> list[Column]:
    """Sums over all pairs of a current and a base row, from the sums of both sides."""
    n1, n0 = F.col("n1"), F.col("n0")
    return [
        (n1 * n0).alias("pairs"),
        (F.col("s_p1") * F.col("s_q0")).alias("l_num"),
        (n1 * F.col("s_p0q0")).alias("l_den"),
        (n0 * F.col("s_p1q1")).alias("p_num"),
        (F.col("s_p0") * F.col("s_q1")).alias("p_den"),
        (n0 * F.col("s_lnp1") - n1 * F.col("s_lnp0")).alias("sum_log"),
    ]
