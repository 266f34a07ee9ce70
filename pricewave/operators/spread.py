"""How far a day's index can be trusted, and how the price changes behind it spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions import fisher, round_half_up
from pricewave.operators.matching import matched_skus
from pricewave.schemas import CATEGORY, OVERALL, OVERALL_ID

_SUMS = ("l_num", "l_den", "p_num", "p_den")
PERCENTILES = (10, 25, 50, 75, 90)
#: Changes whose logarithms agree to this fraction are looked at together when percentiles are located.
_STEPS = 256


def _series_ids() -> Column:
    """The series that a row of a category belongs to: the overall one and its category's."""
    return F.explode(F.array(F.lit(OVERALL_ID), F.col("category_id").cast("string")))


def _dimension() -> Column:
    return F.when(F.col("dimension_id") == OVERALL_ID, OVERALL).otherwise(CATEGORY).alias("dimension")


def index_standard_error(fact: DataFrame) -> DataFrame:
    """Each day's year-over-year index, overall and per category, with its jackknife standard error.

    The index is computed again without each of its ``skus`` SKUs in turn; the
    standard error follows from how much these indices differ. It is NULL for a
    single SKU, and where leaving one out leaves the index undefined.

    The four component sums are additive, so an index without a SKU follows from
    the series' sums less the SKU's own. They are kept as decimals: taking away
    all that there is leaves exactly 0.
    """
    series = ["date", "dimension_id"]
    matched = matched_skus(fact)
    in_category = F.struct(F.col("category_id").cast("string").alias("dimension_id"), *_SUMS)
    in_all = F.when(F.col("one_per_sku"), F.struct(F.lit(OVERALL_ID).alias("dimension_id"), *[F.col(f"sku_{c}").alias(c) for c in _SUMS]))
    own = matched.select("date", F.explode(F.array(in_category, in_all)).alias("own")).where("own IS NOT NULL").select("date", "own.*")
    whole_series = Window.partitionBy(*series)
    sums = own.select("*", *[F.sum(c).over(whole_series).alias(f"all_{c}") for c in _SUMS])
    whole = fisher(*[F.col(f"all_{c}").cast("double") for c in _SUMS])
    without = fisher(*[(F.col(f"all_{c}") - F.col(c)).cast("double") for c in _SUMS])
    left_out = sums.select(*series, whole.alias("whole"), without.alias("without")).where("whole IS NOT NULL")
    errors = left_out.groupBy(*series).agg(
        F.first("whole").alias("whole"), F.count(F.lit(1)).alias("skus"), F.count("without").alias("defined"), F.var_pop("without").alias("variance")
    )
    known = (F.col("skus") > 1) & (F.col("defined") == F.col("skus"))
    return errors.select(
        "date",
        _dimension(),
        "dimension_id",
        round_half_up("whole", 6).alias("index_value"),
        "skus",
        F.when(known, round_half_up(F.sqrt((F.col("skus") - 1) * F.col("variance")), 4)).alias("standard_error"),
    )


def price_change_distribution(pairs: DataFrame) -> DataFrame:
    """Percentiles of the year-over-year price changes per day, weighted by the sales value a year earlier.

    A change is ``100 * p1 / p0``. ``p50`` is the smallest change such that the
    pairs with it or a smaller one hold half of the series' value, and so on.
    ``rising`` and ``falling`` are the shares of the value whose price went up or
    down. Pairs without a price or sales a year earlier are left out.

    Equal changes are summed before the shuffle. Ranges of changes then show where
    each percentile lies, and only these ranges are put in order, so no task
    sorts a whole day. Values are added as decimals, thus exactly.
    """
    value = F.col("p0").cast("decimal(18,4)") * F.col("q0")
    series = ["date", "dimension_id"]
    weighed = pairs.where("p0 > 0 AND q0 > 0").select(
        "date", _series_ids().alias("dimension_id"), (100 * F.col("p1") / F.col("p0")).alias("change"), value.alias("value"), F.signum(F.col("p1") - F.col("p0")).alias("turn")
    )
    sums = [F.sum("value").alias("value"), F.sum("pairs").alias("pairs"), F.sum("up").alias("up"), F.sum("down").alias("down")]
    none = F.lit(0).cast("decimal(38,4)")
    # The logarithm of 0 is NULL; a price that fell to 0 comes first.
    span = F.coalesce(F.floor(F.log("change") * _STEPS), F.lit(-(1 << 40)))
    changes = weighed.groupBy(*series, "change").agg(
        F.sum("value").alias("value"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.when(F.col("turn") > 0, F.col("value")).otherwise(none)).alias("up"),
        F.sum(F.when(F.col("turn") < 0, F.col("value")).otherwise(none)).alias("down"),
    ).withColumn("span", span)
    whole = Window.partitionBy(*series)
    upto = F.sum("value").over(whole.orderBy("span").rowsBetween(Window.unboundedPreceding, 0))
    spans = changes.groupBy(*series, "span").agg(*sums).select(
        *series, "span", (upto - F.col("value")).alias("before"), upto.alias("upto"), *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("value", "pairs", "up", "down")]
    )

    def reached(held: Column, percent: int) -> Column:
        return 100 * held >= percent * F.col("all_value")

    holds = [~reached(F.col("before"), p) & reached(F.col("upto"), p) for p in PERCENTILES]
    wanted = spans.where(F.exists(F.array(*holds), lambda held: held))
    held = F.col("before") + F.sum("value").over(Window.partitionBy(*series, "span").orderBy("change").rowsBetween(Window.unboundedPreceding, 0))
    placed = changes.select(*series, "span", "change", "value").join(wanted, [*series, "span"]).withColumn("held", held)
    return (
        placed.groupBy(*series)
        .agg(
            F.first("all_pairs").alias("pairs"),
            *[F.min(F.when(reached(F.col("held"), p), F.col("change"))).alias(f"p{p}") for p in PERCENTILES],
            *[(F.first(f"all_{way}").cast("double") / F.first("all_value").cast("double")).alias(name) for way, name in (("up", "rising"), ("down", "falling"))],
        )
        .select("date", _dimension(), "dimension_id", "pairs", *[f"p{p}" for p in PERCENTILES], "rising", "falling")
    )
