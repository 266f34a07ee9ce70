"""Cleaning raw quotes into the daily fact panel.

Raw quotes may repeat, carry bad prices, several quotes per day and times of
day. The ingest keeps rows with a usable price and a date, then collapses them
to one geometric-mean price and summed sales per SKU, category and day:

    quotes -> valid_quotes -> clean_quotes -> fact rows (price at 4 decimals)

Exact repeats are summed, never removed: a row that arrived twice counts twice.
The quotes are dealt by SKU, category and day before they are grouped, so a task
holds the groups of its own share only, however large the files are that were read.
The days of a SKU quoted by many sellers (a hot key) lie in many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricewave.functions import geometric_mean, is_valid_price, jevons, quote_day, rejection_reason, round_half_up
from pricewave.operators.dealing import dealt
from pricewave.schemas import QUOTE_COLUMNS


class InvalidQuotesError(ValueError):
    """Raw quotes break a rule that must fail the whole load."""


def _broken_rules() -> dict[str, Column]:
    """Which raw rows must fail a load."""
    return {
        "null_product": F.col("product_id").isNull(),
        "null_category": F.col("category_id").isNull(),
        "null_sales": F.col("sales").isNull(),
        "negative_sales": F.col("sales") < 0,
    }


def _fail_on(counts: dict[str, int | bool]) -> None:
    problems = {k: v for k, v in counts.items() if v}
    if problems:
        raise InvalidQuotesError(f"raw quotes rejected: {problems}")


def check_quotes(quotes: DataFrame) -> None:
    """Fail before anything is written if an id or sales is NULL, or sales is negative.

    One aggregate pass over the three columns; raises :class:`InvalidQuotesError`.
    """
    _fail_on(quotes.agg(*[F.count_if(broken).alias(name) for name, broken in _broken_rules().items()]).first().asDict())


def checked_while_read(quotes: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """The same quotes, and a check of what :func:`check_quotes` asks for to call once they have been written.

    The rows are looked at in the pass that writes them. It may see a row more than
    once, so the check says which rules are broken, not how often.
    """
    seen = Observation()
    return quotes.observe(seen, *[(F.count_if(broken) > 0).alias(name) for name, broken in _broken_rules().items()]), lambda: _fail_on(seen.get)


def valid_quotes(quotes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw quotes with a usable positive price and a date, in fact column names.

    One row per kept raw row (repeats stay): ``sku_id, category_id, date, price, sales``.
    ``date`` is the calendar day at the start of ``change_date``. Raw columns named in ``keep`` follow.
    """
    return quotes.where(is_valid_price("price") & F.col("change_date").isNotNull()).select(
        F.col("product_id").alias("sku_id"),
        "category_id",
        quote_day("change_date").alias("date"),
        "price",
        "sales",
        *keep,
    )


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Every raw quote the ingest drops, with all raw columns and the first reason."""
    cols = [c for c in QUOTE_COLUMNS if c in quotes.columns]
    return quotes.select(*cols, rejection_reason("price", "change_date").alias("reason")).where(
        F.col("reason").isNotNull()
    )


def collapse_quotes(valid: DataFrame, in_order: bool = False) -> DataFrame:
    """One row per (SKU, category, day): geometric-mean price (unrounded) and summed sales.

    With ``in_order`` each partition has a range of days, categories and SKUs.
    """
    keys = ["date", "category_id", "sku_id"]
    return dealt(valid, *keys, in_order=in_order).groupBy(*keys).agg(
        geometric_mean("price").alias("price"),
        F.sum("sales").alias("sales"),
    ).select("date", "sku_id", "category_id", "price", "sales")


def clean_quotes(quotes: DataFrame, in_order: bool = False) -> DataFrame:
    """Valid raw quotes collapsed to daily rows; price is an unrounded double."""
    return collapse_quotes(valid_quotes(quotes), in_order)


def fact_rows(quotes: DataFrame, in_order: bool = False) -> DataFrame:
    """Daily fact rows as stored: ``clean_quotes`` with the price rounded half up to 4 decimals.

    With ``in_order`` they come in ranges of days, as the fact table is stored.
    """
    return clean_quotes(quotes, in_order).select(
        "date",
        "sku_id",
        "category_id",
        round_half_up("price", 4).alias("price"),
        "sales",
    )


def jevons_price_level(quotes: DataFrame) -> DataFrame:
    """Unweighted geometric-mean price per category and day over all raw quotes.

    Rows without a date are skipped; unusable prices are ignored, and a day with
    none gives ``jevons`` NULL and ``quotes`` 0. Every quote weighs the same.
    """
    dated = quotes.where(F.col("change_date").isNotNull()).select(
        "category_id", quote_day("change_date").alias("date"), "price"
    )
    return dated.groupBy("category_id", "date").agg(
        jevons("price").alias("jevons"),
        F.count_if(is_valid_price("price")).alias("quotes"),
    )
