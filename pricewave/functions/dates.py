"""Date expressions: parsing raw quote days, calendar shifts and report buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_day(change_date: Column | str) -> Column:
    """Calendar day at the start of a raw ``change_date`` text.

    Accepts ``YYYY-MM-DD``, compact ``YYYYMMDD`` and a date followed by ``T`` or a
    space and a time of day; the time is dropped before grouping, so two quotes
    at different times of one day land on the same day. NULL stays NULL. A
    malformed value fails the job under ANSI mode rather than being dropped.
    """
    c = _col(change_date)
    return F.when(F.length(c) == 8, F.to_date(c, "yyyyMMdd")).otherwise(F.substring(c, 1, 10).cast("date"))


def plus_months(d: Column | str, months: int) -> Column:
    """Shift a date by whole calendar months; a missing day clamps to the month end."""
    return F.add_months(_col(d), months)


def plus_years(d: Column | str, years: int = 1) -> Column:
    """Shift a date by whole calendar years; 29 February moves to 28 February."""
    return F.add_months(_col(d), 12 * years)


def month_key(d: Column | str) -> Column:
    """Month of a date as ``yyyyMM`` text, the partition key of stored tables."""
    return F.date_format(_col(d), "yyyyMM")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")
