"""Price index arithmetic as Spark aggregate and scalar expressions.

With ``p0, q0`` the base price and quantity and ``p1, q1`` the current ones,
summed over matched pairs::

    l_num = sum(p1*q0)   l_den = sum(p0*q0)   Laspeyres L = l_num / l_den
    p_num = sum(p1*q1)   p_den = sum(p0*q1)   Paasche   P = p_num / p_den
    Fisher = 100 * sqrt(L * P)

The four sums are additive, so an index over any union of groups (overall from
categories) is the Fisher of the summed components: a partial and a final
aggregate, never an average of indices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewave.functions.prices import is_valid_price


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL (never an ANSI error)."""
    return F.try_divide(_col(num), _col(den))


def fisher(l_num: Column | str, l_den: Column | str, p_num: Column | str, p_den: Column | str) -> Column:
    """Fisher index (previous period = 100) from the four component sums.

    NULL when either denominator is 0: the index is undefined.
    """
    return F.lit(100.0) * F.sqrt(ratio(l_num, l_den) * ratio(p_num, p_den))


def fisher_components_agg(p0="p0", q0="q0", p1="p1", q1="q1") -> list[Column]:
    """Aggregate expressions for ``pairs, l_num, l_den, p_num, p_den`` over matched pairs."""
    p0, q0, p1, q1 = (_col(c) for c in (p0, q0, p1, q1))
    q0d = q0.cast("double")
    q1d = q1.cast("double")
    return [
        F.count(F.lit(1)).alias("pairs"),
        F.sum(p1 * q0d).alias("l_num"),
        F.sum(p0 * q0d).alias("l_den"),
        F.sum(p1 * q1d).alias("p_num"),
        F.sum(p0 * q1d).alias("p_den"),
    ]


def geometric_mean(price: Column | str) -> Column:
    """Unweighted geometric mean ``exp(avg(ln price))`` as an aggregate.

    Written as a mean of logarithms, so it is a plain partial-and-final
    aggregate. Callers pass only positive prices.
    """
    return F.exp(F.avg(F.log(_col(price))))


def jevons(price: Column | str) -> Column:
    """Jevons price level: geometric mean over usable prices only.

    Prices that are NULL, NaN, infinite, 0 or negative are ignored; the result
    is NULL when none remain.
    """
    p = _col(price)
    return F.exp(F.avg(F.when(is_valid_price(p), F.log(p))))


def round_half_up(value: Column | str, scale: int) -> Column:
    """Round a double half up to ``scale`` decimals and store it as ``DECIMAL(18, scale)``."""
    return F.round(_col(value), scale).cast(f"decimal(18,{scale})")
