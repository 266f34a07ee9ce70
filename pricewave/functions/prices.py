"""Price validity rules shared by the ingest, the quarantine and the audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_price(price: Column | str) -> Column:
    """True for a usable price: not NULL, not NaN, finite and above 0.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the explicit
    ``isnan`` test keeps NaN out. NULL input gives false, never NULL (``false
    AND x`` is false), and the NULL and range tests reach the Parquet scan as
    pushed filters.
    """
    p = _col(price)
    return p.isNotNull() & (p > 0) & (p < F.lit(_INF)) & ~F.isnan(p)


def rejection_reason(price: Column | str, change_date: Column | str) -> Column:
    """Why the ingest drops a raw quote, or NULL when it keeps it.

    The first reason that applies wins, in this order: ``null_price``,
    ``nan_price``, ``infinite_price``, ``non_positive_price``, ``null_date``.
    """
    p = _col(price)
    d = _col(change_date)
    return (
        F.when(p.isNull(), F.lit("null_price"))
        .when(F.isnan(p), F.lit("nan_price"))
        .when((p == F.lit(_INF)) | (p == F.lit(-_INF)), F.lit("infinite_price"))
        .when(p <= 0, F.lit("non_positive_price"))
        .when(d.isNull(), F.lit("null_date"))
    )
