"""Column expressions: built-in Spark functions composed for prices, dates and indices.

Everything here returns a ``Column`` so it stays inside whole-stage code
generation; nothing calls back into Python per row.
"""

from pricewave.functions.dates import month_key, month_start, plus_months, plus_years, quote_day, week_start
from pricewave.functions.indexmath import (
    fisher,
    fisher_components_agg,
    geometric_mean,
    jevons,
    ratio,
    round_half_up,
)
from pricewave.functions.names import category_name, product_name
from pricewave.functions.prices import is_valid_price, rejection_reason

__all__ = [
    "category_name",
    "fisher",
    "fisher_components_agg",
    "geometric_mean",
    "is_valid_price",
    "jevons",
    "month_key",
    "month_start",
    "plus_months",
    "plus_years",
    "product_name",
    "quote_day",
    "ratio",
    "rejection_reason",
    "round_half_up",
    "week_start",
]
