"""Report tables over stored index results: resampling, chart series, changes, export rows.

Resampling is an unweighted mean of stored percentages per series and bucket,
not a recomputed index. NULL and NaN are skipped (Spark's ``avg`` would let NaN
poison the mean), buckets carry their first day, weeks start on Monday and
empty buckets are omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewave.functions import month_start, week_start
from pricewave.operators.quality import series_changes
from pricewave.schemas import CATEGORY, FISHER_YOY, OVERALL

_BUCKETS = {
    "D": lambda d: d,
    "W": week_start,
    "M": month_start,
}


def resample(history: DataFrame, freq: str = "W", index_type: str | None = FISHER_YOY) -> DataFrame:
    """Mean ``yoy_pct`` per ``(dimension, dimension_id, bucket)``.

    ``freq`` is ``'D'`` (day), ``'W'`` (week from Monday) or ``'M'`` (month).
    Only rows of ``index_type`` are used (``None`` uses all). Every stored row
    counts, so an exact repeat counts twice.
    """
    if freq not in _BUCKETS:
        raise ValueError(f"unknown frequency {freq!r}; use one of {sorted(_BUCKETS)}")
    rows = history
    if index_type is not None:
        rows = rows.where(F.col("index_type") == index_type)
    y = F.col("yoy_pct").cast("double")
    rows = rows.where(y.isNotNull() & ~F.isnan(y)).select(
        "dimension", "dimension_id", _BUCKETS[freq](F.col("date")).alias("bucket"), y.alias("yoy_pct")
    )
    return rows.groupBy("dimension", "dimension_id", "bucket").agg(F.avg("yoy_pct").alias("yoy_pct"))


def chart_series(resampled: DataFrame) -> DataFrame:
    """Series behind the line chart: ``Overall`` and ``Cat <id>``, ordered by label and bucket.

    SKU series are left out.
    """
    label = F.when(F.col("dimension") == OVERALL, F.lit("Overall")).otherwise(
        F.concat(F.lit("Cat "), F.col("dimension_id"))
    )
    return (
        resampled.where(F.col("dimension").isin(OVERALL, CATEGORY))
        .select(label.alias("label"), "bucket", F.col("yoy_pct").cast("double").alias("yoy_pct"))
        .orderBy("label", "bucket")
    )


def daily_chart_series(result: DataFrame) -> DataFrame:
    """Chart table at daily grain straight from a stored result (one row per series and day)."""
    return chart_series(
        result.where(F.col("index_type") == FISHER_YOY).select(
            "dimension", "dimension_id", F.col("date").alias("bucket"), "yoy_pct"
        )
    )


def yoy_daily_change(result: DataFrame) -> DataFrame:
    """Day-to-day change of stored ``yoy_pct`` along every overall and category series."""
    series = result.where(F.col("dimension").isin(OVERALL, CATEGORY)).select(
        "date", "dimension", "dimension_id", F.col("yoy_pct").cast("double").alias("yoy_pct")
    )
    return series_changes(series, ["dimension", "dimension_id"]).select(
        "date", "dimension", "dimension_id", "yoy_pct", "prev_date", "delta"
    )


def export_rows(result: DataFrame) -> DataFrame:
    """The four exported columns of every stored result row; NaN ``yoy_pct`` becomes NULL."""
    y = F.col("yoy_pct").cast("double")
    return result.select(
        "date", "dimension", "dimension_id", F.when(~F.isnan(y), y).alias("yoy_pct")
    )
