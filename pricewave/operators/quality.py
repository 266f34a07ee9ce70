"""Data-quality checks on raw quotes, facts and stored results.

Jump check ("circuit breaker"), duplicate and late-row reports, per-file ingest
audit, category moves, gaps in stored series and repair of appended reruns.
All are grouped aggregates or windows over tables whose partitions are bounded
by the calendar (one row per day of a series), never by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewave.functions import is_valid_price, quote_day
from pricewave.schemas import MAX_DAILY_CHANGE


def series_changes(series: DataFrame, keys: Sequence[str], value: str = "yoy_pct") -> DataFrame:
    """Add ``prev_date``, ``prev_<value>`` and ``delta`` along each series ordered by date.

    The previous entry is the nearest earlier date of the same series, however
    many days back; ``delta`` is NULL when either value is NULL. A series holds
    at most one row per day, so each window partition is bounded by the calendar.
    """
    w = Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")
    return (
        series.withColumn("prev_date", F.lag("date").over(w))
        .withColumn(f"prev_{value}", F.lag(value).over(w))
        .withColumn("delta", F.col(value) - F.col(f"prev_{value}"))
    )


def jump_alerts(overall: DataFrame, max_daily_change: float = MAX_DAILY_CHANGE) -> DataFrame:
    """Dates whose overall year-over-year change moved more than ``100 * max_daily_change`` points.

    ``overall`` is the unrounded series with undefined entries kept as NULL, so a
    NULL entry hides the jumps on both of its sides. Strictly greater than the limit.
    """
    limit = 100.0 * max_daily_change
    return (
        series_changes(overall.select("date", "yoy_pct"), [])
        .where(F.abs("delta") > F.lit(limit))
        .select("date", "prev_date", "yoy_pct", "prev_yoy_pct", "delta")
    )


def max_jump(overall: DataFrame, max_daily_change: float = MAX_DAILY_CHANGE) -> DataFrame:
    """One row: the largest absolute day-to-day change and whether it exceeds the limit."""
    limit = 100.0 * max_daily_change
    deltas = series_changes(overall.select("date", "yoy_pct"), [])
    return deltas.agg(F.max(F.abs("delta")).alias("max_jump")).select(
        "max_jump", F.coalesce(F.col("max_jump") > F.lit(limit), F.lit(False)).alias("alert")
    )


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows that occur at least twice, exactly, with ``copies`` = their number of occurrences.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. The count is
    aggregated map-side, so a group of copies holding a large share of the rows
    is reduced before the shuffle.
    """
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def file_month_index(source_file) -> F.Column:
    parts = F.regexp_extract(source_file, r"(\d{4})-(\d{2})\.[^/]*$", 0)
    year = F.substring(parts, 1, 4).try_cast("int")
    month = F.substring(parts, 6, 2).try_cast("int")
    return year * 12 + month


def late_quotes(quotes: DataFrame) -> DataFrame:
    """Raw quotes that arrived in the file of a later month than their day.

    The file month is the ``YYYY-MM`` in the file name; ``months_late`` is the
    whole number of months between the day's month and the file's month.
    """
    day = quote_day("change_date")
    day_index = F.year(day) * 12 + F.month(day)
    late = quotes.where(F.col("change_date").isNotNull()).select(
        "product_id",
        "category_id",
        day.alias("date"),
        "source_file",
        (file_month_index(F.col("source_file")) - day_index).cast("int").alias("months_late"),
    )
    return late.where(F.col("months_late") >= 1)


def ingest_audit(quotes: DataFrame) -> DataFrame:
    """Per raw file: rows, rows dropped by validation and the daily fact keys they feed."""
    valid_price = is_valid_price("price")
    dated = F.col("change_date").isNotNull()
    key = F.when(valid_price & dated, F.struct("product_id", "category_id", quote_day("change_date")))
    return quotes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~valid_price).alias("bad_price_rows"),
        F.count_if(valid_price & ~dated).alias("null_date_rows"),
        F.count_distinct(key).alias("fact_keys"),
    ).select(
        "source_file",
        "raw_rows",
        "bad_price_rows",
        "null_date_rows",
        (F.col("raw_rows") - F.col("bad_price_rows") - F.col("null_date_rows")).alias("valid_rows"),
        "fact_keys",
    )


def raw_file_count(quotes: DataFrame) -> DataFrame:
    """One row: distinct raw files and raw rows (repeats included); 0 and 0 when empty."""
    return quotes.agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def sku_category_changes(fact: DataFrame) -> DataFrame:
    """SKUs whose facts carry more than one category, with the span of days under each."""
    spans = fact.groupBy("sku_id", "category_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    )
    per_sku = Window.partitionBy("sku_id")
    return (
        spans.withColumn("_categories", F.count(F.lit(1)).over(per_sku))
        .where(F.col("_categories") >= 2)
        .drop("_categories")
    )


def category_move_gap(category_overall: DataFrame, panel: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Dates where the within-category overall index and the SKU-only panel index differ.

    A date differs when one value is missing or NULL and the other is not, or
    both exist and differ by more than ``rel_tol`` relative to the larger.
    """
    a = category_overall.select("date", F.col("index_value").alias("category_index"))
    b = panel.select("date", F.col("index_value").alias("panel_index"))
    return differing_days(a.join(b, "date", "full_outer"), rel_tol)


def differing_days(both: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """The dates of :func:`category_move_gap` from one table with ``category_index`` and ``panel_index``."""
    ci, pi = F.col("category_index"), F.col("panel_index")
    one_missing = ci.isNull() != pi.isNull()
    far = F.abs(pi - ci) > F.lit(rel_tol) * F.greatest(F.abs(ci), F.abs(pi))
    return both.where(one_missing | (ci.isNotNull() & pi.isNotNull() & far)).select(
        "date", "category_index", "panel_index", (pi - ci).alias("gap")
    )


def index_series_gaps(history: DataFrame) -> DataFrame:
    """Runs of missing days inside each stored series ``(dimension, dimension_id, index_type)``."""
    keys = ["dimension", "dimension_id", "index_type"]
    days = history.select(*keys, "date").distinct()
    w = Window.partitionBy(*keys).orderBy("date")
    gaps = days.withColumn("_prev", F.lag("date").over(w)).where(F.datediff("date", "_prev") > 1)
    return gaps.select(
        *keys,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "_prev") - 1).cast("int").alias("days"),
    )


def dedupe_index_history(history: DataFrame) -> DataFrame:
    """Distinct stored result rows with their number of copies, and whether reruns disagree.

    ``conflict`` is true when another distinct row has the same
    ``(date, dimension, dimension_id, index_type)``.
    """
    cols = ["date", "dimension", "dimension_id", "index_type", "index_value", "yoy_pct", "mom_pct"]
    distinct = history.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    key = Window.partitionBy("date", "dimension", "dimension_id", "index_type")
    return distinct.withColumn("conflict", F.count(F.lit(1)).over(key) > 1)


def sku_price_jumps(fact: DataFrame, factor: float = 5.0) -> DataFrame:
    """Fact rows whose price moved by ``factor`` or more against the SKU's previous fact day.

    Compared within the same SKU and category, whatever the gap in days; a
    ratio of at least ``factor`` or at most ``1 / factor`` is a jump (price
    typos by 10, feeds in cents, mistaken repricings). One window per SKU and
    category, holding one row per day.
    """
    w = Window.partitionBy("sku_id", "category_id").orderBy("date")
    price = F.col("price").cast("double")
    steps = fact.select(
        "date",
        "sku_id",
        "category_id",
        F.lag("date").over(w).alias("prev_date"),
        F.lag(price).over(w).alias("prev_price"),
        price.alias("price"),
    ).withColumn("ratio", F.col("price") / F.col("prev_price"))
    return steps.where((F.col("ratio") >= F.lit(factor)) | (F.col("ratio") <= F.lit(1.0 / factor)))


def daily_jump_share(fact: DataFrame, factor: float = 5.0) -> DataFrame:
    """Per day: SKU-days with a previous day, how many jumped by ``factor``, and their share.

    A feed-wide incident (a day quoted in cents) shows as a day with a large
    share, where single typos stay near 0.
    """
    w = Window.partitionBy("sku_id", "category_id").orderBy("date")
    price = F.col("price").cast("double")
    ratio = price / F.lag(price).over(w)
    steps = fact.select("date", ratio.alias("ratio")).where(F.col("ratio").isNotNull())
    jumped = (F.col("ratio") >= F.lit(factor)) | (F.col("ratio") <= F.lit(1.0 / factor))
    return steps.groupBy("date").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(jumped).alias("jumps")
    ).withColumn("share", F.col("jumps") / F.col("compared"))
