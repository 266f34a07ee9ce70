"""Named queries: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(``quotes``, ``sku_master``, ``category_rates``, ``yoy_history``). Analysis
queries return lazy DataFrames. Job queries (those that store tables) write
into a warehouse under the session's warehouse folder, one sub-folder per
query so that runs of different queries never overwrite each other, and
return what they stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewave import plans
from pricewave.operators import clean, dimension, drivers, faults, indices, matching, panel, quality, relaunch, report, revisions, sellers, spread
from pricewave.schemas import CONFIGURED_CATEGORIES, FACT_SCHEMA, QUOTE_COLUMNS, RESULT_SCHEMA
from pricewave.sources.readers import (
    if_stored,
    needed_for_dates,
    read_quotes,
    read_result,
    read_stored,
    read_table,
    table_path,
)
from pricewave.sources.warehouse import Warehouse, default_warehouse


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_quotes(spark, table_path(tables_dir, "quotes"))


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fact rows as the ingest stores them, computed lazily (nothing written)."""
    return clean.fact_rows(_quotes(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "yoy_history")


def _wh(spark: SparkSession, name: str, warehouse: Warehouse | None, tables_dir: str = "") -> Warehouse:
    """The warehouse a job query writes to: the given one, or its own folder per query and input.

    Keying the folder by the input folder keeps stored tables of different
    inputs apart, so an incremental job never updates tables built from other data.
    """
    if warehouse is not None:
        return warehouse
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return default_warehouse(spark, name).child(key)


# ---- raw quotes --------------------------------------------------------------------------


def valid_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quotes with a usable price and a date, in fact column names, one row per raw row."""
    return clean.valid_quotes(_quotes(spark, tables_dir))


def rejected_quotes(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Quarantine: every raw quote the ingest drops, with its reason; stored as a table."""
    wh = _wh(spark, "rejected_quotes", warehouse, tables_dir)
    return plans.quarantine_quotes(_quotes(spark, tables_dir), wh)


def clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quotes collapsed to one geometric-mean price and summed sales per SKU, category and day."""
    return clean.clean_quotes(_quotes(spark, tables_dir))


def jevons_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted geometric-mean price level per category and day over all raw quotes."""
    return clean.jevons_price_level(_quotes(spark, tables_dir)).select("category_id", "date", "jevons", "quotes")


def duplicate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quote rows occurring more than once, exactly, with their number of copies."""
    return quality.duplicate_rows(_quotes(spark, tables_dir).select(*QUOTE_COLUMNS))


def late_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes that arrived in the file of a later month than their day."""
    return quality.late_quotes(_quotes(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: raw rows, rows dropped and the daily fact keys fed."""
    return quality.ingest_audit(_quotes(spark, tables_dir))


def raw_file_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deploy check: raw files and rows waiting; nothing is written."""
    return quality.raw_file_count(_quotes(spark, tables_dir))


def write_raw_monthly_csv(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store raw quotes as headed CSV, one folder per arrival month; rows written per month."""
    wh = _wh(spark, "write_raw_monthly_csv", warehouse, tables_dir)
    return plans.write_raw_monthly_csv(_quotes(spark, tables_dir), wh.path("bronze_csv"))


def inject_faults_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 1% of prices corrupted per raw file, and 0.5% of rows repeated, chosen by seed."""
    return faults.inject_faults_exact(_quotes(spark, tables_dir).select(*QUOTE_COLUMNS), rate=0.01, seed=42)


def inject_faults_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 1% of prices corrupted and 0.5% of rows repeated, by a seeded hash of each row."""
    return faults.inject_faults_hashed(_quotes(spark, tables_dir).select(*QUOTE_COLUMNS), rate=0.01, seed=42)


# ---- facts and dimension ---------------------------------------------------------------


def fact_month_summary(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Audit of the stored fact table per month partition: rows, SKUs, days and sales."""
    wh = _wh(spark, "fact_month_summary", warehouse, tables_dir)
    plans.ingest_quotes(_quotes(spark, tables_dir), wh)
    stored = read_stored(spark, wh.fact, FACT_SCHEMA)
    return stored.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sku_id").alias("skus"),
        F.count_distinct("date").alias("days"),
        F.sum("sales").alias("sales"),
    )


def product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct SKU and category pairs of the facts with synthesized names."""
    return dimension.product_categories(_facts(spark, tables_dir))


def build_product_dim(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Whole dimension job: store ``dim_product``, one row per SKU, from the facts."""
    wh = _wh(spark, "build_product_dim", warehouse, tables_dir)
    return plans.build_product_dim(_facts(spark, tables_dir), wh)


def sku_category_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs whose facts carry more than one category, with the days under each."""
    return quality.sku_category_changes(_facts(spark, tables_dir))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense daily panel per SKU and category, missing days carrying the last price."""
    return panel.forward_fill(_facts(spark, tables_dir))


# ---- matching and indices --------------------------------------------------------------


def yoy_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row matched with the same SKU and category one calendar year earlier."""
    return matching.yoy_pairs(_facts(spark, tables_dir))


def yoy_pairs_any_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row matched with the same SKU one calendar year earlier, any category."""
    return matching.yoy_pairs_any_category(_facts(spark, tables_dir))


def fisher_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four additive Laspeyres/Paasche sums per day and category."""
    return indices.yoy_components(_facts(spark, tables_dir))


def category_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily year-over-year Fisher index per category (unrounded)."""
    return indices.category_yoy(indices.yoy_components(_facts(spark, tables_dir)))


def overall_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily year-over-year Fisher index over all categories from summed components (unrounded)."""
    return indices.overall_yoy(indices.yoy_components(_facts(spark, tables_dir)))


def index_formulas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laspeyres, Paasche and Fisher side by side per day, overall and per category."""
    return indices.index_formulas(indices.yoy_components(_facts(spark, tables_dir)))


def undefined_index_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels with matched pairs but an undefined index (all base or current sales zero)."""
    return indices.undefined_index_rows(indices.yoy_components(_facts(spark, tables_dir)))


def panel_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Fisher index of the whole panel with SKUs matched on id alone."""
    return indices.panel_yoy(_facts(spark, tables_dir))


def category_move_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days where matching within the category and on SKU alone give different overall indices."""
    return quality.differing_days(indices.both_matchings(_facts(spark, tables_dir)))


def sku_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year Fisher index for every SKU and day (stored form)."""
    return indices.sku_yoy(_facts(spark, tables_dir))


def jevons_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted Jevons year-over-year index per category and overall (stored form)."""
    return indices.jevons_yoy(_facts(spark, tables_dir))


def fisher_mom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month Fisher index per category and overall (stored form)."""
    return indices.fisher_mom(_facts(spark, tables_dir))


def index_result_listed_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year index over the five configured categories only, overall included."""
    return indices.yoy_index(_facts(spark, tables_dir), CONFIGURED_CATEGORIES)


def filled_yoy_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year index over the forward-filled daily panel (stored form)."""
    return indices.yoy_index(panel.forward_fill(_facts(spark, tables_dir)))


def jump_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days where the overall year-over-year change jumps more than 50 points."""
    comps = indices.yoy_components(_facts(spark, tables_dir))
    return quality.jump_alerts(indices.overall_series(comps))


def max_jump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest day-to-day change of the overall year-over-year series and whether it alerts."""
    comps = indices.yoy_components(_facts(spark, tables_dir))
    return quality.max_jump(indices.overall_series(comps))


def yoy_daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-to-day change of stored yoy_pct along each overall and category series."""
    return report.yoy_daily_change(indices.yoy_index(_facts(spark, tables_dir)))


def index_for_window(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Recompute February 2029 only and replace those dates in the stored index result.

    Only quotes of that month and of the year before it are grouped to facts.
    """
    wh = _wh(spark, "index_for_window", warehouse, tables_dir)
    first, last = dt.date(2029, 2, 1), dt.date(2029, 2, 28)
    return plans.index_for_window(_facts(spark, tables_dir).where(needed_for_dates(first, last)), wh, first, last)


# ---- projections -----------------------------------------------------------------------


def project_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily projected price path per SKU from its list price and category inflation rates."""
    return panel.project_prices(
        read_table(spark, tables_dir, "sku_master"), read_table(spark, tables_dir, "category_rates")
    )


def projected_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year Fisher index over projected prices, typical sales as both weights."""
    skus = read_table(spark, tables_dir, "sku_master")
    rates = read_table(spark, tables_dir, "category_rates")
    return indices.projected_index(panel.project_prices(skus, rates, keep=("base_sales",)))


# ---- full runs -------------------------------------------------------------------------


def refresh_all(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Whole import run: facts, dimension, index result and export; nothing on empty input."""
    wh = _wh(spark, "refresh_all", warehouse, tables_dir)
    return plans.refresh_all(spark, lambda: _quotes(spark, tables_dir), wh)


def faulted_refresh(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Full run on corrupted input: inject faults and repeats, then refresh every table."""
    wh = _wh(spark, "faulted_refresh", warehouse, tables_dir)
    return plans.faulted_refresh(spark, _quotes(spark, tables_dir).select(*QUOTE_COLUMNS), wh)


# ---- stored history: report and repairs ------------------------------------------------


def resample_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean of stored yoy_pct per series, skipping NULL and NaN."""
    return report.resample(_history(spark, tables_dir), "D")


def resample_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (from Monday) mean of stored yoy_pct per series."""
    return report.resample(_history(spark, tables_dir), "W")


def resample_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean of stored yoy_pct per series."""
    return report.resample(_history(spark, tables_dir), "M")


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly overall and category series with display labels, ordered for drawing."""
    return report.chart_series(report.resample(_history(spark, tables_dir), "W"))


def report_yoy(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Whole report job: daily chart table, and the compressed export written."""
    wh = _wh(spark, "report_yoy", warehouse, tables_dir)
    return plans.report_yoy(_history(spark, tables_dir), wh, "D")


def export_index_csv(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Export every stored result row, four columns, as one gzip CSV; returns the exported rows."""
    wh = _wh(spark, "export_index_csv", warehouse, tables_dir)
    return plans.export_index_csv(_history(spark, tables_dir), wh)


def sku_export(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """SKU results with product names as compressed CSV files per category and month; returns their manifest."""
    wh = _wh(spark, "sku_export", warehouse, tables_dir)
    return plans.export_sku_results(plans.ingest_quotes(_quotes(spark, tables_dir), wh), wh)


def dedupe_index_history(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Distinct stored result rows with copies and rerun conflicts; the repaired table is stored."""
    wh = _wh(spark, "dedupe_index_history", warehouse, tables_dir)
    return plans.store_deduped_history(_history(spark, tables_dir), wh)


def index_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days inside each stored result series."""
    return quality.index_series_gaps(_history(spark, tables_dir))


# ---- price jumps in the panel ----------------------------------------------------------


def sku_price_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fact prices that moved by a factor of 5 or more against the SKU's previous day."""
    return quality.sku_price_jumps(_facts(spark, tables_dir))


def daily_jump_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the share of SKU prices that jumped by a factor of 5 or more (feed-wide incidents)."""
    return quality.daily_jump_share(_facts(spark, tables_dir))


def category_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, each category's contribution in points to the overall year-over-year change; they add up exactly."""
    return indices.category_contributions(indices.yoy_components(_facts(spark, tables_dir)))


def category_contributions_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, each category's contribution in points to the month's mean overall change."""
    comps = indices.yoy_components(_facts(spark, tables_dir))
    return indices.monthly_contributions(indices.category_contributions(comps))


def index_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten SKUs that pull the overall year-over-year index most."""
    return drivers.index_drivers(_facts(spark, tables_dir))


def index_standard_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's year-over-year index with its standard error from leaving out one SKU at a time."""
    return spread.index_standard_error(_facts(spark, tables_dir))


def price_change_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of the year-over-year price changes of each day, weighted by sales value."""
    return spread.price_change_distribution(matching.yoy_pairs(_facts(spark, tables_dir)))


def relaunch_yoy_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year index in which a product relaunched under a new SKU continues the old one."""
    master = read_table(spark, tables_dir, "sku_master")
    return indices.yoy_index(relaunch.relaunch_facts(_quotes(spark, tables_dir), master))


def seller_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly change of what buyers paid, split into price changes and moves between sellers."""
    return sellers.seller_shift(read_table(spark, tables_dir, "seller_quotes"))


def price_level_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price level per category and overall, every month compared with every other."""
    return drivers.price_level_monthly(_facts(spark, tables_dir))


def index_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's first published year-over-year change beside its final value."""
    return revisions.index_revisions(_quotes(spark, tables_dir))


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how much of the sales value has a price a year earlier and so enters the index."""
    return revisions.match_coverage(_facts(spark, tables_dir))


def repaired_facts(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Daily facts with prices that are wrong by a factor of 5 replaced by the typical one; stored as facts."""
    wh = _wh(spark, "repaired_facts", warehouse, tables_dir)
    return plans.repair_facts(plans.ingest_quotes(_quotes(spark, tables_dir), wh), wh)
