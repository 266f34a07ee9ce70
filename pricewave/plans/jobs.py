"""The stored-table jobs: ingest, index, dimension, report, refresh and repairs."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pricewave.operators.clean import check_quotes, checked_while_read, fact_rows, rejected_quotes
from pricewave.operators.dimension import product_dim
from pricewave.operators.faults import inject_faults_exact, inject_faults_hashed
from pricewave.operators.indices import (
    index_for_dates,
    index_levels,
    overall_series,
    restrict_categories,
    sku_yoy,
    store_result,
    yoy_components,
)
from pricewave.operators.quality import dedupe_index_history, jump_alerts
from pricewave.operators.revisions import repaired_facts
from pricewave.operators.report import chart_series, export_rows, resample
from pricewave.schemas import FISHER_YOY, MAX_DAILY_CHANGE, RAW_QUOTE_COLUMNS
from pricewave.sources.readers import if_stored, read_fact, read_result
from pricewave.sources.sinks import (
    replace_dates,
    write_dim,
    write_export,
    write_fact,
    write_monthly_csv,
    write_result,
    write_table,
)
from pricewave.sources.versions import publish_tables
from pricewave.sources.warehouse import Warehouse, checkpoint_dir

log = logging.getLogger("pricewave")

SUMMARY_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])


def ingest_quotes(quotes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate raw quotes, collapse them to daily facts and store ``fact_price_daily``.

    The whole load fails before anything is written if an id or sales is NULL
    or sales is negative. Returns the stored facts.
    """
    check_quotes(quotes)
    write_fact(fact_rows(quotes), warehouse.fact)
    return read_fact(quotes.sparkSession, warehouse.fact)


def write_checked_facts(quotes: DataFrame, version: Warehouse, read_twice: bool = True) -> DataFrame:
    """Store the facts of an unpublished version; fails after writing if an id or sales is NULL or sales is negative.

    Quotes that may be ``read_twice`` are shuffled once, straight into the table's
    order. Where reading is costly, turn it off: they are then read once and shuffled twice.
    """
    quotes, check = checked_while_read(quotes)
    write_fact(fact_rows(quotes, in_order=read_twice), version.fact, in_order=read_twice)
    check()
    return read_fact(quotes.sparkSession, version.fact)


def repair_facts(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store facts with wrong prices repaired as a warehouse of their own, ``repaired``, for the index job.

    Returns the repaired rows with their original prices.
    """
    rows = repaired_facts(fact)
    write_fact(rows, warehouse.child("repaired").fact)
    return rows


def quarantine_quotes(quotes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store every raw quote the ingest drops, with its reason, and return the stored rows."""
    write_table(rejected_quotes(quotes), warehouse.quarantine)
    return quotes.sparkSession.read.parquet(warehouse.quarantine)


def compute_yoy_index(
    fact: DataFrame,
    warehouse: Warehouse,
    categories: Iterable[int] | None = None,
    max_daily_change: float = MAX_DAILY_CHANGE,
    include_sku: bool = False,
) -> DataFrame:
    """Daily year-over-year Fisher index per category and overall, stored as ``index_result``.

    The jump check runs on the unrounded overall series before undefined rows
    are dropped; alerts are stored in ``jump_alerts`` and logged as a warning,
    and the load goes on. The per-(date, category) components are checkpointed
    once (a small table), so the pass over the panel runs once for both outputs.
    With ``include_sku`` the SKU level (dimension ``'sku'``) is stored too.
    """
    spark = fact.sparkSession
    checkpoint_dir(spark, warehouse)
    comps = yoy_components(fact, categories).checkpoint(eager=True)
    alerts = jump_alerts(overall_series(comps), max_daily_change)
    write_table(alerts, warehouse.alerts)
    stored_alerts = spark.read.parquet(warehouse.alerts)
    worst = stored_alerts.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs("delta")).alias("worst")).first()
    if worst["n"]:
        log.warning(
            "jump check: %d days where the overall year-over-year change moved more than %.1f points "
            "(largest %.1f); the load continues",
            worst["n"],
            100 * max_daily_change,
            worst["worst"],
        )
    rows = store_result(index_levels(comps), FISHER_YOY, "yoy")
    if include_sku:
        rows = rows.unionByName(sku_yoy(restrict_categories(fact, categories)).drop("category_id"))
    write_result(rows, warehouse.result)
    return read_result(spark, warehouse.result)


def build_product_dim(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store ``dim_product`` (one row per SKU, latest category) and return it."""
    write_dim(product_dim(fact), warehouse.dim)
    return fact.sparkSession.read.parquet(warehouse.dim)


def export_index_csv(result: DataFrame, warehouse: Warehouse, single_file: bool = True) -> DataFrame:
    """Write the four-column daily export as gzip CSV (``index_result.csv``) and return its rows."""
    rows = export_rows(result)
    write_export(rows, warehouse.path("export/index_result.csv"), single_file=single_file)
    return rows


def report_yoy(result: DataFrame, warehouse: Warehouse, freq: str = "D") -> DataFrame:
    """The report: write the daily export and return the chart table at ``freq`` grain."""
    export_index_csv(result, warehouse)
    return chart_series(resample(result, freq))


def _quotes_or_none(load) -> DataFrame | None:
    try:
        quotes = load()
    except AnalysisException as err:
        cond = getattr(err, "getCondition", lambda: None)() or ""
        if cond in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Path does not exist" in str(err):
            return None
        raise
    return None if quotes.isEmpty() else quotes


def refresh_all(
    spark: SparkSession,
    load_quotes,
    warehouse: Warehouse,
    categories: Iterable[int] | None = None,
    max_daily_change: float = MAX_DAILY_CHANGE,
    include_sku: bool = False,
) -> DataFrame:
    """Rebuild facts, product dimension, index result and export from all raw quotes.

    ``load_quotes`` is a callable returning the raw quotes DataFrame. With no
    raw input (missing folder or no rows) nothing is written and the result is
    empty. The tables are written beside the former ones and published together
    at the end, so a run that breaks off or meets invalid quotes changes nothing
    for readers; they find the tables through
    :func:`pricewave.sources.versions.published`. Running twice gives the same
    tables as once. The settings are those of :func:`compute_yoy_index`; facts and
    dimension always hold all categories. With SKU rows the export is a folder of
    part files. Returns one row per stored table with its row count.
    """
    quotes = _quotes_or_none(load_quotes)
    if quotes is None:
        log.warning("refresh: no raw quotes found; stored tables left untouched")
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    checkpoint_dir(spark, warehouse)

    def write(version: Warehouse) -> DataFrame:
        fact = write_checked_facts(quotes, version)
        dim = build_product_dim(fact, version)
        result = compute_yoy_index(fact, version, categories, max_daily_change, include_sku)
        export_index_csv(result, version, single_file=not include_sku)
        counts = [
            table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            for name, table in (("fact_price_daily", fact), ("dim_product", dim), ("index_result", result))
        ]
        return counts[0].unionByName(counts[1]).unionByName(counts[2])

    return publish_tables(spark, warehouse, write)


def faulted_refresh(
    spark: SparkSession,
    quotes: DataFrame,
    warehouse: Warehouse,
    rate: float = 0.01,
    seed: int = 42,
    exact: bool = False,
) -> DataFrame:
    """Full run on corrupted input: inject price faults and repeats, then refresh every table.

    The choice depends on the rows and the seed alone, so each pass over the input sees the same faults.
    """
    if exact:
        dirty = inject_faults_exact(quotes, rate, seed)
    else:
        dirty = inject_faults_hashed(quotes, rate, seed)
    return refresh_all(spark, lambda: dirty, warehouse)


def index_for_window(
    fact: DataFrame,
    warehouse: Warehouse,
    window_start: dt.date | str,
    window_end: dt.date | str,
    categories: Iterable[int] | None = None,
) -> DataFrame:
    """Recompute the year-over-year index for dates in a window and replace them in ``index_result``.

    Current facts come from the window and base facts from one year earlier;
    only the months of the window are rewritten. Returns the stored rows of
    the window.
    """
    spark = fact.sparkSession
    checkpoint_dir(spark, warehouse)
    start = window_start if isinstance(window_start, dt.date) else dt.date.fromisoformat(window_start)
    end = window_end if isinstance(window_end, dt.date) else dt.date.fromisoformat(window_end)
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    fresh = index_for_dates(fact, dates, categories)
    existing = if_stored(lambda: read_result(spark, warehouse.result))
    replace_dates(existing, fresh, dates, warehouse.result)
    return read_result(spark, warehouse.result).where(F.col("date").between(F.lit(start), F.lit(end)))


def store_deduped_history(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the stored result history without exact repeats; return the distinct rows with counts.

    The returned rows carry ``copies`` and ``conflict`` (reruns that disagree on
    one key); the stored table holds each distinct row once.
    """
    checkpoint_dir(history.sparkSession, warehouse)
    report = dedupe_index_history(history).checkpoint(eager=True)
    write_table(report.drop("copies", "conflict"), warehouse.path("index_history_deduped"))
    return report


def write_raw_monthly_csv(quotes: DataFrame, path: str) -> DataFrame:
    """Store raw quotes as headed CSV, one folder per arrival month; return rows per month."""
    write_monthly_csv(quotes, path, list(RAW_QUOTE_COLUMNS))
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    return quotes.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"))
