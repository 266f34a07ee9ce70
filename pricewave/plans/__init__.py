"""Jobs: operator chains that read inputs, validate, write stored tables and return them.

Each job overwrites the tables it owns and reads back what it wrote, so the
returned DataFrame has short lineage and matches the stored table exactly.
"""
from pricewave.plans.jobs import (
    build_product_dim,
    compute_yoy_index,
    export_index_csv,
    faulted_refresh,
    index_for_window,
    ingest_quotes,
    quarantine_quotes,
    refresh_all,
    repair_facts,
    report_yoy,
    store_deduped_history,
    write_checked_facts,
    write_raw_monthly_csv,
)
from pricewave.plans.sku_export import export_sku_results

__all__ = [
    "build_product_dim",
    "export_index_csv",
    "export_sku_results",
    "faulted_refresh",
    "index_for_window",
    "quarantine_quotes",
    "refresh_all",
    "repair_facts",
    "report_yoy",
    "store_deduped_history",
    "write_checked_facts",
    "write_raw_monthly_csv",
]
