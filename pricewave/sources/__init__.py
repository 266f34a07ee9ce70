"""Reading raw quotes and stored tables, and writing every table the jobs store."""

from pricewave.sources.readers import (
    read_fact,
    read_quotes,
    read_quotes_csv,
    read_result,
    read_table,
    table_path,
)
from pricewave.sources.sinks import (
    replace_dates,
    write_dim,
    write_export,
    write_fact,
    write_monthly_csv,
    write_result,
    write_table,
)
from pricewave.sources.warehouse import Warehouse, checkpoint_dir, default_warehouse

__all__ = [
    "Warehouse",
    "checkpoint_dir",
    "default_warehouse",
    "read_fact",
    "read_quotes",
    "read_quotes_csv",
    "read_result",
    "read_table",
    "replace_dates",
    "table_path",
    "write_dim",
    "write_export",
    "write_fact",
    "write_monthly_csv",
    "write_result",
    "write_table",
]
