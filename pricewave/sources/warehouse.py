"""Where the jobs keep their tables, and where lineage is cut.

A :class:`Warehouse` is a root folder on shared storage with one sub-folder per
table (``fact_price_daily``, ``dim_product``, ``index_result``, ...). The
root comes from the caller, from the session setting ``pricewave.warehouse``, or
from ``spark.sql.warehouse.dir``; it is never a machine-local temporary folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "pricewave.warehouse"


@dataclass(frozen=True)
class Warehouse:
    """A root folder holding one sub-folder per stored table."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def child(self, name: str) -> "Warehouse":
        return Warehouse(self.path(name))

    @property
    def fact(self) -> str:
        return self.path("fact_price_daily")

    @property
    def dim(self) -> str:
        return self.path("dim_product")

    @property
    def result(self) -> str:
        return self.path("index_result")

    @property
    def export(self) -> str:
        return self.path("export")

    @property
    def alerts(self) -> str:
        return self.path("jump_alerts")

    @property
    def quarantine(self) -> str:
        return self.path("rejected_quotes")


def default_warehouse(spark: SparkSession, name: str | None = None) -> Warehouse:
    """The session's warehouse: ``pricewave.warehouse`` if set, else under ``spark.sql.warehouse.dir``.

    ``name`` selects a sub-folder, so separate jobs can keep separate tables.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/pricewave"
    wh = Warehouse(root)
    return wh.child(name) if name else wh


def checkpoint_dir(spark: SparkSession, fallback: Warehouse | None = None) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``), set from ``fallback`` only when unset.

    ``DataFrame.checkpoint()`` writes there, so it must be shared storage that
    survives the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no local context; the server owns the setting.
        return configured or ""
    current = sc.getCheckpointDir()
    if current:
        return current
    target = configured or (fallback or default_warehouse(spark)).path("_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
