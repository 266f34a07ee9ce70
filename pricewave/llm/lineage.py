"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewave.sources.warehouse import checkpoint_dir


def settled(rows: DataFrame) -> DataFrame:
    """The same rows, stored in the session's checkpoint folder: computed once, safe from lost executors."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
