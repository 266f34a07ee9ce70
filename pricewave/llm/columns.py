"""Names for columns that an operator adds for itself."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows up to which a table of narrow rows is broadcast once its rows have been counted.
BROADCAST_ROWS = 200_000


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it; Spark's names ignore case."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name
