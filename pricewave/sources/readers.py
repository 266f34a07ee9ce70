"""Readers for raw quotes (Parquet or headed CSV) and for stored tables.

Columns are always bound by name. For CSV this matters: Spark binds a schema to
CSV columns by position, so a file listing its columns in another order would
silently read one column as another. :func:`read_quotes_csv` instead looks at
each file's own first line and picks every column by its name.
"""

from __future__ import annotations

import csv
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricewave.schemas import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    NEEDED_QUOTE_COLUMNS,
    QUOTES_SCHEMA,
    RESULT_COLUMNS,
    RESULT_SCHEMA,
)
from pricewave.sources.csv_records import csv_records, fields_by_name

def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Raw quotes from Parquet, selected and typed by column name."""
    df = spark.read.parquet(path)
    stored = {field.name: field.dataType for field in df.schema.fields}
    cols = []
    for field in QUOTES_SCHEMA.fields:
        if field.name in stored:
            # A renamed column, even to its own name, can keep Spark from reusing a shuffle.
            same = stored[field.name] == field.dataType
            cols.append(F.col(field.name) if same else F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def csv_header(spark: SparkSession, path: str) -> list[str] | None:
    """Column names in a CSV file's first line, or ``None`` for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
    reader = jvm.java.io.BufferedReader(text)
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return next(csv.reader([line.removeprefix("\ufeff")])) if line else None


def read_quotes_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    needed: Sequence[str] = NEEDED_QUOTE_COLUMNS,
    source_file: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Raw quotes from CSV files with a header, columns bound by header name.

    The files may hold any further columns, in any order, but all the same set:
    a load whose files differ, or lack a needed column, fails before any row is
    given out (:class:`~pricewave.sources.csv_records.HeaderMismatchError`).

    Values are read as text and cast by name, so NULL, NaN and infinities keep
    their meaning; an unquoted empty field is NULL and a quoted one (``""``) is
    the empty string. With ``source_file`` the path of each row's file is carried
    as ``source_file``. A quoted field may hold line breaks, however large the
    file is; where none does, turning ``multi_line`` off saves sorting the lines.
    """
    records, columns = csv_records(spark, paths, needed, multi_line)
    if not columns:
        return spark.createDataFrame([], QUOTES_SCHEMA).select(*needed, *(["source_file"] if source_file else []))
    types = {f.name: f.dataType for f in QUOTES_SCHEMA.fields if f.name in columns and f.name != "source_file"}
    rows = fields_by_name(records, columns, list(types))
    return rows.select(*(F.col(name).cast(kind).alias(name) for name, kind in types.items()), *([F.col("file").alias("source_file")] if source_file else []))


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table stored by month, with its ``month`` column (``yyyyMM``). It may be empty; a missing folder is an error."""
    return spark.read.schema(StructType([*schema.fields, StructField("month", StringType())])).parquet(path)


def if_stored(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or ``None`` if there is no such folder yet. Other errors are raised."""
    try:
        return read()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily fact table (partition column dropped)."""
    return read_stored(spark, path, FACT_SCHEMA).select(*FACT_COLUMNS)


def needed_for_dates(first: dt.date, last: dt.date) -> Column:
    """Whether the index of the days from ``first`` to ``last`` needs a row's ``date``: one of them or a year before one."""
    return F.col("date").between(F.lit(first), F.lit(last)) | F.add_months("date", 12).between(F.lit(first), F.lit(last))


def read_fact_for_dates(spark: SparkSession, path: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Stored facts needed to index dates ``start`` to ``end``: those days and the same ones a year earlier.

    Filters on the ``month`` partition column as well as on ``date``, so only the
    window's months and the same months of the year before are read (a filter on
    ``date`` alone cannot prune a partition derived from it).
    """
    first, last = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in (start, end))
    months = [divmod(m, 12) for m in range(12 * first.year + first.month - 1, 12 * last.year + last.month)]
    wanted = sorted({f"{year - back}{month + 1:02d}" for year, month in months for back in (0, 1)})
    return read_stored(spark, path, FACT_SCHEMA).where(F.col("month").isin(wanted)).where(needed_for_dates(first, last)).select(*FACT_COLUMNS)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The stored index result table (partition column dropped)."""
    return read_stored(spark, path, RESULT_SCHEMA).select(*RESULT_COLUMNS)
