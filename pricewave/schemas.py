"""Table schemas and the fixed settings that decide results.

Every dataset the library reads or writes is a flat table. The central one is
the daily *panel* (``fact_price_daily``): one price and one sales figure per
SKU, category and day. Index results hang off a small hierarchy:
overall > category > SKU.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

#: Stored price: 4 decimals. Wide enough for prices above 100,000.
PRICE_DECIMAL = DecimalType(18, 4)
#: Stored index value: 6 decimals.
INDEX_DECIMAL = DecimalType(18, 6)
#: Stored percentages (year over year, month over month): 4 decimals.
PCT_DECIMAL = DecimalType(18, 4)

#: Raw quote columns as they arrive in the bronze area.
RAW_QUOTE_COLUMNS = ("product_id", "category_id", "name", "price", "change_date", "sales")
#: Those that the index jobs read.
NEEDED_QUOTE_COLUMNS = ("product_id", "category_id", "price", "change_date", "sales")
#: Raw quote columns plus the file each row arrived in.
QUOTE_COLUMNS = RAW_QUOTE_COLUMNS + ("source_file",)

QUOTES_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("name", StringType()),
        StructField("price", DoubleType()),
        StructField("change_date", StringType()),
        StructField("sales", LongType()),
        StructField("source_file", StringType()),
    ]
)

FACT_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("sku_id", LongType()),
        StructField("category_id", LongType()),
        StructField("price", PRICE_DECIMAL),
        StructField("sales", LongType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

DIM_SCHEMA = StructType(
    [
        StructField("sku_id", LongType()),
        StructField("name", StringType()),
        StructField("category_id", LongType()),
        StructField("category_name", StringType()),
    ]
)
DIM_COLUMNS = tuple(f.name for f in DIM_SCHEMA.fields)

RESULT_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("dimension", StringType()),
        StructField("dimension_id", StringType()),
        StructField("index_type", StringType()),
        StructField("index_value", INDEX_DECIMAL),
        StructField("yoy_pct", PCT_DECIMAL),
        StructField("mom_pct", PCT_DECIMAL),
    ]
)
RESULT_COLUMNS = tuple(f.name for f in RESULT_SCHEMA.fields)

#: Stored history of index results as the report reads them (doubles).
HISTORY_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("dimension", StringType()),
        StructField("dimension_id", StringType()),
        StructField("index_type", StringType()),
        StructField("index_value", DoubleType()),
        StructField("yoy_pct", DoubleType()),
        StructField("mom_pct", DoubleType()),
    ]
)

FILLED_FACT_SCHEMA = StructType(FACT_SCHEMA.fields + [StructField("filled", BooleanType())])

# Labels of the result hierarchy.
OVERALL = "overall"
OVERALL_ID = "ALL"
CATEGORY = "category"
SKU = "sku"
FISHER_YOY = "fisher_yoy"
FISHER_MOM = "fisher_mom"
JEVONS = "jevons"

# Default parameters of the jobs.
#: The five categories of the default category list (the restricted index uses them).
CONFIGURED_CATEGORIES = (1101010001, 1101010002, 1101010003, 1101010004, 1101010005)
#: Largest allowed day-to-day change of the overall year-over-year series, as a fraction;
#: the alert fires above 100 times this many percentage points.
MAX_DAILY_CHANGE = 0.5
#: SKU ids start here; product names count from it.
SKU_ID_OFFSET = 290000000000
#: Prefixes of the synthesized product and category names ("product_", "category").
PRODUCT_NAME_PREFIX = "商品_"
CATEGORY_NAME_PREFIX = "类目"
#: Share of prices corrupted by fault injection.
FAULT_RATE = 0.01
