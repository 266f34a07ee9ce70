"""pricewave: year-over-year price indices over large product catalogues, on Spark.

Raw price quotes are cleaned into a daily panel of prices and sales, each SKU
is matched with itself one calendar year earlier, and Laspeyres, Paasche and
Fisher indices are computed per category and overall; jumps are flagged, and
the stored series are resampled and exported. Everything is expressed with
built-in DataFrame operations so Catalyst plans it and no row reaches Python.

Modules:

* ``functions``  - Column expressions (dates, price rules, index arithmetic, names)
* ``operators``  - DataFrame operators (clean, matching, indices, quality, report, panel, faults)
* ``sources``    - readers and writers of raw quotes and stored tables
* ``plans``      - jobs that validate, write and return stored tables
* ``streaming``  - Structured Streaming ingest and index upkeep
* ``queries``    - one entry point per named query, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
