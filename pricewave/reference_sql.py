"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each constant is a self-contained query over the input tables registered as
views under their names (``quotes``, ``sku_master``, ``category_rates``,
``yoy_history``, ``seller_quotes``). They restate the rules in plain SQL so the Spark queries can
be checked against an independent engine; the tests compare the two.
Randomized queries (fault injection) have no entry.
"""

# Valid raw quotes with their calendar day.
_VALID = """
valid AS (
  SELECT product_id AS sku_id, category_id,
         CASE WHEN length(change_date) = 8 THEN CAST(strptime(change_date, '%Y%m%d') AS DATE)
              ELSE CAST(substr(change_date, 1, 10) AS DATE) END AS date,
         price, sales
  FROM quotes
  WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price) AND price > 0
    AND change_date IS NOT NULL
)"""

# Stored daily facts: geometric-mean price at 4 decimals, summed sales.
_FACT = _VALID + """,
fact AS (
  SELECT date, sku_id, category_id,
         CAST(exp(avg(ln(price))) AS DECIMAL(18,4)) AS price,
         CAST(sum(sales) AS BIGINT) AS sales
  FROM valid GROUP BY date, sku_id, category_id
)"""


def _pairs(fact: str = "fact", months: int = 12) -> str:
    return f""",
pairs AS (
  SELECT c.date, c.sku_id, c.category_id, b.date AS base_date,
         CAST(b.price AS DOUBLE) AS p0, b.sales AS q0, CAST(c.price AS DOUBLE) AS p1, c.sales AS q1
  FROM {fact} c JOIN {fact} b
    ON c.sku_id = b.sku_id AND c.category_id = b.category_id
   AND c.date = CAST(b.date + INTERVAL {months} MONTH AS DATE)
)"""


_COMPS = """,
comps AS (
  SELECT date, category_id, count(*) AS pairs,
         sum(p1 * q0) AS l_num, sum(p0 * q0) AS l_den, sum(p1 * q1) AS p_num, sum(p0 * q1) AS p_den
  FROM pairs GROUP BY date, category_id
),
ov AS (
  SELECT date, sum(pairs) AS pairs, sum(l_num) AS l_num, sum(l_den) AS l_den,
         sum(p_num) AS p_num, sum(p_den) AS p_den
  FROM comps GROUP BY date
),
levels AS (
  SELECT date, 'overall' AS dimension, 'ALL' AS dimension_id, pairs, l_num, l_den, p_num, p_den FROM ov
  UNION ALL
  SELECT date, 'category', CAST(category_id AS VARCHAR), pairs, l_num, l_den, p_num, p_den FROM comps
),
idx AS (
  SELECT *, 100 * sqrt((l_num / NULLIF(l_den, 0)) * (p_num / NULLIF(p_den, 0))) AS index_value FROM levels
)"""


def _stored(index_type: str = "fisher_yoy", change: str = "yoy") -> str:
    pct = "CAST(round(index_value - 100, 4) AS DECIMAL(18,4))"
    zero = "CAST(0 AS DECIMAL(18,4))"
    none = "CAST(NULL AS DECIMAL(18,4))"
    yoy, mom = (pct, zero) if change == "yoy" else (none, pct)
    return f"""
SELECT date, dimension, dimension_id, '{index_type}' AS index_type,
       CAST(round(index_value, 6) AS DECIMAL(18,6)) AS index_value,
       {yoy} AS yoy_pct, {mom} AS mom_pct
FROM idx WHERE index_value IS NOT NULL"""


_YOY_INDEX = "WITH " + _FACT + _pairs() + _COMPS + _stored()

VALID_QUOTES_SQL = "WITH " + _VALID + "\nSELECT sku_id, category_id, date, price, sales FROM valid"

REJECTED_QUOTES_SQL = """
SELECT product_id, category_id, name, price, change_date, sales, source_file,
       CASE WHEN price IS NULL THEN 'null_price'
            WHEN isnan(price) THEN 'nan_price'
            WHEN isinf(price) THEN 'infinite_price'
            WHEN price <= 0 THEN 'non_positive_price'
            WHEN change_date IS NULL THEN 'null_date' END AS reason
FROM quotes
WHERE price IS NULL OR isnan(price) OR isinf(price) OR price <= 0 OR change_date IS NULL
"""

CLEAN_QUOTES_SQL = "WITH " + _VALID + """
SELECT date, sku_id, category_id, exp(avg(ln(price))) AS price, CAST(sum(sales) AS BIGINT) AS sales
FROM valid GROUP BY date, sku_id, category_id"""

INGEST_QUOTES_SQL = "WITH " + _FACT + "\nSELECT date, sku_id, category_id, price, sales FROM fact"

JEVONS_MEAN_SQL = """
WITH d AS (
  SELECT category_id,
         CASE WHEN length(change_date) = 8 THEN CAST(strptime(change_date, '%Y%m%d') AS DATE)
              ELSE CAST(substr(change_date, 1, 10) AS DATE) END AS date,
         CASE WHEN price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price) AND price > 0
              THEN price END AS p
  FROM quotes WHERE change_date IS NOT NULL
)
SELECT category_id, date, exp(avg(ln(p))) AS jevons, count(p) AS quotes
FROM d GROUP BY category_id, date"""

DUPLICATE_QUOTES_SQL = """
SELECT product_id, category_id, name, price, change_date, sales, source_file, count(*) AS copies
FROM quotes
GROUP BY product_id, category_id, name, price, change_date, sales, source_file
HAVING count(*) >= 2"""

LATE_QUOTES_SQL = """
WITH d AS (
  SELECT product_id, category_id, source_file,
         CASE WHEN length(change_date) = 8 THEN CAST(strptime(change_date, '%Y%m%d') AS DATE)
              ELSE CAST(substr(change_date, 1, 10) AS DATE) END AS date
  FROM quotes WHERE change_date IS NOT NULL
), m AS (
  SELECT *, CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER) * 12
          + CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER)
          - (year(date) * 12 + month(date)) AS months_late
  FROM d
)
SELECT product_id, category_id, date, source_file, CAST(months_late AS INTEGER) AS months_late
FROM m WHERE months_late >= 1"""

INGEST_AUDIT_SQL = """
WITH q AS (
  SELECT source_file, product_id, category_id, change_date,
         (price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price) AND price > 0) AS ok,
         CASE WHEN length(change_date) = 8 THEN CAST(strptime(change_date, '%Y%m%d') AS DATE)
              ELSE CAST(substr(change_date, 1, 10) AS DATE) END AS day
  FROM quotes
), c AS (
  SELECT source_file, count(*) AS raw_rows,
         count(*) FILTER (WHERE NOT coalesce(ok, false)) AS bad_price_rows,
         count(*) FILTER (WHERE coalesce(ok, false) AND change_date IS NULL) AS null_date_rows
  FROM q GROUP BY source_file
), k AS (
  SELECT source_file, count(*) AS fact_keys FROM (
    SELECT DISTINCT source_file, product_id, category_id, day FROM q
    WHERE coalesce(ok, false) AND change_date IS NOT NULL) GROUP BY source_file
)
SELECT c.source_file, raw_rows, bad_price_rows, null_date_rows,
       raw_rows - bad_price_rows - null_date_rows AS valid_rows, coalesce(fact_keys, 0) AS fact_keys
FROM c LEFT JOIN k USING (source_file)"""

RAW_FILE_COUNT_SQL = "SELECT count(DISTINCT source_file) AS files, count(*) AS rows FROM quotes"

WRITE_RAW_MONTHLY_CSV_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS month, count(*) AS rows
FROM quotes GROUP BY 1"""

FACT_MONTH_SUMMARY_SQL = "WITH " + _FACT + """
SELECT strftime(date, '%Y%m') AS month, count(*) AS rows, count(DISTINCT sku_id) AS skus,
       count(DISTINCT date) AS days, CAST(sum(sales) AS BIGINT) AS sales
FROM fact GROUP BY 1"""

PRODUCT_CATEGORIES_SQL = "WITH " + _FACT + """
SELECT sku_id, '商品_' || CAST(sku_id - 290000000000 AS VARCHAR) AS name, category_id,
       '类目' || CAST(category_id AS VARCHAR) AS category_name
FROM (SELECT DISTINCT sku_id, category_id FROM fact)"""

BUILD_PRODUCT_DIM_SQL = "WITH " + _FACT + """,
latest AS (
  SELECT sku_id, category_id,
         row_number() OVER (PARTITION BY sku_id ORDER BY date DESC, category_id DESC) AS rn
  FROM fact
)
SELECT sku_id, '商品_' || CAST(sku_id - 290000000000 AS VARCHAR) AS name, category_id,
       '类目' || CAST(category_id AS VARCHAR) AS category_name
FROM latest WHERE rn = 1"""

SKU_CATEGORY_CHANGES_SQL = "WITH " + _FACT + """,
spans AS (
  SELECT sku_id, category_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days
  FROM fact GROUP BY sku_id, category_id
)
SELECT * FROM spans
WHERE sku_id IN (SELECT sku_id FROM spans GROUP BY sku_id HAVING count(*) >= 2)"""

FORWARD_FILL_SQL = "WITH " + _FACT + """,
spans AS (
  SELECT *, lead(date) OVER (PARTITION BY sku_id, category_id ORDER BY date) AS next_date FROM fact
)
SELECT CAST(d.day AS DATE) AS date, sku_id, category_id, price,
       CASE WHEN CAST(d.day AS DATE) = spans.date THEN sales ELSE 0 END AS sales,
       CAST(d.day AS DATE) <> spans.date AS filled
FROM spans, LATERAL (
  SELECT unnest(generate_series(spans.date, coalesce(CAST(spans.next_date - INTERVAL 1 DAY AS DATE), spans.date),
                                INTERVAL 1 DAY)) AS day) d"""

YOY_PAIRS_SQL = "WITH " + _FACT + _pairs() + "\nSELECT * FROM pairs"

YOY_PAIRS_ANY_CATEGORY_SQL = "WITH " + _FACT + """
SELECT c.date, c.sku_id, c.category_id, b.date AS base_date, b.category_id AS base_category_id,
       CAST(b.price AS DOUBLE) AS p0, b.sales AS q0, CAST(c.price AS DOUBLE) AS p1, c.sales AS q1
FROM fact c JOIN fact b ON c.sku_id = b.sku_id AND c.date = CAST(b.date + INTERVAL 12 MONTH AS DATE)"""

FISHER_COMPONENTS_SQL = "WITH " + _FACT + _pairs() + _COMPS + "\nSELECT * FROM comps"

CATEGORY_YOY_SQL = "WITH " + _FACT + _pairs() + _COMPS + """
SELECT date, CAST(dimension_id AS BIGINT) AS category_id, index_value, index_value - 100 AS yoy_pct
FROM idx WHERE dimension = 'category' AND index_value IS NOT NULL"""

OVERALL_YOY_SQL = "WITH " + _FACT + _pairs() + _COMPS + """
SELECT date, index_value, index_value - 100 AS yoy_pct
FROM idx WHERE dimension = 'overall' AND index_value IS NOT NULL"""

INDEX_FORMULAS_SQL = "WITH " + _FACT + _pairs() + _COMPS + """,
r AS (
  SELECT date, dimension, dimension_id, 100 * l_num / NULLIF(l_den, 0) AS laspeyres,
         100 * p_num / NULLIF(p_den, 0) AS paasche FROM levels
)
SELECT *, sqrt(laspeyres * paasche) AS fisher FROM r WHERE laspeyres IS NOT NULL OR paasche IS NOT NULL"""

UNDEFINED_INDEX_ROWS_SQL = "WITH " + _FACT + _pairs() + _COMPS + """
SELECT date, dimension, dimension_id, pairs, l_den, p_den FROM levels WHERE l_den = 0 OR p_den = 0"""

_PANEL = """,
panel_pairs AS (
  SELECT c.date, CAST(b.price AS DOUBLE) AS p0, b.sales AS q0, CAST(c.price AS DOUBLE) AS p1, c.sales AS q1
  FROM fact c JOIN fact b ON c.sku_id = b.sku_id AND c.date = CAST(b.date + INTERVAL 12 MONTH AS DATE)
),
panel AS (
  SELECT date, 100 * sqrt((sum(p1 * q0) / NULLIF(sum(p0 * q0), 0)) * (sum(p1 * q1) / NULLIF(sum(p0 * q1), 0)))
         AS index_value
  FROM panel_pairs GROUP BY date
)"""

PANEL_YOY_SQL = "WITH " + _FACT + _PANEL + "\nSELECT date, index_value, index_value - 100 AS yoy_pct FROM panel"

CATEGORY_MOVE_GAP_SQL = "WITH " + _FACT + _pairs() + _COMPS + _PANEL + """,
cat AS (SELECT date, index_value FROM idx WHERE dimension = 'overall' AND index_value IS NOT NULL),
j AS (
  SELECT coalesce(cat.date, panel.date) AS date, cat.index_value AS category_index,
         panel.index_value AS panel_index
  FROM cat FULL OUTER JOIN panel ON cat.date = panel.date
)
SELECT date, category_index, panel_index, panel_index - category_index AS gap FROM j
WHERE (category_index IS NULL) <> (panel_index IS NULL)
   OR abs(panel_index - category_index) > 1e-9 * greatest(abs(category_index), abs(panel_index))"""

SKU_YOY_SQL = "WITH " + _FACT + _pairs() + """,
s AS (
  SELECT date, sku_id, category_id,
         100 * sqrt((sum(p1 * q0) / NULLIF(sum(p0 * q0), 0)) * (sum(p1 * q1) / NULLIF(sum(p0 * q1), 0)))
         AS index_value
  FROM pairs GROUP BY date, sku_id, category_id
)
SELECT date, 'sku' AS dimension, CAST(sku_id AS VARCHAR) AS dimension_id, category_id,
       'fisher_yoy' AS index_type, CAST(round(index_value, 6) AS DECIMAL(18,6)) AS index_value,
       CAST(round(index_value - 100, 4) AS DECIMAL(18,4)) AS yoy_pct, CAST(0 AS DECIMAL(18,4)) AS mom_pct
FROM s WHERE index_value IS NOT NULL"""

SKU_EXPORT_SQL = f"""
SELECT category_id, strftime(date, '%Y%m') AS month, count(*) AS rows, count(DISTINCT dimension_id) AS skus,
       min(date) AS first_date, max(date) AS last_date
FROM ({SKU_YOY_SQL}) GROUP BY ALL"""

JEVONS_YOY_SQL = "WITH " + _FACT + _pairs() + """,
levels AS (
  SELECT date, 'overall' AS dimension, 'ALL' AS dimension_id, avg(ln(p1 / p0)) AS m FROM pairs GROUP BY date
  UNION ALL
  SELECT date, 'category', CAST(category_id AS VARCHAR), avg(ln(p1 / p0)) FROM pairs GROUP BY date, category_id
),
idx AS (SELECT date, dimension, dimension_id, 100 * exp(m) AS index_value FROM levels)""" + _stored("jevons")

FISHER_MOM_SQL = "WITH " + _FACT + _pairs(months=1) + _COMPS + _stored("fisher_mom", "mom")

COMPUTE_YOY_INDEX_SQL = _YOY_INDEX

INDEX_RESULT_LISTED_CATEGORIES_SQL = (
    "WITH "
    + _FACT.replace(
        "FROM valid GROUP BY date, sku_id, category_id",
        "FROM valid WHERE category_id IN (1101010001, 1101010002, 1101010003, 1101010004, 1101010005)\n"
        "  GROUP BY date, sku_id, category_id",
    )
    + _pairs()
    + _COMPS
    + _stored()
)

FILLED_YOY_INDEX_SQL = "WITH " + _FACT + """,
spans AS (
  SELECT *, lead(date) OVER (PARTITION BY sku_id, category_id ORDER BY date) AS next_date FROM fact
),
filled AS (
  SELECT CAST(d.day AS DATE) AS date, sku_id, category_id, price,
         CASE WHEN CAST(d.day AS DATE) = spans.date THEN sales ELSE 0 END AS sales
  FROM spans, LATERAL (
    SELECT unnest(generate_series(spans.date,
                  coalesce(CAST(spans.next_date - INTERVAL 1 DAY AS DATE), spans.date), INTERVAL 1 DAY)) AS day) d
)""" + _pairs("filled") + _COMPS + _stored()

_OVERALL_SERIES = """,
series AS (
  SELECT date, 100 * sqrt((l_num / NULLIF(l_den, 0)) * (p_num / NULLIF(p_den, 0))) - 100 AS yoy_pct FROM ov
),
ch AS (
  SELECT date, lag(date) OVER (ORDER BY date) AS prev_date, yoy_pct,
         lag(yoy_pct) OVER (ORDER BY date) AS prev_yoy_pct
  FROM series
)"""

JUMP_ALERTS_SQL = "WITH " + _FACT + _pairs() + _COMPS + _OVERALL_SERIES + """
SELECT date, prev_date, yoy_pct, prev_yoy_pct, yoy_pct - prev_yoy_pct AS delta
FROM ch WHERE abs(yoy_pct - prev_yoy_pct) > 50"""

MAX_JUMP_SQL = "WITH " + _FACT + _pairs() + _COMPS + _OVERALL_SERIES + """
SELECT max(abs(yoy_pct - prev_yoy_pct)) AS max_jump,
       coalesce(max(abs(yoy_pct - prev_yoy_pct)) > 50, false) AS alert
FROM ch"""

YOY_DAILY_CHANGE_SQL = "WITH " + _FACT + _pairs() + _COMPS + """,
stored AS (""" + _stored() + """),
s AS (
  SELECT date, dimension, dimension_id, CAST(yoy_pct AS DOUBLE) AS yoy_pct,
         lag(date) OVER (PARTITION BY dimension, dimension_id ORDER BY date) AS prev_date,
         lag(CAST(yoy_pct AS DOUBLE)) OVER (PARTITION BY dimension, dimension_id ORDER BY date) AS prev
  FROM stored
)
SELECT date, dimension, dimension_id, yoy_pct, prev_date, yoy_pct - prev AS delta FROM s"""

INDEX_FOR_WINDOW_SQL = (
    "SELECT * FROM (" + _YOY_INDEX + ") WHERE date BETWEEN DATE '2029-02-01' AND DATE '2029-02-28'"
)

_GROWTH = """
WITH rates AS (
  SELECT DISTINCT category_id, rate_date AS date, annual_rate FROM category_rates
  WHERE rate_date BETWEEN DATE '2025-05-01' AND DATE '2028-05-31'
),
f AS (
  SELECT category_id, date,
         CASE WHEN annual_rate IS NULL THEN 1.0
              ELSE 1.0 + least(greatest(annual_rate, 0.0), 0.02) / 365.0 END AS factor
  FROM rates
),
g AS (
  SELECT category_id, date,
         product(factor) OVER (PARTITION BY category_id ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth
  FROM f
),
prices AS (
  SELECT s.sku_id, s.category_id, g.date, round(s.list_price * g.growth, 4) AS price
  FROM sku_master s JOIN g ON s.category_id = g.category_id
  WHERE s.list_price IS NOT NULL AND NOT isnan(s.list_price) AND s.list_price > 0
)"""

PROJECT_PRICES_SQL = _GROWTH + "\nSELECT sku_id, category_id, date, price FROM prices"

PROJECTED_INDEX_SQL = _GROWTH + """,
fact AS (
  SELECT p.date, p.sku_id, p.category_id, p.price, s.base_sales AS sales
  FROM prices p JOIN sku_master s ON p.sku_id = s.sku_id
)""" + _pairs() + _COMPS + """
SELECT date, dimension, dimension_id, index_value, index_value - 100 AS yoy_pct
FROM idx WHERE index_value IS NOT NULL"""

REFRESH_ALL_SQL = "WITH " + _FACT + _pairs() + _COMPS + """,
stored AS (""" + _stored() + """)
SELECT 'fact_price_daily' AS table_name, count(*) AS rows FROM fact
UNION ALL SELECT 'dim_product', count(DISTINCT sku_id) FROM fact
UNION ALL SELECT 'index_result', count(*) FROM stored"""

QUOTES_TO_CHART_SQL = "WITH " + _FACT + _pairs() + _COMPS + """,
stored AS (""" + _stored() + """)
SELECT CASE WHEN dimension = 'overall' THEN 'Overall' ELSE 'Cat ' || dimension_id END AS label,
       date AS bucket, CAST(yoy_pct AS DOUBLE) AS yoy_pct
FROM stored ORDER BY label, bucket"""


def _resample(bucket: str) -> str:
    return f"""
SELECT dimension, dimension_id, {bucket} AS bucket, avg(yoy_pct) AS yoy_pct
FROM yoy_history
WHERE index_type = 'fisher_yoy' AND yoy_pct IS NOT NULL AND NOT isnan(yoy_pct)
GROUP BY dimension, dimension_id, {bucket}"""


RESAMPLE_DAILY_SQL = _resample("date")
RESAMPLE_WEEKLY_SQL = _resample("CAST(date_trunc('week', date) AS DATE)")
RESAMPLE_MONTHLY_SQL = _resample("CAST(date_trunc('month', date) AS DATE)")


def _chart(resampled: str) -> str:
    return f"""
SELECT CASE WHEN dimension = 'overall' THEN 'Overall' ELSE 'Cat ' || dimension_id END AS label,
       bucket, yoy_pct
FROM ({resampled}) r WHERE dimension IN ('overall', 'category') ORDER BY label, bucket"""


CHART_SERIES_SQL = _chart(RESAMPLE_WEEKLY_SQL)
REPORT_YOY_SQL = _chart(RESAMPLE_DAILY_SQL)

EXPORT_INDEX_CSV_SQL = """
SELECT date, dimension, dimension_id, CASE WHEN isnan(yoy_pct) THEN NULL ELSE yoy_pct END AS yoy_pct
FROM yoy_history"""

DEDUPE_INDEX_HISTORY_SQL = """
WITH d AS (
  SELECT date, dimension, dimension_id, index_type, index_value, yoy_pct, mom_pct, count(*) AS copies
  FROM yoy_history
  GROUP BY date, dimension, dimension_id, index_type, index_value, yoy_pct, mom_pct
)
SELECT *, count(*) OVER (PARTITION BY date, dimension, dimension_id, index_type) > 1 AS conflict FROM d"""

INDEX_SERIES_GAPS_SQL = """
WITH d AS (SELECT DISTINCT dimension, dimension_id, index_type, date FROM yoy_history),
l AS (
  SELECT *, lag(date) OVER (PARTITION BY dimension, dimension_id, index_type ORDER BY date) AS prev FROM d
)
SELECT dimension, dimension_id, index_type, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(date - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(date - prev - 1 AS INTEGER) AS days
FROM l WHERE date - prev > 1"""

_STEPS = "WITH " + _FACT + """,
steps AS (
  SELECT date, sku_id, category_id,
         lag(date) OVER (PARTITION BY sku_id, category_id ORDER BY date) AS prev_date,
         lag(CAST(price AS DOUBLE)) OVER (PARTITION BY sku_id, category_id ORDER BY date) AS prev_price,
         CAST(price AS DOUBLE) AS price
  FROM fact
),
ratios AS (SELECT *, price / prev_price AS ratio FROM steps)"""

SKU_PRICE_JUMPS_SQL = _STEPS + """
SELECT date, sku_id, category_id, prev_date, prev_price, price, ratio FROM ratios
WHERE ratio >= 5.0 OR ratio <= 0.2"""

DAILY_JUMP_SHARE_SQL = _STEPS + """
SELECT date, count(*) AS compared, count(*) FILTER (WHERE ratio >= 5.0 OR ratio <= 0.2) AS jumps,
       (count(*) FILTER (WHERE ratio >= 5.0 OR ratio <= 0.2)) / count(*) AS share
FROM ratios WHERE ratio IS NOT NULL GROUP BY date"""

CATEGORY_CONTRIBUTIONS_SQL = "WITH " + _FACT + _pairs() + _COMPS + """,
q AS (
  SELECT date, l_num AS b, l_den AS a, p_num AS d, p_den AS c,
         sqrt((p_den / NULLIF(l_den, 0)) * (p_num / NULLIF(l_num, 0))) AS qf
  FROM ov
)
SELECT comps.date, comps.category_id,
       100 * ((comps.l_num - comps.l_den) + (comps.p_num - comps.p_den) / qf) / (a + c / qf) AS contribution,
       100 * sqrt((b / a) * (d / c)) - 100 AS overall_yoy_pct
FROM comps JOIN q ON comps.date = q.date
WHERE qf IS NOT NULL AND qf > 0"""

CATEGORY_CONTRIBUTIONS_MONTHLY_SQL = """
WITH daily AS (""" + CATEGORY_CONTRIBUTIONS_SQL + """),
m AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS bucket FROM daily),
o AS (
  SELECT bucket, count(*) AS days, avg(overall_yoy_pct) AS overall_yoy_pct
  FROM (SELECT DISTINCT bucket, date, overall_yoy_pct FROM m) GROUP BY bucket
)
SELECT m.bucket, m.category_id, sum(m.contribution) / any_value(o.days) AS contribution,
       any_value(o.overall_yoy_pct) AS overall_yoy_pct, any_value(o.days) AS days
FROM m JOIN o ON m.bucket = o.bucket
GROUP BY m.bucket, m.category_id"""

INDEX_DRIVERS_SQL = "WITH " + _FACT + _pairs() + """,
own AS (
  SELECT date, sku_id, sum(CAST(p1 AS DECIMAL(18,4)) * q0) AS l_num, sum(CAST(p0 AS DECIMAL(18,4)) * q0) AS l_den,
         sum(CAST(p1 AS DECIMAL(18,4)) * q1) AS p_num, sum(CAST(p0 AS DECIMAL(18,4)) * q1) AS p_den
  FROM pairs GROUP BY date, sku_id
),
day AS (SELECT date, sum(l_num) AS a, sum(l_den) AS b, sum(p_num) AS c, sum(p_den) AS d FROM own GROUP BY date),
pull AS (
  SELECT date, sku_id, CAST(round(
           100 * sqrt(CAST(a AS DOUBLE) / NULLIF(b, 0) * (CAST(c AS DOUBLE) / NULLIF(d, 0)))
         - 100 * sqrt(CAST(a - l_num AS DOUBLE) / NULLIF(b - l_den, 0) * (CAST(c - p_num AS DOUBLE) / NULLIF(d - p_den, 0))), 6) AS DECIMAL(18,6)) AS influence
  FROM own JOIN day USING (date)
)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY abs(influence) DESC, sku_id) AS INTEGER) AS rank, sku_id, influence
FROM pull WHERE influence IS NOT NULL
QUALIFY rank <= 10"""

PRICE_LEVEL_MONTHLY_SQL = "WITH " + _FACT + """,
item AS (
  SELECT sku_id, category_id, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(sum(sales) AS DOUBLE) AS q, sum(CAST(price AS DOUBLE) * sales) / NULLIF(sum(sales), 0) AS p
  FROM fact GROUP BY ALL HAVING sum(sales) > 0 AND sum(price * sales) > 0
),
member AS (
  SELECT *, 'overall' AS dimension, 'ALL' AS dimension_id FROM item
  UNION ALL SELECT *, 'category', CAST(category_id AS VARCHAR) FROM item
),
f AS (
  SELECT a.dimension, a.dimension_id, a.month AS a, b.month AS b,
         sqrt(sum(b.p * a.q) / sum(a.p * a.q) * (sum(b.p * b.q) / sum(a.p * b.q))) AS f
  FROM member a JOIN member b USING (dimension, dimension_id, sku_id, category_id) GROUP BY ALL
),
start AS (SELECT dimension, dimension_id, min(month) AS first FROM member GROUP BY ALL),
way AS (SELECT f.dimension, f.dimension_id, f.b AS via, f.f FROM f JOIN start s ON f.dimension = s.dimension AND f.dimension_id = s.dimension_id AND f.a = s.first)
SELECT f.b AS month, f.dimension, f.dimension_id, 100 * exp(avg(ln(way.f * f.f))) AS index_value, CAST(count(way.f) AS INTEGER) AS links
FROM f LEFT JOIN way ON f.dimension = way.dimension AND f.dimension_id = way.dimension_id AND f.a = way.via
GROUP BY f.b, f.dimension, f.dimension_id"""

INDEX_STANDARD_ERROR_SQL = "WITH " + _FACT + _pairs() + """,
own AS (
  SELECT date, dimension_id, sku_id, sum(CAST(p1 AS DECIMAL(18,4)) * q0) AS a, sum(CAST(p0 AS DECIMAL(18,4)) * q0) AS b,
         sum(CAST(p1 AS DECIMAL(18,4)) * q1) AS c, sum(CAST(p0 AS DECIMAL(18,4)) * q1) AS d
  FROM (SELECT *, unnest(['ALL', CAST(category_id AS VARCHAR)]) AS dimension_id FROM pairs) GROUP BY ALL
),
series AS (SELECT date, dimension_id, sum(a) AS a, sum(b) AS b, sum(c) AS c, sum(d) AS d, count(*) AS skus FROM own GROUP BY ALL),
one_out AS (
  SELECT s.*, 100 * sqrt(CAST(s.a AS DOUBLE) / NULLIF(s.b, 0) * (CAST(s.c AS DOUBLE) / NULLIF(s.d, 0))) AS i,
         100 * sqrt(CAST(s.a - o.a AS DOUBLE) / NULLIF(s.b - o.b, 0) * (CAST(s.c - o.c AS DOUBLE) / NULLIF(s.d - o.d, 0))) AS without
  FROM series s JOIN own o USING (date, dimension_id)
)
SELECT date, CASE dimension_id WHEN 'ALL' THEN 'overall' ELSE 'category' END AS dimension, dimension_id,
       CAST(round(any_value(i), 6) AS DECIMAL(18,6)) AS index_value, skus,
       CASE WHEN skus > 1 AND count(without) = skus
            THEN CAST(round(sqrt((skus - 1) * var_pop(without)), 4) AS DECIMAL(18,4)) END AS standard_error
FROM one_out WHERE i IS NOT NULL GROUP BY date, dimension_id, skus"""

PRICE_CHANGE_DISTRIBUTION_SQL = "WITH " + _FACT + _pairs() + """,
member AS (
  SELECT date, unnest(['ALL', CAST(category_id AS VARCHAR)]) AS dimension_id, 100 * p1 / p0 AS change, CAST(p0 AS DECIMAL(18,4)) * q0 AS value, p1, p0
  FROM pairs WHERE p0 > 0 AND q0 > 0
),
placed AS (
  SELECT *, sum(value) OVER (PARTITION BY date, dimension_id ORDER BY change) AS held, sum(value) OVER (PARTITION BY date, dimension_id) AS total
  FROM member
)
SELECT date, CASE dimension_id WHEN 'ALL' THEN 'overall' ELSE 'category' END AS dimension, dimension_id, count(*) AS pairs,
       min(change) FILTER (100 * held >= 10 * total) AS p10, min(change) FILTER (100 * held >= 25 * total) AS p25,
       min(change) FILTER (100 * held >= 50 * total) AS p50, min(change) FILTER (100 * held >= 75 * total) AS p75,
       min(change) FILTER (100 * held >= 90 * total) AS p90,
       CAST(coalesce(sum(value) FILTER (p1 > p0), 0) AS DOUBLE) / CAST(sum(value) AS DOUBLE) AS rising,
       CAST(coalesce(sum(value) FILTER (p1 < p0), 0) AS DOUBLE) / CAST(sum(value) AS DOUBLE) AS falling
FROM placed GROUP BY date, dimension_id"""

RELAUNCH_YOY_INDEX_SQL = """
WITH RECURSIVE titled AS (
  SELECT sku_id, category_id, trim(regexp_replace(upper(name), '[\\s\\p{Z}]+', ' ', 'g')) AS title, listed_on, delisted_on
  FROM sku_master WHERE delisted_on IS NULL OR delisted_on >= listed_on
),
link AS (
  SELECT a.sku_id AS former_id, b.sku_id
  FROM titled a JOIN titled b ON a.category_id = b.category_id AND a.title = b.title AND a.title <> ''
   AND b.listed_on - a.delisted_on BETWEEN 1 AND 60
  QUALIFY count(*) OVER (PARTITION BY a.sku_id) = 1 AND count(*) OVER (PARTITION BY b.sku_id) = 1
),
chain AS (
  SELECT former_id AS first_id, sku_id FROM link WHERE former_id NOT IN (SELECT sku_id FROM link)
  UNION ALL SELECT chain.first_id, link.sku_id FROM chain JOIN link ON link.former_id = chain.sku_id
),""" + _VALID + """,
fact AS (
  SELECT date, coalesce(first_id, sku_id) AS sku_id, category_id, CAST(exp(avg(ln(price))) AS DECIMAL(18,4)) AS price, CAST(sum(sales) AS BIGINT) AS sales
  FROM valid LEFT JOIN chain USING (sku_id) GROUP BY ALL
)""" + _pairs() + _COMPS + _stored()

SELLER_SHIFT_SQL = "WITH " + _VALID.replace("SELECT product_id", "SELECT seller_id, product_id").replace("FROM quotes", "FROM seller_quotes") + """,
sold AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month, unnest(['ALL', CAST(category_id AS VARCHAR)]) AS dimension_id FROM valid WHERE sales > 0),
item AS (
  SELECT dimension_id, month, -1 AS seller_id, sku_id, category_id, sum(sales) AS q, sum(price * sales) / sum(sales) AS p FROM sold GROUP BY ALL
  UNION ALL
  SELECT dimension_id, month, seller_id, sku_id, category_id, sum(sales), sum(price * sales) / sum(sales) FROM sold GROUP BY ALL
),
idx AS (
  SELECT c.month, c.dimension_id, c.seller_id = -1 AS paid, 100 * sqrt(sum(c.p * b.q) / sum(b.p * b.q) * (sum(c.p * c.q) / sum(b.p * c.q))) AS i
  FROM item c JOIN item b ON c.dimension_id = b.dimension_id AND c.seller_id = b.seller_id AND c.sku_id = b.sku_id
   AND c.category_id = b.category_id AND c.month = b.month + INTERVAL 12 MONTH
  GROUP BY ALL
)
SELECT p.month, CASE p.dimension_id WHEN 'ALL' THEN 'overall' ELSE 'category' END AS dimension, p.dimension_id,
       p.i AS paid_index, s.i AS same_seller_index, p.i / s.i AS shift
FROM idx p LEFT JOIN idx s ON p.month = s.month AND p.dimension_id = s.dimension_id AND NOT s.paid
WHERE p.paid"""

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "index_standard_error": INDEX_STANDARD_ERROR_SQL,
    "price_change_distribution": PRICE_CHANGE_DISTRIBUTION_SQL,
    "relaunch_yoy_index": RELAUNCH_YOY_INDEX_SQL,
    "seller_shift": SELLER_SHIFT_SQL,
    "sku_export": SKU_EXPORT_SQL,
    "valid_quotes": VALID_QUOTES_SQL,
    "rejected_quotes": REJECTED_QUOTES_SQL,
    "clean_quotes": CLEAN_QUOTES_SQL,
    "jevons_mean": JEVONS_MEAN_SQL,
    "duplicate_quotes": DUPLICATE_QUOTES_SQL,
    "late_quotes": LATE_QUOTES_SQL,
    "ingest_audit": INGEST_AUDIT_SQL,
    "raw_file_count": RAW_FILE_COUNT_SQL,
    "write_raw_monthly_csv": WRITE_RAW_MONTHLY_CSV_SQL,
    "fact_month_summary": FACT_MONTH_SUMMARY_SQL,
    "product_categories": PRODUCT_CATEGORIES_SQL,
    "build_product_dim": BUILD_PRODUCT_DIM_SQL,
    "sku_category_changes": SKU_CATEGORY_CHANGES_SQL,
    "forward_fill": FORWARD_FILL_SQL,
    "yoy_pairs": YOY_PAIRS_SQL,
    "yoy_pairs_any_category": YOY_PAIRS_ANY_CATEGORY_SQL,
    "fisher_components": FISHER_COMPONENTS_SQL,
    "category_yoy": CATEGORY_YOY_SQL,
    "overall_yoy": OVERALL_YOY_SQL,
    "index_formulas": INDEX_FORMULAS_SQL,
    "undefined_index_rows": UNDEFINED_INDEX_ROWS_SQL,
    "panel_yoy": PANEL_YOY_SQL,
    "category_move_gap": CATEGORY_MOVE_GAP_SQL,
    "sku_yoy": SKU_YOY_SQL,
    "jevons_yoy": JEVONS_YOY_SQL,
    "fisher_mom": FISHER_MOM_SQL,
    "index_result_listed_categories": INDEX_RESULT_LISTED_CATEGORIES_SQL,
    "filled_yoy_index": FILLED_YOY_INDEX_SQL,
    "jump_alerts": JUMP_ALERTS_SQL,
    "max_jump": MAX_JUMP_SQL,
    "yoy_daily_change": YOY_DAILY_CHANGE_SQL,
    "index_for_window": INDEX_FOR_WINDOW_SQL,
    "project_prices": PROJECT_PRICES_SQL,
    "projected_index": PROJECTED_INDEX_SQL,
    "refresh_all": REFRESH_ALL_SQL,
    "resample_daily": RESAMPLE_DAILY_SQL,
    "resample_weekly": RESAMPLE_WEEKLY_SQL,
    "resample_monthly": RESAMPLE_MONTHLY_SQL,
    "chart_series": CHART_SERIES_SQL,
    "report_yoy": REPORT_YOY_SQL,
    "export_index_csv": EXPORT_INDEX_CSV_SQL,
    "dedupe_index_history": DEDUPE_INDEX_HISTORY_SQL,
    "index_series_gaps": INDEX_SERIES_GAPS_SQL,
    "sku_price_jumps": SKU_PRICE_JUMPS_SQL,
    "daily_jump_share": DAILY_JUMP_SHARE_SQL,
    "category_contributions": CATEGORY_CONTRIBUTIONS_SQL,
    "category_contributions_monthly": CATEGORY_CONTRIBUTIONS_MONTHLY_SQL,
    "index_drivers": INDEX_DRIVERS_SQL,
    "price_level_monthly": PRICE_LEVEL_MONTHLY_SQL,
}
