"""Reference SQL (DuckDB dialect) for the panel and inspection jobs, used as test oracles.

The dense panels are written as a plain cross product of days, stores and catalog items with a
left join to the winning sales rows, which checks the series-array construction in Spark.
"""

from demandcast.plans.moving_average_sql import holdout_cte

CLEAN_SALES_SQL = """
SELECT id, date, store_nbr, item_nbr,
       CASE WHEN unit_sales < 0 THEN 0.0 ELSE unit_sales END AS unit_sales,
       ln(1 + CASE WHEN unit_sales < 0 THEN 0.0 ELSE unit_sales END) AS log_sales
FROM store_sales"""

BUILD_PANEL_SQL = """
WITH s AS (SELECT * FROM store_sales WHERE date BETWEEN DATE '2017-05-01' AND DATE '2017-07-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY date, store_nbr, item_nbr ORDER BY id DESC) AS rn FROM s),
days AS (SELECT CAST(unnest(generate_series(DATE '2017-05-01', DATE '2017-07-31', INTERVAL 1 DAY)) AS DATE) AS date),
st AS (SELECT DISTINCT store_nbr FROM s),
g AS (
  SELECT d.date, st.store_nbr, p.item_nbr, greatest(coalesce(r.unit_sales, 0), 0) AS unit_sales
  FROM days d CROSS JOIN st CROSS JOIN products p
  LEFT JOIN r ON r.rn = 1 AND r.date = d.date AND r.store_nbr = st.store_nbr AND r.item_nbr = p.item_nbr)
SELECT date, store_nbr, item_nbr, unit_sales, ln(1 + unit_sales) AS log_sales FROM g"""

HOLDOUT_ACTUALS_SQL = f"WITH {holdout_cte('h', '2017-08-01', '2017-08-15')} SELECT * FROM h"

SERIES_HISTORY_SQL = """
SELECT date, store_nbr, item_nbr, unit_sales FROM store_sales WHERE store_nbr = 44 AND item_nbr = 3998374"""

PANEL_DOMAINS_SQL = """
WITH periods AS (
  SELECT 'train' AS period, DATE '2017-05-01' AS lo, DATE '2017-07-31' AS hi
  UNION ALL SELECT 'holdout', DATE '2017-08-01', DATE '2017-08-15'),
c AS (SELECT count(*) AS n_catalog_items FROM products)
SELECT p.period,
       CAST(count(DISTINCT s.date) AS BIGINT) AS n_dates,
       CAST(count(DISTINCT s.store_nbr) AS BIGINT) AS n_stores,
       CAST(count(DISTINCT s.item_nbr) AS BIGINT) AS n_items,
       CAST(any_value(c.n_catalog_items) AS BIGINT) AS n_catalog_items,
       CAST((any_value(p.hi) - any_value(p.lo) + 1) * count(DISTINCT s.store_nbr) * any_value(c.n_catalog_items) AS BIGINT) AS grid_rows
FROM periods p CROSS JOIN c LEFT JOIN store_sales s ON s.date BETWEEN p.lo AND p.hi
GROUP BY p.period"""

MISSING_SALES_DAYS_SQL = """
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM store_sales),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, CAST(isodow(date) - 1 AS INTEGER) AS weekday FROM cal
WHERE date NOT IN (SELECT DISTINCT date FROM store_sales)"""

UNSOLD_CATALOG_ITEMS_SQL = """
SELECT p.item_nbr, p.family, p.perishable,
       CAST((SELECT count(*) FROM forecast_requests q WHERE q.item_nbr = p.item_nbr) AS BIGINT) AS n_requests
FROM products p WHERE p.item_nbr NOT IN (SELECT DISTINCT item_nbr FROM store_sales)"""

COLD_START_REQUESTS_SQL = """
WITH series AS (SELECT DISTINCT store_nbr, item_nbr FROM store_sales WHERE date <= DATE '2017-08-15'),
items AS (SELECT DISTINCT item_nbr FROM store_sales)
SELECT q.store_nbr, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE s.item_nbr IS NULL) AS BIGINT) AS n_no_series,
       CAST(count(*) FILTER (WHERE i.item_nbr IS NULL) AS BIGINT) AS n_no_item
FROM forecast_requests q
LEFT JOIN series s ON s.store_nbr = q.store_nbr AND s.item_nbr = q.item_nbr
LEFT JOIN items i ON i.item_nbr = q.item_nbr
GROUP BY q.store_nbr"""
