"""Reference SQL (DuckDB dialect) for the loading jobs, used as test oracles."""

LOAD_SALES_TAIL_SQL = "SELECT date, store_nbr, item_nbr, unit_sales FROM store_sales WHERE id >= 100000"

COPY_RECENT_SALES_SQL = "SELECT * FROM store_sales WHERE date >= DATE '2016-01-01'"

DEDUPE_SALES_HISTORY_SQL = "SELECT DISTINCT * FROM store_sales"

LOAD_REFERENCE_TABLES_SQL = """
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM products
UNION ALL SELECT 'stores', CAST(count(*) AS BIGINT) FROM stores
UNION ALL SELECT 'store_traffic', CAST(count(*) AS BIGINT) FROM store_traffic
UNION ALL SELECT 'forecast_requests', CAST(count(*) AS BIGINT) FROM forecast_requests"""
