"""Reference SQL (DuckDB dialect) for the data-quality jobs, used as test oracles."""

SALES_KEY_CONFLICTS_SQL = """
SELECT date, store_nbr, item_nbr,
       CAST(count(DISTINCT id) AS BIGINT) AS n_ids, CAST(count(*) AS BIGINT) AS n_rows,
       min(id) AS min_id, max(id) AS max_id,
       (count(DISTINCT coalesce(CAST(unit_sales AS VARCHAR), '<null>')) > 1) AS units_differ
FROM store_sales GROUP BY date, store_nbr, item_nbr HAVING count(DISTINCT id) >= 2"""

ORPHAN_ITEM_SALES_SQL = """
SELECT item_nbr, CAST(count(DISTINCT id) AS BIGINT) AS n_sales, CAST(count(DISTINCT store_nbr) AS BIGINT) AS n_stores,
       min(date) AS first_date, max(date) AS last_date
FROM store_sales WHERE item_nbr NOT IN (SELECT item_nbr FROM products) GROUP BY item_nbr"""

SALES_QUALITY_REPORT_SQL = """
WITH ids AS (SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM store_sales),
cells AS (SELECT date, store_nbr, item_nbr, count(*) AS n FROM ids GROUP BY ALL),
prior AS (SELECT id, max(date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM ids),
flag AS (
  SELECT i.*, c.n > 1 AS restated, i.item_nbr NOT IN (SELECT item_nbr FROM products) AS unlisted,
         coalesce(i.date < p.prior_max, false) AS late
  FROM ids i JOIN cells c USING (date, store_nbr, item_nbr) JOIN prior p USING (id)),
per AS (
  SELECT store_nbr, CAST(count(*) AS BIGINT) AS n_ids,
         CAST(count(*) FILTER (WHERE restated) AS BIGINT) AS n_restated,
         CAST(count(*) FILTER (WHERE unit_sales < 0) AS BIGINT) AS n_negative,
         CAST(count(*) FILTER (WHERE unit_sales = 0) AS BIGINT) AS n_zero,
         CAST(count(*) FILTER (WHERE unit_sales IS NULL) AS BIGINT) AS n_null_units,
         CAST(count(*) FILTER (WHERE onpromotion IS NULL) AS BIGINT) AS n_null_promo,
         CAST(count(*) FILTER (WHERE unlisted) AS BIGINT) AS n_unlisted,
         CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late
  FROM flag GROUP BY store_nbr),
rows AS (SELECT store_nbr, CAST(count(*) AS BIGINT) AS n_rows FROM store_sales GROUP BY store_nbr)
SELECT r.store_nbr, r.n_rows, p.n_ids, p.n_restated, p.n_negative, p.n_zero, p.n_null_units,
       p.n_null_promo, p.n_unlisted, p.n_late
FROM rows r JOIN per p USING (store_nbr)"""

TRAFFIC_QUALITY_REPORT_SQL = """
WITH d AS (SELECT store_nbr, date, count(*) AS n, bool_or(transactions IS NULL) AS has_null
           FROM store_traffic GROUP BY ALL),
per AS (SELECT store_nbr, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_days,
               CAST(count(*) FILTER (WHERE has_null) AS BIGINT) AS n_null,
               min(date) AS first_date, max(date) AS last_date FROM d GROUP BY store_nbr),
unc AS (SELECT s.store_nbr, count(*) AS k FROM (SELECT DISTINCT store_nbr, date FROM store_sales) s
        LEFT JOIN d ON d.store_nbr = s.store_nbr AND d.date = s.date WHERE d.date IS NULL GROUP BY s.store_nbr)
SELECT per.store_nbr, n_rows, n_days, n_rows - n_days AS n_repeated, n_null, first_date, last_date,
       CAST(last_date - first_date + 1 - n_days AS BIGINT) AS n_gap_days,
       CAST(coalesce(unc.k, 0) AS BIGINT) AS n_sales_without_traffic
FROM per LEFT JOIN unc USING (store_nbr)"""

SUBMISSION_COVERAGE_CHECK_SQL = """
WITH req AS (SELECT DISTINCT id FROM forecast_requests),
per_id AS (
  SELECT run_name, id, count(*) AS n,
         count(DISTINCT CASE WHEN unit_sales IS NULL THEN '<null>' WHEN isnan(unit_sales) THEN '<nan>'
                        ELSE CAST(unit_sales AS VARCHAR) END) > 1 AS conflict,
         count(*) FILTER (WHERE unit_sales IS NULL OR isnan(unit_sales) OR unit_sales < 0) AS bad
  FROM submitted_forecasts GROUP BY run_name, id),
runs AS (
  SELECT run_name, CAST(sum(n) AS BIGINT) AS n_rows,
         count(*) FILTER (WHERE id IN (SELECT id FROM req)) AS covered,
         CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS n_repeated,
         CAST(count(*) FILTER (WHERE conflict) AS BIGINT) AS n_conflicting,
         CAST(count(*) FILTER (WHERE id NOT IN (SELECT id FROM req)) AS BIGINT) AS n_unknown,
         CAST(sum(bad) AS BIGINT) AS n_invalid
  FROM per_id GROUP BY run_name)
SELECT run_name, n_rows, CAST((SELECT count(*) FROM req) - covered AS BIGINT) AS n_missing, n_repeated,
       n_conflicting, n_unknown, n_invalid,
       ((SELECT count(*) FROM req) - covered = 0 AND n_repeated = 0 AND n_unknown = 0 AND n_invalid = 0) AS ready
FROM runs"""
