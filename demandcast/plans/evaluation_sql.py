"""Reference SQL (DuckDB dialect) for the evaluation jobs, used as test oracles."""

from demandcast.plans.moving_average_sql import score_select


def results_cte(run: str | None = "backtest_pca_w42_k10") -> str:
    where = f"WHERE f.run_name = '{run}'" if run else ""
    return f"""
sd AS (SELECT DISTINCT * FROM store_sales),
res AS (
  SELECT s.date, s.store_nbr, s.item_nbr, s.onpromotion, f.id, p.perishable,
         s.unit_sales AS actual_unit_sales, f.unit_sales, p.class, p.family, f.run_name
  FROM submitted_forecasts f JOIN sd s ON s.id = f.id JOIN products p ON p.item_nbr = s.item_nbr {where})"""


PUBLISH_RESULTS_VIEW_SQL = f"""WITH {results_cte()}
SELECT date, store_nbr, item_nbr, onpromotion, id, perishable, actual_unit_sales, unit_sales, class, family FROM res"""

SCORE_RESULTS_SLICE_SQL = f"""WITH {results_cte()},
tagged AS (SELECT 'date=2017-08-13' AS slice, * FROM res WHERE date = DATE '2017-08-13'
           UNION ALL SELECT 'family=BEVERAGES', * FROM res WHERE family = 'BEVERAGES'),
names AS (SELECT 'date=2017-08-13' AS slice UNION ALL SELECT 'family=BEVERAGES'),
sc AS ({score_select('tagged', 'slice,', 'GROUP BY slice')})
SELECT n.slice, coalesce(sc.n_rows, 0) AS n_rows, coalesce(sc.n_invalid, 0) AS n_invalid, sc.score, sc.score_valid
FROM names n LEFT JOIN sc USING (slice)"""

SCORE_BY_DATE_SQL = f"WITH {results_cte()} {score_select('res', 'date,', 'GROUP BY date')}"
SCORE_BY_FAMILY_SQL = f"WITH {results_cte()} {score_select('res', 'family,', 'GROUP BY family')}"
SCORE_BY_STORE_SQL = f"WITH {results_cte()} {score_select('res', 'store_nbr,', 'GROUP BY store_nbr')}"
SCORE_BY_PROMOTION_SQL = f"WITH {results_cte()} {score_select('res', 'onpromotion,', 'GROUP BY onpromotion')}"

COMPARE_FORECAST_RUNS_SQL = f"""WITH {results_cte(None)},
sc AS ({score_select('res', 'run_name,', 'GROUP BY run_name')})
SELECT r.run_name, coalesce(sc.n_rows, 0) AS n_rows, coalesce(sc.n_invalid, 0) AS n_invalid, sc.score, sc.score_valid
FROM (SELECT DISTINCT run_name FROM submitted_forecasts) r LEFT JOIN sc USING (run_name)"""

SCORE_LOG_ACTUALS_SQL = f"""WITH {results_cte(None)},
logged AS (SELECT * REPLACE (CASE WHEN actual_unit_sales IS NULL THEN NULL
                                  ELSE ln(1 + greatest(actual_unit_sales, 0)) END AS actual_unit_sales) FROM res),
sc AS ({score_select('logged', 'run_name,', 'GROUP BY run_name')})
SELECT r.run_name, coalesce(sc.n_rows, 0) AS n_rows, coalesce(sc.n_invalid, 0) AS n_invalid, sc.score, sc.score_valid
FROM (SELECT DISTINCT run_name FROM submitted_forecasts) r LEFT JOIN sc USING (run_name)"""

FORECAST_ERROR_TERMS_SQL = f"""WITH {results_cte()}
SELECT id, date, store_nbr, item_nbr, unit_sales, actual_unit_sales,
       CASE WHEN unit_sales IS NULL OR isnan(unit_sales) OR unit_sales <= -1 OR actual_unit_sales IS NULL THEN NULL
            ELSE pow(ln(1 + unit_sales) - ln(1 + greatest(actual_unit_sales, 0)), 2) END AS error,
       1 + perishable / 4.0 AS weight
FROM res"""

EXPORT_SUBMISSION_SQL = """
SELECT id, CASE WHEN unit_sales IS NULL OR isnan(unit_sales) THEN ''
                ELSE printf('%.3f', round(unit_sales, 3)) END AS unit_sales
FROM submitted_forecasts WHERE run_name = 'dow_weight_by_store'"""

SCORE_SQL_SELECTIONS_SQL = f"WITH {results_cte()} " + " UNION ALL ".join(
    f"SELECT '{name}' AS name, * FROM ({score_select(f'(SELECT * FROM res WHERE {chosen}) r')})"
    for name, chosen in [("day", "date = DATE '2017-08-13'"), ("family", "family = 'BEVERAGES'"),
                         ("store_type", "store_nbr IN (SELECT store_nbr FROM stores WHERE type = 'A')")])
