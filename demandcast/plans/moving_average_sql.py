"""Reference SQL (DuckDB dialect) for the moving-average jobs, used as test oracles.

The trailing means are written in the dense form: the panel over the observed days, stores and
items is built and zero-filled before averaging, which checks the sparse conditional-sum form
that the Spark job uses.  Each constant is one query over tables named as the inputs.
"""

from __future__ import annotations

import datetime as dt

HORIZONS = (3, 7, 14, 28, 56, 112)
ROLLING_ORIGINS = ("2017-06-01", "2017-06-16", "2017-07-01", "2017-07-16", "2017-08-01")


def weights_cte(name: str, before: str | None = None) -> str:
    where = f"WHERE date < DATE '{before}'" if before else ""
    return f"""
{name}_t AS (SELECT DISTINCT date, store_nbr, transactions FROM store_traffic {where}),
{name}_tot AS (
  SELECT store_nbr, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
         CAST(sum(coalesce(transactions, 0)) AS BIGINT) AS transactions_total
  FROM {name}_t GROUP BY 1, 2),
{name} AS (
  SELECT store_nbr, weekday, transactions_total,
         CASE WHEN avg(transactions_total) OVER (PARTITION BY store_nbr) = 0 THEN NULL
              ELSE transactions_total / avg(transactions_total) OVER (PARTITION BY store_nbr) END AS weight
  FROM {name}_tot)"""


def means_cte(name: str, first: str | None, last: str) -> str:
    lower = f"AND date >= DATE '{first}'" if first else ""
    averages = ",\n         ".join(
        f"avg(l) FILTER (WHERE date > a - {h}) AS ma{h}" for h in HORIZONS)
    return f"""
{name}_s AS (SELECT * FROM store_sales WHERE date <= DATE '{last}' {lower}),
{name}_r AS (SELECT *, row_number() OVER (PARTITION BY date, store_nbr, item_nbr ORDER BY id DESC) AS rn
             FROM {name}_s),
{name}_c AS (SELECT date, store_nbr, item_nbr, ln(1 + greatest(coalesce(unit_sales, 0), 0)) AS l
             FROM {name}_r WHERE rn = 1),
{name}_a AS (SELECT max(date) AS a FROM {name}_s),
{name}_d AS (SELECT DISTINCT date FROM {name}_s, {name}_a WHERE date > a - {max(HORIZONS)}),
{name}_st AS (SELECT DISTINCT store_nbr FROM {name}_s),
{name}_it AS (SELECT DISTINCT item_nbr FROM {name}_s),
{name}_dense AS (
  SELECT d.date, st.store_nbr, it.item_nbr, coalesce(c.l, 0) AS l
  FROM {name}_d d CROSS JOIN {name}_st st CROSS JOIN {name}_it it
  LEFT JOIN {name}_c c ON c.date = d.date AND c.store_nbr = st.store_nbr AND c.item_nbr = it.item_nbr),
{name} AS (
  SELECT store_nbr, item_nbr,
         {averages}
  FROM {name}_dense, {name}_a GROUP BY store_nbr, item_nbr)"""


def holdout_cte(name: str, first: str, last: str) -> str:
    return f"""
{name}_s AS (SELECT * FROM store_sales WHERE date BETWEEN DATE '{first}' AND DATE '{last}'),
{name}_r AS (SELECT *, row_number() OVER (PARTITION BY date, store_nbr, item_nbr ORDER BY id DESC) AS rn
             FROM {name}_s),
{name}_days AS (SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS DATE) AS date),
{name}_st AS (SELECT DISTINCT store_nbr FROM {name}_s),
{name} AS (
  SELECT coalesce(r.id, 0) AS id, d.date, st.store_nbr, p.item_nbr,
         coalesce(greatest(coalesce(r.unit_sales, 0), 0), 0) AS actual_unit_sales, p.perishable
  FROM {name}_days d CROSS JOIN {name}_st st CROSS JOIN products p
  LEFT JOIN {name}_r r ON r.rn = 1 AND r.date = d.date AND r.store_nbr = st.store_nbr AND r.item_nbr = p.item_nbr)"""


def forecast_select(requests: str, means: str, weights: str, columns: str) -> str:
    ma = ", ".join(f"m.ma{h}" for h in HORIZONS)
    listed = "[" + ", ".join(f"m.ma{h}" for h in HORIZONS) + "]"
    return f"""
SELECT {columns} FROM (
  SELECT q.*, {ma},
         coalesce((list_sort({listed})[3] + list_sort({listed})[4]) / 2.0, 0) AS median,
         CAST(isodow(q.date) - 1 AS INTEGER) AS weekday
  FROM {requests} q LEFT JOIN {means} m ON m.store_nbr = q.store_nbr AND m.item_nbr = q.item_nbr) x
LEFT JOIN (SELECT store_nbr AS w_store, weekday AS w_day, weight FROM {weights}) w
  ON w.w_store = x.store_nbr AND w.w_day = x.weekday"""


STORE_WEEKDAY_WEIGHTS_SQL = f"WITH {weights_cte('w')} SELECT * FROM w"

TRAILING_MEANS_SQL = f"WITH {means_cte('m', None, '2017-08-15')} SELECT * FROM m"

REQUEST_MOVING_AVERAGE_TERMS_SQL = (
    f"WITH {means_cte('m', None, '2017-08-15')}, {weights_cte('w')} "
    + forecast_select("forecast_requests", "m", "w",
                      "id, " + ", ".join(f"ma{h}" for h in HORIZONS)
                      + ", median, weekday, weight, (exp(median) - 1) * weight AS unit_sales"))

FORECAST_REQUESTS_MOVING_AVERAGE_SQL = (
    f"WITH {means_cte('m', None, '2017-08-15')}, {weights_cte('w')} "
    + forecast_select("forecast_requests", "m", "w", "id, (exp(median) - 1) * weight AS unit_sales"))

BACKTEST_MOVING_AVERAGE_SQL = (
    f"WITH {means_cte('m', '2017-05-01', '2017-07-31')}, {weights_cte('w', '2017-08-01')}, "
    f"{holdout_cte('h', '2017-08-01', '2017-08-15')} "
    + forecast_select("h", "m", "w", "id, date, store_nbr, item_nbr, (exp(median) - 1) * weight AS unit_sales, "
                                     "actual_unit_sales, perishable"))

HOLDOUT_ROWS_MOVING_AVERAGE_SQL = (
    f"WITH {means_cte('m', '2017-04-11', '2017-07-31')}, {weights_cte('w')}, "
    "q AS (SELECT DISTINCT id, date, store_nbr, item_nbr FROM store_sales "
    "WHERE date BETWEEN DATE '2017-08-01' AND DATE '2017-08-15') "
    + forecast_select("q", "m", "w", "id, (exp(median) - 1) * weight AS unit_sales"))


def score_select(rows: str, group: str = "", group_by: str = "") -> str:
    """Weighted RMSLE aggregate over ``rows`` with p=unit_sales, a=actual_unit_sales."""
    bad = "(unit_sales IS NULL OR isnan(unit_sales) OR unit_sales <= -1 OR actual_unit_sales IS NULL OR perishable IS NULL)"
    e = "pow(ln(1 + unit_sales) - ln(1 + greatest(actual_unit_sales, 0)), 2)"
    w = "(1 + perishable / 4.0)"
    ratio = f"sqrt(sum(CASE WHEN NOT {bad} THEN {w} * {e} END) / sum(CASE WHEN NOT {bad} THEN {w} END))"
    return f"""
SELECT {group} CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS n_invalid,
       CASE WHEN count(*) FILTER (WHERE {bad}) = 0 AND count(*) > 0 THEN {ratio} END AS score,
       CASE WHEN count(*) FILTER (WHERE NOT {bad}) > 0 THEN {ratio} END AS score_valid
FROM {rows} {group_by}"""


def _rolling_origin(c: str) -> str:
    cut = dt.date.fromisoformat(c)
    first = (cut - dt.timedelta(days=92)).isoformat()
    last_train = (cut - dt.timedelta(days=1)).isoformat()
    last = (cut + dt.timedelta(days=14)).isoformat()
    tag = c.replace("-", "")
    rows = forecast_select(f"h{tag}", f"m{tag}", f"w{tag}",
                           "(exp(median) - 1) * weight AS unit_sales, actual_unit_sales, perishable")
    return (f"SELECT DATE '{c}' AS cutoff, * FROM (WITH {means_cte('m' + tag, first, last_train)}, "
            f"{weights_cte('w' + tag, c)}, {holdout_cte('h' + tag, c, last)} "
            f"{score_select('(' + rows + ') r')})")


ROLLING_ORIGIN_BACKTEST_SQL = " UNION ALL ".join(_rolling_origin(c) for c in ROLLING_ORIGINS)
