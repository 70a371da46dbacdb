"""Reference SQL (DuckDB dialect) for demand totals, new items and promotions, used as test oracles."""

from demandcast.plans.moving_average_sql import (FORECAST_REQUESTS_MOVING_AVERAGE_SQL, HORIZONS, means_cte,
                                                 weights_cte)

_LEVELS = {"chain": 0, "state": 1, "city": 2, "store": 3, "family": 4}
_COLUMNS = ("state", "city", "store_nbr", "family")

FORECAST_DEMAND_ROLLUP_SQL = f"""WITH forecasts AS ({FORECAST_REQUESTS_MOVING_AVERAGE_SQL}),
q AS (SELECT r.date, s.state, s.city, r.store_nbr, upper(trim(p.family, ' ')) AS family, f.unit_sales
      FROM forecasts f JOIN forecast_requests r ON r.id = f.id
      LEFT JOIN stores s ON s.store_nbr = r.store_nbr LEFT JOIN products p ON p.item_nbr = r.item_nbr)
""" + " UNION ALL ".join(
    f"SELECT date, '{level}' AS level, "
    + ", ".join(c if i < n else f"CAST(NULL AS {'BIGINT' if c == 'store_nbr' else 'VARCHAR'}) AS {c}" for i, c in enumerate(_COLUMNS))
    + ", CAST(count(*) AS BIGINT) AS n_requests, CAST(count(*) - count(unit_sales) AS BIGINT) AS n_missing, coalesce(sum(unit_sales), 0) AS units"
    + f" FROM q GROUP BY {', '.join(['date', *_COLUMNS[:n]])}"
    for level, n in _LEVELS.items())

_SORTED = "list_sort([" + ", ".join(f"m.ma{h}" for h in HORIZONS) + "])"

FORECAST_REQUESTS_COLD_START_SQL = f"""WITH {means_cte('m', None, '2017-08-15')}, {weights_cte('w')},
forecasts AS ({FORECAST_REQUESTS_MOVING_AVERAGE_SQL}),
sold AS (SELECT DISTINCT store_nbr, item_nbr FROM store_sales WHERE date <= DATE '2017-08-15'),
fam AS (SELECT item_nbr, upper(trim(family, ' ')) AS family FROM products),
lev AS (SELECT s.store_nbr, t.cluster, fam.family, ({_SORTED}[3] + {_SORTED}[4]) / 2 AS level
        FROM sold s JOIN m ON m.store_nbr = s.store_nbr AND m.item_nbr = s.item_nbr
        JOIN fam ON fam.item_nbr = s.item_nbr LEFT JOIN stores t ON t.store_nbr = s.store_nbr),
a AS (SELECT store_nbr, family, avg(level) AS level FROM lev GROUP BY ALL),
b AS (SELECT cluster, family, avg(level) AS level FROM lev GROUP BY ALL)
SELECT r.id, CASE WHEN r.item_nbr IN (SELECT item_nbr FROM sold) THEN 'history' WHEN a.level IS NOT NULL THEN 'store_family'
                  WHEN b.level IS NOT NULL THEN 'cluster_family' ELSE 'none' END AS source,
       CASE WHEN r.item_nbr IN (SELECT item_nbr FROM sold) THEN f.unit_sales
            ELSE (exp(coalesce(a.level, b.level, 0)) - 1) * w.weight END AS unit_sales
FROM forecast_requests r JOIN forecasts f ON f.id = r.id LEFT JOIN fam ON fam.item_nbr = r.item_nbr
LEFT JOIN stores t ON t.store_nbr = r.store_nbr
LEFT JOIN a ON a.store_nbr = r.store_nbr AND a.family = fam.family
LEFT JOIN b ON b.cluster = t.cluster AND b.family = fam.family
LEFT JOIN w ON w.store_nbr = r.store_nbr AND w.weekday = isodow(r.date) - 1"""

PROMOTION_UPLIFT_SQL = """WITH c AS (
  SELECT * FROM store_sales QUALIFY row_number() OVER (PARTITION BY date, store_nbr, item_nbr ORDER BY id DESC) = 1),
x AS (SELECT store_nbr, item_nbr, onpromotion, ln(1 + greatest(unit_sales, 0)) AS x FROM c
      WHERE onpromotion IS NOT NULL AND unit_sales IS NOT NULL AND NOT isnan(unit_sales)),
d AS (SELECT store_nbr, item_nbr, avg(x) FILTER (WHERE onpromotion) - avg(x) FILTER (WHERE NOT onpromotion) AS d FROM x GROUP BY ALL)
SELECT item_nbr, count(d) AS n_stores, exp(avg(d)) AS uplift FROM d WHERE d IS NOT NULL GROUP BY item_nbr"""
