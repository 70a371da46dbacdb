"""Reference SQL (DuckDB dialect) for the window jobs, used as test oracles.

The principal-component fit and the regression have no practical SQL form; they are checked
against NumPy instead.  Windows, lagged features and autocorrelations are plain list slices and
sums over the dense panel.
"""

from demandcast.plans.moving_average_sql import holdout_cte
from demandcast.plans.panel_sql import BUILD_PANEL_SQL

SERIES_CTE = f"""
panel AS ({BUILD_PANEL_SQL}),
series AS (SELECT store_nbr, item_nbr, list(log_sales ORDER BY date) AS arr FROM panel GROUP BY ALL)"""

SLIDING_WINDOWS_SQL = f"""WITH {SERIES_CTE},
ends AS (SELECT CAST(unnest(generate_series(42, 92)) AS INTEGER) AS e)
SELECT store_nbr, item_nbr, CAST(DATE '2017-05-01' + (e - 1) AS DATE) AS window_end,
       CAST(DATE '2017-05-01' + (e - 1 + 17) AS DATE) AS label_date,
       DATE '2017-05-01' + (e - 1 + 17) < DATE '2017-08-01' AS fits_pca,
       arr[e - 41:e] AS history
FROM series CROSS JOIN ends"""

LAGGED_WINDOW_FEATURES_SQL = f"""WITH {SERIES_CTE}, {holdout_cte('h', '2017-08-01', '2017-08-15')},
targets AS (SELECT date, store_nbr, item_nbr, 'train' AS set FROM panel WHERE date >= DATE '2017-07-01'
            UNION ALL SELECT date, store_nbr, item_nbr, 'holdout' FROM h),
pos AS (SELECT t.*, s.arr, CAST(t.date - DATE '2017-05-01' AS INTEGER) - 57 AS st FROM targets t
        LEFT JOIN series s ON s.store_nbr = t.store_nbr AND s.item_nbr = t.item_nbr)
SELECT date, store_nbr, item_nbr, set,
       CASE WHEN arr IS NOT NULL AND st >= 0 AND st + 41 <= 91 THEN arr[st + 1:st + 42] END AS history
FROM pos"""

SERIES_AUTOCORRELATION_SQL = """
WITH s AS (SELECT * FROM store_sales WHERE date BETWEEN DATE '2017-05-01' AND DATE '2017-07-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY date, store_nbr, item_nbr ORDER BY id DESC) AS rn FROM s),
c AS (SELECT store_nbr, item_nbr, CAST(date - DATE '2017-05-01' AS INTEGER) AS i, coalesce(unit_sales, 0) AS x
      FROM r WHERE rn = 1),
se AS (SELECT DISTINCT store_nbr, item_nbr FROM s),
days AS (SELECT unnest(generate_series(0, 91)) AS i),
x AS (SELECT se.store_nbr, se.item_nbr, d.i, coalesce(c.x, 0) AS x FROM se CROSS JOIN days d
      LEFT JOIN c ON c.store_nbr = se.store_nbr AND c.item_nbr = se.item_nbr AND c.i = d.i),
m AS (SELECT store_nbr, item_nbr, avg(x) AS m, min(x) = max(x) AS flat FROM x GROUP BY ALL),
dev AS (SELECT x.store_nbr, x.item_nbr, x.i, x.x - m.m AS dv FROM x JOIN m USING (store_nbr, item_nbr)),
den AS (SELECT store_nbr, item_nbr, sum(dv * dv) AS den FROM dev GROUP BY ALL),
lags AS (SELECT unnest(generate_series(1, 91)) AS h),
num AS (SELECT a.store_nbr, a.item_nbr, l.h, sum(a.dv * b.dv) AS num
        FROM dev a CROSS JOIN lags l JOIN dev b
          ON b.store_nbr = a.store_nbr AND b.item_nbr = a.item_nbr AND b.i = a.i + l.h
        GROUP BY ALL)
SELECT n.store_nbr, n.item_nbr, CAST(n.h AS INTEGER) AS lag,
       CASE WHEN m.flat THEN NULL ELSE n.num / den.den END AS autocorrelation
FROM num n JOIN den USING (store_nbr, item_nbr) JOIN m USING (store_nbr, item_nbr)"""
