r"""Reference SQL (DuckDB dialect) for the delivery-feed jobs, used as test oracles.

``JUDGED`` restates the line rules independently of the Spark parser: one trailing carriage
return removed, empty and header lines skipped, six comma-separated fields trimmed of spaces
and one pair of enclosing quotes, typed checks in the order id, date, store_nbr, item_nbr,
unit_sales, onpromotion.
"""

JUDGED = r"""
l AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM sales_feed),
k AS (SELECT *, string_split(t, ',') AS parts FROM l
      WHERE t <> '' AND t <> 'id,date,store_nbr,item_nbr,unit_sales,onpromotion'),
f AS (SELECT file_name, line_no, line, len(parts) AS n,
             list_transform(parts, lambda p: CASE
               WHEN length(trim(p, ' ')) >= 2 AND starts_with(trim(p, ' '), '"') AND ends_with(trim(p, ' '), '"')
               THEN substr(trim(p, ' '), 2, length(trim(p, ' ')) - 2) ELSE trim(p, ' ') END) AS v
      FROM k),
typed AS (
  SELECT file_name, line_no, line, n,
    CASE WHEN n = 6 AND regexp_full_match(v[1], '[+-]?[0-9]+') THEN try_cast(v[1] AS BIGINT) END AS id,
    CASE WHEN n = 6 AND regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
         THEN CAST(try_strptime(substr(v[2], 1, 10), '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN n = 6 AND regexp_full_match(v[3], '[+-]?[0-9]+') THEN try_cast(v[3] AS BIGINT) END AS store_nbr,
    CASE WHEN n = 6 AND regexp_full_match(v[4], '[+-]?[0-9]+') THEN try_cast(v[4] AS BIGINT) END AS item_nbr,
    CASE WHEN n = 6 AND v[5] <> '' AND regexp_full_match(v[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN CAST(v[5] AS DOUBLE) END AS unit_sales,
    n = 6 AND (v[5] = '' OR regexp_full_match(v[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS units_ok,
    CASE WHEN n = 6 AND lower(v[6]) = 'true' THEN true WHEN n = 6 AND lower(v[6]) = 'false' THEN false END AS onpromotion,
    n = 6 AND lower(v[6]) IN ('', 'true', 'false') AS promo_ok
  FROM f),
judged AS (
  SELECT *, CASE WHEN n <> 6 THEN 'field_count' WHEN id IS NULL THEN 'id' WHEN date IS NULL THEN 'date'
                 WHEN store_nbr IS NULL THEN 'store_nbr' WHEN item_nbr IS NULL THEN 'item_nbr'
                 WHEN NOT units_ok THEN 'unit_sales' WHEN NOT promo_ok THEN 'onpromotion' END AS reason
  FROM typed)"""

LOAD_SALES_FEED_SQL = f"""WITH {JUDGED}
SELECT file_name, line_no, id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM judged WHERE reason IS NULL"""

QUARANTINE_FEED_LINES_SQL = f"""WITH {JUDGED}
SELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL"""

MERGE_SALES_FEED_SQL = f"""WITH {JUDGED},
fresh AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) AS rn
          FROM judged WHERE reason IS NULL)
SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM fresh WHERE rn = 1
UNION ALL
SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM store_sales
WHERE id NOT IN (SELECT id FROM judged WHERE reason IS NULL)"""

INCREMENTAL_FEED_LOAD_SQL = MERGE_SALES_FEED_SQL

FEED_DELIVERY_SUMMARY_SQL = f"""WITH {JUDGED},
per_file AS (SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines,
                    CAST(count(*) FILTER (WHERE line_no = 1) AS BIGINT) AS n_deliveries,
                    bool_or(ends_with(line, chr(13))) AS has_cr
             FROM sales_feed GROUP BY file_name),
counts AS (SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid FROM judged GROUP BY file_name),
sd AS (SELECT DISTINCT * FROM store_sales),
per_id AS (
  SELECT j.file_name, j.id, bool_or(s.id IS NOT NULL) AS present,
         bool_and(j.date IS NOT DISTINCT FROM s.date AND j.store_nbr IS NOT DISTINCT FROM s.store_nbr
                  AND j.item_nbr IS NOT DISTINCT FROM s.item_nbr AND j.unit_sales IS NOT DISTINCT FROM s.unit_sales
                  AND j.onpromotion IS NOT DISTINCT FROM s.onpromotion) AS same
  FROM judged j LEFT JOIN sd s ON s.id = j.id WHERE j.reason IS NULL GROUP BY j.file_name, j.id),
rel AS (SELECT file_name, count(*) FILTER (WHERE NOT present) AS n_new,
               count(*) FILTER (WHERE present AND same) AS n_replayed,
               count(*) FILTER (WHERE present AND NOT same) AS n_restated FROM per_id GROUP BY file_name)
SELECT p.file_name, p.n_lines, p.n_deliveries,
       CAST(coalesce(c.n_valid, 0) AS BIGINT) AS n_valid, CAST(coalesce(c.n_invalid, 0) AS BIGINT) AS n_invalid,
       p.has_cr, CAST(coalesce(r.n_new, 0) AS BIGINT) AS n_new,
       CAST(coalesce(r.n_replayed, 0) AS BIGINT) AS n_replayed, CAST(coalesce(r.n_restated, 0) AS BIGINT) AS n_restated
FROM per_file p LEFT JOIN counts c USING (file_name) LEFT JOIN rel r USING (file_name)"""

STREAM_FEED_INGEST_SQL = f"""WITH {JUDGED}
SELECT DISTINCT file_name, line_no, id, date, store_nbr, item_nbr, unit_sales, onpromotion
FROM judged WHERE reason IS NULL"""

FEED_QUALITY_SQL = f"""WITH {JUDGED}
SELECT file_name, n_valid, n_invalid, CASE WHEN n_valid + n_invalid > 0 THEN n_invalid / (n_valid + n_invalid) END AS invalid_share
FROM (SELECT a.file_name, CAST(count(*) FILTER (WHERE j.line_no IS NOT NULL AND j.reason IS NULL) AS BIGINT) AS n_valid,
             CAST(count(j.reason) AS BIGINT) AS n_invalid
      FROM (SELECT DISTINCT file_name, line_no FROM sales_feed) a
      LEFT JOIN (SELECT DISTINCT file_name, line_no, reason FROM judged) j
        ON j.file_name = a.file_name AND j.line_no = a.line_no GROUP BY a.file_name)"""

SALES_REVISION_HISTORY_SQL = f"""WITH {JUDGED},
states AS (
  SELECT DISTINCT id, '' AS f, date, store_nbr, item_nbr, unit_sales, onpromotion FROM store_sales
  UNION ALL
  SELECT id, file_name, date, store_nbr, item_nbr, unit_sales, onpromotion FROM judged WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id, file_name ORDER BY line_no DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR date IS DISTINCT FROM lag(date) OVER w
            OR store_nbr IS DISTINCT FROM lag(store_nbr) OVER w OR item_nbr IS DISTINCT FROM lag(item_nbr) OVER w
            OR unit_sales IS DISTINCT FROM lag(unit_sales) OVER w
            OR onpromotion IS DISTINCT FROM lag(onpromotion) OVER w AS begins
  FROM states WINDOW w AS (PARTITION BY id ORDER BY f))
SELECT id, CAST(row_number() OVER v AS INTEGER) AS version, nullif(f, '') AS from_file, lead(f) OVER v AS to_file,
       date, store_nbr, item_nbr, unit_sales, onpromotion
FROM marked WHERE begins WINDOW v AS (PARTITION BY id ORDER BY f)"""
