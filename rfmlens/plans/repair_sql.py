"""Reference SQL (DuckDB) for the repair of the invoice line table."""

from .detail_sql import detail_ctes, window_source

INVOICE_LINES_REPAIR_SQL = f"""
WITH texts AS (
  SELECT country, lower(regexp_replace(nfc_normalize(country), '^\\s+|\\s+$', '', 'g')) AS form, count(*) AS n
  FROM invoice_lines WHERE country IS NOT NULL GROUP BY country
),
spelling AS (SELECT country, first_value(country) OVER (PARTITION BY form ORDER BY n DESC, country) AS repaired FROM texts),
repaired_lines AS (
  SELECT DISTINCT l.* REPLACE (s.repaired AS country) FROM invoice_lines l LEFT JOIN spelling s ON l.country = s.country
),
given AS (
  SELECT d.customer_id, s.repaired AS country, count(*) AS segments, list_sort(list(DISTINCT d.customer_persona)) AS personas, sum(d.monetary) AS monetary
  FROM (WITH {detail_ctes(window_source())} SELECT * FROM detail) d LEFT JOIN spelling s ON d.country = s.country GROUP BY ALL
),
after AS (WITH {detail_ctes(window_source(table="repaired_lines"))} SELECT customer_id, country, customer_persona, monetary FROM detail)
SELECT coalesce(g.customer_id, a.customer_id) AS customer_id, coalesce(g.country, a.country) AS country,
       coalesce(g.segments, 0) AS segments_before, coalesce(g.personas, []) AS personas_before,
       CAST(g.monetary AS DECIMAL(38,4)) AS monetary_before, a.customer_persona AS persona_after, a.monetary AS monetary_after
FROM given g FULL JOIN after a ON g.customer_id = a.customer_id AND g.country IS NOT DISTINCT FROM a.country
"""
