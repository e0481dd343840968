"""Reference SQL (DuckDB dialect) for the history and data-check jobs."""

from __future__ import annotations

from .reports_sql import pct_sql

CUSTOMER_FIRST_PURCHASE_SQL = """
SELECT customer_id,
       min(invoice_ts) AS first_purchase_ts, max(invoice_ts) AS last_purchase_ts,
       min({'t': invoice_ts, 'n': country IS NULL, 'c': country}).c AS first_country,
       count(DISTINCT country) AS n_countries
FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL
GROUP BY customer_id
"""

COHORT_RETENTION_SQL = f"""
WITH lines AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS TIMESTAMP) AS month FROM invoice_lines
  WHERE customer_id IS NOT NULL
    AND invoice_ts BETWEEN TIMESTAMP '2009-12-01 00:00:00' AND TIMESTAMP '2011-12-09 23:59:59'
    AND NOT coalesce(quantity < 0, false) AND NOT coalesce(starts_with(invoice_no, 'C'), false)
),
active AS (SELECT DISTINCT customer_id, month FROM lines),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
grid AS (
  SELECT s.cohort_month, s.cohort_size, CAST(o.k AS BIGINT) AS month_offset
  FROM sizes s, range(0, 40) o(k)
  WHERE o.k <= date_diff('month', s.cohort_month, TIMESTAMP '2011-12-01 00:00:00')
),
counts AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month) AS month_offset, count(*) AS active_customers
  FROM active a JOIN cohorts c USING (customer_id) GROUP BY ALL
)
SELECT g.cohort_month, g.month_offset, g.cohort_size, CAST(coalesce(c.active_customers, 0) AS BIGINT) AS active_customers,
       {pct_sql('coalesce(c.active_customers, 0)', 'g.cohort_size')} AS retention_pct
FROM grid g LEFT JOIN counts c ON c.cohort_month = g.cohort_month AND c.month_offset = g.month_offset
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = """
SELECT CAST(date_trunc('month', invoice_ts) AS TIMESTAMP) AS month, country, count(*) AS lines,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS net_revenue
FROM invoice_lines WHERE invoice_ts IS NOT NULL GROUP BY ALL
"""

_CHECKS = [
    ("rows", "TRUE"),
    ("null_invoice_no", "invoice_no IS NULL"),
    ("null_stock_code", "stock_code IS NULL"),
    ("null_description", "description IS NULL"),
    ("null_quantity", "quantity IS NULL"),
    ("null_invoice_ts", "invoice_ts IS NULL"),
    ("null_unit_price", "unit_price IS NULL"),
    ("null_customer_id", "customer_id IS NULL"),
    ("null_country", "country IS NULL"),
    ("cancellation_lines", "starts_with(invoice_no, 'C')"),
    ("negative_quantity", "quantity < 0"),
    ("zero_price", "unit_price = 0"),
    ("negative_price", "unit_price < 0"),
    ("guest_lines", "customer_id IS NULL"),
    ("before_history", "invoice_ts < TIMESTAMP '2009-12-01 00:00:00'"),
    ("after_history", "invoice_ts > TIMESTAMP '2011-12-09 23:59:59'"),
]

INVOICE_LINES_QUALITY_REPORT_SQL = f"""
WITH counts AS (
  SELECT {', '.join(f"count(*) FILTER (WHERE {cond}) AS {name}" for name, cond in _CHECKS)} FROM invoice_lines
),
copies AS (
  SELECT coalesce(sum(k - 1), 0) AS duplicate_copies FROM (
    SELECT count(*) AS k FROM invoice_lines
    GROUP BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country
  )
),
checks AS (
  {' UNION ALL '.join(f"SELECT '{name}' AS check_name, CAST({name} AS BIGINT) AS rows_flagged FROM counts" for name, _ in _CHECKS)}
  UNION ALL SELECT 'duplicate_copies', CAST(duplicate_copies AS BIGINT) FROM copies
)
SELECT check_name, rows_flagged, {pct_sql('rows_flagged', '(SELECT rows FROM counts)', 2)} AS pct_of_rows
FROM checks
"""

DUPLICATE_LINE_GROUPS_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, count(*) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""

INCONSISTENT_INVOICES_SQL = """
SELECT invoice_no, count(*) AS n_lines, count(DISTINCT invoice_ts) AS n_times, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT country) AS n_countries,
       count(customer_id) > 0 AND count(customer_id) < count(*) AS has_guest_lines
FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING count(DISTINCT invoice_ts) > 1 OR count(DISTINCT customer_id) > 1 OR count(DISTINCT country) > 1
    OR (count(customer_id) > 0 AND count(customer_id) < count(*))
"""

COUNTRY_SPELLING_VARIANTS_SQL = """
WITH per AS (
  SELECT country, lower(regexp_replace(nfc_normalize(country), '^\\s+|\\s+$', '', 'g')) AS normal_form,
         count(*) AS lines, count(DISTINCT customer_id) AS customers
  FROM invoice_lines WHERE country IS NOT NULL GROUP BY country
),
shared AS (SELECT normal_form, count(*) AS n_variants FROM per GROUP BY normal_form HAVING count(*) > 1)
SELECT p.country, p.normal_form, s.n_variants, p.lines, p.customers FROM per p JOIN shared s USING (normal_form)
"""
