"""Reference SQL (DuckDB dialect) for the feed jobs."""

from __future__ import annotations

from .detail_sql import DETAIL_SELECT, detail_ctes

WS = " || ".join(f"chr({code})" for code in (9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288))


def _t(col: str) -> str:
    return f"coalesce(trim({col}, {WS}), '')"


VALIDATED_CTES = f"""
parsed AS (
  SELECT *,
    {_t('invoice_no')} AS t_invoice_no,
    CASE WHEN regexp_full_match({_t('quantity')}, '-?[0-9]+') THEN TRY_CAST({_t('quantity')} AS BIGINT) END AS p_quantity,
    CASE WHEN regexp_full_match({_t('invoice_date')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
         THEN try_strptime({_t('invoice_date')}, '%m/%d/%Y %H:%M') END AS p_ts,
    CASE WHEN regexp_full_match({_t('unit_price')}, '-?[0-9]{{1,14}}(\\.[0-9]{{1,4}})?')
         THEN TRY_CAST({_t('unit_price')} AS DECIMAL(18,4)) END AS p_price,
    CASE WHEN regexp_full_match({_t('customer_id')}, '[0-9]+(\\.0)?')
         THEN TRY_CAST(regexp_replace({_t('customer_id')}, '\\.0$', '') AS BIGINT) END AS p_customer
  FROM invoice_feed
),
validated AS (
  SELECT *,
    CASE WHEN t_invoice_no = '' THEN 'invoice_no'
         WHEN p_quantity IS NULL THEN 'quantity'
         WHEN p_ts IS NULL THEN 'invoice_date'
         WHEN p_price IS NULL THEN 'unit_price'
         WHEN {_t('customer_id')} <> '' AND p_customer IS NULL THEN 'customer_id'
    END AS reason
  FROM parsed
),
accepted AS (
  SELECT row_id, batch_id, t_invoice_no AS invoice_no, nullif(stock_code, '') AS stock_code,
         nullif(description, '') AS description, p_quantity AS quantity, p_ts AS invoice_ts,
         p_price AS unit_price, p_customer AS customer_id, nullif(country, '') AS country
  FROM validated WHERE reason IS NULL
),
winners AS (
  SELECT * FROM (SELECT *, max(batch_id) OVER (PARTITION BY invoice_no) AS winning_batch FROM accepted)
  WHERE batch_id = winning_batch
),
merged AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country
  FROM invoice_lines l
  WHERE l.invoice_no IS NULL OR l.invoice_no NOT IN (SELECT invoice_no FROM accepted)
  UNION ALL
  SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country FROM winners
)"""

INVOICE_FEED_INGEST_SQL = f"WITH {VALIDATED_CTES} SELECT * FROM accepted"

INVOICE_FEED_REJECTS_SQL = f"""
WITH {VALIDATED_CTES}
SELECT row_id, batch_id, reason,
       concat_ws(chr(9), coalesce(invoice_no, ''), coalesce(stock_code, ''), coalesce(description, ''),
                 coalesce(quantity, ''), coalesce(invoice_date, ''), coalesce(unit_price, ''),
                 coalesce(customer_id, ''), coalesce(country, '')) AS raw_line
FROM validated WHERE reason IS NOT NULL
"""

INVOICE_LINES_MERGE_SQL = f"WITH {VALIDATED_CTES} SELECT * FROM merged"

REFRESH_SOURCE = (
    "SELECT customer_id, country, invoice_no, invoice_ts, quantity, unit_price, w.as_of FROM merged, "
    "(SELECT * FROM scoring_windows WHERE window_id = 14) w WHERE invoice_ts BETWEEN w.window_start AND w.window_end"
)

REFRESHED_PERSONA_DETAIL_SQL = f"WITH {VALIDATED_CTES}, {detail_ctes(REFRESH_SOURCE)} SELECT {DETAIL_SELECT} FROM detail"

INVOICE_FEED_BATCH_SUMMARY_SQL = f"""
WITH {VALIDATED_CTES},
counts AS (
  SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE reason IS NULL) AS accepted,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM validated GROUP BY batch_id
),
copies AS (
  SELECT batch_id, sum(k - 1) AS resent_copies FROM (
    SELECT batch_id, count(*) AS k FROM invoice_feed
    GROUP BY batch_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
  ) GROUP BY batch_id
),
known AS (SELECT DISTINCT trim(invoice_no, {WS}) AS known FROM invoice_lines WHERE invoice_no IS NOT NULL),
inv AS (
  SELECT a.batch_id, count(*) FILTER (WHERE k.known IS NOT NULL) AS restated_invoices,
         count(*) FILTER (WHERE k.known IS NULL) AS new_invoices
  FROM (SELECT DISTINCT batch_id, invoice_no FROM accepted) a LEFT JOIN known k ON k.known = a.invoice_no
  GROUP BY a.batch_id
)
SELECT c.batch_id, c.rows, c.accepted, c.rejected, CAST(coalesce(p.resent_copies, 0) AS BIGINT) AS resent_copies,
       CAST(coalesce(i.restated_invoices, 0) AS BIGINT) AS restated_invoices, CAST(coalesce(i.new_invoices, 0) AS BIGINT) AS new_invoices
FROM counts c LEFT JOIN copies p USING (batch_id) LEFT JOIN inv i USING (batch_id)
"""

RESTATED_INVOICE_CHANGES_SQL = f"""
WITH {VALIDATED_CTES},
restated AS (
  SELECT DISTINCT invoice_no FROM invoice_lines
  WHERE invoice_no IS NOT NULL AND invoice_no IN (SELECT invoice_no FROM accepted)
),
old AS (
  SELECT invoice_no, count(*) AS old_lines, sum(quantity) AS old_units,
         CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS old_value
  FROM invoice_lines WHERE invoice_no IN (SELECT invoice_no FROM restated) GROUP BY invoice_no
),
new AS (
  SELECT invoice_no, max(winning_batch) AS winning_batch, count(*) AS new_lines, sum(quantity) AS new_units,
         CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS new_value
  FROM winners WHERE invoice_no IN (SELECT invoice_no FROM restated) GROUP BY invoice_no
)
SELECT o.invoice_no, n.winning_batch, o.old_lines, o.old_units, o.old_value, n.new_lines, n.new_units, n.new_value
FROM old o JOIN new n USING (invoice_no)
"""

_FROM_SOURCE = (
    "SELECT customer_id, country, invoice_no, invoice_ts, quantity, unit_price, TIMESTAMP '2011-12-02 00:00:00' AS as_of "
    "FROM invoice_lines WHERE invoice_ts BETWEEN TIMESTAMP '2010-12-01 00:00:00' AND TIMESTAMP '2011-12-02 00:00:00'"
)

PERSONA_TRANSITIONS_SQL = f"""
WITH {VALIDATED_CTES},
before AS (WITH {detail_ctes(_FROM_SOURCE)} SELECT customer_id, country, customer_persona FROM detail),
after AS (WITH {detail_ctes(REFRESH_SOURCE)} SELECT customer_id, country, customer_persona FROM detail)
SELECT coalesce(b.customer_persona, '(none)') AS from_persona, coalesce(a.customer_persona, '(none)') AS to_persona,
       count(*) AS segments
FROM before b FULL OUTER JOIN after a ON a.customer_id = b.customer_id AND a.country IS NOT DISTINCT FROM b.country
GROUP BY ALL
"""

PERSONA_MIGRATION_VALUE_SQL = f"""
WITH {VALIDATED_CTES},
before AS (WITH {detail_ctes(_FROM_SOURCE)} SELECT customer_id, country, customer_persona, monetary FROM detail),
after AS (WITH {detail_ctes(REFRESH_SOURCE)} SELECT customer_id, country, customer_persona, monetary FROM detail),
per AS (
  SELECT coalesce(b.customer_persona, '(none)') AS from_persona, coalesce(a.customer_persona, '(none)') AS to_persona,
         count(*) AS segments,
         CAST(coalesce(sum(b.monetary), 0) AS DECIMAL(38,4)) AS revenue_before,
         CAST(coalesce(sum(a.monetary), 0) AS DECIMAL(38,4)) AS revenue_after
  FROM before b FULL OUTER JOIN after a ON a.customer_id = b.customer_id AND a.country IS NOT DISTINCT FROM b.country
  GROUP BY ALL
)
SELECT from_persona, to_persona, segments, revenue_before, revenue_after,
       CAST(revenue_after - revenue_before AS DECIMAL(38,4)) AS revenue_change
FROM per
"""
