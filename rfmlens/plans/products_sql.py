"""Reference SQL (DuckDB dialect) for the product mix job."""

from __future__ import annotations

from .detail_sql import REFERENCE_DETAIL_CTES

STOCK_CODE_PERSONA_MIX_SQL = f"""
WITH {REFERENCE_DETAIL_CTES},
lines AS (
  SELECT l.stock_code, l.quantity, l.unit_price, d.customer_id, d.country, d.customer_persona
  FROM invoice_lines l JOIN detail d ON l.customer_id = d.customer_id AND l.country IS NOT DISTINCT FROM d.country
  WHERE l.invoice_ts BETWEEN TIMESTAMP '2010-12-01 00:00:00' AND TIMESTAMP '2011-12-02 00:00:00'
)
SELECT stock_code, customer_persona,
       count(DISTINCT (customer_id, country)) AS segments,
       count(*) AS lines,
       sum(quantity) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS net_value
FROM lines GROUP BY stock_code, customer_persona
"""
