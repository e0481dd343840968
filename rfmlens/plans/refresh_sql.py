"""Reference SQL (DuckDB dialect) for the monthly run."""

from __future__ import annotations

from .detail_sql import detail_ctes, money_units
from .feed_sql import REFRESH_SOURCE, VALIDATED_CTES
from .reports_sql import avg_money_sql, pct_sql

MONTHLY_REFRESH_SQL = f"""
WITH {VALIDATED_CTES}, {detail_ctes(REFRESH_SOURCE)},
members AS (SELECT DISTINCT group_name, persona FROM persona_groups),
items AS (
  SELECT 'total' AS report, NULL AS item, count(*) AS segments, sum(monetary) AS revenue FROM detail
  UNION ALL SELECT 'code', rfm_score, count(*), sum(monetary) FROM detail GROUP BY rfm_score
  UNION ALL SELECT 'persona', customer_persona, count(*), sum(monetary) FROM detail GROUP BY customer_persona
  UNION ALL SELECT 'country', country, count(*), sum(monetary) FROM detail GROUP BY country
  UNION ALL SELECT 'group', group_name, count(customer_id), sum(monetary) FROM members LEFT JOIN detail ON customer_persona = persona GROUP BY group_name
),
sums AS (SELECT report, item, segments, CAST(coalesce(revenue, 0) AS DECIMAL(38,4)) AS revenue FROM items),
whole AS (SELECT segments AS n, revenue AS value FROM sums WHERE report = 'total')
SELECT report, item, segments,
       CASE WHEN segments = 0 THEN 0 ELSE {pct_sql('segments', 'n')} END AS pct_segments, revenue,
       CASE WHEN segments = 0 THEN 0 ELSE {pct_sql(money_units('revenue'), money_units('value'))} END AS pct_revenue,
       {avg_money_sql('revenue', 'segments')} AS avg_segment_value
FROM sums, whole
"""
