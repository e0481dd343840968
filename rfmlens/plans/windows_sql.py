"""Reference SQL (DuckDB dialect) for the multi-window jobs."""

from __future__ import annotations

from .detail_sql import DETAIL_SELECT, WINDOWED_SOURCE, detail_ctes
from .reports_sql import avg_money_sql, pct_sql

WINDOWED_DETAIL_CTES = detail_ctes(WINDOWED_SOURCE, ["window_id"], ["window_id"])

PERSONA_DETAIL_BY_WINDOW_SQL = f"WITH {WINDOWED_DETAIL_CTES} SELECT window_id, {DETAIL_SELECT} FROM detail"

PERSONA_SNAPSHOT_UPSERT_SQL = PERSONA_DETAIL_BY_WINDOW_SQL

CUTPOINTS_BY_WINDOW_SQL = f"""
WITH {WINDOWED_DETAIL_CTES},
counts AS (SELECT window_id, count(*) AS segments FROM kept GROUP BY window_id)
SELECT p.window_id, p.metric, c.segments,
       max(CASE WHEN percentile = 25 THEN value END) AS p25, max(CASE WHEN percentile = 50 THEN value END) AS p50,
       max(CASE WHEN percentile = 75 THEN value END) AS p75, max(CASE WHEN percentile = 100 THEN value END) AS p100
FROM pct p JOIN counts c ON c.window_id = p.window_id
GROUP BY p.window_id, p.metric, c.segments
"""

RFM_SCORE_DISTRIBUTION_BY_WINDOW_SQL = (
    f"WITH {WINDOWED_DETAIL_CTES} SELECT window_id, rfm_score, count(*) AS n FROM detail GROUP BY window_id, rfm_score"
)

PERSONA_COUNTS_BY_WINDOW_SQL = f"""
WITH {WINDOWED_DETAIL_CTES},
per AS (SELECT window_id, customer_persona, count(*) AS segments, sum(monetary) AS revenue FROM detail GROUP BY window_id, customer_persona)
SELECT window_id, customer_persona, segments, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       {pct_sql('segments', 'sum(segments) OVER (PARTITION BY window_id)')} AS pct_segments
FROM per
"""

SEGMENT_PERSONA_HISTORY_SQL = f"""
WITH {WINDOWED_DETAIL_CTES},
hist AS (SELECT * FROM detail WHERE window_id BETWEEN 2 AND 13),
segs AS (SELECT DISTINCT customer_id, country FROM hist),
grid AS (SELECT s.customer_id, s.country, w.w FROM segs s, range(2, 14) w(w)),
filled AS (
  SELECT g.customer_id, g.country, g.w, h.customer_persona AS p
  FROM grid g LEFT JOIN hist h
    ON h.customer_id = g.customer_id AND h.country IS NOT DISTINCT FROM g.country AND h.window_id = g.w
),
changes AS (
  SELECT customer_id, country, w, p, lead(p) OVER (PARTITION BY customer_id, country ORDER BY w) AS nxt FROM filled
)
SELECT customer_id, country, list(p ORDER BY w) AS personas,
       CAST(count(*) FILTER (WHERE p IS NOT NULL AND nxt IS NOT NULL AND p <> nxt) AS BIGINT) AS n_changes,
       CAST(min(w) FILTER (WHERE p IS NOT NULL) AS BIGINT) AS first_window,
       CAST(max(w) FILTER (WHERE p IS NOT NULL) AS BIGINT) AS last_window
FROM changes GROUP BY customer_id, country
"""

_PREVIOUS = "OVER (PARTITION BY customer_id, country ORDER BY w.window_end, d.window_id)"

SEGMENT_SCORES_BY_WINDOW_SQL = f"""
WITH {WINDOWED_DETAIL_CTES}
SELECT d.window_id, customer_id, country, r_score, f_score, m_score,
       r_score - lag(r_score) {_PREVIOUS} AS r_change, f_score - lag(f_score) {_PREVIOUS} AS f_change, m_score - lag(m_score) {_PREVIOUS} AS m_change
FROM detail d JOIN scoring_windows w ON w.window_id = d.window_id
"""

PERSONA_REPURCHASE_RATES_SQL = f"""
WITH {WINDOWED_DETAIL_CTES},
next_days AS (
  SELECT w.window_id, l.customer_id, l.country, sum(l.quantity * l.unit_price) AS value
  FROM scoring_windows w JOIN invoice_lines l ON l.invoice_ts > w.window_end AND l.invoice_ts <= w.window_end + INTERVAL 2160 HOUR
  WHERE w.window_id BETWEEN 2 AND 10 AND l.customer_id IS NOT NULL
    AND coalesce(l.quantity >= 0, true) AND coalesce(NOT starts_with(l.invoice_no, 'C'), true)
  GROUP BY ALL
),
per AS (
  SELECT d.window_id, d.customer_persona, count(*) AS segments, count(n.window_id) AS returned, CAST(coalesce(sum(n.value), 0) AS DECIMAL(38,4)) AS followup_revenue
  FROM detail d LEFT JOIN next_days n
    ON n.window_id = d.window_id AND n.customer_id = d.customer_id AND n.country IS NOT DISTINCT FROM d.country
  WHERE d.window_id BETWEEN 2 AND 10 GROUP BY ALL
)
SELECT window_id, customer_persona, segments, returned, {pct_sql('returned', 'segments')} AS pct_returned,
       followup_revenue, {avg_money_sql('followup_revenue', 'segments')} AS avg_followup_value
FROM per
"""
