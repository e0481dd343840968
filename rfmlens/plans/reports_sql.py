"""Reference SQL (DuckDB dialect) stating what the reports return."""

from __future__ import annotations

from .detail_sql import REFERENCE_DETAIL_CTES, money_units, round_ratio_sql

D = REFERENCE_DETAIL_CTES


def pct_sql(part_units: str, whole_units: str, scale: int = 1) -> str:
    """100 * part / whole to ``scale`` decimals, from whole-number operands of equal scale."""
    return round_ratio_sql(f"CAST({part_units} AS HUGEINT) * {10 ** (scale + 2)}", whole_units, scale)


def avg_money_sql(money: str, count: str) -> str:
    """money / count to two decimals."""
    return round_ratio_sql(f"{money_units(money)} * 100", f"CAST({count} AS HUGEINT) * 10000", 2)


def avg_int_sql(total: str, count: str) -> str:
    return round_ratio_sql(f"CAST({total} AS HUGEINT) * 100", count, 2)


PER_PERSONA = "per AS (SELECT customer_persona, count(*) AS segments, sum(monetary) AS revenue FROM detail GROUP BY customer_persona)"

PORTFOLIO_TOTALS_SQL = f"""
WITH {D},
per_customer AS (SELECT customer_id, count(*) AS k, sum(monetary) AS rev FROM detail GROUP BY customer_id)
SELECT CAST(coalesce(sum(k), 0) AS BIGINT) AS segments, count(*) AS customers,
       count(*) FILTER (WHERE k > 1) AS multi_country_customers, CAST(sum(rev) AS DECIMAL(38,4)) AS revenue
FROM per_customer
"""

MULTI_COUNTRY_CUSTOMERS_SQL = f"""
WITH {D},
counted AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_countries FROM detail)
SELECT customer_id, country, n_countries, rfm_score, monetary, customer_persona FROM counted WHERE n_countries > 1
"""

PERSONA_REVENUE_SQL = f"""
WITH {D}, {PER_PERSONA},
tot AS (SELECT sum(segments) AS all_segments, sum(revenue) AS all_revenue FROM per)
SELECT customer_persona, segments,
       {pct_sql('segments', 'all_segments')} AS pct_segments,
       CAST(revenue AS DECIMAL(38,4)) AS revenue,
       {pct_sql(money_units('revenue'), money_units('all_revenue'))} AS pct_revenue,
       {avg_money_sql('revenue', 'segments')} AS avg_segment_value
FROM per, tot ORDER BY revenue DESC, customer_persona
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH {D}, {PER_PERSONA},
tot AS (SELECT sum(segments) AS all_segments, sum(revenue) AS all_revenue FROM per),
run AS (
  SELECT customer_persona,
         row_number() OVER w AS position,
         sum(segments) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_segments,
         sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_revenue
  FROM per WINDOW w AS (ORDER BY revenue DESC, customer_persona)
)
SELECT customer_persona, CAST(position AS BIGINT) AS position, CAST(cum_segments AS BIGINT) AS cum_segments,
       CAST(cum_revenue AS DECIMAL(38,4)) AS cum_revenue,
       {pct_sql('cum_segments', 'all_segments')} AS cum_pct_segments,
       {pct_sql(money_units('cum_revenue'), money_units('all_revenue'))} AS cum_pct_revenue
FROM run, tot
"""

PERSONA_VALUE_RANKING_SQL = f"""
WITH {D}, {PER_PERSONA}
SELECT p.customer_persona, p.segments, {avg_money_sql('p.revenue', 'p.segments')} AS avg_segment_value,
       CAST(1 + (SELECT count(*) FROM per q WHERE q.revenue * p.segments > p.revenue * q.segments) AS BIGINT) AS value_rank
FROM per p
"""

PERSONA_VALUE_RATIO_SQL = f"""
WITH {D}, {PER_PERSONA},
focus AS (SELECT revenue AS f_rev, segments AS f_seg FROM per WHERE customer_persona = 'At Risk')
SELECT customer_persona,
       {round_ratio_sql(f"{money_units('f_rev')} * segments * 100", f"{money_units('revenue')} * f_seg", 2)} AS value_ratio
FROM per, focus WHERE customer_persona <> 'At Risk'
"""

PERSONA_GROUP_ROLLUP_SQL = f"""
WITH {D}, {PER_PERSONA},
tot AS (SELECT sum(segments) AS all_segments, sum(revenue) AS all_revenue FROM per),
members AS (SELECT DISTINCT group_name, persona FROM persona_groups),
g AS (
  SELECT m.group_name, CAST(coalesce(sum(p.segments), 0) AS BIGINT) AS segments,
         CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(38,4)) AS revenue
  FROM members m LEFT JOIN per p ON p.customer_persona = m.persona GROUP BY m.group_name
)
SELECT group_name, segments, {pct_sql('segments', 'coalesce(all_segments, 0)')} AS pct_segments, revenue,
       {pct_sql(money_units('revenue'), money_units('all_revenue'))} AS pct_revenue
FROM g LEFT JOIN tot ON TRUE
"""

COUNTRY_DISTRIBUTION_BODY = f"""
WITH {D},
per AS (SELECT country, count(*) AS segments FROM detail GROUP BY country),
dist AS (
  SELECT country, segments, {pct_sql('segments', 'sum(segments) OVER ()')} AS pct_segments FROM per
)"""

COUNTRY_DISTRIBUTION_SQL = f"{COUNTRY_DISTRIBUTION_BODY} SELECT * FROM dist ORDER BY segments DESC, country ASC NULLS LAST"

TOP_COUNTRIES_SQL = f"""{COUNTRY_DISTRIBUTION_BODY},
ranked AS (SELECT row_number() OVER (ORDER BY segments DESC, country ASC NULLS LAST) AS rank_position, * FROM dist)
SELECT CAST(rank_position AS BIGINT) AS rank_position, country, segments, pct_segments FROM ranked WHERE rank_position <= 4
"""

COUNTRY_PERSONA_MATRIX_SQL = f"""
WITH {D},
per AS (SELECT country, customer_persona, count(*) AS segments, sum(monetary) AS revenue FROM detail GROUP BY country, customer_persona)
SELECT country, customer_persona, segments, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       {pct_sql('segments', 'sum(segments) OVER (PARTITION BY country)')} AS pct_of_country,
       {avg_money_sql('revenue', 'segments')} AS avg_segment_value
FROM per
"""

PERSONA_PROFILES_SQL = f"""
WITH {D},
ranked AS (
  SELECT customer_persona, monetary, row_number() OVER (PARTITION BY customer_persona ORDER BY monetary) AS rn,
         count(*) OVER (PARTITION BY customer_persona) AS n
  FROM detail
),
med AS (SELECT customer_persona, monetary AS median_monetary FROM ranked WHERE rn = greatest(1, (n + 1) // 2)),
stats AS (
  SELECT customer_persona, count(*) AS segments,
         min(recency) AS min_recency, sum(recency) AS sum_recency, max(recency) AS max_recency,
         min(frequency) AS min_frequency, sum(frequency) AS sum_frequency, max(frequency) AS max_frequency,
         min(monetary) AS min_monetary, sum(monetary) AS sum_monetary, max(monetary) AS max_monetary
  FROM detail GROUP BY customer_persona
)
SELECT s.customer_persona, segments, min_recency, {avg_int_sql('sum_recency', 'segments')} AS avg_recency, max_recency,
       min_frequency, {avg_int_sql('sum_frequency', 'segments')} AS avg_frequency, max_frequency,
       CAST(min_monetary AS DECIMAL(38,4)) AS min_monetary, {avg_money_sql('sum_monetary', 'segments')} AS avg_monetary,
       CAST(max_monetary AS DECIMAL(38,4)) AS max_monetary, CAST(median_monetary AS DECIMAL(38,4)) AS median_monetary
FROM stats s LEFT JOIN med m ON m.customer_persona = s.customer_persona
"""

SEGMENT_RETURNS_SQL = f"""
WITH {D},
ret AS (
  SELECT customer_id, country,
         CAST(count(DISTINCT CASE WHEN starts_with(invoice_no, 'C') THEN invoice_no END) AS BIGINT) AS cancelled_invoices,
         CAST(-coalesce(sum(CASE WHEN quantity < 0 THEN quantity END), 0) AS BIGINT) AS returned_units,
         CAST(-coalesce(sum(CASE WHEN quantity < 0 THEN quantity * unit_price END), 0) AS DECIMAL(38,4)) AS refund_value,
         CAST(sum(CASE WHEN quantity > 0 THEN quantity * unit_price END) AS DECIMAL(38,4)) AS gross_value
  FROM src WHERE customer_id IS NOT NULL GROUP BY customer_id, country
)
SELECT d.customer_id, d.country, d.customer_persona, r.cancelled_invoices, r.returned_units, r.refund_value, r.gross_value
FROM detail d JOIN ret r ON r.customer_id = d.customer_id AND r.country IS NOT DISTINCT FROM d.country
"""

TOP_SEGMENTS_BY_VALUE_SQL = f"""
WITH {D},
ranked AS (SELECT *, rank() OVER (ORDER BY monetary DESC) AS value_rank FROM detail)
SELECT customer_id, country, monetary, frequency, customer_persona, CAST(value_rank AS BIGINT) AS value_rank
FROM ranked WHERE value_rank <= 100
"""

WINBACK_TARGETS_SQL = f"""
WITH {D},
chosen AS (SELECT * FROM detail WHERE customer_persona = 'At Risk')
SELECT customer_id, country, rfm_score, recency, frequency, monetary,
       CAST(rank() OVER (ORDER BY monetary DESC) AS BIGINT) AS value_rank
FROM chosen ORDER BY value_rank, customer_id, country
"""

CUSTOMER_PERSONA_ROLLUP_SQL = f"""
WITH {D}
SELECT customer_id, count(*) AS n_segments, CAST(sum(monetary) AS DECIMAL(38,4)) AS total_monetary,
       list_sort(list_distinct(list(customer_persona))) AS personas,
       arg_min(customer_persona, (-monetary, country IS NULL, country)) AS top_persona,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS countries
FROM detail GROUP BY customer_id
"""

COHORT_MONTH_PERSONA_MIX_SQL = f"""
WITH {D}
SELECT cohort_month, customer_persona, count(*) AS segments, CAST(sum(monetary) AS DECIMAL(38,4)) AS revenue,
       {avg_int_sql('sum(recency)', 'count(*)')} AS avg_recency
FROM detail GROUP BY cohort_month, customer_persona
"""
