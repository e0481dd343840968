"""Reference SQL (DuckDB dialect) stating what the scoring queries return.

Each constant is one self-contained query over the tables registered as
views under their own names. They state results with plain window functions
and integer arithmetic, and the test suite compares the Spark jobs with them.
"""

from __future__ import annotations

from ..config import REFERENCE_END, REFERENCE_START


def round_ratio_sql(num_units: str, den_units: str, scale: int) -> str:
    """``num_units / den_units`` rounded half away from zero to ``scale`` places, as DECIMAL(38, scale).

    Both operands are whole numbers already scaled so that their quotient is
    the value times ``10^scale``.
    """
    units = (
        f"(sign(CAST({num_units} AS HUGEINT)) * sign(CAST({den_units} AS HUGEINT)) * "
        f"((2 * abs(CAST({num_units} AS HUGEINT)) + abs(CAST({den_units} AS HUGEINT))) // (2 * abs(CAST({den_units} AS HUGEINT)))))"
    )
    tail = f" * CAST({10**-scale} AS DECIMAL({scale + 1},{scale}))" if scale else ""
    return f"CASE WHEN ({den_units}) <> 0 THEN CAST(CAST({units} AS DECIMAL(38,0)){tail} AS DECIMAL(38,{scale})) END"


def money_units(expr: str) -> str:
    """A decimal(38,4) amount as a whole number of 1/10000 units."""
    return f"CAST(CAST({expr} AS DECIMAL(38,4)) * 10000 AS HUGEINT)"


AOV_SQL = round_ratio_sql(f"{money_units('monetary')} * 100", "frequency * 10000", 2)
QPO_SQL = round_ratio_sql("CAST(total_quantity AS HUGEINT) * 100", "frequency", 2)


def window_source(start: str = REFERENCE_START, end: str = REFERENCE_END, table: str = "invoice_lines") -> str:
    return (
        f"SELECT customer_id, country, invoice_no, invoice_ts, quantity, unit_price, TIMESTAMP '{end}' AS as_of "
        f"FROM {table} WHERE invoice_ts BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'"
    )


WINDOWED_SOURCE = (
    "SELECT w.window_id, l.customer_id, l.country, l.invoice_no, l.invoice_ts, l.quantity, l.unit_price, w.as_of "
    "FROM invoice_lines l JOIN scoring_windows w ON l.invoice_ts BETWEEN w.window_start AND w.window_end"
)


def _pre(keys: list[str]) -> str:
    return "".join(f"{k}, " for k in keys)


def _on(left: str, right: str, keys: list[str]) -> str:
    if not keys:
        return "TRUE"
    return " AND ".join(f"{left}.{k} IS NOT DISTINCT FROM {right}.{k}" for k in keys)


def detail_ctes(source: str, keys: list[str] | None = None, cut_keys: list[str] | None = None) -> str:
    """CTEs seg, kept, pct, cuts, scored, detail over ``source`` lines.

    ``keys`` are extra segment keys (such as window_id); ``cut_keys`` group
    the percentiles (window_id for per-window runs, country for per-country).
    """
    keys = keys or []
    cut_keys = cut_keys or []
    ek, ck = _pre(keys), _pre(cut_keys)
    metric_cols = []
    for m, short in (("recency", "r"), ("frequency", "f"), ("monetary", "m")):
        for q in (25, 50, 75, 100):
            metric_cols.append(f"max(CASE WHEN metric = '{m}' AND percentile = {q} THEN value END) AS {short}{q}")
    group_by = f"GROUP BY {', '.join(cut_keys)}" if cut_keys else ""

    def score(x: str, short: str) -> str:
        return (
            f"CASE WHEN {x} <= c.{short}25 THEN 1 WHEN {x} <= c.{short}50 THEN 2 "
            f"WHEN {x} <= c.{short}75 THEN 3 WHEN {x} <= c.{short}100 THEN 4 END"
        )

    return f"""
src AS ({source}),
seg AS (
  SELECT {ek}customer_id, country, max(as_of) AS as_of,
         count(DISTINCT invoice_no) AS frequency,
         CAST(sum(quantity * unit_price) AS DECIMAL(38,4)) AS monetary,
         sum(quantity) AS total_quantity,
         min(invoice_ts) AS cohort_date, max(invoice_ts) AS last_order_date
  FROM src WHERE customer_id IS NOT NULL
  GROUP BY {ek}customer_id, country
),
kept AS (
  SELECT *, CAST((epoch_us(as_of) - epoch_us(last_order_date)) // 86400000000 AS BIGINT) AS recency
  FROM seg WHERE monetary >= 0
),
vals AS (
  SELECT {ck}'recency' AS metric, CAST(recency AS DECIMAL(38,4)) AS value FROM kept
  UNION ALL SELECT {ck}'frequency', CAST(frequency AS DECIMAL(38,4)) FROM kept
  UNION ALL SELECT {ck}'monetary', monetary FROM kept
),
metric_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {ck}metric ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY {ck}metric) AS n
  FROM vals
),
pct AS (
  SELECT {ck}metric, CAST(t.k AS BIGINT) AS percentile, value
  FROM metric_ranked JOIN range(0, 101) t(k) ON rn = greatest(1, (t.k * n + 99) // 100)
),
cuts AS (SELECT {ck}{', '.join(metric_cols)} FROM pct {group_by}),
scored AS (
  SELECT k.*,
         CAST(5 - ({score('k.recency', 'r')}) AS BIGINT) AS r_score,
         CAST({score('k.frequency', 'f')} AS BIGINT) AS f_score,
         CAST({score('k.monetary', 'm')} AS BIGINT) AS m_score
  FROM kept k JOIN cuts c ON {_on('k', 'c', cut_keys)}
),
coded AS (
  SELECT *, CAST((f_score + m_score + 1) // 2 AS BIGINT) AS fm_score,
         CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
  FROM scored
),
rule_codes AS (
  SELECT rule_order, persona, unnest(list_distinct(rfm_codes)) AS code FROM persona_rules WHERE NOT is_default
),
first_rule AS (SELECT code, arg_min(persona, rule_order) AS persona, min(rule_order) AS rule_order FROM rule_codes GROUP BY code),
default_rule AS (SELECT persona, rule_order FROM persona_rules WHERE is_default),
detail AS (
  SELECT {ek}customer_id, cohort_date, CAST(date_trunc('month', cohort_date) AS TIMESTAMP) AS cohort_month, country,
         recency, frequency, monetary, r_score, f_score, m_score, fm_score, rfm_score,
         {AOV_SQL} AS aov,
         {QPO_SQL} AS quantity_per_order,
         coalesce(fr.persona, (SELECT persona FROM default_rule)) AS customer_persona
  FROM coded LEFT JOIN first_rule fr ON fr.code = coded.rfm_score
)"""


DETAIL_SELECT = (
    "customer_id, cohort_date, cohort_month, country, recency, frequency, monetary, r_score, f_score, m_score, "
    "fm_score, rfm_score, aov, quantity_per_order, customer_persona"
)

REFERENCE_DETAIL_CTES = detail_ctes(window_source())

TYPED_INVOICE_LINES_SQL = "SELECT invoice_no, customer_id, country, invoice_ts, quantity, unit_price FROM invoice_lines"

WINDOW_LINES_SQL = (
    "SELECT * FROM invoice_lines "
    f"WHERE invoice_ts BETWEEN TIMESTAMP '{REFERENCE_START}' AND TIMESTAMP '{REFERENCE_END}'"
)

IDENTIFIED_WINDOW_LINES_SQL = WINDOW_LINES_SQL + " AND customer_id IS NOT NULL"

SEGMENT_METRICS_SQL = (
    f"WITH {REFERENCE_DETAIL_CTES} SELECT customer_id, country, frequency, monetary, total_quantity, cohort_date, last_order_date FROM seg"
)

KEPT_SEGMENTS_SQL = f"WITH {REFERENCE_DETAIL_CTES} SELECT customer_id, country, recency, frequency, monetary FROM kept"

DROPPED_SEGMENTS_SQL = (
    f"WITH {REFERENCE_DETAIL_CTES} SELECT customer_id, country, frequency, monetary, "
    "CASE WHEN monetary IS NULL THEN 'no_spend' ELSE 'negative' END AS reason "
    "FROM seg WHERE monetary IS NULL OR monetary < 0"
)

METRIC_PERCENTILES_SQL = f"WITH {REFERENCE_DETAIL_CTES} SELECT metric, percentile, value FROM pct"

QUARTILE_CUTPOINTS_SQL = (
    f"WITH {REFERENCE_DETAIL_CTES} SELECT metric, "
    "max(CASE WHEN percentile = 25 THEN value END) AS p25, max(CASE WHEN percentile = 50 THEN value END) AS p50, "
    "max(CASE WHEN percentile = 75 THEN value END) AS p75, max(CASE WHEN percentile = 100 THEN value END) AS p100 "
    "FROM pct GROUP BY metric"
)

SEGMENT_SCORES_SQL = (
    f"WITH {REFERENCE_DETAIL_CTES} SELECT customer_id, country, r_score, f_score, m_score, fm_score, rfm_score FROM coded"
)

SEGMENT_ORDER_AVERAGES_SQL = (
    f"WITH {REFERENCE_DETAIL_CTES} SELECT customer_id, country, {AOV_SQL} AS aov, {QPO_SQL} AS quantity_per_order FROM kept"
)

RFM_CODE_PERSONAS_SQL = f"""
WITH {REFERENCE_DETAIL_CTES},
codes AS (
  SELECT CAST(a AS VARCHAR) || CAST(b AS VARCHAR) || CAST(c AS VARCHAR) AS rfm_score
  FROM range(1, 5) x(a), range(1, 5) y(b), range(1, 5) z(c)
)
SELECT codes.rfm_score, coalesce(fr.persona, (SELECT persona FROM default_rule)) AS customer_persona,
       CAST(coalesce(fr.rule_order, (SELECT rule_order FROM default_rule)) AS INTEGER) AS rule_order
FROM codes LEFT JOIN first_rule fr ON fr.code = codes.rfm_score
"""

PERSONA_DETAIL_SQL = f"WITH {REFERENCE_DETAIL_CTES} SELECT {DETAIL_SELECT} FROM detail"

RFM_SCORE_DISTRIBUTION_SQL = (
    f"WITH {REFERENCE_DETAIL_CTES} SELECT rfm_score, count(*) AS n FROM detail GROUP BY rfm_score ORDER BY n, rfm_score"
)

PERSONA_SUMMARY_SQL = f"""
WITH {REFERENCE_DETAIL_CTES},
hist AS (SELECT rfm_score, customer_persona, count(*) AS n FROM detail GROUP BY rfm_score, customer_persona)
SELECT customer_persona, count(rfm_score) AS persona_rfm_count, CAST(sum(n) AS BIGINT) AS total_customers
FROM hist GROUP BY customer_persona ORDER BY total_customers DESC, customer_persona
"""

RFM_CODE_GRID_SQL = f"""
WITH code_personas AS ({RFM_CODE_PERSONAS_SQL}),
{REFERENCE_DETAIL_CTES}
SELECT cp.rfm_score, cp.customer_persona,
       CAST(count(d.rfm_score) AS BIGINT) AS segments,
       CAST(coalesce(sum(d.monetary), 0) AS DECIMAL(38,4)) AS revenue
FROM code_personas cp LEFT JOIN detail d ON d.rfm_score = cp.rfm_score
GROUP BY cp.rfm_score, cp.customer_persona
"""

RFM_SCORE_DISTRIBUTION_BY_COUNTRY_SQL = (
    f"WITH {REFERENCE_DETAIL_CTES} SELECT country, rfm_score, count(*) AS n FROM detail GROUP BY country, rfm_score"
)

PER_COUNTRY_PERSONA_DETAIL_SQL = f"WITH {detail_ctes(window_source(), [], ['country'])} SELECT {DETAIL_SELECT} FROM detail"

PERSONA_RULES_VALIDATION_SQL = """
WITH written AS (
  SELECT DISTINCT rule_order, persona, unnest(rfm_codes) AS rfm_code FROM persona_rules WHERE NOT is_default
)
SELECT w.rule_order, w.persona, w.rfm_code,
       coalesce(regexp_full_match(w.rfm_code, '[1-4]{3}'), false) AS is_valid,
       (SELECT min(e.rule_order) FROM written e WHERE e.rfm_code = w.rfm_code AND e.rule_order < w.rule_order) AS shadowed_by,
       coalesce(regexp_full_match(w.rfm_code, '[1-4]{3}'), false)
         AND (SELECT min(e.rule_order) FROM written e WHERE e.rfm_code = w.rfm_code AND e.rule_order < w.rule_order) IS NULL AS wins
FROM written w
"""
