"""The scoring run: invoice lines to one scored, classified row per segment.

Plan shape for the flagship detail report::

    parquet scan (pushed: invoice_ts range, customer_id not null; 6 columns)
      -> partial agg by (customer, country, invoice)   [map side]
      -> shuffle by (customer, country, invoice)       [hot customer spread by invoice]
      -> agg by (customer, country)                    [partial, then shuffle by segment]
      -> spend filter, recency, order averages -> reliable checkpoint
      -> exact quartiles (three small passes over the checkpoint)
      -> scores as literal comparisons, persona by broadcast of the 64 codes

The only shuffles are the two aggregation levels; scoring and classification
are narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import REFERENCE_WINDOW, ScoringWindow
from ..functions.timefn import ntz
from ..operators import personas as P
from ..operators.quantiles import pivot_cutpoints
from ..operators.scoring import metric_percentiles, score_segments
from ..operators.segments import (
    add_recency,
    cohort_month,
    dropped_reason,
    identified_lines,
    kept_filter,
    order_averages,
    scoring_lines,
    segment_metrics,
    window_lines,
)
from ..session import new_output_dir, stable
from ..sources import tables
from ..sources.own_table import InvoiceSource, invoice_lines_from

SEGMENT_METRIC_COLUMNS = ["customer_id", "country", "frequency", "monetary", "total_quantity", "cohort_date", "last_order_date"]

DETAIL_SCHEMA_DDL = (
    "customer_id bigint, cohort_date timestamp_ntz, cohort_month timestamp_ntz, country string, recency bigint, "
    "frequency bigint, monetary decimal(38,4), r_score bigint, f_score bigint, m_score bigint, fm_score bigint, "
    "rfm_score string, aov decimal(38,2), quantity_per_order decimal(38,2), customer_persona string"
)

DETAIL_COLUMNS = [
    "customer_id",
    "cohort_date",
    "cohort_month",
    "country",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "fm_score",
    "rfm_score",
    "aov",
    "quantity_per_order",
    "customer_persona",
]


def kept_from_metrics(metrics: DataFrame, as_of: str | Column) -> DataFrame:
    """Kept segments with recency, cohort month and order averages, ready to score.

    ``as_of`` is a timestamp text or a column (one as-of instant per window).
    """
    kept = add_recency(metrics.where(kept_filter()), ntz(as_of) if isinstance(as_of, str) else as_of)
    return kept.withColumns(order_averages()).withColumn("cohort_month", cohort_month())


def kept_segments_of(lines: DataFrame, window: ScoringWindow = REFERENCE_WINDOW, with_returns: bool = False) -> DataFrame:
    """Checkpointed kept segments of ``window``; every score is computed over these."""
    metrics = segment_metrics(scoring_lines(lines, window), with_returns=with_returns)
    return stable(kept_from_metrics(metrics, window.as_of_ts))


def detail_from_kept(kept: DataFrame, rules: DataFrame, group_keys=(), method: str = "exact", accuracy=None) -> DataFrame:
    scored = score_segments(kept, group_keys, method, accuracy)
    return P.assign_persona(scored, rules)


def persona_detail_of(
    lines: DataFrame,
    rules: DataFrame,
    window: ScoringWindow = REFERENCE_WINDOW,
    method: str = "exact",
    accuracy: int | None = None,
) -> DataFrame:
    """The detail report for any invoice-line DataFrame and rule table."""
    kept = kept_segments_of(lines, window)
    return detail_from_kept(kept, rules, (), method, accuracy).select(*DETAIL_COLUMNS)


# ---------------------------------------------------------------- entry points


def typed_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line with the six scoring columns, typed; nothing filtered."""
    return tables.typed_invoice_lines(spark, tables_dir)


def window_lines_report(spark: SparkSession, tables_dir: str, window: ScoringWindow = REFERENCE_WINDOW) -> DataFrame:
    """Invoice lines inside the scoring window, all eight columns unchanged."""
    return window_lines(tables.invoice_lines(spark, tables_dir), window.start, window.end)


def identified_window_lines(spark: SparkSession, tables_dir: str, window: ScoringWindow = REFERENCE_WINDOW) -> DataFrame:
    """Window lines that name a customer; guest sales are dropped before aggregation."""
    return identified_lines(window_lines_report(spark, tables_dir, window))


def segment_metrics_report(spark: SparkSession, tables_dir: str, window: ScoringWindow = REFERENCE_WINDOW) -> DataFrame:
    """Per segment: invoices, net spend, units, first and last time, before the spend filter."""
    lines = tables.invoice_lines(spark, tables_dir)
    return segment_metrics(scoring_lines(lines, window)).select(*SEGMENT_METRIC_COLUMNS)


def kept_segments(spark: SparkSession, tables_dir: str, window: ScoringWindow = REFERENCE_WINDOW) -> DataFrame:
    """Segments with known, non-negative spend and recency in whole days: the scored population."""
    kept = add_recency(segment_metrics(scoring_lines(tables.invoice_lines(spark, tables_dir), window)).where(kept_filter()), ntz(window.as_of_ts))
    return kept.select("customer_id", "country", "recency", "frequency", "monetary")


def dropped_segments(spark: SparkSession, tables_dir: str, window: ScoringWindow = REFERENCE_WINDOW) -> DataFrame:
    """Segments the spend filter removes, with the reason ('negative' or 'no_spend')."""
    metrics = segment_metrics(scoring_lines(tables.invoice_lines(spark, tables_dir), window))
    return metrics.where(~F.coalesce(kept_filter(), F.lit(False))).select(
        "customer_id", "country", "frequency", "monetary", dropped_reason().alias("reason")
    )


def metric_percentiles_report(spark: SparkSession, tables_dir: str, window: ScoringWindow = REFERENCE_WINDOW) -> DataFrame:
    """Exact 0th..100th percentiles of recency, frequency and monetary over kept segments."""
    kept = kept_segments_of(tables.invoice_lines(spark, tables_dir), window)
    return metric_percentiles(kept, (), range(101), "exact").select("metric", "percentile", "value")


def approx_metric_percentiles(spark: SparkSession, tables_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Sketch percentiles with rank error at most ``rank_error * n``; min and max exact."""
    kept = kept_segments_of(tables.invoice_lines(spark, tables_dir))
    accuracy = int(round(1 / rank_error))
    return metric_percentiles(kept, (), range(101), "approx", accuracy).select("metric", "percentile", "value")


def quartile_cutpoints(spark: SparkSession, tables_dir: str, window: ScoringWindow = REFERENCE_WINDOW) -> DataFrame:
    """p25, p50, p75 and p100 of each metric: the score boundaries."""
    kept = kept_segments_of(tables.invoice_lines(spark, tables_dir), window)
    pct = metric_percentiles(kept, (), (25, 50, 75, 100), "exact")
    return pivot_cutpoints(pct, ["metric"]).select("metric", "p25", "p50", "p75", "p100")


def segment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-4 scores per kept segment and the three-digit code."""
    kept = kept_segments_of(tables.invoice_lines(spark, tables_dir))
    return score_segments(kept).select("customer_id", "country", "r_score", "f_score", "m_score", "fm_score", "rfm_score")


def segment_order_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average order value and units per order per kept segment."""
    kept = kept_from_metrics(segment_metrics(scoring_lines(tables.invoice_lines(spark, tables_dir), REFERENCE_WINDOW)), REFERENCE_WINDOW.as_of_ts)
    return kept.select("customer_id", "country", "aov", "quantity_per_order")


def rfm_code_personas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The persona of each of the 64 codes under the ordered rules."""
    return P.code_personas(tables.persona_rules(spark, tables_dir))


def persona_rules_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid codes, shadowed codes and winning codes of the rule table; fails without one default."""
    return P.validate_rules(tables.persona_rules(spark, tables_dir))


def persona_detail(spark: SparkSession, tables_dir: str, window: ScoringWindow = REFERENCE_WINDOW) -> DataFrame:
    """The flagship report: one scored, classified row per customer-country segment."""
    return persona_detail_of(tables.invoice_lines(spark, tables_dir), tables.persona_rules(spark, tables_dir), window)


def persona_detail_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship report written as the detail table that feeds the dashboard, read back.

    ``out_dir`` must not exist yet; by default a new folder under the
    cluster's shared checkpoint folder is used.
    """
    out = out_dir or new_output_dir(spark, "persona-detail")
    persona_detail(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return spark.read.schema(DETAIL_SCHEMA_DDL).parquet(out).select(*DETAIL_COLUMNS)


def persona_detail_from(
    spark: SparkSession, source: InvoiceSource, columns: dict[str, str], rules: DataFrame, window: ScoringWindow = REFERENCE_WINDOW
) -> DataFrame:
    """The detail report on a user's own invoice table; see :func:`invoice_lines_from` for the column mapping."""
    return persona_detail_of(invoice_lines_from(source.read(spark), columns), rules, window)


def approx_persona_detail(spark: SparkSession, tables_dir: str, rank_error: float = 0.001) -> DataFrame:
    """The detail report scored against sketch quartiles (p100 exact) for very large bases."""
    return persona_detail_of(
        tables.invoice_lines(spark, tables_dir),
        tables.persona_rules(spark, tables_dir),
        REFERENCE_WINDOW,
        "approx",
        int(round(1 / rank_error)),
    )


def per_country_persona_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail report with each country scored against its own quartile cut points."""
    kept = kept_segments_of(tables.invoice_lines(spark, tables_dir))
    rules = tables.persona_rules(spark, tables_dir)
    return detail_from_kept(kept, rules, ["country"]).select(*DETAIL_COLUMNS)


def rfm_score_distribution_of(detail: DataFrame) -> DataFrame:
    return detail.groupBy("rfm_score").agg(F.count("*").alias("n")).orderBy("n", "rfm_score")


def rfm_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments per observed RFM code, rarest first."""
    kept = kept_segments_of(tables.invoice_lines(spark, tables_dir))
    return rfm_score_distribution_of(score_segments(kept))


def persona_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per persona: observed codes mapping to it and segments holding it, largest first.

    Codes are counted first (at most 64 rows) and classified afterwards, so
    the persona lookup runs on the histogram, not on every segment.
    """
    kept = kept_segments_of(tables.invoice_lines(spark, tables_dir))
    hist = score_segments(kept).groupBy("rfm_score").agg(F.count("*").alias("n"))
    classified = P.assign_persona(hist, tables.persona_rules(spark, tables_dir))
    return (
        classified.groupBy("customer_persona")
        .agg(F.count("rfm_score").alias("persona_rfm_count"), F.sum("n").alias("total_customers"))
        .orderBy(F.desc("total_customers"), "customer_persona")
    )


def rfm_code_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 64 codes with persona, segments and revenue, zeros included."""
    detail = persona_detail(spark, tables_dir)
    per_code = detail.groupBy("rfm_score").agg(F.count("*").alias("segments"), F.sum("monetary").alias("revenue"))
    codes = P.code_personas(tables.persona_rules(spark, tables_dir))
    return codes.join(per_code, "rfm_score", "left").select(
        "rfm_score",
        "customer_persona",
        F.coalesce("segments", F.lit(0)).cast("bigint").alias("segments"),
        F.coalesce("revenue", F.lit(0).cast("decimal(38,4)")).alias("revenue"),
    )


def rfm_score_distribution_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments per (country, code) with codes from the global cut points."""
    kept = kept_segments_of(tables.invoice_lines(spark, tables_dir))
    return score_segments(kept).groupBy("country", "rfm_score").agg(F.count("*").alias("n"))
