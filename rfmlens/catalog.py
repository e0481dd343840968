"""Every job of the library by name, with the reference SQL that states its result.

A job is a function ``(spark, tables_dir) -> DataFrame``. ``sql`` is DuckDB
SQL over the same tables, or None where the result is not fixed by a
query (sketches, files written, streams checked by other means).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import detail as D
from .plans import detail_sql as DS
from .plans import reports as R
from .plans import reports_sql as RS
from .plans import refresh as RF
from .plans import refresh_sql as RFS
from .plans import repair as RE
from .plans import repair_sql as RES
from .plans import repurchase as RP
from .plans import extract as X
from .plans import feed as FE
from .plans import feed_sql as FS
from .plans import history as H
from .plans import history_sql as HS
from .plans import products as PR
from .plans import products_sql as PRS
from .plans import quality as Q
from .plans import windows as W
from .plans import windows_sql as WS


@dataclass(frozen=True)
class Job:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None
    doc: str


def _job(fn, sql=None) -> Job:
    return Job(fn, sql, (fn.__doc__ or "").strip().splitlines()[0])


JOBS: dict[str, Job] = {
    "typed_invoice_lines": _job(D.typed_invoice_lines, DS.TYPED_INVOICE_LINES_SQL),
    "window_lines": _job(D.window_lines_report, DS.WINDOW_LINES_SQL),
    "identified_window_lines": _job(D.identified_window_lines, DS.IDENTIFIED_WINDOW_LINES_SQL),
    "segment_metrics": _job(D.segment_metrics_report, DS.SEGMENT_METRICS_SQL),
    "kept_segments": _job(D.kept_segments, DS.KEPT_SEGMENTS_SQL),
    "dropped_segments": _job(D.dropped_segments, DS.DROPPED_SEGMENTS_SQL),
    "metric_percentiles": _job(D.metric_percentiles_report, DS.METRIC_PERCENTILES_SQL),
    "quartile_cutpoints": _job(D.quartile_cutpoints, DS.QUARTILE_CUTPOINTS_SQL),
    "segment_scores": _job(D.segment_scores, DS.SEGMENT_SCORES_SQL),
    "rfm_code_personas": _job(D.rfm_code_personas, DS.RFM_CODE_PERSONAS_SQL),
    "segment_order_averages": _job(D.segment_order_averages, DS.SEGMENT_ORDER_AVERAGES_SQL),
    "persona_rules_validation": _job(D.persona_rules_validation, DS.PERSONA_RULES_VALIDATION_SQL),
    "persona_detail": _job(D.persona_detail_table, DS.PERSONA_DETAIL_SQL),
    "rfm_score_distribution": _job(D.rfm_score_distribution, DS.RFM_SCORE_DISTRIBUTION_SQL),
    "persona_summary": _job(D.persona_summary, DS.PERSONA_SUMMARY_SQL),
    "rfm_code_grid": _job(D.rfm_code_grid, DS.RFM_CODE_GRID_SQL),
    "rfm_score_distribution_by_country": _job(D.rfm_score_distribution_by_country, DS.RFM_SCORE_DISTRIBUTION_BY_COUNTRY_SQL),
    "per_country_persona_detail": _job(D.per_country_persona_detail, DS.PER_COUNTRY_PERSONA_DETAIL_SQL),
    "approx_metric_percentiles": _job(D.approx_metric_percentiles),
    "approx_persona_detail": _job(D.approx_persona_detail),
    "portfolio_totals": _job(R.portfolio_totals, RS.PORTFOLIO_TOTALS_SQL),
    "multi_country_customers": _job(R.multi_country_customers, RS.MULTI_COUNTRY_CUSTOMERS_SQL),
    "persona_revenue": _job(R.persona_revenue, RS.PERSONA_REVENUE_SQL),
    "revenue_concentration": _job(R.revenue_concentration, RS.REVENUE_CONCENTRATION_SQL),
    "persona_value_ranking": _job(R.persona_value_ranking, RS.PERSONA_VALUE_RANKING_SQL),
    "persona_value_ratio": _job(R.persona_value_ratio, RS.PERSONA_VALUE_RATIO_SQL),
    "persona_group_rollup": _job(R.persona_group_rollup, RS.PERSONA_GROUP_ROLLUP_SQL),
    "country_distribution": _job(R.country_distribution, RS.COUNTRY_DISTRIBUTION_SQL),
    "top_countries": _job(R.top_countries, RS.TOP_COUNTRIES_SQL),
    "country_persona_matrix": _job(R.country_persona_matrix, RS.COUNTRY_PERSONA_MATRIX_SQL),
    "persona_profiles": _job(R.persona_profiles, RS.PERSONA_PROFILES_SQL),
    "segment_returns": _job(R.segment_returns, RS.SEGMENT_RETURNS_SQL),
    "top_segments_by_value": _job(R.top_segments_by_value, RS.TOP_SEGMENTS_BY_VALUE_SQL),
    "winback_targets": _job(R.winback_targets, RS.WINBACK_TARGETS_SQL),
    "customer_persona_rollup": _job(R.customer_persona_rollup, RS.CUSTOMER_PERSONA_ROLLUP_SQL),
    "cohort_month_persona_mix": _job(R.cohort_month_persona_mix, RS.COHORT_MONTH_PERSONA_MIX_SQL),
    "persona_detail_by_window": _job(W.persona_detail_by_window, WS.PERSONA_DETAIL_BY_WINDOW_SQL),
    "cutpoints_by_window": _job(W.cutpoints_by_window, WS.CUTPOINTS_BY_WINDOW_SQL),
    "rfm_score_distribution_by_window": _job(W.rfm_score_distribution_by_window, WS.RFM_SCORE_DISTRIBUTION_BY_WINDOW_SQL),
    "persona_counts_by_window": _job(W.persona_counts_by_window, WS.PERSONA_COUNTS_BY_WINDOW_SQL),
    "segment_persona_history": _job(W.segment_persona_history, WS.SEGMENT_PERSONA_HISTORY_SQL),
    "persona_snapshot_upsert": _job(W.persona_snapshot_upsert, WS.PERSONA_SNAPSHOT_UPSERT_SQL),
    "segment_scores_by_window": _job(W.segment_scores_by_window, WS.SEGMENT_SCORES_BY_WINDOW_SQL),
    "persona_repurchase_rates": _job(RP.persona_repurchase_rates, WS.PERSONA_REPURCHASE_RATES_SQL),
    "monthly_refresh": _job(RF.monthly_refresh, RFS.MONTHLY_REFRESH_SQL),
    "invoice_feed_ingest": _job(FE.invoice_feed_ingest, FS.INVOICE_FEED_INGEST_SQL),
    "invoice_feed_rejects": _job(FE.invoice_feed_rejects, FS.INVOICE_FEED_REJECTS_SQL),
    "invoice_lines_merge": _job(FE.invoice_lines_merge, FS.INVOICE_LINES_MERGE_SQL),
    "refreshed_persona_detail": _job(FE.refreshed_persona_detail, FS.REFRESHED_PERSONA_DETAIL_SQL),
    "invoice_feed_batch_summary": _job(FE.invoice_feed_batch_summary, FS.INVOICE_FEED_BATCH_SUMMARY_SQL),
    "restated_invoice_changes": _job(FE.restated_invoice_changes, FS.RESTATED_INVOICE_CHANGES_SQL),
    "persona_transitions": _job(FE.persona_transitions, FS.PERSONA_TRANSITIONS_SQL),
    "persona_migration_value": _job(FE.persona_migration_value, FS.PERSONA_MIGRATION_VALUE_SQL),
    "stock_code_persona_mix": _job(PR.stock_code_persona_mix, PRS.STOCK_CODE_PERSONA_MIX_SQL),
    "customer_first_purchase": _job(H.customer_first_purchase, HS.CUSTOMER_FIRST_PURCHASE_SQL),
    "cohort_retention": _job(H.cohort_retention, HS.COHORT_RETENTION_SQL),
    "monthly_revenue_by_country": _job(H.monthly_revenue_by_country, HS.MONTHLY_REVENUE_BY_COUNTRY_SQL),
    "invoice_lines_quality_report": _job(Q.invoice_lines_quality_report, HS.INVOICE_LINES_QUALITY_REPORT_SQL),
    "duplicate_line_groups": _job(Q.duplicate_line_groups, HS.DUPLICATE_LINE_GROUPS_SQL),
    "inconsistent_invoices": _job(Q.inconsistent_invoices, HS.INCONSISTENT_INVOICES_SQL),
    "invoice_lines_repair": _job(RE.invoice_lines_repair, RES.INVOICE_LINES_REPAIR_SQL),
    "country_spelling_variants": _job(Q.country_spelling_variants, HS.COUNTRY_SPELLING_VARIANTS_SQL),
    "approx_customers_by_country": _job(Q.approx_customers_by_country),
    "dashboard_extract": _job(X.dashboard_extract, DS.PERSONA_DETAIL_SQL),
}
