"""What each persona buys: the product mix of the scored base.

Invoice lines are joined to the persona of their segment. Joining lines
directly would shuffle every line by segment, and the wholesale customer's
segment alone would land in one task. Instead lines are first reduced, with
map-side partial aggregation, to one row per (segment, stock code): a
segment contributes at most one row per product, so even the largest
segment is bounded by the catalogue size. Those rows then join the
one-row-per-segment persona table on the segment key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import REFERENCE_WINDOW, ScoringWindow
from ..operators.segments import line_value, scoring_lines
from ..sources import tables
from .detail import persona_detail_of


def product_persona_mix_of(lines: DataFrame, detail: DataFrame) -> DataFrame:
    """Per (stock_code, customer_persona): segments buying it, lines, units and net value.

    ``lines`` are the scored window's identified lines; ``detail`` holds one
    row per scored segment. Lines of segments the spend filter dropped have
    no persona and are left out.
    """
    per_segment = lines.groupBy("customer_id", "country", "stock_code").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("net_value"),
    )
    personas = detail.select(
        F.col("customer_id").alias("p_customer_id"), F.col("country").alias("p_country"), "customer_persona"
    )
    cond = (per_segment["customer_id"] == personas["p_customer_id"]) & per_segment["country"].eqNullSafe(
        personas["p_country"]
    )
    joined = per_segment.join(personas, cond, "inner")
    return joined.groupBy("stock_code", "customer_persona").agg(
        F.count("*").alias("segments"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("net_value").cast("decimal(38,4)").alias("net_value"),
    )


def stock_code_persona_mix(spark: SparkSession, tables_dir: str, window: ScoringWindow = REFERENCE_WINDOW) -> DataFrame:
    """Units and net value per stock code and persona over the scoring window, with the segments buying each."""
    lines = tables.invoice_lines(spark, tables_dir)
    detail = persona_detail_of(lines, tables.persona_rules(spark, tables_dir), window)
    return product_persona_mix_of(scoring_lines(lines, window), detail)
