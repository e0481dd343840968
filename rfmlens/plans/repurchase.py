"""What segments did next: purchases in the days after a scoring window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import percent, rounded_ratio
from ..functions.timefn import ntz
from ..sources import tables
from .windows import persona_detail_by_window_of, window_rows

FOLLOW_UP = timedelta(days=90)
CHECKED_WINDOWS = list(range(2, 11))  # their follow-up lies inside the history


def follow_up_purchases(lines: DataFrame, rows, follow_up: timedelta = FOLLOW_UP) -> DataFrame:
    """(window_id, customer_id, country, value) for each segment with a purchase within ``follow_up`` after a window.

    Returned goods and cancelled invoices are no purchases. Each line finds the
    few windows it follows by itself, and is summed per segment before the shuffle.
    """
    ends = [r["window_end"] for r in rows]
    bought = F.coalesce(F.col("quantity") >= 0, F.lit(True)) & F.coalesce(~F.col("invoice_no").startswith("C"), F.lit(True))
    after = lines.where(F.col("customer_id").isNotNull() & bought & (F.col("invoice_ts") > ntz(min(ends))) & (F.col("invoice_ts") <= ntz(max(ends) + follow_up)))
    followed = [
        F.when((F.col("invoice_ts") > ntz(r["window_end"])) & (F.col("invoice_ts") <= ntz(r["window_end"] + follow_up)), F.lit(r["window_id"]).cast("bigint"))
        for r in rows
    ]
    each = after.select("customer_id", "country", (F.col("quantity") * F.col("unit_price")).alias("value"), F.explode(F.array_compact(F.array(*followed))).alias("window_id"))
    return each.groupBy("window_id", "customer_id", "country").agg(F.sum("value").alias("value"))


def with_follow_up(segments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Adds ``returned`` and ``value``, what the segment bought after its window, to rows of (window_id, customer_id, country)."""
    bought = purchases.select(*[F.col(c).alias(f"__{c}") for c in ("window_id", "customer_id", "country")], "value")
    same = (F.col("window_id") == F.col("__window_id")) & (F.col("customer_id") == F.col("__customer_id")) & F.col("country").eqNullSafe(F.col("__country"))
    return segments.join(bought, same, "left").withColumn("returned", F.col("__window_id").isNotNull()).drop("__window_id", "__customer_id", "__country")


def persona_repurchase_rates(spark: SparkSession, tables_dir: str, window_ids: list[int] = CHECKED_WINDOWS) -> DataFrame:
    """Per window and persona: how many segments bought again within 90 days, and for how much."""
    rows, lines = window_rows(tables.scoring_windows(spark, tables_dir), window_ids), tables.invoice_lines(spark, tables_dir)
    detail = persona_detail_by_window_of(lines, tables.persona_rules(spark, tables_dir), rows)
    followed = with_follow_up(detail.select("window_id", "customer_id", "country", "customer_persona"), follow_up_purchases(lines, rows))
    per = followed.groupBy("window_id", "customer_persona").agg(
        F.count("*").alias("segments"), F.count_if("returned").alias("returned"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,4)").alias("followup_revenue"),
    )
    return per.select(
        "window_id", "customer_persona", "segments", "returned", percent("returned", "segments").alias("pct_returned"),
        "followup_revenue", rounded_ratio("followup_revenue", "segments", 2, num_scale=4).alias("avg_followup_value"),
    )
