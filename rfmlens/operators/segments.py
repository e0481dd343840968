"""Line filters and per-segment measures.

A segment is a (customer_id, country) pair: a customer who buys from two
countries is measured and scored twice. Country compares as exact text and a
NULL country is a segment of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import SEGMENT_KEYS, ScoringWindow
from ..functions.numeric import rounded_ratio
from ..functions.timefn import month_start, ntz, whole_days


def line_value(quantity: Column | None = None, price: Column | None = None) -> Column:
    """Net value of a line; NULL when either factor is NULL, so sums skip it."""
    q = quantity if quantity is not None else F.col("quantity")
    p = price if price is not None else F.col("unit_price")
    return q * p


def window_lines(lines: DataFrame, start: str, end: str) -> DataFrame:
    """Lines with ``start <= invoice_ts <= end``; a NULL time is outside.

    The bounds are zone-less literals compared with the bare column, so the
    predicate reaches the Parquet scan and prunes row groups.
    """
    return lines.where(F.col("invoice_ts").between(ntz(start), ntz(end)))


def identified_lines(lines: DataFrame) -> DataFrame:
    """Drop guest sales (no customer) before any aggregation."""
    return lines.where(F.col("customer_id").isNotNull())


def scoring_lines(lines: DataFrame, window: ScoringWindow) -> DataFrame:
    return identified_lines(window_lines(lines, window.start, window.end))


def invoice_partials(lines: DataFrame, keys: list[str], with_returns: bool = False) -> DataFrame:
    """One row per (keys, invoice_no): value, units and first/last time of its lines.

    This is the first of two aggregation levels. Its shuffle is keyed by the
    invoice as well as the segment, so one wholesale customer with a third of
    all lines still spreads over many tasks; map-side partial aggregation
    collapses repeated lines before anything moves.
    """
    aggs = [
        F.sum(line_value()).alias("value"),
        F.sum("quantity").alias("units"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    ]
    if with_returns:
        returned = F.col("quantity") < 0
        aggs += [
            F.sum(F.when(returned, F.col("quantity"))).alias("neg_units"),
            F.sum(F.when(returned, line_value())).alias("neg_value"),
            F.sum(F.when(F.col("quantity") > 0, line_value())).alias("pos_value"),
        ]
    return lines.groupBy(*keys, "invoice_no").agg(*aggs)


def metrics_from_partials(partials: DataFrame, keys: list[str], with_returns: bool = False) -> DataFrame:
    """Second aggregation level: one row per segment."""
    aggs = [
        F.count("invoice_no").alias("frequency"),
        F.sum("value").alias("monetary"),
        F.sum("units").alias("total_quantity"),
        F.min("first_ts").alias("cohort_date"),
        F.max("last_ts").alias("last_order_date"),
    ]
    if with_returns:
        zero = F.lit(0).cast("decimal(38,4)")
        aggs += [
            F.count(F.when(F.col("invoice_no").startswith("C"), F.col("invoice_no"))).alias("cancelled_invoices"),
            (-F.coalesce(F.sum("neg_units"), F.lit(0))).cast("bigint").alias("returned_units"),
            (zero - F.coalesce(F.sum("neg_value"), zero)).cast("decimal(38,4)").alias("refund_value"),
            F.sum("pos_value").cast("decimal(38,4)").alias("gross_value"),
        ]
    return partials.groupBy(*keys).agg(*aggs)


def segment_metrics(
    lines: DataFrame, keys: tuple[str, ...] | list[str] = SEGMENT_KEYS, with_returns: bool = False
) -> DataFrame:
    """Invoice count, net spend, units and first/last invoice time per segment.

    ``frequency`` counts distinct non-NULL invoice numbers (cancellations
    included), ``monetary`` is the exact decimal sum of quantity * price over
    lines where both are known (NULL if none), repeated lines all count.
    ``with_returns`` adds cancelled invoices, returned units, refunded and
    gross value from the same two aggregation levels.
    """
    keys = list(keys)
    return metrics_from_partials(invoice_partials(lines, keys, with_returns), keys, with_returns)


def add_recency(segments: DataFrame, as_of: Column) -> DataFrame:
    return segments.withColumn("recency", whole_days(F.col("last_order_date"), as_of))


def kept_filter() -> Column:
    """Segments with known, non-negative net spend; zero is kept."""
    return F.col("monetary") >= 0


def dropped_reason() -> Column:
    return F.when(F.col("monetary").isNull(), F.lit("no_spend")).when(F.col("monetary") < 0, F.lit("negative"))


def order_averages() -> dict[str, Column]:
    """Average order value and units per order, rounded half away from zero to 2 places."""
    return {
        "aov": rounded_ratio("monetary", "frequency", 2, num_scale=4),
        "quantity_per_order": rounded_ratio("total_quantity", "frequency", 2),
    }


def cohort_month() -> Column:
    return month_start(F.col("cohort_date"))
