"""Purchase history beyond the scoring window: lifetime span, cohorts, monthly trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import percent
from ..functions.timefn import month_start, ntz
from ..operators.segments import identified_lines, line_value
from ..sources import tables

# The recorded history: first and last instant of the invoice table's period.
HISTORY_START = "2009-12-01 00:00:00"
HISTORY_END = "2011-12-09 23:59:59"


def customer_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime first and last purchase of each identified customer, first country, countries used."""
    lines = identified_lines(tables.invoice_lines(spark, tables_dir)).where(F.col("invoice_ts").isNotNull())
    # Earliest line first; among lines at that instant the smallest country, NULL last.
    first = F.min(F.struct("invoice_ts", F.col("country").isNull().alias("no_country"), "country"))
    return lines.groupBy("customer_id").agg(
        first.alias("first"),
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.countDistinct("country").alias("n_countries"),
    ).select(
        "customer_id",
        F.col("first.invoice_ts").alias("first_purchase_ts"),
        "last_purchase_ts",
        F.col("first.country").alias("first_country"),
        "n_countries",
    )


def active_months(lines: DataFrame, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """(customer_id, month) of each purchase line; returned goods and cancelled invoices are no purchases."""
    purchases = identified_lines(lines).where(
        F.col("invoice_ts").between(ntz(start), ntz(end))
        & ~F.coalesce(F.col("quantity") < 0, F.lit(False))
        & ~F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))
    )
    return purchases.select("customer_id", month_start(F.col("invoice_ts")).alias("month"))


def retention_by_cohort(customers: DataFrame, end: str = HISTORY_END) -> DataFrame:
    """The retention table of customers given with the array of their distinct active ``months``.

    A customer's first month is their cohort, so the customers active at offset 0 are the cohort's size.
    """
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("bigint").alias("offset")).agg(F.count("*").alias("n"))
    cohorts = counts.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("offset", "n"))).alias("active"))
    last_offset = F.months_between(month_start(ntz(end)), "cohort_month").cast("bigint")
    grid = cohorts.select("cohort_month", "active", F.explode(F.sequence(F.lit(0).cast("bigint"), last_offset)).alias("month_offset"))
    counted = grid.select(
        "cohort_month",
        "month_offset",
        F.element_at("active", F.lit(0).cast("bigint")).alias("cohort_size"),
        F.coalesce(F.element_at("active", F.col("month_offset")), F.lit(0)).cast("bigint").alias("active_customers"),
    )
    return counted.withColumn("retention_pct", percent("active_customers", "cohort_size"))


def cohort_retention(
    spark: SparkSession, tables_dir: str, start: str = HISTORY_START, end: str = HISTORY_END
) -> DataFrame:
    """Share of each monthly cohort (month of first purchase) buying again in each later month.

    Lines are reduced to each customer's set of active months before anything
    else, so the work after the scan is proportional to customers, not lines.
    """
    months = active_months(tables.invoice_lines(spark, tables_dir), start, end)
    return retention_by_cohort(months.groupBy("customer_id").agg(F.collect_set("month").alias("months")), end)


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue, invoices, active customers and lines per calendar month and country.

    Lines are first reduced to one row per (month, country, invoice,
    customer), with map-side partial aggregation, so the two distinct counts
    that follow expand invoice-level rows rather than every line.
    """
    lines = tables.invoice_lines(spark, tables_dir).where(F.col("invoice_ts").isNotNull())
    per_invoice = lines.groupBy(month_start(F.col("invoice_ts")).alias("month"), "country", "invoice_no", "customer_id").agg(
        F.count("*").alias("n"), F.sum(line_value()).alias("value")
    )
    return per_invoice.groupBy("month", "country").agg(
        F.sum("n").alias("lines"),
        F.countDistinct("invoice_no").alias("invoices"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("value").cast("decimal(38,4)").alias("net_revenue"),
    ).select("month", "country", F.col("lines").cast("bigint"), "invoices", "customers", "net_revenue")
