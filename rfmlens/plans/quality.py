"""Data checks on the invoice line table: nulls, copies, inconsistent invoices, spelling variants."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import percent
from ..functions.text import country_normal_form
from ..functions.timefn import ntz
from ..session import reading_in_tasks, stable
from ..sources import tables
from ..sources.tables import INVOICE_LINE_COLUMNS
from .history import HISTORY_START

# Last instant of the recorded history, for the after-history check.
HISTORY_LAST_SECOND = "2011-12-09 23:59:59"


# Invoices that may hold a larger share of all lines are dealt by whole line, so that none fills one task.
LARGE_INVOICE_SHARE = 0.01
# Lines that a task groups at once, some 100 MB. Larger tables take more tasks, not more memory.
TASK_LINES = 200_000
# Lines that a task reads and deals to those tasks, some 70 MB.
READ_LINES = 500_000


def distinct_lines(lines: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Each distinct line (NULL equal to NULL) with its number of ``copies``.

    Lines are dealt by invoice before they are grouped. Few lines have copies, so
    grouping them first would hold nearly every line of a task in memory. The lines
    of an invoice share most of their values: side by side they take little room.
    The number of parts follows the number of lines, ``n_lines`` where it is known.
    """
    n_lines = lines.count() if n_lines is None else n_lines
    large = [n for n in lines.stat.freqItems(["invoice_no"], LARGE_INVOICE_SHARE).first()[0] if n is not None]
    own_home = F.col("invoice_no").isNotNull() & ~F.col("invoice_no").isin(large)
    home = F.when(own_home, F.xxhash64("invoice_no")).otherwise(F.xxhash64(*INVOICE_LINE_COLUMNS))
    dealt = lines.withColumn("__home", home).repartition(math.ceil(n_lines / TASK_LINES) or 1, "__home")
    return dealt.groupBy("__home", *INVOICE_LINE_COLUMNS).agg(F.count("*").alias("copies")).drop("__home")


def _check_columns() -> list[tuple[str, F.Column]]:
    ts = F.col("invoice_ts")
    out = [(f"null_{c}", F.col(c).isNull()) for c in INVOICE_LINE_COLUMNS]
    out += [
        ("cancellation_lines", F.col("invoice_no").startswith("C")),
        ("negative_quantity", F.col("quantity") < 0),
        ("zero_price", F.col("unit_price") == 0),
        ("negative_price", F.col("unit_price") < 0),
        ("guest_lines", F.col("customer_id").isNull()),
        ("before_history", ts < ntz(HISTORY_START)),
        ("after_history", ts > ntz(HISTORY_LAST_SECOND)),
    ]
    return out


def invoice_lines_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per check over all invoice lines with its count and share of rows; fails on an empty table."""
    lines = tables.invoice_lines(spark, tables_dir)
    checks = _check_columns()
    counts = lines.agg(
        F.count("*").alias("rows"), *[F.count(F.when(cond, True)).alias(name) for name, cond in checks]
    )
    copies = distinct_lines(lines).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicate_copies"))
    totals = counts.collect()[0]
    if totals["rows"] == 0:
        raise ValueError("invoice_lines is empty")
    dup = copies.collect()[0]["duplicate_copies"]
    values = [("rows", totals["rows"])] + [(name, totals[name]) for name, _ in checks] + [("duplicate_copies", dup)]
    # One row per check, built from the two aggregate rows above.
    report = spark.createDataFrame(values, "check_name string, rows_flagged bigint")
    return report.select("check_name", "rows_flagged", percent("rows_flagged", F.lit(totals["rows"]), 2).alias("pct_of_rows"))


def duplicate_line_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines occurring more than once, exactly alike (NULL equal to NULL), with their number of copies.

    They are stored, so that reading the result again does not shuffle the table again.
    """
    lines = tables.invoice_lines(spark, tables_dir)
    n_lines = lines.count()
    with reading_in_tasks(spark, math.ceil(n_lines / READ_LINES)):
        return stable(distinct_lines(lines, n_lines).where(F.col("copies") > 1), "duplicate-lines")


def inconsistent_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose lines disagree on time, customer or country, or mix guest and named lines."""
    lines = tables.invoice_lines(spark, tables_dir).where(F.col("invoice_no").isNotNull())
    # Lines collapse map side to one row per distinct (invoice, time, customer, country), so the
    # distinct counts below expand those few rows, not every line.
    variants = lines.groupBy("invoice_no", "invoice_ts", "customer_id", "country").agg(F.count("*").alias("k"))
    per = variants.groupBy("invoice_no").agg(
        F.sum("k").alias("n_lines"),
        F.countDistinct("invoice_ts").alias("n_times"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.countDistinct("country").alias("n_countries"),
        F.sum(F.when(F.col("customer_id").isNotNull(), F.col("k")).otherwise(F.lit(0))).alias("named"),
    )
    guests = (F.col("named") > 0) & (F.col("named") < F.col("n_lines"))
    return per.withColumn("has_guest_lines", guests).where(
        (F.col("n_times") > 1) | (F.col("n_customers") > 1) | (F.col("n_countries") > 1) | F.col("has_guest_lines")
    ).select("invoice_no", F.col("n_lines").cast("bigint"), "n_times", "n_customers", "n_countries", "has_guest_lines")


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country texts differing only by case, surrounding white space or Unicode form."""
    lines = tables.invoice_lines(spark, tables_dir).where(F.col("country").isNotNull())
    per_text = lines.groupBy("country").agg(F.count("*").alias("lines"), F.countDistinct("customer_id").alias("customers"))
    # The normal form is computed once per distinct text, not per line.
    forms = per_text.withColumn("normal_form", country_normal_form(F.col("country")))
    variants = F.count("*").over(Window.partitionBy("normal_form"))
    return forms.withColumn("n_variants", variants).where("n_variants > 1").select("country", "normal_form", "n_variants", "lines", "customers")


def approx_customers_by_country(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Sketch counts of distinct customers and invoices per country (HyperLogLog++), exact line counts."""
    lines = tables.invoice_lines(spark, tables_dir).where(F.col("country").isNotNull())
    return lines.groupBy("country").agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("customer_id", relative_error).alias("approx_customers"),
        F.approx_count_distinct("invoice_no", relative_error).alias("approx_invoices"),
    )
