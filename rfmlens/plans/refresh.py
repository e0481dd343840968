"""The monthly run: feed in, lines merged, one scoring, every report from the stored detail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import percent, rounded_ratio
from ..operators.personas import validate_rules
from ..session import new_output_dir, stable
from ..sources import tables
from ..sources.tables import INVOICE_LINE_COLUMNS, INVOICE_LINES_SCHEMA
from .detail import DETAIL_COLUMNS, DETAIL_SCHEMA_DDL, persona_detail_of
from .feed import REFRESH_WINDOW_ID, invoice_feed_ingest, merge_lines, scoring_window

ITEMS = {"code": "rfm_score", "persona": "customer_persona", "country": "country"}


def detail_reports(detail: DataFrame, groups: DataFrame) -> DataFrame:
    """Every headline report on a stored detail table, one row per (report, item).

    The detail is read once: a first aggregate brings it down to one row per code,
    persona and country, and all reports are made from that. ``groups`` lists
    the personas of each named group; groups can overlap.
    """
    zero = F.lit(0).cast("decimal(38,4)")
    sums = lambda n, revenue: (F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("segments"), F.coalesce(F.sum(revenue), zero).cast("decimal(38,4)").alias("revenue"))
    cells = stable(detail.groupBy(*ITEMS.values()).agg(F.count("*").alias("n"), F.sum("monetary").alias("value")), "report-cells")
    item = lambda report, name: (F.lit(report).alias("report"), name.cast("string").alias("item"))
    # one row per cell and report; the aggregate below joins them map side
    reports = F.array(*[F.struct(*item(r, F.col(c))) for r, c in ITEMS.items()])
    listed = cells.select(F.explode(reports).alias("of"), "n", "value").select("of.*", "n", "value")
    found = listed.groupBy("report", "item").agg(*sums("n", "value"))
    total = cells.agg(*sums("n", "value")).select(*item("total", F.lit(None)), "segments", "revenue")
    personas = cells.groupBy("customer_persona").agg(*sums("n", "value"))
    members = groups.select("group_name", "persona").distinct()
    grouped = members.join(personas, members["persona"] == personas["customer_persona"], "left").groupBy("group_name").agg(*sums("segments", "revenue"))
    grouped = grouped.select(*item("group", F.col("group_name")), "segments", "revenue")
    whole = total.select(F.col("segments").alias("all_segments"), F.col("revenue").alias("all_revenue"))
    rows = reduce(DataFrame.unionByName, [total, found, grouped]).crossJoin(F.broadcast(whole))  # a single row
    share = lambda value: F.when(F.col("segments") == 0, F.lit(0)).otherwise(value).cast("decimal(38,1)")
    return rows.select(
        "report", "item", "segments", share(percent("segments", "all_segments")).alias("pct_segments"),
        "revenue", share(percent("revenue", "all_revenue", 1, 4, 4)).alias("pct_revenue"),
        rounded_ratio("revenue", "segments", 2, num_scale=4).alias("avg_segment_value"),
    )


def monthly_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None, window_id: int = REFRESH_WINDOW_ID) -> DataFrame:
    """Take in the feed, merge it, score one window once, and derive all reports from that stored detail.

    Writes, into the new folder ``out_dir``: ``rules`` (the checked persona rules),
    ``feed`` (accepted and rejected rows), ``invoice_lines`` (merged),
    ``persona_detail`` and ``reports``. Returns the reports. The given tables stay
    as they are, so a rerun gives the same result.
    """
    out = out_dir or new_output_dir(spark, "monthly-refresh")
    rules = tables.persona_rules(spark, tables_dir)
    validate_rules(rules).write.mode("errorifexists").parquet(f"{out}/rules")
    accepted = invoice_feed_ingest(spark, tables_dir, f"{out}/feed")
    merge_lines(tables.invoice_lines(spark, tables_dir), accepted).select(*INVOICE_LINE_COLUMNS).write.parquet(f"{out}/invoice_lines")
    merged = spark.read.schema(INVOICE_LINES_SCHEMA).parquet(f"{out}/invoice_lines")
    persona_detail_of(merged, rules, scoring_window(spark, tables_dir, window_id)).write.parquet(f"{out}/persona_detail")
    detail = spark.read.schema(DETAIL_SCHEMA_DDL).parquet(f"{out}/persona_detail").select(*DETAIL_COLUMNS)
    reports = detail_reports(detail, tables.persona_groups(spark, tables_dir))
    reports.write.parquet(f"{out}/reports")
    return spark.read.schema(reports.schema).parquet(f"{out}/reports")
