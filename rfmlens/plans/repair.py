"""Repair the invoice line table, and show which personas its faults had distorted."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import country_normal_form
from ..session import join_lookup, new_output_dir, reading_in_tasks, stable
from ..sources import tables
from ..sources.tables import INVOICE_LINE_COLUMNS, INVOICE_LINES_SCHEMA
from .detail import persona_detail_of
from .quality import READ_LINES, distinct_lines


def country_repairs(lines: DataFrame) -> DataFrame:
    """(country, repaired): the country texts to replace, each by the most used text of the same normal form.

    Ties go to the smallest text in byte order. Lines are counted per text first, so
    a market with a third of all lines is one row here.
    """
    texts = lines.where(F.col("country").isNotNull()).groupBy("country").agg(F.count("*").alias("lines"))
    ranked = Window.partitionBy(country_normal_form(F.col("country"))).orderBy(F.desc("lines"), "country")
    return texts.withColumn("repaired", F.first("country").over(ranked)).where("repaired <> country").select("country", "repaired")


def with_repaired_country(rows: DataFrame, repairs: DataFrame, n_repairs: int) -> DataFrame:
    """``rows`` with each country text that has a repair replaced by it."""
    return join_lookup(rows, repairs, ["country"], n_repairs, "left").withColumn("country", F.coalesce("repaired", "country")).drop("repaired")


def invoice_lines_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each segment's personas and spend before and after the line table's repair.

    The repair unites country spellings and keeps one of several equal lines. The
    repaired table is written to ``out_dir``; the given one stays as it is. Both are
    scored with their own cut points. Segments whose country was repaired to the same
    text are one row; a side without a kept segment has no personas and null spend.
    """
    lines, rules = tables.invoice_lines(spark, tables_dir), tables.persona_rules(spark, tables_dir)
    repairs = stable(country_repairs(lines), "country-repairs")
    n_repairs = repairs.count()
    out = out_dir or new_output_dir(spark, "invoice-lines-repaired")
    n_lines = lines.count()  # repairing countries adds and removes no line
    repaired = distinct_lines(with_repaired_country(lines, repairs, n_repairs).select(*INVOICE_LINE_COLUMNS), n_lines)
    with reading_in_tasks(spark, math.ceil(n_lines / READ_LINES)):
        repaired.select(*INVOICE_LINE_COLUMNS).write.mode("errorifexists").parquet(out)

    columns = ["customer_id", "country", "customer_persona", "monetary"]
    given = with_repaired_country(persona_detail_of(lines, rules).select(*columns), repairs, n_repairs)
    after = persona_detail_of(spark.read.schema(INVOICE_LINES_SCHEMA).parquet(out), rules).select(*columns)
    both = given.select(*columns, F.lit(True).alias("before")).unionByName(after.withColumn("before", F.lit(False)))
    of = lambda column, before: F.when(F.col("before") == before, F.col(column))
    return both.groupBy("customer_id", "country").agg(
        F.count_if("before").alias("segments_before"),
        F.array_sort(F.collect_set(of("customer_persona", True))).alias("personas_before"),
        F.sum(of("monetary", True)).cast("decimal(38,4)").alias("monetary_before"),
        F.max(of("customer_persona", False)).alias("persona_after"),
        F.sum(of("monetary", False)).cast("decimal(38,4)").alias("monetary_after"),
    )
