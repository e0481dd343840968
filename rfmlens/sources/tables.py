"""Readers for the retailer's tables, each with a declared schema.

A folder of tables holds one Parquet dataset per table name
(``<folder>/<name>.parquet``). Declaring the schema means a reader never
infers types from data, and Spark prunes columns and pushes filters on
``invoice_ts`` into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

INVOICE_LINE_COLUMNS = [f.name for f in INVOICE_LINES_SCHEMA.fields]

# The six columns segmentation reads, in scoring order.
SCORING_COLUMNS = ["invoice_no", "customer_id", "country", "invoice_ts", "quantity", "unit_price"]

INVOICE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

FEED_TEXT_COLUMNS = [f.name for f in INVOICE_FEED_SCHEMA.fields][2:]

PERSONA_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("persona", T.StringType()),
        T.StructField("rfm_codes", T.ArrayType(T.StringType())),
        T.StructField("is_default", T.BooleanType()),
    ]
)

PERSONA_GROUPS_SCHEMA = T.StructType(
    [
        T.StructField("group_name", T.StringType()),
        T.StructField("persona", T.StringType()),
    ]
)

SCORING_WINDOWS_SCHEMA = T.StructType(
    [
        T.StructField("window_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("as_of", T.TimestampNTZType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All invoice lines, eight typed columns, nothing filtered or repaired."""
    return read_table(spark, tables_dir, "invoice_lines", INVOICE_LINES_SCHEMA)


def typed_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice line with only the six columns segmentation uses."""
    return invoice_lines(spark, tables_dir).select(*SCORING_COLUMNS)


def invoice_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw text export, every field as text."""
    return read_table(spark, tables_dir, "invoice_feed", INVOICE_FEED_SCHEMA)


def persona_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "persona_rules", PERSONA_RULES_SCHEMA)


def persona_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "persona_groups", PERSONA_GROUPS_SCHEMA)


def scoring_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_windows", SCORING_WINDOWS_SCHEMA)
