"""The monthly cohort retention table, kept current while invoice lines arrive.

The stream's state is each customer's set of active months. A late line can add
an earlier month; the set's smallest month is the cohort, so the customer then
moves to the earlier cohort with all their months. Repeated lines add nothing.
Lines are reduced to sets before the shuffle, so one customer with a large share
of all lines does not load a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.history import HISTORY_END, HISTORY_START, active_months, retention_by_cohort
from .jobs import current_rows, line_stream, read_latest_epoch, run_query, write_changes, write_version

CUSTOMER_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("months", T.ArrayType(T.TimestampNTZType()))])
RETENTION_SCHEMA = T.StructType(
    [
        T.StructField("cohort_month", T.TimestampNTZType()),
        T.StructField("month_offset", T.LongType()),
        T.StructField("cohort_size", T.LongType()),
        T.StructField("active_customers", T.LongType()),
        T.StructField("retention_pct", T.DecimalType(38, 1)),
    ]
)


def run_cohort_retention(
    spark: SparkSession, source_dir: str, state_dir: str, table_dir: str, start: str = HISTORY_START, end: str = HISTORY_END,
    max_files_per_trigger: int | None = None, every: str | None = None,
):
    """Take in lines as they arrive; after each micro-batch the retention table covers all lines so far.

    A batch writes the customers it changed, then counts the cohorts anew from one
    small row per customer. With ``every``, an interval, the query runs on until it
    is stopped; without it, it ends when no line is left.
    """

    def batch(df: DataFrame, epoch_id: int) -> None:
        write_changes(df, f"{table_dir}/customers", epoch_id, CUSTOMER_SCHEMA, ["customer_id"])
        customers = current_rows(spark, f"{table_dir}/customers", CUSTOMER_SCHEMA, ["customer_id"])
        write_version(retention_by_cohort(customers, end).coalesce(1), f"{table_dir}/retention", epoch_id)

    months = active_months(line_stream(spark, source_dir, max_files_per_trigger), start, end)
    updates = months.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    return run_query(updates.writeStream.outputMode("update").foreachBatch(batch), state_dir, every)


def cohort_retention_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The retention table as of the newest micro-batch."""
    return read_latest_epoch(spark, f"{table_dir}/retention", RETENTION_SCHEMA)
