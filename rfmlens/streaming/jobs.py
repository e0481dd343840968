"""Structured Streaming jobs over invoice lines and the feed export.

Each job is an ordinary streaming query: a file source, stateful
aggregations whose state lives in the query's checkpoint, and a
``foreachBatch`` sink that writes each micro-batch to a folder named by its
epoch. Rewriting an epoch's folder is idempotent, so a batch replayed after
a failure or restart replaces its own output instead of adding to it, and
the checkpointed offsets and state make the whole job exactly-once.

Distinct invoice counts are exact: a stateful ``dropDuplicates`` on
(key, invoice) emits each invoice once, and the aggregation counts those
first occurrences. No watermark is set, so a line however late still
updates its own segment or day.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import REFERENCE_WINDOW, ScoringWindow
from ..functions.timefn import day_start
from ..operators.segments import line_value, scoring_lines
from ..plans.detail import DETAIL_COLUMNS, detail_from_kept, kept_from_metrics
from ..plans.reports import persona_revenue_of
from ..session import folders_made, made_here, remove_made, stable, temporary_stages
from ..sources import feed as FD
from ..sources.tables import INVOICE_FEED_SCHEMA, INVOICE_LINES_SCHEMA

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(38, 4)),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("cohort_date", T.TimestampNTZType()),
        T.StructField("last_order_date", T.TimestampNTZType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("invoices", T.LongType()),
        T.StructField("net_revenue", T.DecimalType(38, 4)),
    ]
)


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _with_first_invoices(lines: DataFrame, keys: list[str], measures: dict) -> DataFrame:
    """Union of line events and one event per first (keys, invoice) occurrence, ready to aggregate."""
    first = (
        lines.where(F.col("invoice_no").isNotNull())
        .select(*keys, "invoice_no")
        .dropDuplicates([*keys, "invoice_no"])
        .select(*keys, F.lit(1).alias("new_invoice"), *[F.lit(None).cast(t).alias(n) for n, (_, t) in measures.items()])
    )
    events = lines.select(*keys, F.lit(0).alias("new_invoice"), *[c.cast(t).alias(n) for n, (c, t) in measures.items()])
    return first.unionByName(events)


def segment_metric_updates(lines: DataFrame, window: ScoringWindow = REFERENCE_WINDOW) -> DataFrame:
    """Streaming per-segment metrics; in update mode each batch emits the segments it changed."""
    keys = ["customer_id", "country"]
    measures = {
        "value": (line_value(), "decimal(38,4)"),
        "units": (F.col("quantity"), "bigint"),
        "ts": (F.col("invoice_ts"), "timestamp_ntz"),
    }
    events = _with_first_invoices(scoring_lines(lines, window), keys, measures)
    return events.groupBy(*keys).agg(
        F.sum("new_invoice").cast("bigint").alias("frequency"),
        F.sum("value").cast("decimal(38,4)").alias("monetary"),
        F.sum("units").cast("bigint").alias("total_quantity"),
        F.min("ts").alias("cohort_date"),
        F.max("ts").alias("last_order_date"),
    )


def daily_revenue_updates(lines: DataFrame) -> DataFrame:
    """Streaming per (day, country) lines, distinct invoices and net revenue."""
    dated = lines.where(F.col("invoice_ts").isNotNull()).withColumn("day", day_start(F.col("invoice_ts")))
    measures = {"value": (line_value(), "decimal(38,4)"), "one": (F.lit(1), "bigint")}
    events = _with_first_invoices(dated, ["day", "country"], measures)
    return events.groupBy("day", "country").agg(
        F.coalesce(F.sum("one"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("new_invoice").cast("bigint").alias("invoices"),
        F.sum("value").cast("decimal(38,4)").alias("net_revenue"),
    )


def write_epoch(df: DataFrame, table_dir: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to ``table_dir/epoch=<id>``, replacing a previous attempt."""
    path = made_here(df.sparkSession, f"{table_dir}/epoch={epoch_id}")
    df.write.mode("overwrite").parquet(path)


# So many versions of a table that each batch writes whole stay, for readers that began before the newest one.
KEPT_VERSIONS = 3


def _epoch_of(path: str) -> int:
    return int(re.search(r"epoch=(\d+)", path)[1])


def _remove_before(spark: SparkSession, table_dir: str, epoch_id: int) -> None:
    """Remove the epochs before ``epoch_id`` that this process wrote."""
    for path in folders_made(table_dir):
        if _epoch_of(path) < epoch_id:
            remove_made(spark, path)


def write_version(df: DataFrame, table_dir: str, epoch_id: int) -> None:
    """Write a whole table as the version of its epoch, and remove versions that are no longer needed."""
    write_epoch(df, table_dir, epoch_id)
    _remove_before(df.sparkSession, table_dir, epoch_id - KEPT_VERSIONS + 1)


def _newest_epoch(table: DataFrame, before: int | None = None) -> int | None:
    """The newest epoch of a table, taken from the names of its files: it may have no rows, and older ones may be going."""
    return max((e for e in map(_epoch_of, table.inputFiles()) if before is None or e < before), default=None)


# A keyed change table folds its change files into a full snapshot every this many epochs.
SNAPSHOT_EVERY = 16


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])


def _latest_per_key(changes: DataFrame, schema: T.StructType, keys: list[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def _snapshot_before(spark: SparkSession, table_dir: str, schema: T.StructType, epoch_id: int | None):
    """(epoch, rows) of the newest snapshot written before ``epoch_id`` (any, when None), or (None, None)."""
    try:
        snaps = spark.read.schema(_with_epoch(schema)).parquet(f"{table_dir}/snapshot")
    except AnalysisException:
        return None, None
    newest = _newest_epoch(snaps, epoch_id)
    if newest is None:
        return None, None
    return newest, snaps.where(F.col("epoch") == F.lit(newest)).select(*[f.name for f in schema.fields])


def _fold(
    spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str], upto: int | None, base_before: int | None
) -> DataFrame:
    base_epoch, base = _snapshot_before(spark, table_dir, schema, base_before)
    changes = spark.read.schema(_with_epoch(schema)).parquet(f"{table_dir}/changes")
    if upto is not None:
        changes = changes.where(F.col("epoch") <= F.lit(upto))
    if base_epoch is not None:
        changes = changes.where(F.col("epoch") > F.lit(base_epoch))
    latest = _latest_per_key(changes, schema, keys)
    return latest if base is None else apply_changes(base, latest, keys)


def current_rows(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """A keyed change table as it stands: the newest snapshot plus each later change, latest per key.

    Reading costs the table's size plus at most ``SNAPSHOT_EVERY`` epochs of
    changes, however long the stream has run.
    """
    return _fold(spark, table_dir, schema, keys, None, None)


def write_changes(df: DataFrame, table_dir: str, epoch_id: int, schema: T.StructType, keys: list[str]) -> None:
    """Write one batch's changed rows; every ``SNAPSHOT_EVERY`` epochs also fold them into a snapshot.

    Both writes replace their own epoch's folder, so a replayed batch
    rewrites the same files.
    """
    write_epoch(df, f"{table_dir}/changes", epoch_id)
    if epoch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        spark = df.sparkSession
        # Built from the snapshot before this epoch, never from this epoch's own earlier attempt.
        snapshot = _fold(spark, table_dir, schema, keys, upto=epoch_id, base_before=epoch_id)
        write_epoch(snapshot, f"{table_dir}/snapshot", epoch_id)
        # The snapshot before this one stays, with the changes after it, for readers and for a replay.
        _remove_before(spark, f"{table_dir}/snapshot", epoch_id - SNAPSHOT_EVERY)
        _remove_before(spark, f"{table_dir}/changes", epoch_id - SNAPSHOT_EVERY + 1)


def read_latest_epoch(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest complete epoch of a table rewritten whole after each batch."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    table = spark.read.schema(full).parquet(table_dir)
    return table.where(F.col("epoch") == F.lit(_newest_epoch(table))).select(*[f.name for f in schema.fields])


def run_query(query_writer, checkpoint_dir: str, every: str | None = None):
    """Process what is there and end, or, with an interval such as ``'10 minutes'``, run on until the query is stopped."""
    writer = query_writer.option("checkpointLocation", checkpoint_dir)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_segment_metrics(spark: SparkSession, source_dir: str, state_dir: str, table_dir: str, max_files_per_trigger=None):
    """Process all available lines into the segment table (per-epoch change files)."""
    updates = segment_metric_updates(line_stream(spark, source_dir, max_files_per_trigger))
    keys = ["customer_id", "country"]
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda df, eid: write_changes(df, table_dir, eid, SEGMENT_SCHEMA, keys)
    )
    return run_query(writer, state_dir)


def segment_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_rows(spark, table_dir, SEGMENT_SCHEMA, ["customer_id", "country"])


def run_daily_revenue(spark: SparkSession, source_dir: str, state_dir: str, table_dir: str, max_files_per_trigger=None):
    updates = daily_revenue_updates(line_stream(spark, source_dir, max_files_per_trigger))
    keys = ["day", "country"]
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda df, eid: write_changes(df, table_dir, eid, DAILY_SCHEMA, keys)
    )
    return run_query(writer, state_dir)


def daily_revenue_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_rows(spark, table_dir, DAILY_SCHEMA, ["day", "country"])


DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("cohort_date", T.TimestampNTZType()),
        T.StructField("cohort_month", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(38, 4)),
        T.StructField("r_score", T.LongType()),
        T.StructField("f_score", T.LongType()),
        T.StructField("m_score", T.LongType()),
        T.StructField("fm_score", T.LongType()),
        T.StructField("rfm_score", T.StringType()),
        T.StructField("aov", T.DecimalType(38, 2)),
        T.StructField("quantity_per_order", T.DecimalType(38, 2)),
        T.StructField("customer_persona", T.StringType()),
    ]
)


def previous_snapshot(spark: SparkSession, snapshot_dir: str, schema: T.StructType, epoch_id: int) -> DataFrame | None:
    """The newest full snapshot written before ``epoch_id``, or None before the first one.

    A replayed epoch reads the snapshot of the epoch before it, never its own
    earlier attempt, so replaying a batch gives the same result.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    try:
        table = spark.read.schema(full).parquet(snapshot_dir)
    except AnalysisException:
        return None
    newest = _newest_epoch(table, epoch_id)
    if newest is None:
        return None
    return table.where(F.col("epoch") == F.lit(newest)).select(*[f.name for f in schema.fields])


def apply_changes(previous: DataFrame | None, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The previous full table with each changed key's row replaced by its new row."""
    if previous is None:
        return changes
    renamed = changes.select(*[F.col(k).alias(f"__c_{k}") for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & previous[k].eqNullSafe(renamed[f"__c_{k}"])
    return previous.join(renamed, cond, "left_anti").unionByName(changes)


def run_persona_detail(
    spark: SparkSession,
    source_dir: str,
    rules: DataFrame,
    state_dir: str,
    segments_dir: str,
    detail_dir: str,
    window: ScoringWindow = REFERENCE_WINDOW,
    max_files_per_trigger=None,
):
    """Keep segment metrics and the full detail table current; the detail is rebuilt after each batch.

    Each batch applies its changed segments to the previous full segment
    snapshot and writes the result as the snapshot of its epoch, so a batch
    costs the size of the segment table, however long the stream has run.
    Cut points cover every kept segment seen so far, so each batch rescores
    the whole snapshot, then writes a new detail version.
    """
    keys = ["customer_id", "country"]

    def batch(df: DataFrame, epoch_id: int) -> None:
        write_version(df, f"{segments_dir}/changes", epoch_id)
        changes = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{segments_dir}/changes/epoch={epoch_id}")
        previous = previous_snapshot(spark, f"{segments_dir}/snapshot", SEGMENT_SCHEMA, epoch_id)
        write_version(apply_changes(previous, changes, keys), f"{segments_dir}/snapshot", epoch_id)
        segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{segments_dir}/snapshot/epoch={epoch_id}")
        with temporary_stages(spark):
            kept = stable(kept_from_metrics(segments, window.as_of_ts))
            detail = detail_from_kept(kept, rules).select(*DETAIL_COLUMNS)
            write_version(detail, detail_dir, epoch_id)

    updates = segment_metric_updates(line_stream(spark, source_dir, max_files_per_trigger), window)
    writer = updates.writeStream.outputMode("update").foreachBatch(batch)
    return run_query(writer, state_dir)


def detail_table(spark: SparkSession, detail_dir: str) -> DataFrame:
    return read_latest_epoch(spark, detail_dir, DETAIL_SCHEMA)


def persona_counts_table(spark: SparkSession, detail_dir: str) -> DataFrame:
    """The live persona summary: persona revenue over the current detail table."""
    return persona_revenue_of(detail_table(spark, detail_dir))


FEED_ACCEPTED_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("batch_id", T.LongType())]
    + [f for f in INVOICE_LINES_SCHEMA.fields]
)


def run_feed_ingest(
    spark: SparkSession, source_dir: str, state_dir: str, accepted_dir: str, rejects_dir: str, max_files_per_trigger=None
):
    """Validate export files as they arrive; accepted rows and the quarantine are written per epoch."""

    def batch(df: DataFrame, epoch_id: int) -> None:
        with temporary_stages(spark):
            validated = stable(FD.with_validation(df))
            write_epoch(FD.typed_rows(validated), accepted_dir, epoch_id)
            write_epoch(FD.rejected_rows(validated), rejects_dir, epoch_id)

    reader = spark.readStream.schema(INVOICE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(batch)
    return run_query(writer, state_dir)


def feed_accepted_table(spark: SparkSession, accepted_dir: str) -> DataFrame:
    full = T.StructType(list(FEED_ACCEPTED_SCHEMA.fields) + [T.StructField("epoch", T.LongType())])
    rows = spark.read.schema(full).parquet(accepted_dir)
    return rows.select(
        "row_id", "batch_id", "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country"
    )


def feed_rejects_table(spark: SparkSession, rejects_dir: str) -> DataFrame:
    schema = "row_id bigint, batch_id bigint, reason string, raw_line string, epoch bigint"
    return spark.read.schema(schema).parquet(rejects_dir).select("row_id", "batch_id", "reason", "raw_line")
