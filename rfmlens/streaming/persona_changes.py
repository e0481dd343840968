"""Which segments changed persona with each delivery of the feed, as a stream.

A delivery can restate any invoice, and every restated invoice can move the cut
points of all segments. So each version of an invoice is held as one row per
segment with the deliveries between which it holds. The state at a delivery is
then the versions that hold there, whichever way deliveries were dealt to
micro-batches and however often a batch is replayed.

A micro-batch scores all of its deliveries in one job. Invoices that none of them
touches are summed per segment once; only the touched ones are summed per delivery.
A segment without touched invoices is measured once and placed once among the values
that give the cut points, however many deliveries there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import SEGMENT_KEYS, ScoringWindow
from ..operators.segments import invoice_partials, scoring_lines
from ..plans.detail import DETAIL_COLUMNS, detail_from_kept, kept_from_metrics
from ..session import join_lookup, stable, temporary_stages
from ..sources import feed as FD
from ..sources.tables import INVOICE_FEED_SCHEMA
from .jobs import FEED_ACCEPTED_SCHEMA, run_query, write_epoch, write_version

KEYS = list(SEGMENT_KEYS)
CHANGES_DDL = "batch_id bigint, customer_id bigint, country string, persona_before string, persona_after string"


def _versions(invoices: DataFrame, accepted: DataFrame, window: ScoringWindow) -> DataFrame:
    """Each version of each invoice per segment, with the delivery it holds ``since`` and the one that it holds ``until``."""
    mentions = accepted.select("invoice_no", "batch_id").distinct()
    mentions = stable(mentions.withColumn("until", F.lead("batch_id").over(Window.partitionBy("invoice_no").orderBy("batch_id"))), "feed-mentions")
    first = mentions.groupBy("invoice_no").agg(F.min("batch_id").alias("until"))
    given = join_lookup(invoices, first, ["invoice_no"], first.count(), "left").withColumn("since", F.lit(None).cast("bigint"))
    restated = invoice_partials(scoring_lines(accepted, window), [*KEYS, "batch_id"])
    restated = restated.join(mentions, ["invoice_no", "batch_id"]).withColumnRenamed("batch_id", "since")
    return given.unionByName(restated)


def _metrics_at(versions: DataFrame, deliveries: list[int]) -> DataFrame:
    """Segment metrics with the deliveries at which they hold, as the array ``batch_id``.

    A segment that none of the deliveries touches has one row for all of them.
    """
    first, last = deliveries[0], deliveries[-1]
    since, until = F.coalesce("since", F.lit(first)), F.coalesce("until", F.lit(last + 1))
    held = versions.where((since <= last) & (until > first)).withColumn("n", F.col("invoice_no").isNotNull().cast("bigint"))
    always = (since <= first) & (until > last)
    sums = [F.sum("n").alias("n"), F.sum("value").alias("value"), F.sum("units").alias("units"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    at = [F.lit(d).cast("bigint") for d in deliveries]
    moved = held.where(~always).withColumn("batch_id", F.explode(F.array(*at))).where((since <= F.col("batch_id")) & (until > F.col("batch_id")))
    moved = stable(moved.groupBy(F.array("batch_id").alias("batch_id"), *KEYS).agg(*sums), "touched-segments")
    touched = moved.select(*KEYS).distinct().withColumn("touched", F.lit(True))
    unmoved = join_lookup(held.where(always).groupBy(*KEYS).agg(*sums), touched, KEYS, touched.count(), "left")
    rows = F.when(F.col("touched"), F.array(*[F.array(d) for d in at])).otherwise(F.array(F.array(*at)))
    unmoved = unmoved.withColumn("batch_id", F.explode(rows)).drop("touched")
    return unmoved.unionByName(moved).groupBy("batch_id", *KEYS).agg(*sums).select(
        "batch_id", *KEYS, F.col("n").alias("frequency"), F.col("value").cast("decimal(38,4)").alias("monetary"), F.col("units").alias("total_quantity"),
        F.col("first_ts").alias("cohort_date"), F.col("last_ts").alias("last_order_date"),
    )


def changes_between(detail: DataFrame, deliveries: list[int]) -> DataFrame:
    """Segments whose persona differs between one delivery and the next; null where a segment is not kept."""
    following = F.create_map(*[F.lit(d).cast("bigint") for pair in zip(deliveries, deliveries[1:]) for d in pair])
    over = Window.partitionBy(*KEYS).orderBy("batch_id")
    personas = detail.select("batch_id", *KEYS, F.col("customer_persona").alias("persona")).withColumns(
        {"earlier": F.lag("batch_id").over(over), "persona_earlier": F.lag("persona").over(over), "later": F.lead("batch_id").over(over)}
    )
    none, after = F.lit(None).cast("string"), F.element_at(following, F.col("batch_id"))
    came = F.struct(
        F.when(F.col("batch_id") > deliveries[0], F.col("batch_id")).alias("batch_id"),
        F.when(F.element_at(following, F.col("earlier")) == F.col("batch_id"), F.col("persona_earlier")).alias("persona_before"),
        F.col("persona").alias("persona_after"),
    )
    left = F.struct(F.when(~after.eqNullSafe(F.col("later")), after).alias("batch_id"), F.col("persona").alias("persona_before"), none.alias("persona_after"))
    changes = personas.select(*KEYS, F.inline(F.array(came, left))).where(F.col("batch_id").isNotNull() & ~F.col("persona_before").eqNullSafe(F.col("persona_after")))
    return changes.select("batch_id", *KEYS, "persona_before", "persona_after")


def run_persona_changes(
    spark: SparkSession, source_dir: str, lines: DataFrame, rules: DataFrame, state_dir: str, table_dir: str,
    window: ScoringWindow, max_files_per_trigger: int | None = None, every: str | None = None,
):
    """Take in deliveries as they arrive and append, for each, the segments whose persona it changed.

    ``lines`` are the invoice lines before the first delivery. Deliveries arrive in
    the order of ``batch_id``, each as one file. ``table_dir`` receives the accepted
    and the rejected rows, the change log and the current detail table. With
    ``every``, an interval, the query runs on until it is stopped.
    """
    invoices = stable(invoice_partials(scoring_lines(lines, window), KEYS), "invoice-versions")

    def batch(df: DataFrame, epoch_id: int) -> None:
        with temporary_stages(spark):
            take_in(df, epoch_id)

    def take_in(df: DataFrame, epoch_id: int) -> None:
        validated = stable(FD.with_validation(df), "feed-batch")
        write_epoch(FD.typed_rows(validated), f"{table_dir}/accepted", epoch_id)
        write_epoch(FD.rejected_rows(validated), f"{table_dir}/rejects", epoch_id)
        new = sorted(r["batch_id"] for r in validated.where("reason is null").select("batch_id").distinct().collect())  # at most one per file
        if not new:
            return
        deliveries = [new[0] - 1, *new]  # nothing lies between the state before and the first delivery
        accepted = spark.read.schema(f"{FEED_ACCEPTED_SCHEMA.toDDL()}, epoch bigint").parquet(f"{table_dir}/accepted").where(F.col("epoch") <= epoch_id)
        metrics = _metrics_at(_versions(invoices, accepted, window), deliveries)
        kept = stable(kept_from_metrics(metrics, window.as_of_ts), "kept-by-delivery")
        detail = detail_from_kept(kept, rules, ["batch_id"]).select("batch_id", *DETAIL_COLUMNS)
        write_epoch(changes_between(detail, deliveries), f"{table_dir}/changes", epoch_id)
        write_version(detail.where(F.col("batch_id") == new[-1]).drop("batch_id"), f"{table_dir}/detail", epoch_id)

    reader = spark.readStream.schema(INVOICE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return run_query(reader.parquet(source_dir).writeStream.foreachBatch(batch), state_dir, every)


def persona_changes_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The change log: one row per delivery and segment whose persona it changed."""
    return spark.read.schema(f"{CHANGES_DDL}, epoch bigint").parquet(f"{table_dir}/changes").drop("epoch")
