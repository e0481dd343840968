"""Daily feed: ingest with quarantine, invoice-grain upsert, audit and refresh.

A restated invoice replaces all earlier lines of that invoice number: the
feed's rows from the latest batch mentioning an invoice win, and the invoice
line table keeps every other row unchanged. The replaced invoices are found
with an anti join against the feed's distinct invoice numbers, broadcast
when their count allows and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ScoringWindow
from ..functions.text import trim_ws
from ..functions.timefn import ts_text
from ..session import BROADCAST_ROW_LIMIT, join_lookup, new_output_dir, stable
from ..sources import feed as FD
from ..sources import tables
from ..sources.tables import INVOICE_LINE_COLUMNS, INVOICE_LINES_SCHEMA
from .detail import DETAIL_COLUMNS, persona_detail_of
from .windows import window_rows

REFRESH_WINDOW_ID = 14


def validated_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.with_validation(tables.invoice_feed(spark, tables_dir))


def invoice_feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, accepted feed rows; rejected rows go to the quarantine. Both are written as Parquet.

    ``out_dir`` (a new folder) receives ``accepted/`` and ``rejects/``.
    Returns the accepted rows read back.
    """
    out = out_dir or new_output_dir(spark, "feed-ingest")
    validated = stable(validated_feed(spark, tables_dir))
    FD.typed_rows(validated).write.mode("errorifexists").parquet(f"{out}/accepted")
    FD.rejected_rows(validated).write.mode("errorifexists").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/accepted")


def invoice_feed_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every rejected feed row with the first failing field and its raw text; written as the quarantine."""
    out = out_dir or new_output_dir(spark, "feed-rejects")
    FD.rejected_rows(validated_feed(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def winning_batches(accepted: DataFrame) -> DataFrame:
    """One row per invoice number in the feed: the latest batch that mentions it.

    An aggregate rather than a window over each invoice's rows, so an invoice
    restated in a third of the feed still reduces map side to one partial row
    per task.
    """
    return stable(accepted.groupBy("invoice_no").agg(F.max("batch_id").alias("winning_batch")), "feed-winners")


def winning_feed_rows(accepted: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Accepted rows from the latest batch that mentions their invoice, with ``winning_batch``."""
    winners = winners if winners is not None else winning_batches(accepted)
    keyed = winners.select("invoice_no", F.col("winning_batch").alias("batch_id"))
    return join_lookup(accepted, keyed, ["invoice_no", "batch_id"], winners.count(), "left_semi").withColumn(
        "winning_batch", F.col("batch_id")
    )


def merge_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Invoice lines with every invoice the feed mentions replaced by its winning feed rows."""
    winners = winning_batches(accepted)
    n = winners.count()
    # Lines without an invoice number match no winner, so the anti join keeps them.
    untouched = lines.join(F.broadcast(winners) if n <= BROADCAST_ROW_LIMIT else winners, "invoice_no", "left_anti")
    return untouched.select(*lines.columns).unionByName(FD.as_invoice_lines(winning_feed_rows(accepted, winners)))


def merged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged invoice lines (lazy): the table after applying the whole feed.

    The merge reads the accepted rows twice. They are stored, as checking and parsing
    a row of text costs far more than reading its typed values back.
    """
    accepted = stable(FD.typed_rows(validated_feed(spark, tables_dir)), "feed-accepted")
    return merge_lines(tables.invoice_lines(spark, tables_dir), accepted)


def invoice_lines_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the validated feed at invoice grain and write the merged table; returns it read back."""
    out = out_dir or new_output_dir(spark, "invoice-lines-merged")
    merged_lines(spark, tables_dir).select(*INVOICE_LINE_COLUMNS).write.mode("errorifexists").parquet(out)
    return spark.read.schema(INVOICE_LINES_SCHEMA).parquet(out)


def scoring_window(spark: SparkSession, tables_dir: str, window_id: int = REFRESH_WINDOW_ID) -> ScoringWindow:
    """One row of scoring_windows as a ScoringWindow."""
    row = window_rows(tables.scoring_windows(spark, tables_dir), [window_id])[0]
    return ScoringWindow(*[ts_text(row[c]) for c in ("window_start", "window_end", "as_of")])


def refreshed_persona_detail(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The detail report after the merge, on the refresh window; written as a table and returned."""
    merged = invoice_lines_merge(spark, tables_dir)
    detail = persona_detail_of(merged, tables.persona_rules(spark, tables_dir), scoring_window(spark, tables_dir))
    out = out_dir or new_output_dir(spark, "refreshed-persona-detail")
    detail.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*DETAIL_COLUMNS)


def invoice_feed_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: rows, accepted, rejected, re-sent copies, restated and new invoices."""
    validated = stable(validated_feed(spark, tables_dir))
    copies = (
        validated.groupBy("batch_id", *FD.FEED_TEXT_COLUMNS)
        .agg(F.count("*").alias("k"))
        .groupBy("batch_id")
        .agg(F.sum(F.col("k") - 1).alias("resent_copies"))
    )
    counts = validated.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("reason").isNull(), True)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), True)).alias("rejected"),
    )
    accepted = FD.typed_rows(validated).select("batch_id", "invoice_no").distinct()
    known = tables.invoice_lines(spark, tables_dir).select(trim_ws(F.col("invoice_no")).alias("known")).distinct()
    flagged = accepted.join(known, accepted["invoice_no"] == known["known"], "left")
    invoices = flagged.groupBy("batch_id").agg(
        F.count(F.when(F.col("known").isNotNull(), True)).alias("restated_invoices"),
        F.count(F.when(F.col("known").isNull(), True)).alias("new_invoices"),
    )
    out = counts.join(copies, "batch_id", "left").join(invoices, "batch_id", "left")
    return out.select(
        "batch_id",
        "rows",
        "accepted",
        "rejected",
        F.coalesce("resent_copies", F.lit(0)).cast("bigint").alias("resent_copies"),
        F.coalesce("restated_invoices", F.lit(0)).cast("bigint").alias("restated_invoices"),
        F.coalesce("new_invoices", F.lit(0)).cast("bigint").alias("new_invoices"),
    )


def _invoice_stats(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.groupBy("invoice_no").agg(
        F.count("*").alias(f"{prefix}_lines"),
        F.sum("quantity").alias(f"{prefix}_units"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias(f"{prefix}_value"),
    )


def restated_invoice_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each invoice the feed restates: lines, units and value before and after the merge."""
    accepted = FD.typed_rows(validated_feed(spark, tables_dir))
    winners = winning_feed_rows(accepted)
    lines = tables.invoice_lines(spark, tables_dir).where(F.col("invoice_no").isNotNull())
    restated = lines.select("invoice_no").distinct().join(winners.select("invoice_no").distinct(), "invoice_no")
    old = _invoice_stats(lines.join(restated, "invoice_no", "left_semi"), "old")
    new = winners.join(restated, "invoice_no", "left_semi")
    new_stats = new.groupBy("invoice_no").agg(
        F.max("winning_batch").alias("winning_batch"),
        F.count("*").alias("new_lines"),
        F.sum("quantity").alias("new_units"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("new_value"),
    )
    return old.join(new_stats, "invoice_no").select(
        "invoice_no", "winning_batch", "old_lines", "old_units", "old_value", "new_lines", "new_units", "new_value"
    )


def transition_pairs(spark: SparkSession, tables_dir: str, from_window: int, to_window: int) -> DataFrame:
    """Every segment scored in either window: its persona and spend in each (NULL where absent).

    The refresh window is scored on the merged lines, every other window on
    the invoice lines as stored. Both sides are one row per segment, so the
    full outer join on the segment key is a shuffle join of segments, not
    lines.
    """
    rules = tables.persona_rules(spark, tables_dir)
    lines = tables.invoice_lines(spark, tables_dir)

    def side(window_id: int, tag: str) -> DataFrame:
        src = merged_lines(spark, tables_dir) if window_id == REFRESH_WINDOW_ID else lines
        detail = persona_detail_of(src, rules, scoring_window(spark, tables_dir, window_id))
        return detail.select(
            F.col("customer_id").alias(f"{tag}_customer_id"),
            F.col("country").alias(f"{tag}_country"),
            F.col("customer_persona").alias(f"{tag}_persona"),
            F.col("monetary").alias(f"{tag}_monetary"),
        )

    a, b = side(from_window, "from"), side(to_window, "to")
    cond = (a["from_customer_id"] == b["to_customer_id"]) & a["from_country"].eqNullSafe(b["to_country"])
    return a.join(b, cond, "full_outer")


def persona_transitions(spark: SparkSession, tables_dir: str, from_window: int = 1, to_window: int = REFRESH_WINDOW_ID) -> DataFrame:
    """Segments per (persona before, persona after) between two windows; '(none)' where absent."""
    moved = transition_pairs(spark, tables_dir, from_window, to_window)
    none = F.lit("(none)")
    return moved.groupBy(
        F.coalesce("from_persona", none).alias("from_persona"), F.coalesce("to_persona", none).alias("to_persona")
    ).agg(F.count("*").alias("segments"))


def persona_migration_value(
    spark: SparkSession, tables_dir: str, from_window: int = 1, to_window: int = REFRESH_WINDOW_ID
) -> DataFrame:
    """Spend carried by each persona move: per (persona before, persona after), segments and net spend in each window.

    ``revenue_change`` is the later window's spend minus the earlier one's,
    a segment absent from a window counting zero there, so the rows show
    where the base gained and lost value as segments moved.
    """
    moved = transition_pairs(spark, tables_dir, from_window, to_window)
    none = F.lit("(none)")
    zero = F.lit(0).cast("decimal(38,4)")
    per = moved.groupBy(
        F.coalesce("from_persona", none).alias("from_persona"), F.coalesce("to_persona", none).alias("to_persona")
    ).agg(
        F.count("*").alias("segments"),
        F.coalesce(F.sum("from_monetary"), zero).cast("decimal(38,4)").alias("revenue_before"),
        F.coalesce(F.sum("to_monetary"), zero).cast("decimal(38,4)").alias("revenue_after"),
    )
    return per.withColumn("revenue_change", (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(38,4)"))
