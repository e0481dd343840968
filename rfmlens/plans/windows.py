"""Scoring many time windows in one job.

Trailing twelve-month windows overlap: a line belongs to up to twelve of
them. Scoring each window separately would scan and shuffle the invoice
lines once per window. Instead:

1. The window bounds cut the time axis into elementary pieces; each line
   finds its piece by a binary search over the bounds (map side).
2. Lines are summed per (customer, country, invoice, piece), and each such row
   learns the piece before it that holds lines of the same invoice. The rows are
   then summed per segment, piece and piece before, which ends all work on
   single invoices before anything is copied.
3. A broadcast table of (piece, window) pairs - at most (2w + 1) * w rows
   for w windows - copies these sums into the windows that contain their piece.
   An invoice counts there only where its piece before lies outside the window,
   so that invoices with lines in several pieces count once.

Cut points, scores and personas are then computed per window (windows never
share cut points) over one checkpoint of all windows' kept segments.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import QUARTILES
from ..functions.numeric import percent
from ..functions.search import count_at_most
from ..functions.timefn import ntz
from ..operators.quantiles import pivot_cutpoints
from ..operators.scoring import metric_percentiles, score_segments
from ..operators.segments import identified_lines, invoice_partials
from ..session import join_lookup, new_output_dir, stable
from ..sources import tables
from .detail import DETAIL_COLUMNS, detail_from_kept, kept_from_metrics
from .snapshots import read_persona_snapshot, replace_windows

WINDOW_DETAIL_COLUMNS = ["window_id"] + DETAIL_COLUMNS
ONE_MICROSECOND = timedelta(microseconds=1)


def window_rows(windows: DataFrame, ids: list[int] | None = None) -> list:
    """The scoring windows as driver-side rows; the table is small by nature (one row per window)."""
    if ids is not None:
        windows = windows.where(F.col("window_id").isin(*ids))
    return sorted(windows.collect(), key=lambda r: r["window_id"])


def _pieces(rows) -> tuple[list[datetime], list[tuple[int, int, int, datetime]]]:
    """Sorted cut instants, and (piece, first piece of the window, window_id, as_of) for every piece inside a window."""
    cuts = sorted({r["window_start"] for r in rows} | {r["window_end"] + ONE_MICROSECOND for r in rows})
    index = {c: i + 1 for i, c in enumerate(cuts)}
    pairs = []
    for r in rows:
        first, after = index[r["window_start"]], index[r["window_end"] + ONE_MICROSECOND]
        for piece in range(first, after):
            pairs.append((piece, first, r["window_id"], r["as_of"]))
    return cuts, pairs


def segment_metrics_by_window(lines: DataFrame, rows) -> DataFrame:
    """Segment metrics of every window in ``rows``, keyed by window_id."""
    spark = lines.sparkSession
    cuts, pairs = _pieces(rows)
    lo, hi = min(r["window_start"] for r in rows), max(r["window_end"] for r in rows)
    scoped = identified_lines(lines.where(F.col("invoice_ts").between(ntz(lo), ntz(hi))))
    bounds = F.array(*[F.lit(c.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz") for c in cuts])
    placed = count_at_most(scoped.withColumn("__b", bounds), "invoice_ts", "__b", "piece", len(cuts)).drop("__b")
    keys = ["customer_id", "country"]
    sums = [F.sum("value").alias("value"), F.sum("units").alias("units"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    before = F.lag("piece", 1, 0).over(Window.partitionBy(*keys, "invoice_no").orderBy("piece"))
    per_piece = (
        invoice_partials(placed, [*keys, "piece"])
        .withColumn("before", before)
        .groupBy(*keys, "piece", "before")
        .agg(F.count("invoice_no").alias("invoices"), *sums)
    )
    piece_windows = spark.createDataFrame(pairs, "piece int, first_piece int, window_id bigint, as_of timestamp_ntz")
    copied = join_lookup(per_piece, piece_windows, ["piece"], len(pairs))
    new_invoices = F.when(F.col("before") < F.col("first_piece"), F.col("invoices")).otherwise(0)
    totals = copied.groupBy("window_id", "as_of", *keys).agg(F.sum(new_invoices).alias("frequency"), *sums)
    return totals.withColumnsRenamed({"value": "monetary", "units": "total_quantity", "first_ts": "cohort_date", "last_ts": "last_order_date"})


def kept_segments_by_window(lines: DataFrame, rows) -> DataFrame:
    """Checkpointed kept segments of every window, with recency to each window's as_of."""
    metrics = segment_metrics_by_window(lines, rows)
    return stable(kept_from_metrics(metrics, F.col("as_of")))


def persona_detail_by_window_of(lines: DataFrame, rules: DataFrame, rows) -> DataFrame:
    kept = kept_segments_by_window(lines, rows)
    return detail_from_kept(kept, rules, ["window_id"]).select(*WINDOW_DETAIL_COLUMNS)


def persona_detail_by_window(spark: SparkSession, tables_dir: str, window_ids: list[int] | None = None) -> DataFrame:
    """The full detail report for every scoring window, stacked, in one job."""
    rows = window_rows(tables.scoring_windows(spark, tables_dir), window_ids)
    return persona_detail_by_window_of(tables.invoice_lines(spark, tables_dir), tables.persona_rules(spark, tables_dir), rows)


def cutpoints_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile cut points of each metric in every scoring window, with the window's segment count."""
    rows = window_rows(tables.scoring_windows(spark, tables_dir))
    kept = kept_segments_by_window(tables.invoice_lines(spark, tables_dir), rows)
    pct = metric_percentiles(kept, ["window_id"], QUARTILES, "exact")
    cuts = pivot_cutpoints(pct, ["window_id", "metric"])
    counts = kept.groupBy("window_id").agg(F.count("*").alias("segments"))
    return join_lookup(cuts, counts, ["window_id"], len(rows)).select(
        "window_id", "metric", "segments", "p25", "p50", "p75", "p100"
    )


def rfm_score_distribution_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments per RFM code in each scoring window."""
    detail = persona_detail_by_window(spark, tables_dir)
    return detail.groupBy("window_id", "rfm_score").agg(F.count("*").alias("n"))


def persona_counts_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments, revenue and share of segments per persona in each window."""
    detail = persona_detail_by_window(spark, tables_dir)
    per = detail.groupBy("window_id", "customer_persona").agg(
        F.count("*").alias("segments"), F.sum("monetary").alias("revenue")
    )
    in_window = F.sum("segments").over(Window.partitionBy("window_id"))
    return per.select(
        "window_id",
        "customer_persona",
        "segments",
        F.col("revenue").cast("decimal(38,4)"),
        percent(F.col("segments"), in_window).alias("pct_segments"),
    )


def segment_scores_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept segment's scores in every window, and their change since the segment's previous window.

    Windows follow each other by their end; those where a segment is not kept are skipped.
    """
    rows = window_rows(tables.scoring_windows(spark, tables_dir))
    scored = score_segments(kept_segments_by_window(tables.invoice_lines(spark, tables_dir), rows), ["window_id"])
    order = {r["window_id"]: n for n, r in enumerate(sorted(rows, key=lambda r: (r["window_end"], r["window_id"])))}
    place = F.element_at(F.create_map(*[F.lit(v).cast("bigint") for pair in order.items() for v in pair]), F.col("window_id"))
    previous = Window.partitionBy("customer_id", "country").orderBy("place")
    names = ("r", "f", "m")
    return scored.withColumn("place", place).select(
        "window_id", "customer_id", "country", *[f"{n}_score" for n in names],
        *[(F.col(f"{n}_score") - F.lag(f"{n}_score").over(previous)).alias(f"{n}_change") for n in names],
    )


HISTORY_WINDOWS = list(range(2, 14))


def segment_persona_history(spark: SparkSession, tables_dir: str, window_ids: list[int] = HISTORY_WINDOWS) -> DataFrame:
    """Each segment's persona in each monthly window (NULL where not kept), changes and first/last window."""
    detail = persona_detail_by_window(spark, tables_dir, window_ids)
    per_segment = detail.groupBy("customer_id", "country").agg(
        F.map_from_entries(F.collect_list(F.struct("window_id", "customer_persona"))).alias("m"),
        F.min("window_id").alias("first_window"),
        F.max("window_id").alias("last_window"),
    )
    ids = F.array(*[F.lit(w).cast("bigint") for w in window_ids])
    personas = F.transform(ids, lambda w: F.element_at(F.col("m"), w))
    with_list = per_segment.withColumn("personas", personas)
    pairs = F.sequence(F.lit(1), F.lit(len(window_ids) - 1))
    changes = F.size(
        F.filter(
            pairs,
            lambda i: F.element_at(F.col("personas"), i).isNotNull()
            & F.element_at(F.col("personas"), i + 1).isNotNull()
            & (F.element_at(F.col("personas"), i) != F.element_at(F.col("personas"), i + 1)),
        )
    )
    return with_list.select(
        "customer_id", "country", "personas", changes.cast("bigint").alias("n_changes"), "first_window", "last_window"
    )


def upsert_persona_snapshot(spark: SparkSession, tables_dir: str, table_path: str, window_ids: list[int]) -> None:
    """Replace the slices of ``window_ids`` in the snapshot table by their current detail."""
    replace_windows(persona_detail_by_window(spark, tables_dir, window_ids), table_path, window_ids)


def persona_snapshot_upsert(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, runs: list[list[int]] | None = None
) -> DataFrame:
    """Maintain the persona snapshot table: one slice per window, rerunning a window replaces its slice.

    ``runs`` lists the window ids of each run; by default every window is
    written once in one run and then the reference window is run again.
    Returns the table's contents afterwards.
    """
    path = table_path or new_output_dir(spark, "persona-snapshot")
    if runs is None:
        all_ids = [r["window_id"] for r in window_rows(tables.scoring_windows(spark, tables_dir))]
        runs = [all_ids, all_ids[:1]]
    for ids in runs:
        upsert_persona_snapshot(spark, tables_dir, path, ids)
    return read_persona_snapshot(spark, path).select(*WINDOW_DETAIL_COLUMNS)
