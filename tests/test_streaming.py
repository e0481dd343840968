"""Streaming jobs: results after a stop and restart equal the batch results, nothing counted twice."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal

from rfmlens.operators.segments import segment_metrics, scoring_lines
from rfmlens.config import REFERENCE_WINDOW
from rfmlens.sources.tables import INVOICE_LINES_SCHEMA
from rfmlens.streaming import jobs as S


def _lines(spark):
    d = datetime
    rows = []
    for i in range(60):
        rows.append((str(1000 + i % 17), "A", "X", (i % 5) - 1, d(2011, 1 + i % 11, 1 + i % 27, i % 24), Decimal(i % 7) / 4, i % 9 if i % 10 else None, ["UK", "France", None][i % 3]))
    rows.append(rows[3])
    rows.append(("2000", "A", "X", 1, d(2010, 12, 1, 0, 0), Decimal("1"), 1, "UK"))
    return spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)


def test_segment_metrics_stream_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="run-stream-")
    lines = _lines(spark)
    later, early = lines.randomSplit([0.5, 0.5], seed=1)
    # The later half of the dates arrives first, so the second wave is late data.
    later.repartition(2).write.parquet(f"{base}/src", mode="append")
    S.run_segment_metrics(spark, f"{base}/src", f"{base}/state", f"{base}/table", max_files_per_trigger=1)
    S.run_segment_metrics(spark, f"{base}/src", f"{base}/state", f"{base}/table", max_files_per_trigger=1)
    early.repartition(3).write.parquet(f"{base}/src", mode="append")
    S.run_segment_metrics(spark, f"{base}/src", f"{base}/state", f"{base}/table", max_files_per_trigger=1)
    got = sorted(tuple(r) for r in S.segment_table(spark, f"{base}/table").collect())
    cols = ["customer_id", "country", "frequency", "monetary", "total_quantity", "cohort_date", "last_order_date"]
    want = sorted(tuple(r) for r in segment_metrics(scoring_lines(lines, REFERENCE_WINDOW)).select(*cols).collect())
    assert got == want


def test_daily_revenue_stream_counts_late_rows_once(spark):
    base = tempfile.mkdtemp(prefix="run-stream-")
    lines = _lines(spark)
    a, b = lines.randomSplit([0.3, 0.7], seed=2)
    a.write.parquet(f"{base}/src", mode="append")
    S.run_daily_revenue(spark, f"{base}/src", f"{base}/state", f"{base}/table")
    b.repartition(2).write.parquet(f"{base}/src", mode="append")
    S.run_daily_revenue(spark, f"{base}/src", f"{base}/state", f"{base}/table")
    S.run_daily_revenue(spark, f"{base}/src", f"{base}/state", f"{base}/table")
    got = {(r["day"], r["country"]): (r["lines"], r["invoices"], r["net_revenue"]) for r in S.daily_revenue_table(spark, f"{base}/table").collect()}
    rows = lines.collect()
    want = {}
    for r in rows:
        if r["invoice_ts"] is None:
            continue
        k = (datetime(r["invoice_ts"].year, r["invoice_ts"].month, r["invoice_ts"].day), r["country"])
        n, inv, rev = want.get(k, (0, set(), None))
        v = r["quantity"] * r["unit_price"] if r["quantity"] is not None and r["unit_price"] is not None else None
        want[k] = (n + 1, inv | ({r["invoice_no"]} if r["invoice_no"] else set()), rev if v is None else (v if rev is None else rev + v))
    assert got == {k: (n, len(inv), rev) for k, (n, inv, rev) in want.items()}


def test_snapshot_replay_reads_the_epoch_before(spark, scratch):
    schema = "customer_id bigint, country string, v bigint"
    snap = os.path.join(scratch, "snapshot-replay")
    base = spark.createDataFrame([(1, "UK", 1), (2, None, 1), (3, "FR", 1)], schema)
    S.write_epoch(base, snap, 0)
    changes = spark.createDataFrame([(2, None, 5), (4, "UK", 5)], schema)
    keys = ["customer_id", "country"]
    for attempt in range(2):  # the second attempt replays epoch 1 and must not see its own output
        prev = S.previous_snapshot(spark, snap, base.schema, 1)
        S.write_epoch(S.apply_changes(prev, changes, keys), snap, 1)
        got = sorted(tuple(r) for r in spark.read.schema(schema).parquet(f"{snap}/epoch=1").collect())
        assert got == [(1, "UK", 1), (2, None, 5), (3, "FR", 1), (4, "UK", 5)], attempt
    assert S.previous_snapshot(spark, os.path.join(scratch, "no-such-snapshot"), base.schema, 0) is None


def test_change_table_snapshots_equal_latest_change_per_key(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 2)
    schema = spark.createDataFrame([], "customer_id bigint, country string, v bigint").schema
    table = os.path.join(scratch, "change-table")
    keys = ["customer_id", "country"]
    batches = [
        [(1, "UK", 1), (2, None, 1)],
        [(2, None, 2), (3, "FR", 2)],
        [(1, "UK", 3)],
        [(4, None, 4), (3, "FR", 4)],
        [(2, None, 5)],
    ]
    want = {}
    for epoch, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        S.write_changes(df, table, epoch, schema, keys)
        if epoch == 3:
            S.write_changes(df, table, epoch, schema, keys)  # a replayed batch rewrites its own files
        want.update({(c, k): v for c, k, v in rows})
        got = {(r["customer_id"], r["country"]): r["v"] for r in S.current_rows(spark, table, schema, keys).collect()}
        assert got == want, epoch
    assert os.path.isdir(os.path.join(table, "snapshot", "epoch=3"))
