"""The streamed change log against scoring the merged lines anew after each delivery."""

import os
import uuid

from pyspark.sql import functions as F

from rfmlens.plans.detail import persona_detail_of
from rfmlens.plans.feed import merge_lines, scoring_window, validated_feed
from rfmlens.sources import feed as FD
from rfmlens.sources import tables
from rfmlens.streaming.persona_changes import _metrics_at, changes_between, persona_changes_table, run_persona_changes


def personas(detail):
    return {(r["customer_id"], r["country"]): r["customer_persona"] for r in detail.select("customer_id", "country", "customer_persona").collect()}


def test_log_leads_from_each_delivery_to_the_next(spark, data_root, scratch):
    path, work = os.path.join(data_root, "sf0.001"), os.path.join(scratch, uuid.uuid4().hex)
    feed, lines, rules, window = tables.invoice_feed(spark, path), tables.invoice_lines(spark, path), tables.persona_rules(spark, path), scoring_window(spark, path)
    ids = sorted(r[0] for r in feed.select("batch_id").distinct().collect())

    def deliver(some):
        for b in some:
            feed.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{work}/in/batch_{b:06d}")

    def run(name, files=None):
        run_persona_changes(spark, f"{work}/in/batch_*/*.parquet", lines, rules, f"{work}/{name}-state", f"{work}/{name}", window, files)
        return sorted(map(tuple, persona_changes_table(spark, f"{work}/{name}").collect()), key=str)

    deliver(ids[:7])
    run("steps", 3)  # stops in the middle of the deliveries
    deliver(ids[7:])
    log = run("steps", 6)
    assert log == run("steps", 6) == run("whole")

    state, accepted = personas(persona_detail_of(lines, rules, window)), FD.typed_rows(validated_feed(spark, path))
    for b in ids:
        for _, customer, country, before, after in (r for r in log if r[0] == b):
            assert state.get((customer, country)) == before != after
            state[customer, country] = after
        if b in (ids[0], ids[7], ids[-1]):
            anew = personas(persona_detail_of(merge_lines(lines, accepted.where(F.col("batch_id") <= b)), rules, window))
            assert {k: v for k, v in state.items() if v is not None} == anew


def test_untouched_segment_is_measured_once(spark):
    rows = [("1", 1, "EIRE", None, None), ("2", 2, None, None, None), ("3", 2, None, None, 5), ("3", 2, None, 5, None), ("4", 3, "EIRE", 6, None)]
    versions = spark.createDataFrame(rows, "invoice_no string, customer_id bigint, country string, since bigint, until bigint").selectExpr(
        "*", "cast(1 as decimal(38,4)) value", "1L units", "timestamp_ntz'2011-05-01' first_ts", "timestamp_ntz'2011-05-01' last_ts")
    got = sorted((r["customer_id"], r["batch_id"], r["frequency"]) for r in _metrics_at(versions, [4, 5, 6]).collect())
    assert got == [(1, [4, 5, 6], 1), (2, [4], 2), (2, [5], 2), (2, [6], 2), (3, [6], 1)]


def test_changes_of_segments_that_come_and_go(spark):
    rows = [(4, 1, None, "a"), (5, 1, None, "a"), (8, 1, None, "b"), (5, 2, "EIRE", "a"), (4, 3, "EIRE", "c"), (8, 3, "EIRE", "c"), (4, 4, "EIRE", "d")]
    detail = spark.createDataFrame(rows, "batch_id bigint, customer_id bigint, country string, customer_persona string")
    got = sorted(map(tuple, changes_between(detail, [4, 5, 8]).collect()), key=str)
    assert got == sorted(
        [(8, 1, None, "a", "b"), (5, 2, "EIRE", None, "a"), (8, 2, "EIRE", "a", None), (5, 3, "EIRE", "c", None), (8, 3, "EIRE", None, "c"), (5, 4, "EIRE", "d", None)], key=str)
