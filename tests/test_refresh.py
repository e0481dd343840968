"""Reports of a stored detail table, and purchases after a window, worked out by hand."""

import os
import uuid
from datetime import datetime
from decimal import Decimal

from rfmlens.plans.refresh import detail_reports, monthly_refresh
from rfmlens.plans.repurchase import follow_up_purchases, with_follow_up


def test_reports_of_a_detail_table(spark):
    rows = [(1, "UK", "444", "Champions", "90.0000"), (1, None, "444", "Champions", "5.0050"), (2, "UK", "111", "Lost", "4.9950")]
    detail = spark.createDataFrame(rows, "customer_id long, country string, rfm_score string, customer_persona string, m string").selectExpr("*", "cast(m as decimal(38,4)) monetary")
    groups = spark.createDataFrame([("top", "Champions"), ("top", "Champions"), ("all", "Lost"), ("all", "Champions"), ("none", "New")], "group_name string, persona string")
    found = {(r["report"], r["item"]): tuple(r)[2:] for r in detail_reports(detail, groups).collect()}
    line = lambda n, share, value, part, mean: (n, Decimal(share), Decimal(value), Decimal(part), None if mean is None else Decimal(mean))
    assert found == {
        ("total", None): line(3, "100.0", "100.0000", "100.0", "33.33"),
        ("code", "444"): line(2, "66.7", "95.0050", "95.0", "47.50"), ("code", "111"): line(1, "33.3", "4.9950", "5.0", "5.00"),
        ("persona", "Champions"): line(2, "66.7", "95.0050", "95.0", "47.50"), ("persona", "Lost"): line(1, "33.3", "4.9950", "5.0", "5.00"),
        ("country", "UK"): line(2, "66.7", "94.9950", "95.0", "47.50"), ("country", None): line(1, "33.3", "5.0050", "5.0", "5.01"),
        ("group", "top"): line(2, "66.7", "95.0050", "95.0", "47.50"), ("group", "all"): line(3, "100.0", "100.0000", "100.0", "33.33"),
        ("group", "none"): line(0, "0.0", "0.0000", "0.0", None),
    }
    assert [tuple(r)[:3] for r in detail_reports(detail.where("false"), groups.where("false")).collect()] == [("total", None, 0)]


def test_reports_read_the_stored_detail_only(spark, data_root, scratch, monkeypatch):
    """Lines are scored once; the reports then read one table, which is neither lines nor feed."""
    import rfmlens.plans.refresh as refresh

    read, scored, made = [], [], refresh.detail_reports
    score = refresh.persona_detail_of
    monkeypatch.setattr(refresh, "persona_detail_of", lambda *args: scored.append(1) or score(*args))
    monkeypatch.setattr(refresh, "detail_reports", lambda detail, groups: read.extend(detail.inputFiles()) or made(detail, groups))
    out = os.path.join(scratch, uuid.uuid4().hex)
    monthly_refresh(spark, os.path.join(data_root, "sf0.001"), out)
    assert scored == [1] and read and all("/persona_detail/" in f for f in read)
    assert sorted(os.listdir(out)) == ["feed", "invoice_lines", "persona_detail", "reports", "rules"]


def test_follow_up_limits(spark):
    window = {"window_id": 2, "window_end": datetime(2011, 1, 1)}
    later = {"window_id": 3, "window_end": datetime(2011, 2, 1)}
    at = lambda customer, when, quantity=1, invoice="1", country="UK", price="2.5": (customer, country, invoice, when, quantity, price)
    lines = [
        at(1, datetime(2011, 1, 1)),  # on the window's end: inside the window
        at(2, datetime(2011, 1, 1, 0, 1)), at(2, datetime(2011, 1, 1, 0, 1)),  # repeated lines count each time
        at(3, datetime(2011, 4, 1)), at(4, datetime(2011, 4, 1, 0, 1)),  # 90 days on, and a minute more
        at(5, datetime(2011, 1, 5), -1), at(6, datetime(2011, 1, 5), invoice="C1"), at(None, datetime(2011, 1, 5)),
        at(7, datetime(2011, 1, 5), None), at(8, datetime(2011, 1, 5), invoice=None, country=None),
    ]
    table = spark.createDataFrame(lines, "customer_id long, country string, invoice_no string, t timestamp, quantity long, p string").selectExpr("*", "cast(t as timestamp_ntz) invoice_ts", "cast(p as decimal(18,4)) unit_price")
    bought = follow_up_purchases(table, [window, later])
    assert {r["customer_id"]: r["value"] for r in bought.where("window_id = 2").collect()} == {2: Decimal("5"), 3: Decimal("2.5"), 7: None, 8: Decimal("2.5")}
    assert {r["customer_id"] for r in bought.where("window_id = 3").collect()} == {3, 4}
    segments = spark.createDataFrame([(2, 8, None), (2, 8, "UK"), (2, 7, "UK")], "window_id long, customer_id long, country string")
    assert sorted((r["customer_id"], r["country"] or "", r["returned"]) for r in with_follow_up(segments, bought).collect()) == [(7, "UK", True), (8, "", True), (8, "UK", False)]
