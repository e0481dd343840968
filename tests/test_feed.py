"""Feed parsing and quarantine on hand-written export rows (all values made up for the test)."""

import uuid
from datetime import datetime
from decimal import Decimal

from rfmlens.plans.feed import merge_lines, merged_lines, winning_feed_rows
from rfmlens.sources import feed as FD
from rfmlens.sources.tables import INVOICE_FEED_SCHEMA, INVOICE_LINES_SCHEMA

GOOD = ["700001", "84029A", "MUG ", "6", "12/9/2011 8:26", "2.55", "20431.0", "United Kingdom"]


def _row(row_id, batch, **changes):
    fields = dict(zip(["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"], GOOD))
    fields.update(changes)
    return (row_id, batch, *fields.values())


def test_validation_reasons_and_parsing(spark):
    rows = [
        _row(1, 1),
        _row(2, 1, invoice_no="  "),
        _row(3, 1, quantity="1,000"),
        _row(4, 1, invoice_date="2011-12-09 08:26"),
        _row(5, 1, invoice_date="2/30/2011 8:26"),
        _row(6, 1, unit_price="2,55"),
        _row(7, 1, unit_price="$2.55"),
        _row(8, 1, customer_id="N/A"),
        _row(9, 1, customer_id=""),
        _row(10, 1, quantity=" -3\t", unit_price="-0.5", stock_code="", country=""),
        _row(11, 1, quantity="99999999999999999999"),
        _row(12, 1, invoice_date="1/1/2011 24:00"),
        _row(13, 1, invoice_no=None, quantity="x"),
        _row(14, 1, unit_price="123456789012345.5"),
    ]
    feed = spark.createDataFrame(rows, INVOICE_FEED_SCHEMA)
    validated = FD.with_validation(feed)
    reasons = {r["row_id"]: r["reason"] for r in validated.collect()}
    assert reasons == {
        1: None, 2: "invoice_no", 3: "quantity", 4: "invoice_date", 5: "invoice_date", 6: "unit_price",
        7: "unit_price", 8: "customer_id", 9: None, 10: None, 11: "quantity", 12: "invoice_date",
        13: "invoice_no", 14: "unit_price",
    }
    typed = {r["row_id"]: r for r in FD.typed_rows(validated).collect()}
    assert typed[1]["invoice_ts"] == datetime(2011, 12, 9, 8, 26)
    assert typed[1]["unit_price"] == Decimal("2.5500") and typed[1]["customer_id"] == 20431
    assert typed[1]["description"] == "MUG "
    assert typed[9]["customer_id"] is None
    assert typed[10]["quantity"] == -3 and typed[10]["stock_code"] is None and typed[10]["country"] is None
    rejects = {r["row_id"]: r["raw_line"] for r in FD.rejected_rows(validated).collect()}
    assert rejects[3].split("\t")[3] == "1,000" and len(rejects[3].split("\t")) == 8


def test_merge_replaces_whole_invoices_and_is_idempotent(spark):
    d = datetime(2011, 11, 20, 10, 0)
    lines = spark.createDataFrame(
        [
            ("500", "A", "X", 1, d, Decimal("1"), 1, "UK"),
            ("500", "B", "X", 2, d, Decimal("1"), 1, "UK"),
            ("501", "A", "X", 1, d, Decimal("1"), 2, "UK"),
            ("501", "A", "X", 1, d, Decimal("1"), 2, "UK"),
            (None, "A", "X", 1, d, Decimal("1"), 3, "UK"),
        ],
        INVOICE_LINES_SCHEMA,
    )
    feed = spark.createDataFrame(
        [
            _row(1, 3, invoice_no="500", quantity="7"),
            _row(2, 4, invoice_no="500", quantity="8"),
            _row(3, 4, invoice_no="500", quantity="9"),
            _row(4, 4, invoice_no="900", quantity="1"),
        ],
        INVOICE_FEED_SCHEMA,
    )
    accepted = FD.typed_rows(FD.with_validation(feed))
    assert sorted(r["row_id"] for r in winning_feed_rows(accepted).collect()) == [2, 3, 4]
    merged = merge_lines(lines, accepted)
    got = sorted((r["invoice_no"] or "", r["quantity"]) for r in merged.collect())
    assert got == [("", 1), ("500", 8), ("500", 9), ("501", 1), ("501", 1), ("900", 1)]
    again = merge_lines(merged, accepted)
    assert sorted((r["invoice_no"] or "", r["quantity"]) for r in again.collect()) == got


def test_merge_checks_each_feed_row_once(spark, scratch):
    base, d = f"{scratch}/{uuid.uuid4().hex}", datetime(2011, 11, 20, 10, 0)
    lines = [("500", "A", "X", 1, d, Decimal("1"), 1, "UK"), (None, None, None, None, None, None, None, None)]
    twice = _row(2, 4, invoice_no="500", quantity="8")
    feed = [_row(1, 3, invoice_no="500"), twice, twice, _row(3, 4, invoice_no=None), _row(4, 5, invoice_no="500", quantity="x"), _row(5, 5, invoice_no="900", description=None)]
    spark.createDataFrame(lines, INVOICE_LINES_SCHEMA).write.parquet(f"{base}/invoice_lines.parquet")
    spark.createDataFrame(feed, INVOICE_FEED_SCHEMA).write.parquet(f"{base}/invoice_feed.parquet")
    merged = merged_lines(spark, base)
    assert sorted((r["invoice_no"] or "", r["quantity"] or 0) for r in merged.collect()) == [("", 0), ("500", 8), ("500", 8), ("900", 6)]
    # The raw text is parsed and stored before; nothing that reads the merged lines parses it again.
    read = merged.inputFiles()
    assert any("invoice_lines.parquet" in f for f in read) and not any("invoice_feed.parquet" in f for f in read)


def test_all_white_space_around_checked_fields_is_trimmed(spark):
    """A vertical tab, a next-line character and a line separator count like spaces, in every checked field."""
    spaces = ["\v", "\u0085", "\u2028", "\u00a0", "\u3000", "\n"]
    fields = {"invoice_no": "536365", "quantity": "6", "invoice_date": "12/9/2011 8:26", "unit_price": "2.55", "customer_id": "20431"}
    rows = [_row(n, 1, **{name: f"{s}{value}{s}"}) for n, (s, (name, value)) in enumerate((s, f) for s in spaces for f in fields.items())]
    rows.append(_row(99, 1, quantity="6\n6"))
    validated = FD.with_validation(spark.createDataFrame(rows, INVOICE_FEED_SCHEMA))
    assert [(r["row_id"], r["reason"]) for r in validated.where("reason is not null").collect()] == [(99, "quantity")]
    typed = {r["row_id"]: r for r in FD.typed_rows(validated).collect()}
    assert all(typed[5 * n]["invoice_no"] == "536365" for n in range(len(spaces)))
