"""Segment metrics of overlapping windows against scoring each window by itself."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from rfmlens.config import ScoringWindow
from rfmlens.operators.segments import scoring_lines, segment_metrics
from rfmlens.plans.windows import segment_metrics_by_window
from rfmlens.sources.tables import INVOICE_LINES_SCHEMA

COLUMNS = ["customer_id", "country", "frequency", "monetary", "total_quantity", "cohort_date", "last_order_date"]


def test_invoices_with_lines_in_several_pieces_count_once_per_window(spark):
    """Few invoices over many months, so that most of them reach over window bounds, some with gaps."""
    pick, start = random.Random(5), datetime(2010, 1, 1)
    lines = [
        (
            pick.choice([None, "1", "2", "3", "C4"]), "A", None, pick.choice([None, -1, 2, 5]), start + timedelta(hours=pick.randrange(24 * 200)),
            pick.choice([None, Decimal("1.5"), Decimal("2")]), pick.choice([None, 1, 2, 3]), pick.choice([None, "UK", "France"]),
        )
        for _ in range(400)
    ]
    table = spark.createDataFrame(lines, INVOICE_LINES_SCHEMA)
    bounds = [(0, 90), (30, 120), (60, 150), (60, 61), (150, 199), (0, 199), (300, 310)]
    rows = [{"window_id": n, "window_start": start + timedelta(a), "window_end": start + timedelta(b), "as_of": start + timedelta(b)} for n, (a, b) in enumerate(bounds)]
    found = segment_metrics_by_window(table, rows).select("window_id", *COLUMNS).collect()
    assert len(found) > 30
    for row in rows:
        alone = segment_metrics(scoring_lines(table, ScoringWindow(str(row["window_start"]), str(row["window_end"]), str(row["as_of"]))))
        assert {tuple(r)[1:] for r in found if r["window_id"] == row["window_id"]} == {tuple(r) for r in alone.select(*COLUMNS).collect()}
    assert len(set(found)) == len(found)
