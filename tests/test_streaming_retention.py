"""The streamed retention table against the batch job, with late lines, a restart and a query that runs on."""

import time
from datetime import datetime

from rfmlens.plans.history import cohort_retention
from rfmlens.sources.tables import INVOICE_LINES_SCHEMA
from rfmlens.streaming.retention import cohort_retention_table, run_cohort_retention


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def line(customer, year, month, quantity=1, invoice="1"):
    return (invoice, "A", None, quantity, datetime(year, month, 5), None, customer, "UK")


def test_late_lines_move_a_customer_to_the_earlier_cohort(spark, tmp_path):
    source, table = f"{tmp_path}/tables/invoice_lines.parquet", f"{tmp_path}/table"

    def deliver(*lines):
        spark.createDataFrame(lines, INVOICE_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def run(**options):
        return run_cohort_retention(spark, source, f"{tmp_path}/state", table, **options)

    deliver(line(1, 2011, 10), line(1, 2011, 12), line(2, 2011, 10), line(3, 2011, 11, -1), line(4, 2011, 11, None, "C7"), line(None, 2011, 9))
    run()
    assert [r[1:4] for r in rows(cohort_retention_table(spark, table))] == [(0, 2, 2), (1, 2, 0), (2, 2, 1)]
    deliver(line(1, 2011, 9), line(1, 2011, 12), line(2, 2011, 9), line(2, 2011, 9))
    run()
    run()  # nothing new: must not count anything twice
    late = rows(cohort_retention_table(spark, table))
    assert [r[:4] for r in late] == [(datetime(2011, 9, 1), n, 2, active) for n, active in enumerate([2, 2, 0, 1])]
    query = run(every="1 second")
    try:
        deliver(line(5, 2011, 12))
        limit = time.monotonic() + 60
        while len(rows(cohort_retention_table(spark, table))) == len(late) and time.monotonic() < limit:
            time.sleep(1)
        assert query.isActive
    finally:
        query.stop()
    assert rows(cohort_retention_table(spark, table)) == rows(cohort_retention(spark, f"{tmp_path}/tables"))
