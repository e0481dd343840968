"""Plan shape: filters and column pruning reach the scan; no cartesian products or Python in scoring."""

import contextlib
import io
import os

from rfmlens.config import REFERENCE_WINDOW
from rfmlens.operators.segments import scoring_lines, segment_metrics
from rfmlens.plans.detail import persona_detail
from rfmlens.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_and_customer_filters_reach_the_parquet_scan(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    plan = _plan(segment_metrics(scoring_lines(tables.invoice_lines(spark, path), REFERENCE_WINDOW)))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "IsNotNull(customer_id)" in pushed and "GreaterThanOrEqual(invoice_ts" in pushed and "LessThanOrEqual(invoice_ts" in pushed
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "stock_code" not in read_schema and "description" not in read_schema
    # Two aggregation levels, each shuffling partial aggregates only.
    assert plan.count("Exchange (") == 2 and "partial_sum" in plan


def test_detail_plan_has_no_cartesian_product_or_python(spark, data_root):
    plan = _plan(persona_detail(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_bucket_search_plans_quickly_when_joined_on(spark):
    # A join on the bucket column pushes a filter below the search. Written as a chain of
    # projections, the search made planning this take 7 to 9 seconds; as one fold it takes well
    # under one.
    import time
    from decimal import Decimal

    from rfmlens.operators.ranking import rank_descending

    df = spark.createDataFrame([(i, Decimal(i * 37 % 1000)) for i in range(2000)], "id bigint, monetary decimal(38,4)")
    ranked = rank_descending(df, "monetary")
    start = time.perf_counter()
    ranked._jdf.queryExecution().executedPlan()
    assert time.perf_counter() - start < 3.0
