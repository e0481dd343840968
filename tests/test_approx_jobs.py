"""Sketch-based jobs against their exact counterparts over the same tables.

These jobs have no single right answer, so each is checked against the
bound it promises: rank error for percentiles, relative error for distinct
counts, and for the sketch-scored detail report, equal rows and unscored
columns with scores that differ only where a metric lies between the exact
and the chosen cut point.
"""

import os

import pytest
from pyspark.sql import functions as F

from rfmlens.operators.quantiles import target_rank
from rfmlens.plans import detail as D
from rfmlens.plans import quality as Q
from rfmlens.sources import tables

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_metric_percentiles_within_rank_error(spark, folder):
    kept = D.kept_segments(spark, folder).collect()
    got = {(r["metric"], r["percentile"]): r["value"] for r in D.approx_metric_percentiles(spark, folder).collect()}
    for metric in ("recency", "frequency", "monetary"):
        ordered = sorted(r[metric] for r in kept)
        n = len(ordered)
        prev = None
        for k in range(101):
            v = got[(metric, k)]
            positions = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert positions, (metric, k, "not an observed value")
            r = target_rank(k, n)
            assert any(abs(p - r) <= 0.001 * n for p in positions), (metric, k)
            assert prev is None or v >= prev
            prev = v
        assert got[(metric, 0)] == ordered[0] and got[(metric, 100)] == ordered[-1]


def test_approx_customers_by_country_within_five_percent(spark, folder):
    lines = tables.invoice_lines(spark, folder).where(F.col("country").isNotNull())
    exact = {
        r["country"]: r
        for r in lines.groupBy("country")
        .agg(
            F.count("*").alias("lines"),
            F.countDistinct("customer_id").alias("customers"),
            F.countDistinct("invoice_no").alias("invoices"),
        )
        .collect()
    }
    got = {r["country"]: r for r in Q.approx_customers_by_country(spark, folder).collect()}
    assert set(got) == set(exact)
    for country, e in exact.items():
        g = got[country]
        assert g["lines"] == e["lines"]
        for est, true in ((g["approx_customers"], e["customers"]), (g["approx_invoices"], e["invoices"])):
            assert (est == 0) == (true == 0)
            assert abs(est - true) <= 0.05 * true, (country, est, true)


def test_approx_persona_detail_differs_only_near_cut_points(spark, folder):
    exact = {(r["customer_id"], r["country"]): r for r in D.persona_detail(spark, folder).collect()}
    approx = {(r["customer_id"], r["country"]): r for r in D.approx_persona_detail(spark, folder).collect()}
    assert set(exact) == set(approx)
    unscored = ["cohort_date", "cohort_month", "recency", "frequency", "monetary", "aov", "quantity_per_order"]
    n = len(exact)
    slack = int(0.001 * n)
    for metric, score in (("recency", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        ordered = sorted(r[metric] for r in exact.values())
        # Values a sketch cut point may take: those within e*n ranks of the exact p25, p50 or p75.
        bands = []
        for k in (25, 50, 75):
            r = target_rank(k, n)
            bands.append((ordered[max(0, r - 1 - slack)], ordered[min(n - 1, r - 1 + slack)]))
        by_value = {}
        for key, e in exact.items():
            a = approx[key]
            assert [a[c] for c in unscored] == [e[c] for c in unscored]
            if a[score] != e[score]:
                assert any(lo <= a[metric] <= hi for lo, hi in bands), (metric, key, a[metric])
            by_value.setdefault(a[metric], set()).add(a[score])
        assert all(len(s) == 1 for s in by_value.values()), "equal values must score the same"
