"""Exact percentiles against a brute-force sort, with ties, a hot value, NULLs and groups."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from rfmlens.operators.quantiles import approx_percentiles, exact_percentiles, target_rank
from rfmlens.operators.ranking import rank_descending, top_k_descending


def _brute(values, pcts):
    vals = sorted(v for v in values if v is not None)
    return {p: vals[target_rank(p, len(vals)) - 1] for p in pcts} if vals else {}


def _values(spark, rows):
    return spark.createDataFrame(rows, "g string, value decimal(38,4)")


def test_exact_percentiles_with_ties_hot_value_and_groups(spark):
    rng = random.Random(11)
    rows = []
    for g, n in (("a", 2000), ("b", 7), (None, 300), ("c", 1)):
        for i in range(n):
            if i % 3 == 0:
                v = Decimal("0.0000")  # a value held by a third of the rows
            else:
                v = Decimal(rng.randint(-5000, 900000)).scaleb(-4)
            rows.append((g, v))
    rows += [("a", None), ("b", None)]
    df = _values(spark, rows)
    pcts = list(range(101))
    # A small sketch accuracy makes brackets miss on purpose, exercising the fallback between brackets.
    for accuracy in (10000, 20):
        got = exact_percentiles(df, ["g"], pcts, accuracy).collect()
        by_group = {}
        for r in got:
            by_group.setdefault(r["g"], {})[r["percentile"]] = r["value"]
        for g in ("a", "b", None, "c"):
            want = _brute([v for gg, v in rows if gg == g], pcts)
            assert by_group[g] == want, (g, accuracy)


def test_exact_percentiles_empty_input(spark):
    df = _values(spark, [("a", None)])
    assert exact_percentiles(df, ["g"], [25, 50]).collect() == []


def test_approx_percentiles_within_rank_error(spark):
    rng = random.Random(2)
    vals = [Decimal(rng.randint(0, 10**7)).scaleb(-2) for _ in range(20000)]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, value decimal(38,4)")
    got = {r["percentile"]: r["value"] for r in approx_percentiles(df, ["g"], range(101), 1000).collect()}
    ordered = sorted(vals)
    n = len(ordered)
    assert got[0] == ordered[0] and got[100] == ordered[-1]
    prev = None
    for k in range(101):
        r = target_rank(k, n)
        positions = [i + 1 for i, v in enumerate(ordered) if v == got[k]]
        assert positions, "value must be observed"
        assert any(abs(p - r) <= n / 1000 for p in positions)
        assert prev is None or got[k] >= prev
        prev = got[k]


def test_rank_descending_matches_brute_force(spark):
    rng = random.Random(4)
    vals = [Decimal(rng.choice([0, 0, 0, 1, 2, 3, 5, 8, 13, rng.randint(0, 10**6)])) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id bigint, monetary decimal(38,4)")
    got = {r["id"]: r["value_rank"] for r in rank_descending(df, "monetary", ranges=16).collect()}
    for i, v in enumerate(vals):
        want = None if v is None else 1 + sum(1 for w in vals if w is not None and w > v)
        assert got[i] == want


def test_top_k_keeps_ties_at_the_cut(spark):
    vals = [10, 9, 9, 9, 8, 7, 7]
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(vals)], "id bigint, monetary decimal(38,4)")
    got = sorted((r["id"], r["value_rank"]) for r in top_k_descending(df, "monetary", 2).collect())
    assert got == [(0, 1), (1, 2), (2, 2), (3, 2)]
    assert top_k_descending(df.where(F.lit(False)), "monetary", 3).count() == 0


def test_approx_percentiles_small_and_large_groups_together(spark):
    rng = random.Random(5)
    rows = [("big", Decimal(rng.randint(0, 10**6))) for _ in range(12000)]
    rows += [("small", Decimal(v)) for v in (5, 1, 1, 9, 3, 3, 3)]
    df = spark.createDataFrame(rows, "g string, value decimal(38,4)")
    got = {}
    for r in approx_percentiles(df, ["g"], range(101), 1000).collect():
        got.setdefault(r["g"], {})[r["percentile"]] = r["value"]
    # The small group is below what the sketch can resolve, so it is answered exactly.
    assert got["small"] == _brute([v for g, v in rows if g == "small"], range(101))
    ordered = sorted(v for g, v in rows if g == "big")
    n = len(ordered)
    for k in range(101):
        positions = [i + 1 for i, v in enumerate(ordered) if v == got["big"][k]]
        assert any(abs(p - target_rank(k, n)) <= n / 1000 for p in positions)


def test_value_in_several_groups_counts_in_each(spark):
    rng = random.Random(5)
    rows = [(sorted(rng.sample(range(6), rng.randint(1, 5))), m, Decimal(rng.choice([0, rng.randint(-900, 900000)])).scaleb(-4)) for m in "xy" for _ in range(1500)]
    rows += [([0], "x", None), ([7], "x", None), ([8], "x", Decimal("3.0000"))]
    df = spark.createDataFrame(rows, "g array<bigint>, m string, value decimal(38,4)")
    got = {}
    for r in exact_percentiles(df, ["g", "m"], [0, 25, 50, 75, 100]).collect():
        got.setdefault((r["g"], r["m"]), {})[r["percentile"]] = r["value"]
    groups = {(g, m) for gs, m, v in rows for g in gs if v is not None}
    assert got == {(g, m): _brute([v for gs, mm, v in rows if mm == m and g in gs], [0, 25, 50, 75, 100]) for g, m in groups}
