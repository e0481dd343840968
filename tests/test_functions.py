"""Column helpers: exact half-away-from-zero rounding, whole-day recency, month start, binary search."""

import bisect
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from rfmlens.functions.numeric import half_up_mean, percent, rounded_ratio
from rfmlens.functions.search import count_at_most
from rfmlens.functions.timefn import month_start, whole_days


def _expected(num: Decimal, den: int, scale: int, factor: int = 1):
    """factor * num / den rounded half away from zero, computed with exact fractions."""
    if den == 0:
        return None
    f = Fraction(num) * factor / den
    units = abs(f) * 10**scale
    whole = int(units)
    if units - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if f < 0 else 1
    return Decimal(sign * whole).scaleb(-scale)


def test_rounded_ratio_matches_exact_fractions(spark):
    rng = random.Random(3)
    rows = [(Decimal("64.005"), 1), (Decimal("-1.335"), 1), (Decimal("0.0000"), 3), (Decimal("10.0000"), 0), (None, 2)]
    for _ in range(300):
        num = Decimal(rng.randint(-10**9, 10**9)).scaleb(-4)
        rows.append((num, rng.randint(1, 50)))
    df = spark.createDataFrame(rows, "m decimal(38,4), f bigint")
    got = df.select("m", "f", rounded_ratio("m", "f", 2, num_scale=4).alias("r")).collect()
    for r in got:
        if r["m"] is None or r["f"] == 0:
            assert r["r"] is None
        else:
            assert r["r"] == _expected(r["m"], r["f"], 2), (r["m"], r["f"], r["r"])


def test_percent_and_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 5), (5, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(percent("a", "b").alias("p")).collect()]
    assert got == [Decimal("33.3"), Decimal("66.7"), Decimal("12.5"), Decimal("0.0"), None]


def test_half_up_mean(spark):
    df = spark.createDataFrame([(1, 2), (2, 2), (3, 4), (1, 4)], "f bigint, m bigint")
    assert [r[0] for r in df.select(half_up_mean(F.col("f"), F.col("m"))).collect()] == [2, 2, 4, 3]


def test_whole_days_counts_full_24_hour_periods(spark):
    as_of = datetime(2011, 12, 2)
    rows = [
        (datetime(2011, 12, 1, 8, 0), 0),
        (datetime(2011, 12, 1, 0, 0), 1),
        (datetime(2011, 12, 2, 0, 0), 0),
        (datetime(2011, 11, 30, 23, 59), 1),
        (datetime(2010, 12, 1, 0, 0), 366),
    ]
    df = spark.createDataFrame([(a, as_of, e) for a, e in rows], "a timestamp_ntz, b timestamp_ntz, e bigint")
    for r in df.select(whole_days(F.col("a"), F.col("b")).alias("d"), "e").collect():
        assert r["d"] == r["e"]


def test_month_start_is_zone_less_midnight(spark):
    df = spark.createDataFrame([(datetime(2011, 3, 27, 1, 30),), (datetime(2010, 12, 31, 23, 59),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(month_start(F.col("t"))).collect()]
    assert got == [datetime(2011, 3, 1), datetime(2010, 12, 1)]
    assert dict(df.select(month_start(F.col("t")).alias("m")).dtypes)["m"] == "timestamp_ntz"


def test_count_at_most_matches_bisect(spark):
    rng = random.Random(5)
    bounds = sorted(rng.uniform(-100, 100) for _ in range(37)) + [1e300]
    bounds[5] = bounds[6]  # a repeated bound
    values = [rng.uniform(-120, 120) for _ in range(500)] + bounds[:10]
    df = spark.createDataFrame([(v,) for v in values], "x double").withColumn(
        "b", F.array(*[F.lit(b) for b in bounds])
    )
    got = count_at_most(df, "x", "b", "pos", len(bounds)).select("x", "pos").collect()
    for r in got:
        assert r["pos"] == bisect.bisect_right(bounds, r["x"])
