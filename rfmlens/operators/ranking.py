"""Competition ranks ("1 + number of strictly larger values") without a global sort.

An unpartitioned window sorts every row in one task. Here the values are
first collapsed to distinct values with counts (so a value held by a third of
the rows is one row), cut into ranges by a quantile sketch, and ranked inside
each range by a small window; each range adds the count of all rows in the
ranges above it. Only the per-range counts (a few hundred numbers) reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.search import count_at_most
from ..session import join_lookup

RANGE_COUNT = 512


def rank_descending(df: DataFrame, value: str, out: str = "value_rank", ranges: int = RANGE_COUNT) -> DataFrame:
    """Add ``out`` = 1 + number of rows of ``df`` whose ``value`` is strictly larger.

    NULL values get a NULL rank and do not count as larger.
    """
    spark = df.sparkSession
    distinct = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("__c"))
    distinct = distinct.withColumn("__x", F.col(value).cast("double"))
    probs = [i / ranges for i in range(1, ranges)]
    row = distinct.agg(F.percentile_approx("__x", probs, max(ranges * 10, 1000)).alias("q")).collect()[0]
    cuts = sorted({float(x) for x in (row["q"] or []) if x is not None and not math.isnan(float(x))})
    # At most `ranges` boundaries, carried as a literal array in the projection.
    bounds = F.array(*[F.lit(c) for c in cuts]).cast("array<double>")
    placed = count_at_most(distinct.withColumn("__b", bounds), "__x", "__b", "__r", len(cuts) + 1).drop("__b")
    per_range = placed.groupBy("__r").agg(F.sum("__c").alias("n"), F.count("*").alias("d")).collect()
    counts = sorted((r["__r"], r["n"]) for r in per_range)
    n_distinct = sum(r["d"] for r in per_range)
    above, offsets = 0, []
    for r, n in reversed(counts):
        offsets.append((r, above))
        above += n
    off = spark.createDataFrame(offsets, "__r int, __above bigint")
    inside = Window.partitionBy("__r").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        placed.join(F.broadcast(off), "__r")
        .withColumn(out, F.lit(1) + F.col("__above") + F.coalesce(F.sum("__c").over(inside), F.lit(0)))
        .select(value, F.col(out).cast("bigint").alias(out))
    )
    # One row per distinct value: broadcast when the count just measured allows, so the rows are
    # not shuffled by value (a value held by a third of them would fill one task); else a
    # shuffle join, where adaptive execution splits a hot value's partition.
    return join_lookup(df, ranked, [value], n_distinct, "left")


def top_k_descending(df: DataFrame, value: str, k: int, out: str = "value_rank") -> DataFrame:
    """Rows whose competition rank by ``value`` (descending) is at most ``k``; ties at the cut all kept.

    The k-th largest value is found with a distributed top-k (k rows per
    task at most); only the values at or above it are ranked, and those are
    at most k distinct values.
    """
    top = df.where(F.col(value).isNotNull()).select(value).orderBy(F.desc(value)).limit(k).agg(F.min(value).alias("t"))
    threshold = top.collect()[0]["t"]
    if threshold is None:
        return df.where(F.lit(False)).withColumn(out, F.lit(None).cast("bigint"))
    kept = df.where(F.col(value) >= F.lit(threshold))
    per_value = kept.groupBy(value).agg(F.count("*").alias("__c"))
    # At most k distinct values lie at or above the k-th largest, so this window is bounded by k rows.
    w = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.withColumn(out, (F.lit(1) + F.coalesce(F.sum("__c").over(w), F.lit(0))).cast("bigint")).drop("__c")
    return join_lookup(kept, ranks, [value], k).where(F.col(out) <= k)
