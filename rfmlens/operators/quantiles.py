"""Exact and approximate percentiles of segment metrics, computed without a global sort.

Percentile ``k`` of ``n`` values is the value at one-based rank
``max(1, ceil(k * n / 100))`` in ascending order: always an observed value,
never interpolated. ``percentile_disc`` or a window over all rows would
gather every value into one task; instead the exact method works in three
distributed passes over the (checkpointed) values:

1. A mergeable quantile sketch (``percentile_approx``) per group brackets
   every target rank between the sketch values at ``p - 2/accuracy`` and
   ``p + 2/accuracy``. Overlapping brackets are merged on the driver; this is
   a few hundred numbers per group.
2. Each value is placed among the bracket bounds by an unrolled binary
   search (map side) and counted per bucket. The counts give every bucket's
   starting rank, so the bucket holding each target rank is known exactly.
3. Only the buckets that hold a target are read again; their distinct values
   are counted and a running sum inside each bucket (one small window per
   bucket) finds the value at the target rank.

The sketch only decides how much data the last pass sorts, never the
answer: should a target rank fall outside its bracket, the bucket between
brackets that holds it is resolved the same way.

A value can belong to several groups at once, such as a segment that stays as it
is over many points in time. Its group key is then an array, and the value is
sketched and placed once for all of them. One set of bounds has to serve every
group there, so it cuts the values into many small buckets instead.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import METRICS, QUARTILES, SKETCH_ACCURACY
from ..functions.search import count_at_most
from ..session import join_lookup

VALUE_TYPE = "decimal(38,4)"

# Buckets of about equal size for values that belong to several groups.
SHARED_BUCKETS = 256


def array_keys(df: DataFrame, keys: list[str] | tuple[str, ...]) -> list[str]:
    """The keys whose column lists all groups that a row belongs to."""
    return [k for k in keys if isinstance(df.schema[k].dataType, T.ArrayType)]


def one_row_per_group(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Each row once for every group that it belongs to."""
    for k in array_keys(df, keys):
        df = df.withColumn(k, F.explode(k))
    return df


def _counts_per_group(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Counts ``c`` per ``keys``, with array keys resolved to single groups."""
    if not array_keys(counts, keys):
        return counts
    return one_row_per_group(counts, keys).groupBy(*keys).agg(F.sum("c").alias("c"))


def _key_field(values: DataFrame, key: str) -> T.StructField:
    kind = values.schema[key].dataType
    return T.StructField(key, kind.elementType if isinstance(kind, T.ArrayType) else kind)


def metric_values(segments: DataFrame, group_keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Long format: one row per (segment, metric) with the metric as decimal(38,4)."""
    pairs = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast(VALUE_TYPE).alias("value")) for m in METRICS]
    )
    return segments.select(*group_keys, F.inline(pairs))


def target_rank(k: int, n: int) -> int:
    """One-based rank of percentile ``k`` among ``n`` values, in integers."""
    return max(1, (k * n + 99) // 100)


def _brackets(qs: list[float], pcts: list[int], eps: float) -> list[float]:
    """Merged [lo, hi] brackets around each target, flattened to half-open bounds."""
    # qs holds the sketch at p - 2*eps and p + 2*eps for each target, in order.
    intervals = []
    for i, p in enumerate(pcts):
        lo = qs[2 * i] if p / 100 - 2 * eps > 0 else -math.inf
        hi = qs[2 * i + 1] if p / 100 + 2 * eps < 1 else math.inf
        intervals.append((min(lo, hi), max(lo, hi)))
    intervals.sort()
    merged: list[list[float]] = []
    for lo, hi in intervals:
        if merged and lo <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], hi)
        else:
            merged.append([lo, hi])
    bounds: list[float] = []
    for lo, hi in merged:
        bounds += [lo, math.nextafter(hi, math.inf)]
    return bounds


def exact_percentiles(
    values: DataFrame,
    keys: list[str],
    percentiles: list[int] | range = range(101),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys``.

    Returns ``keys..., percentile bigint, value``. Groups without a non-NULL
    value have no rows. ``values`` is read three times, so pass a
    checkpointed frame. Where a key is an array, the value counts in each group
    that it lists, and the result has one row per group.
    """
    spark = values.sparkSession
    pcts = sorted({int(p) for p in percentiles})
    eps = 1.0 / accuracy
    probes = []
    for p in pcts:
        probes += [min(1.0, max(0.0, p / 100 - 2 * eps)), min(1.0, max(0.0, p / 100 + 2 * eps))]
    several = array_keys(values, keys)
    if several:
        probes = [i / SHARED_BUCKETS for i in range(SHARED_BUCKETS)]
    sketched = [k for k in keys if k not in several]

    v = values.where(F.col("value").isNotNull()).withColumn("x", F.col("value").cast("double"))

    # Pass 1: one sketch per group, merged from map-side partial sketches.
    sketches = v.groupBy(*sketched).agg(F.percentile_approx("x", probes, accuracy).alias("q")).where("q is not null").collect()
    if not sketches:
        return _empty_result(spark, values, keys)

    bound_rows, max_len = [], 1
    for row in sketches:
        q = [float(x) for x in row["q"]]
        b = sorted(set(q)) if several else _brackets(q, pcts, eps)
        bound_rows.append((*[row[k] for k in sketched], b))
        max_len = max(max_len, len(b))
    bounds = spark.createDataFrame(
        bound_rows,
        T.StructType([_key_field(values, k) for k in sketched] + [T.StructField("b", T.ArrayType(T.DoubleType()))]),
    )
    placed = count_at_most(join_lookup(v, bounds, sketched, len(bound_rows)), "x", "b", "pos", max_len).drop("b")

    # Pass 2: rows per bucket, which fixes the starting rank of every bucket.
    counts: dict[tuple, list[tuple[int, int]]] = {}
    for row in _counts_per_group(placed.groupBy(*keys, "pos").agg(F.count("*").alias("c")), [*keys, "pos"]).collect():
        counts.setdefault(tuple(row[k] for k in keys), []).append((row["pos"], row["c"]))

    targets = []
    for key, buckets in counts.items():
        buckets.sort()
        n = sum(c for _, c in buckets)
        for p in pcts:
            r = target_rank(p, n)
            before = 0
            for pos, c in buckets:
                if before < r <= before + c:
                    targets.append((*key, pos, p, r - before))
                    break
                before += c
    target_schema = T.StructType(
        [_key_field(values, k) for k in keys]
        + [
            T.StructField("pos", T.IntegerType()),
            T.StructField("percentile", T.LongType()),
            T.StructField("local_rank", T.LongType()),
        ]
    )
    target_df = spark.createDataFrame(targets, target_schema)
    needed = target_df.select(*sketched, "pos").distinct()

    # Pass 3: running counts of distinct values inside the needed buckets only.
    inside = join_lookup(placed, needed, sketched + ["pos"], len(targets), how="left_semi")
    distinct_counts = _counts_per_group(inside.groupBy(*keys, "pos", "value").agg(F.count("*").alias("c")), [*keys, "pos", "value"])
    running = Window.partitionBy(*keys, "pos").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distinct_counts = distinct_counts.withColumn("cum", F.sum("c").over(running))
    hit = join_lookup(distinct_counts, target_df, keys + ["pos"], len(targets)).where(
        (F.col("cum") - F.col("c") < F.col("local_rank")) & (F.col("local_rank") <= F.col("cum"))
    )
    return hit.select(*keys, "percentile", F.col("value").cast(VALUE_TYPE).alias("value"))


def approx_percentiles(
    values: DataFrame,
    keys: list[str],
    percentiles: list[int] | range = range(101),
    accuracy: int = 1000,
) -> DataFrame:
    """Percentiles with rank error at most ``n / accuracy``; 0 and 100 are the exact min and max.

    One aggregation with map-side partial sketches, no sort. Values pass
    through the sketch unchanged, so every answer is an observed value.
    Spark's sketch can miss by one rank beyond its stated error, so it runs
    at ten times the asked accuracy, with each probability a little lower so
    that rounding never asks for the next rank.
    """
    pcts = sorted({int(p) for p in percentiles})
    present = one_row_per_group(values.where(F.col("value").isNotNull()), keys)
    probs = [max(0.0, p / 100 - 1e-9) for p in pcts]
    accuracy = 10 * accuracy
    agg = present.groupBy(*keys).agg(
        F.percentile_approx("value", probs, accuracy).alias("q"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    pct_arr = F.array(*[F.lit(p).cast("bigint") for p in pcts])
    out = agg.select(*keys, "lo", "hi", F.inline(F.arrays_zip(pct_arr.alias("percentile"), F.col("q").alias("v"))))
    value = (
        F.when(F.col("percentile") == 0, F.col("lo"))
        .when(F.col("percentile") == 100, F.col("hi"))
        .otherwise(F.col("v"))
    )
    return out.select(*keys, "percentile", value.cast(VALUE_TYPE).alias("value"))


def _empty_result(spark, values: DataFrame, keys: list[str]) -> DataFrame:
    fields = [_key_field(values, k) for k in keys] + [
        T.StructField("percentile", T.LongType()),
        T.StructField("value", T.DecimalType(38, 4)),
    ]
    return spark.createDataFrame([], T.StructType(fields))


def pivot_cutpoints(percentiles: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group of ``keys`` with p25, p50, p75 and p100 side by side."""
    return percentiles.groupBy(*keys).agg(
        *[F.max(F.when(F.col("percentile") == q, F.col("value"))).alias(f"p{q}") for q in QUARTILES]
    )


def cutpoint_rows(percentiles: DataFrame, group_keys: list[str]) -> dict[tuple, dict[str, tuple[Decimal, ...]]]:
    """Collect the quartile cut points: per group, per metric, (p25, p50, p75, p100).

    At most 12 numbers per group, so this is safe to bring to the driver.
    """
    rows = percentiles.where(F.col("percentile").isin(*QUARTILES)).collect()
    out: dict[tuple, dict[str, dict[int, Decimal]]] = {}
    for row in rows:
        key = tuple(row[k] for k in group_keys)
        out.setdefault(key, {}).setdefault(row["metric"], {})[row["percentile"]] = row["value"]
    return {
        key: {m: tuple(vals[q] for q in QUARTILES) for m, vals in metrics.items()} for key, metrics in out.items()
    }
