"""Quartile scores and the three-digit RFM code.

A value is compared with its metric's cut points: at most p25 scores 1, at
most p50 scores 2, at most p75 scores 3, at most p100 scores 4. Equal values
always score the same, a value on a cut point takes the lower bucket, and
equal cut points skip a score. Recency is scored the other way round, so the
most recent buyers score 4.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import METRICS, QUARTILES, SKETCH_ACCURACY
from ..functions.numeric import half_up_mean
from ..session import join_lookup
from .quantiles import approx_percentiles, cutpoint_rows, exact_percentiles, metric_values, one_row_per_group



def quartile_bucket(x: Column, p25: Column, p50: Column, p75: Column, p100: Column) -> Column:
    """1 to 4 by inclusive upper bounds; NULL for a NULL value or one above p100."""
    return (
        F.when(x <= p25, F.lit(1))
        .when(x <= p50, F.lit(2))
        .when(x <= p75, F.lit(3))
        .when(x <= p100, F.lit(4))
        .cast("bigint")
    )


def score_columns(cuts: dict[str, tuple[Column, Column, Column, Column]]) -> dict[str, Column]:
    """Score expressions given each metric's four cut-point columns."""
    r = F.lit(5) - quartile_bucket(F.col("recency"), *cuts["recency"])
    f = quartile_bucket(F.col("frequency"), *cuts["frequency"])
    m = quartile_bucket(F.col("monetary"), *cuts["monetary"])
    return {"r_score": r.cast("bigint"), "f_score": f, "m_score": m}


def add_code_columns(df: DataFrame) -> DataFrame:
    """fm_score (mean of F and M, halves up) and rfm_score (R, F, M digits; NULL if any is NULL)."""
    return df.withColumns(
        {
            "fm_score": half_up_mean(F.col("f_score"), F.col("m_score")).cast("bigint"),
            "rfm_score": F.concat(
                F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
            ),
        }
    )


def metric_percentiles(
    kept: DataFrame,
    group_keys: list[str] | tuple[str, ...] = (),
    percentiles=range(101),
    method: str = "exact",
    accuracy: int | None = None,
) -> DataFrame:
    """Percentiles of recency, frequency and monetary over kept segments, per group."""
    keys = list(group_keys) + ["metric"]
    values = metric_values(kept, list(group_keys))
    if method == "exact":
        return exact_percentiles(values, keys, percentiles, accuracy or SKETCH_ACCURACY)
    if method == "approx":
        return approx_percentiles(values, keys, percentiles, accuracy or 1000)
    raise ValueError(f"unknown percentile method {method!r}")


def score_segments(
    kept: DataFrame,
    group_keys: list[str] | tuple[str, ...] = (),
    method: str = "exact",
    accuracy: int | None = None,
) -> DataFrame:
    """Add r/f/m/fm scores and the RFM code to every kept segment.

    Cut points are computed over all kept segments of each group of
    ``group_keys`` (none: one global set). They are a handful of numbers per
    group, so they travel as literals (one group) or as a broadcast lookup
    keyed by group; segments are never shuffled for scoring. Where a group key is
    an array, the segment is scored once in each group that it lists.
    ``approx`` takes p25..p75 from the sketch and p100 from the exact maximum.
    """
    group_keys = list(group_keys)
    pct = metric_percentiles(kept, group_keys, QUARTILES, method, accuracy)
    cuts = cutpoint_rows(pct, group_keys)
    return attach_scores(one_row_per_group(kept, group_keys), cuts, group_keys)


def attach_scores(kept: DataFrame, cuts: dict, group_keys: list[str]) -> DataFrame:
    names = [f"{m[0]}{q}" for m in METRICS for q in QUARTILES]
    if not group_keys:
        one = cuts.get((), None)
        if one is None:
            lits = {n: F.lit(None).cast("decimal(38,4)") for n in names}
        else:
            lits = {f"{m[0]}{q}": F.lit(one[m][i]).cast("decimal(38,4)") for m in METRICS for i, q in enumerate(QUARTILES)}
        cols = {m: tuple(lits[f"{m[0]}{q}"] for q in QUARTILES) for m in METRICS}
        return add_code_columns(kept.withColumns(score_columns(cols)))

    schema = T.StructType(
        [T.StructField(k, kept.schema[k].dataType) for k in group_keys]
        + [T.StructField(n, T.DecimalType(38, 4)) for n in names]
    )
    rows = [
        (*key, *[Decimal(per[m][i]) for m in METRICS for i in range(len(QUARTILES))])
        for key, per in cuts.items()
        if all(m in per for m in METRICS)
    ]
    table = kept.sparkSession.createDataFrame(rows, schema)
    joined = join_lookup(kept, table, group_keys, len(rows), how="left")
    cols = {m: tuple(F.col(f"{m[0]}{q}") for q in QUARTILES) for m in METRICS}
    return add_code_columns(joined.withColumns(score_columns(cols)).drop(*names))
