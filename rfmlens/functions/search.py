"""Binary search of a value in a sorted array column, as one expression.

Spark has no built-in that locates a value among sorted boundaries. Scanning
the array with ``filter`` costs one comparison per element (a few hundred per
row); a binary search costs ``log2(len)``. It is written as a single
``aggregate`` fold over the halving step sizes rather than as a chain of
projections: a chain references each previous position several times, and
when a join or filter on the result is pushed below the chain the optimizer
substitutes those references into an expression that grows exponentially
with the number of steps. The fold is one fixed-size expression however it
is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def position_at_most(value: Column, bounds: Column, max_len: int) -> Column:
    """Number of entries of the ascending array ``bounds`` that are <= ``value``.

    ``max_len`` must be at least the longest array. NULL entries are not
    allowed in ``bounds``; a NULL ``value`` gives 0.
    """
    step = 1
    while step * 2 <= max(max_len, 1):
        step *= 2
    steps = []
    while step >= 1:
        steps.append(step)
        step //= 2

    def advance(pos: Column, s: Column) -> Column:
        nxt = pos + s
        fits = (nxt <= F.size(bounds)) & (F.element_at(bounds, nxt) <= value)
        return F.when(fits, nxt).otherwise(pos)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), advance)


def count_at_most(df: DataFrame, value: str, bounds: str, out: str, max_len: int) -> DataFrame:
    """Add ``out`` = number of entries of the ascending array ``bounds`` that are <= ``value``."""
    return df.withColumn(out, position_at_most(F.col(value), F.col(bounds), max_len))
