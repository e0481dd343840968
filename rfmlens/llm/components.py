"""Connected components of a links table by alternating star contraction.

Each round links every node to the smallest of its neighbours and itself, first
for the larger neighbours and then for the smaller ones. The links of a hub are
spread over tasks by Spark's partial aggregation and skew-join splitting, and
every round is written to the shared checkpoint folder, so a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stable


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links (u > v) with each node's larger, or smaller, neighbours moved to its smallest neighbour."""
    if larger:
        links = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least")).withColumn("least", F.least("least", "node"))
    moved = links.join(smallest, F.col("u") == F.col("node"))
    if larger:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    own = smallest.where("least < node").select(F.col("node").alias("u"), F.col("least").alias("v"))
    return moved.where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(own)


def component_of(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that links reach.

    Ends when a round changes nothing, which takes about log(nodes) rounds.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs, before = stable(pairs.distinct(), "links"), None
    while True:
        pairs = stable(_to_smallest(_to_smallest(pairs, True), False).distinct(), "links")
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == before:
            break
        before = found
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
