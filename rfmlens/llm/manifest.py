"""A Merkle manifest of a dataset: one digest for everything, and a proof for every row.

Each row is a leaf. The leaves of a group (by default a language) are hashed
together in runs of eight until one digest is left, and so are the digests of all
groups. A row's proof is what its neighbours hashed to on the way up, so one row
can be checked against the root without reading any other.

Proofs are gathered by pointer jumping. Every run holds the segment of neighbours
towards the run above it. A self-join appends the segment of the run that this one
points to and takes over its pointer, so the distance covered doubles each time,
and about log2 of the tree's height joins reach the root. Only runs take part, an
eighth of the rows; the rows join their own run once at the end. The few runs near
the root, to which all others come to point, are broadcast behind a row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import join_lookup, stable

WIDTH = 8  # nodes hashed together
BROADCAST_RUNS = 10_000  # runs near the root, of a few kB each, that are broadcast
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 over all fields, each with its length in bytes, so that no two rows read alike."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds ``idx``, the row's place in its group from 0, ``n``, the group's rows, and ``tree``, a number that rises with the group.

    Rows are sorted over range partitions and counted per partition, so no group has to fit into one task.
    """
    by = [*group, *order]
    placed = stable(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    key = ["part", *group]
    parts = placed.groupBy(*key).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy(*group)
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *key,
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(own).alias("n"),
        F.min("first").over(own).alias("tree"),
    )
    found = join_lookup(placed, parts, key, parts.count())
    return found.withColumn("idx", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _runs(nodes: DataFrame, payload: list[str], level: int) -> DataFrame:
    """Runs of up to eight consecutive nodes of each tree, with their members in order and their digest.

    ``n`` is how many runs the tree has now. The only leaf of a tree is its own digest.
    """
    members = F.sort_array(F.collect_list(F.struct("idx", "digest", *payload)))
    runs = nodes.groupBy("tree", F.floor(F.col("idx") / WIDTH).alias("run"), "n").agg(members.alias("members"))
    return runs.select(
        "tree", F.col("run").alias("idx"), F.ceil(F.col("n") / WIDTH).alias("n"), (F.col("n") == 1).alias("lone"), "members",
        F.when(F.col("n") == 1, F.col("members")[0]["digest"]).otherwise(F.sha2(F.array_join(F.col("members")["digest"], ""), 256)).alias("digest"),
        F.concat_ws(".", F.lit(level), "tree", "run").alias("node"), F.lit(level).alias("level"),
    )


def _climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The runs above ``nodes``, level by level, until each tree has one; ``most`` is the size of the largest tree."""
    levels: list[DataFrame] = []
    while most > 1:
        below = nodes.where("n > 1")
        nodes = stable(_runs(below, ["node", "level"], below.agg(F.max("level")).first()[0] + 1), "runs")
        levels.append(nodes)
        most = -(-most // WIDTH)
    return levels


def _step(members: Column, place: Column) -> Column:
    """What the other members of a run hashed to, before and after the one at ``place``."""
    part = lambda start, length: F.array_join(F.slice(members["digest"], start, length), "")
    return F.struct(part(F.lit(1), place).alias("before"), part(place + 2, F.lit(WIDTH)).alias("after"))


def _segments(levels: list[DataFrame], in_top: bool) -> list[DataFrame]:
    """For each node below the runs of ``levels`` its neighbours, and the run above it. Below the top tree's first level lie the subroots."""
    found = []
    for number, level in enumerate(levels):
        member = F.col("members")[F.col("place")]
        subroot = member["digest"] if in_top and number == 0 else F.lit(None).cast("string")
        found.append(level.select("node", "members", F.posexplode("members").alias("place", "_")).select(
            member["node"].alias("node"), member["level"].alias("level"), F.col("node").alias("above"),
            F.array(_step(F.col("members"), F.col("place"))).alias("path"), subroot.alias("subroot"), F.lit(None).cast("string").alias("root")))
    return found


def _paths(segments: DataFrame, height: int) -> DataFrame:
    """Joins segments until each reaches the root; ``height`` is the root's level."""
    distance, none = 1, F.array().cast("array<struct<before: string, after: string>>")
    while distance < height:
        segments = stable(segments, "proof-segments")
        further = segments.where(F.col("level") > distance)  # whatever lies this far above a lowest run
        further = further.select(*[F.col(c).alias(f"next_{c}") for c in ("above", "path", "subroot", "root")], F.col("node").alias("above"))
        joined = join_lookup(segments, further, ["above"], further.count(), "left", BROADCAST_RUNS)
        segments = joined.select(
            "node", "level", F.col("next_above").alias("above"), F.concat("path", F.coalesce("next_path", none)).alias("path"),
            F.coalesce("subroot", "next_subroot").alias("subroot"), F.coalesce("root", "next_root").alias("root"))
        distance *= 2
    return segments


def with_proofs(
    docs: DataFrame, doc_id: str = "doc_id", group: str = "lang", fields: tuple[str, ...] = FIELDS, received: dict[str, str] | None = None
) -> DataFrame:
    """One row per document: its leaf, its proof, the root of its group and the root of all.

    ``proof`` lists for each level what the neighbours hashed to ``before`` and
    ``after`` it. Leaves stand in the order of ``doc_id`` (null first; rows that
    repeat an id by their digest), groups in that of ``group`` (null first). ``received``
    names, for fields that came back from elsewhere, the columns that hold them
    now; ``received_leaf`` is the digest with these, equal to ``leaf`` if nothing
    changed. An empty table gives an empty result.
    """
    received = received or {}
    leaves = stable(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(group).alias("group"), row_digest([F.col(f) for f in fields]).alias("digest"),
        row_digest([F.col(received.get(f, f)) for f in fields]).alias("received_leaf"),
    ), "leaves")
    leaves = _numbered(leaves, ["group"], ["doc_id", "digest"])
    runs = stable(_runs(leaves, ["doc_id", "received_leaf"], 1), "runs")
    most = runs.agg(F.max("n")).first()[0] or 0
    levels = _climb(runs, most)
    subroots = reduce(DataFrame.unionByName, [level.where("n = 1").select("node", "level", "digest", "tree") for level in [runs, *levels]])
    subroots = _numbered(subroots.withColumnRenamed("tree", "own"), [], ["own"])
    top = _climb(subroots, subroots.count())
    last = (top or [subroots])[-1].where("n = 1").select(
        "node", "level", F.lit(None).cast("string").alias("above"), F.array().cast("array<struct<before: string, after: string>>").alias("path"),
        F.when(F.lit(not top), F.col("digest")).alias("subroot"), F.col("digest").alias("root"))
    segments = reduce(DataFrame.unionByName, [*_segments(levels, False), *_segments(top, True), last])
    height = last.agg(F.max("level")).first()[0] or 0
    paths = _paths(segments, height).where("level = 1").select("node", "path", "subroot", "root")
    lowest = runs.select("node", "lone", "members").join(paths, "node")
    own = F.when(F.col("lone"), F.array().cast("array<struct<before: string, after: string>>")).otherwise(F.array(_step(F.col("members"), F.col("place"))))
    return lowest.select("*", F.posexplode("members").alias("place", "leaf")).select(
        F.col("leaf")["doc_id"].alias("doc_id"), F.col("leaf")["digest"].alias("leaf"), F.col("leaf")["received_leaf"].alias("received_leaf"),
        F.concat(own, F.col("path")).alias("proof"), "subroot", "root")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def checked_rows(docs: DataFrame, received: dict[str, str], **names) -> DataFrame:
    """Checks received rows against the manifest of the original ones; see :func:`with_proofs`."""
    proofs = with_proofs(docs, received=received, **names).withColumn("folded_root", folded(F.col("received_leaf"), F.col("proof")))
    neighbours = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(neighbours, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
