"""Clusters vectors around centroids with exact integer arithmetic.

Components become integers on a grid, so sums, means and distances are exact and
do not depend on how rows are spread over tasks. Each round builds a
vantage-point tree over the centroids and broadcasts it (its size is bounded by
the number of centroids, never by the data). Every vector searches the tree best
node first and skips a node only when nothing inside can be nearer than, or as
near as, the best centroid so far. A round returns one partial sum per task and
cluster, so a cluster that holds most vectors costs no more than any other.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stable

GRID = 256  # steps per unit of a component
LARGEST = 1 << 27  # grid steps up to which squared distances of a few hundred components fit a long
LEAF = 3  # centroids that a node holds without splitting further


class _Node(NamedTuple):
    centroids: np.ndarray  # numbers of the centroids compared here; the first one is the vantage point
    children: list[tuple[int, float, float]]  # node, and the nearest and farthest of its centroids from the vantage point


class CentroidTree:
    """A vantage-point tree over integer centroids; ties go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        self.nodes: list[_Node] = []
        self._build(np.arange(len(centroids)))

    def _build(self, members: np.ndarray) -> int:
        at = len(self.nodes)
        if len(members) <= LEAF:
            self.nodes.append(_Node(members, []))
            return at
        self.nodes.append(_Node(members[:1], []))
        rest = members[1:]
        far = np.sqrt(((self.centroids[rest] - self.centroids[members[0]]) ** 2).sum(axis=1))
        order = np.argsort(far, kind="stable")
        for half in np.array_split(order, 2):
            self.nodes[at].children.append((self._build(rest[half]), float(far[half[0]]), float(far[half[-1]])))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and the squared distance to it, for each row of ``vectors``."""
        number = np.zeros(len(vectors), dtype=np.int64)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        bound = np.full((len(vectors), len(self.nodes)), np.inf)  # least distance of anything in a node still to be opened
        bound[:, 0] = 0
        active = np.arange(len(vectors))
        while len(active):
            node = bound[active].argmin(axis=1)
            open_ = bound[active, node] <= np.sqrt(best[active])  # inclusive: an equal distance can bring a smaller number
            active, node = active[open_], node[open_]
            for at in np.unique(node):
                rows = active[node == at]
                bound[rows, at] = np.inf
                vantage = None
                for centroid in self.nodes[at].centroids:
                    found = ((vectors[rows] - self.centroids[centroid]) ** 2).sum(axis=1)
                    vantage = found if vantage is None else vantage
                    better = (found < best[rows]) | ((found == best[rows]) & (centroid < number[rows]))
                    best[rows[better]], number[rows[better]] = found[better], centroid
                for child, near, far in self.nodes[at].children:
                    away = np.sqrt(vantage)
                    slack = 1e-9 * (away + far)  # far above the rounding of the square roots
                    bound[rows, child] = np.maximum(np.maximum(away - far, near - away) - slack, 0)
        return number, best


def _grid_rows(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)


def on_grid(vectors: DataFrame, vec_id: str, embedding: str, dims: int) -> DataFrame:
    """(vec_id, steps) for the vectors with ``dims`` finite components; each component is floor(GRID * x)."""
    steps = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * GRID))
    fits = F.forall(F.col(embedding), lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // GRID, F.lit(False)))  # false for NaN and null
    return vectors.where((F.size(embedding) == dims) & fits).select(F.col(vec_id).alias("vec_id"), steps.cast("array<int>").alias("steps"))


def _next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the floored mean of their vectors; one without vectors stays."""
    dims = centroids.shape[1]
    tree = points.sparkSession.sparkContext.broadcast(CentroidTree(centroids))

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(tree.value.centroids), dims + 1), dtype=np.int64)  # the last column counts
        for batch in batches:
            rows = _grid_rows(batch.column("steps"), dims)
            number, _ = tree.value.nearest(rows)
            order = np.argsort(number, kind="stable")
            present, starts = np.unique(number[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(np.c_[rows, np.ones(len(rows), np.int64)][order], starts, axis=0)
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int64()), "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = points.select("steps").mapInArrow(partial_sums, "cluster bigint, sums array<bigint>")
    total = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    sums: dict[int, dict[int, int]] = {}
    for cluster, pos, value in total.collect():  # one number per centroid and component
        sums.setdefault(cluster, {})[pos] = int(value)
    moved = centroids.copy()
    for cluster, own in sums.items():
        moved[cluster] = [own[i] // own[dims] for i in range(dims)]
    return moved


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", clusters: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2
) -> DataFrame:
    """One row per vector: its cluster, its squared distance in grid steps, the inertias and its centroid.

    Only vectors with exactly ``dims`` components take part, none of them null,
    NaN or infinite, or so large (half a million) that a squared distance would
    not fit a long. The first centroids are the vectors whose seeded digest of the
    id is smallest; with fewer vectors than ``clusters`` each one starts a
    cluster. Repeated rows count each time. Ties go to the smaller cluster
    number. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    points = stable(on_grid(vectors, vec_id, embedding, dims), "grid-vectors")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(lot, "steps").limit(clusters).collect()
    centroids = np.array([row["steps"] for row in first], dtype=np.int64).reshape(-1, dims)
    if len(centroids):
        for _ in range(rounds):
            centroids = _next_centroids(points, centroids)
    tree = spark.sparkContext.broadcast(CentroidTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = tree.value.nearest(_grid_rows(batch.column("steps"), dims))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": pa.array(number, pa.int32()), "distance": pa.array(distance, pa.int64())})

    id_type = points.schema["vec_id"].dataType.simpleString()
    assigned = stable(points.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint"), "clustered")
    inertia = {r["cluster"]: int(r["own"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own")).collect()}
    about = [(c, own, sum(inertia.values()), centroids[c].tolist()) for c, own in inertia.items()]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")  # one row per cluster
