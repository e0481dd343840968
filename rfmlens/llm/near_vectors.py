"""Near-duplicate embeddings by quantised tile products.

Equal vectors collapse first. The others are dealt into cells by random planes,
several times over, so that two vectors above the threshold share a cell at
least once (a pair exactly at it is missed with probability ``MISSED``). A cell
is compared in tiles of bounded size: 8-bit products give every cosine up to an
error that the vectors' own rounding errors bound, and only pairs that could
reach the threshold are computed again in double precision.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stable
from .components import component_of

CELL_ROWS = 1024  # vectors that a cell holds on average
TILE_ROWS = 2048  # a larger cell is compared in blocks of so many rows
MISSED = 1e-4
STEP = 256


def planes_and_tables(vectors: int, threshold: float, cell_rows: int = CELL_ROWS, missed: float = MISSED) -> tuple[int, int]:
    """Planes a table and number of tables: cells keep their size as the input grows, and so does the recall."""
    planes = max(0, math.ceil(math.log2(max(1, vectors) / cell_rows)))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, 1 if together == 1 else math.ceil(math.log(missed) / math.log1p(-together))


def _matrix(column) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as 8-bit integers, each row's scale, and the length of each row's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def links_between(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``a`` and ``b`` (unit rows) with a cosine of at least ``threshold``, a few rows at a time."""
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    exact = np.float32 if a.shape[1] * 127 * 127 < 2**24 else np.float64  # sums of 8-bit products stay whole numbers
    right = qb.T.astype(exact)
    for start in range(0, len(a), STEP):
        part = slice(start, start + STEP)
        near = (qa[part].astype(exact) @ right) * sa[part, None] * sb
        # |x.y - qx.qy| <= |qx| |ey| + |ex| |y|, where |qx| <= 1 + |ex| and |y| = 1
        bound = (1 + ea[part, None]) * eb + ea[part, None] + 1e-6
        i, j = np.nonzero(near + bound >= threshold)
        for k in range(0, len(i), 1 << 16):
            x, y = i[k : k + (1 << 16)] + start, j[k : k + (1 << 16)]
            sure = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
            yield x[sure], y[sure]


def _tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Per vector of a tile: how many vectors it links to here, and a vector that it is connected with."""
    vectors = _matrix(tile["embedding"]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1)[:, None]  # so that squares neither overflow nor vanish
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    node, copies, block = (tile[c].to_numpy() for c in ("node", "copies", "block"))
    cells, table = _matrix(tile["cells"]), tile["table"][0].as_py()
    first, last = tile["low"][0].as_py(), tile["high"][0].as_py()
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == last)
    links, root = np.zeros(len(node), np.int64), np.arange(len(node))
    for i, j in links_between(unit[left], unit[right], threshold):
        i, j = left[i], right[j]
        new = i < j if first == last else np.ones(len(i), bool)
        i, j = i[new], j[new]
        if table:  # a pair counts in the first table where it shares a cell
            new = ~(cells[i, :table] == cells[j, :table]).any(axis=1)
            i, j = i[new], j[new]
        links += np.bincount(i, copies[j], len(node)).astype(np.int64) + np.bincount(j, copies[i], len(node)).astype(np.int64)
        for a, b in np.unique(np.stack([root[i], root[j]], axis=1)[root[i] != root[j]], axis=0):
            a, b = root[a], root[b]
            root[root == max(a, b)] = min(a, b)
    found = links > 0
    return pa.table({"node": node[found], "links": links[found], "other": node[root[found]]})


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.95, cell_rows: int = CELL_ROWS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per vector: how many others have a cosine of at least ``threshold`` with it, and its component.

    A vector that is null, empty, zero or holds a null or non-finite component
    links with nothing, and vectors of different lengths never link. The
    component is named by its smallest id. Repeated rows are vectors of their own.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    rows = rows.withColumn("node", F.when(finite, F.xxhash64("embedding")))
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("embedding").alias("embedding"))
    nodes = stable(nodes, "vectors")
    planes, tables = planes_and_tables(nodes.count(), threshold, cell_rows)

    @F.arrow_udf("array<bigint>")
    def cells_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            out = np.zeros((len(batch), tables), dtype=np.int64)
            lengths = np.diff(batch.offsets.to_numpy())
            for d in np.unique(lengths):
                own = np.flatnonzero(lengths == d)
                if d not in normals:
                    normals[d] = np.random.default_rng(d).standard_normal((d, tables * planes))
                side = (_matrix(batch.take(pa.array(own))) @ normals[d] > 0).reshape(len(own), tables, planes)
                out[own] = side @ (1 << np.arange(planes, dtype=np.int64))
            yield pa.ListArray.from_arrays(np.arange(0, out.size + 1, tables, dtype=np.int32), out.ravel())

    dealt = nodes.withColumn("cells", cells_of("embedding")).withColumn("size", F.size("embedding"))
    dealt = dealt.select("*", F.posexplode("cells").alias("table", "cell"))
    key = ["size", "table", "cell"]
    blocks = dealt.groupBy(*key).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("blocks"))
    tiles = (
        dealt.join(blocks, key)
        .withColumn("block", F.pmod(F.hash("node"), "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "copies", "embedding", "cells", *key, "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    )
    found = tiles.groupBy(*key, "low", "high").applyInArrow(lambda tile: _tile_links(tile, threshold), "node bigint, links bigint, other bigint")
    found = stable(found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = component_of(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    members = nodes.drop("embedding").join(links, "node", "left").join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    known = members.join(named, "component").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.drop("embedding").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )
