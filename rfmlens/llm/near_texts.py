"""Near-duplicate texts by an exact Jaccard join of their shingle sets.

Two sets that are similar enough share a shingle among the first few of each, in
any order that all documents follow. Frequent shingles make such prefixes
costly, as every document that holds one becomes a candidate. So a document whose
prefix holds costly shingles gets a longer one: with ``level - 1`` more shingles,
a pair must share as many as the lower of its two levels. How many documents hold
each shingle is counted first, and each document takes the level that its own
counts make cheapest. Where fewer common shingles than that can be shared, the
others are enough to find every similar document, and the common ones stay out.

Documents with equal sets collapse to one before the join. The others are dealt
into small blocks with those of similar size that share one of their shingles. A document
meets another block only where enough of its shingles occur there, so no list of
all pairs of a group is ever made; where blocks meet, the whole sets decide.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_lookup, stable
from .batches import text_steps
from .components import component_of
from .shingles import shingle_sets

TILE_ROWS = 1024  # documents that are compared at once
COLUMNS = 4096
LENGTHENING = 8  # a prefix grows by at most this fraction of the shingles that a similar document must hold
COMMON = 32  # a shingle that more documents hold is left out where the others are enough
BROADCAST_IDS = 500_000  # ids sent to every executor at most, some 50 MB
VERIFYING = 16  # comparing two whole sets costs as much as finding so many shared shingles


def prefix_lengths(size: int, percent: int) -> tuple[int, int]:
    """Length of a set's shortest prefix, and the highest level that it can take.

    At level ``k`` the prefix is ``k - 1`` shingles longer. Of two sets that reach
    ``percent`` similarity, the prefixes share at least as many as the lower level.
    """
    least = -(-percent * size // 100)  # shingles of this set that a similar one holds
    return size - least + 1, 1 + least // LENGTHENING


def lowest_level(size: int, percent: int) -> int:
    """The level that a set of this size takes at least; it never falls as sizes rise."""
    return 1 + (prefix_lengths(size, percent)[1] - 1) // 2


def _product(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        cells = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        cells[row[part], column[part] - first] = 1
        out += cells @ cells.T
    return out


def linked_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of sets whose Jaccard similarity reaches ``percent``."""
    both = _product(sets).astype(np.int64)
    sizes = np.array([len(s) for s in sets])
    return np.nonzero(np.triu(100 * both >= percent * (sizes[:, None] + sizes - both), 1))


def _set_name(shingles: np.ndarray) -> tuple[int, int]:
    """A 128-bit name of a whole set."""
    spread = (shingles ^ (shingles >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    other = (shingles ^ (shingles >> np.uint64(30))) * np.uint64(0xFF51AFD7ED558CCD)
    return tuple(int((h ^ (h >> np.uint64(29))).sum(dtype=np.uint64).astype(np.int64)) for h in (spread, other))


def cheapest_level(levels: np.ndarray, costs: np.ndarray, lowest: int, highest: int) -> int:
    """The level at which a document's prefix is estimated to cost least.

    ``levels`` says from which level the prefix holds a shingle, ``costs`` how many documents hold it.
    A level's candidates share that many shingles, so there are at most as many as the shared shingles divided by it.
    """
    options = np.unique(np.linspace(lowest, highest, 8).astype(np.int64))
    order = np.argsort(levels)
    found = np.r_[0, np.cumsum(costs[order])][np.searchsorted(levels[order], options, side="right")]
    return int(options[np.argmin(found * (1 + VERIFYING / options))])


def _home(costs: np.ndarray, keys: np.ndarray) -> int:
    """Index of the shingle whose holders a document is put in a block with: its most common one.

    Rarer ones would spread the holders of the common one over many blocks, which all meet.
    """
    return int(np.lexsort([keys, costs])[-1])


def _chosen_prefix(sizes: pa.Array, shingles: pa.Array, percent: int) -> pa.Array:
    """Each document's level, the shingles by which it finds others, and the block that it belongs to (``home``).

    A document with fewer common shingles than the lowest level of any similar
    one shares others with all of these, so it leaves its common ones out.
    """
    ends = np.r_[0, np.cumsum(shingles.value_lengths().to_numpy())]
    cost, key, level = (shingles.flatten().field(k).to_numpy() for k in ("cost", "key", "level"))
    chosen, left_out, homes, keys = [], [], [], []
    for k, size in enumerate(sizes.to_pylist()):
        own = slice(ends[k], ends[k + 1])
        chosen.append(cheapest_level(level[own], cost[own], lowest_level(size, percent), prefix_lengths(size, percent)[1]))
        inside = np.flatnonzero(level[own] <= chosen[-1]) + ends[k]
        common = cost[inside] > COMMON
        rare_enough = common.sum() < lowest_level(-(-percent * size // 100), percent)
        left_out.append(int(common.sum()) if rare_enough else 0)
        inside = inside[~common] if rare_enough else inside
        homes.append(int(key[inside[_home(cost[inside], key[inside])]]) if len(inside) else None)
        keys.append(key[inside])
    lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum([len(own) for own in keys])].astype(np.int32), np.concatenate(keys))
    columns = [pa.array(chosen, pa.int32()), pa.array(left_out, pa.int32()), pa.array(homes, pa.int64()), lists]
    return pa.StructArray.from_arrays(columns, names=["level", "left_out", "home", "keys"])


def _tile_links(pack: pa.Table, percent: int, words: int) -> pa.Table:
    """Per document of each tile of a pack: how many documents it links to there, and one that it is connected with."""
    node, own, low, high, a, b, copies = (pack[c].to_numpy() for c in ("node", "block", "low", "high", "a", "b", "copies"))
    sets: dict[int, np.ndarray] = {}
    for k, found in enumerate(s for chunk in pack["text"].chunks for s in shingle_sets(chunk, words)):
        if int(node[k]) not in sets and len(found) and _set_name(found) == (a[k], b[k]):  # a repeated id can bring another text
            sets[int(node[k])] = found
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    order = np.lexsort([node, high, low])
    starts = np.flatnonzero(np.r_[True, (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)])
    for rows in np.split(order, starts[1:]):
        rows = rows[np.r_[True, np.diff(node[rows]) != 0]]  # repeated rows
        rows = rows[[int(n) in sets for n in node[rows]]]
        i, j = linked_pairs([sets[int(n)] for n in node[rows]], percent) if len(rows) > 1 else ([], [])
        if len(i) and low[rows[0]] != high[rows[0]]:  # pairs within a block belong to the block's own tile
            across = own[rows[i]] != own[rows[j]]
            i, j = i[across], j[across]
        if not len(i):
            continue
        weight = copies[rows].astype(np.float64)
        links = np.bincount(i, weight[j], len(rows)) + np.bincount(j, weight[i], len(rows))
        root = np.arange(len(rows))
        while True:  # the smallest row that links reach
            least = np.minimum(root[i], root[j])
            before = root.copy()
            np.minimum.at(root, i, least), np.minimum.at(root, j, least)
            root = root[root]
            if (root == before).all():
                break
        found = links > 0
        out.append((node[rows[found]], links[found].astype(np.int64), node[rows[root[found]]]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("node", "links", "other"), columns)))


def _meetings(prefixes: DataFrame, percent: int, tile_rows: int) -> DataFrame:
    """(node, block, low, high): the tiles in which each document is compared, a tile being two blocks or one.

    A block holds documents of similar size. Two documents can only be similar if neither set is much larger.
    """
    size = F.floor(F.log("n") / math.log(100 / percent) if percent < 100 else F.col("n"))
    prefixes = prefixes.withColumn("size", size)
    homes = prefixes.groupBy("home", "size").agg(F.ceil(F.count("*") / tile_rows).alias("blocks"))
    block = F.xxhash64("home", "size", F.pmod(F.hash("node"), "blocks"))  # if two blocks ever share a name, they are one larger block
    held = prefixes.join(homes, ["home", "size"]).select("node", "n", "level", "left_out", block.alias("block"), F.explode("keys").alias("key"))
    blocks = held.groupBy("key", F.col("block").alias("other")).agg(
        F.min("level").alias("needed"), F.max("left_out").alias("unseen"), F.count("*").alias("holders"), F.min("n").alias("smallest"), F.max("n").alias("largest"))
    met = held.join(blocks, "key").where((F.col("other") != F.col("block")) | (F.col("holders") > 1))
    met = met.where((F.col("largest") * 100 >= F.col("n") * percent) & (F.col("smallest") * percent <= F.col("n") * 100))
    met = met.groupBy("node", "block", "level", "left_out", "other").agg(F.count("*").alias("shared"), F.min("needed").alias("needed"), F.max("unseen").alias("unseen"))
    met = met.where(F.col("shared") >= F.least("level", "needed") - F.greatest("left_out", "unseen")).select("node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    both = met.groupBy("low", "high").agg(F.min("block").alias("first"), F.max("block").alias("last"), F.count("*").alias("documents"))
    both = both.where("documents > 1 and first = low and last = high").select("low", "high")  # similar documents meet from both sides
    return met.join(both, ["low", "high"])


def near_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, percent: int = 90, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per document: the size of its shingle set, its component of similar documents and its number of links.

    Documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` per cent; the component is named by its
    smallest id. A null text, or one without words, has an empty set and links
    with nothing. Repeated rows fall in one component and link with each other.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    @F.arrow_udf("struct<n: bigint, a: bigint, b: bigint, base: int, keys: array<bigint>>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_steps(batches):
            about, keys = [], [np.empty(0, np.uint64)]
            for found in shingle_sets(batch, words):
                base, highest = prefix_lengths(len(found), percent) if len(found) else (0, 1)
                about.append((len(found), *(_set_name(found) if len(found) else (None, None)), base))
                keys.append(found[: base + highest - 1])
            ends = np.cumsum([len(k) for k in keys]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(keys).view(np.int64))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32()]
            columns = [pa.array(c, t) for c, t in zip(zip(*about) if about else [()] * 4, types)]
            yield pa.StructArray.from_arrays([*columns, lists], names=["n", "a", "b", "base", "keys"])

    described = docs.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*", F.monotonically_increasing_id().alias("row"))
    rows = stable(described, "shingle-keys")
    nodes = rows.where("a is not null").groupBy("a", "b").agg(F.min(F.struct("row", "doc_id")).alias("first"), F.count("*").alias("copies"), F.min("doc_id").alias("least"))
    nodes = stable(nodes.select("a", "b", F.col("first")["row"].alias("node"), F.col("first")["doc_id"].alias("doc_id"), "copies", "least"), "distinct-sets")
    repeats = rows.join(nodes.where("copies > 1").select("a", "b", "node"), ["a", "b"]).where("row <> node").select("row")
    repeats = stable(repeats, "repeated-sets")
    held = join_lookup(rows, repeats, ["row"], repeats.count(), "left_anti").select(F.col("row").alias("node"), "n", "base", F.posexplode("keys").alias("place", "key"))
    held = held.select("node", "n", F.greatest(F.col("place") - F.col("base") + 2, F.lit(1)).alias("level"), "key")
    costs = held.groupBy("key").agg(F.count("*").alias("cost")).where("cost > 1")
    shared = held.join(costs, "key").groupBy("node", "n").agg(F.collect_list(F.struct("cost", "key", "level")).alias("shingles"))

    @F.arrow_udf("struct<level: int, left_out: int, home: bigint, keys: array<bigint>>")
    def chosen(sizes: pa.Array, shingles: pa.Array) -> pa.Array:
        return _chosen_prefix(sizes, shingles, percent)

    # Filtering the stored rows, not the function's results: a filter on these would run it twice, in two Python workers a task.
    prefixes = stable(shared.select("node", "n", chosen("n", "shingles").alias("prefix")).select("node", "n", "prefix.*"), "prefixes").where("home is not null")
    met = stable(_meetings(prefixes, percent, tile_rows).select("node", "block", "low", "high"), "meetings")
    meetings = met.count()
    placed = met.join(nodes.drop("least"), "node").withColumn("pack", F.pmod(F.hash("low", "high"), F.lit(max(1, meetings // tile_rows))))
    compared = met.select("node").distinct().join(nodes, "node").select(F.col("doc_id").alias("compared"))
    if compared.count() <= BROADCAST_IDS:  # other texts then stay in place
        docs = docs.join(F.broadcast(compared), F.col("doc_id").eqNullSafe(F.col("compared")), "left_semi")
    texts = join_lookup(docs, placed, ["doc_id"], meetings)
    found = texts.groupBy("pack").applyInArrow(lambda pack: _tile_links(pack, percent, words), "node bigint, links bigint, other bigint")
    found = stable(found, "text-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = component_of(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    members = nodes.join(links, "node", "left").join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    known = members.join(named, "component").select("a", "b", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select("doc_id", "n", "a", "b").join(known, ["a", "b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def keep_one_per_component(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id names their component of similar texts, all columns as they were.

    Documents without words are kept, and so are rows without an id that stand alone.
    """
    found = near_texts(docs, doc_id, text, words, percent)
    dropped = found.where(~F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, F.col(doc_id).eqNullSafe(F.col("__dropped")), "left_anti")
