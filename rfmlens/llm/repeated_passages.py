"""Remove passages that an earlier document already holds, by a distributed merge sort of suffixes.

A suffix starts at every byte, which is far too many to exchange. So only some
are sorted, at anchors: the anchor of a string of ``length`` bytes is where its
gram with the smallest hash starts, hence equal strings have equal anchors. The
strings next to each other that have the same anchor are one item, whose key is
the suffix at the anchor followed by the bytes before it, backwards.

1. Texts are gathered into runs and written once.
2. Grams that only one document holds are told apart by their hashes.
3. Tasks sort the items of the other grams of each run. What a run can decide by
   itself stays there, so a passage copied a thousand times leaves a run once.
4. The sorted rest is exchanged, front-coded: each key as the length of the
   prefix it shares with the one before it and the bytes after that. A loser tree
   merges the runs by these lengths and only compares bytes beyond the prefixes
   known to be equal. Items that share a gram but not the whole key are then
   compared string by string, so results are exact.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stable

LENGTH = 50
GRAM = 24  # bytes of an anchor's gram, three machine words
RUN_BYTES = 2 << 20  # text that is sorted at once
PART_BYTES = 16 << 20  # text whose items one task merges, on average
PLACE_BITS = 23  # enough for a gram's place in the longest run: two times RUN_BYTES and a string
COMPARED_KEYS = 5_000  # keys whose strings are compared at once, but for those of one gram; each takes a few KB meanwhile
LAST = np.iinfo(np.int64).max  # the order of a document without an id

RUN = "bytes: bigint, text: binary, sizes: binary, orders: binary, rows: binary, offsets: binary"
SORTED = "part: int, lead: binary, tails: binary, orders: binary, rows: binary, starts: binary, decided: binary"
SPANS = "row: bigint, begin: bigint, end: bigint"


def _anchors(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each item in some texts laid end to end: its anchor, first string, number of strings and the anchor gram's hash."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64)
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel()
    grams = len(data) - GRAM + 1
    hashes = words[:grams] * np.uint64(0x9E3779B97F4A7C15)
    hashes += words[8 : 8 + grams] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes += words[16 : 16 + grams] * np.uint64(0x165667B19E3779F9)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    low = np.uint64(PLACE_BITS)  # the same in every run, as equal strings must find the same anchor
    least = (hashes >> low << low) | np.arange(grams, dtype=np.uint64)
    reach, width = length - GRAM + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: len(least) - reach + width], least[reach - width :])
    inside = np.ones(len(data), bool)
    for end in np.cumsum(sizes):
        inside[max(0, end - length + 1) : end] = False
    first = np.flatnonzero(inside[: len(least)])
    anchor = (least[first] & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else none
    return anchor[new], first[new], np.diff(np.r_[new, len(anchor)]), hashes[anchor[new]]


def _gram_codes(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that each gram belongs to, and 32 bits that tell it from others there."""
    return (hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | (hashes & np.uint64(0xFFFFFFFF))


def _keys(data: np.ndarray, anchor: np.ndarray, first: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """One row per item: the suffix at its anchor, the bytes before it backwards, and the lengths of both."""
    reach = length - GRAM + 1
    before = anchor - first
    around = np.lib.stride_tricks.sliding_window_view(np.pad(data, (reach - 1, length)), reach - 1 + length)[anchor]
    keys = np.empty((len(anchor), length + reach + 1), np.uint8)  # filled in place, as there can be a key for every few bytes of text
    keys[:, :length] = around[:, reach - 1 :]
    keys[:, length:-2] = around[:, : reach - 1][:, ::-1]
    keys[:, :length][np.arange(length) >= (count + length - 1 - before)[:, None]] = 0
    keys[:, length:-2][np.arange(reach - 1) >= before[:, None]] = 0
    keys[:, -2], keys[:, -1] = before + 1, count
    return keys


def _earliest(same: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """For sorted rows, the smallest document order among those equal to each; ``same``: equal to the one before."""
    first = np.flatnonzero(~same)
    return np.repeat(np.minimum.reduceat(orders, first), np.diff(np.r_[first, len(orders)])) if len(orders) else orders


def repeated_strings(keys: np.ndarray, shared: np.ndarray, orders: np.ndarray, length: int) -> np.ndarray:
    """For sorted items, which of each one's strings a document with a smaller order holds as well."""
    reach = length - GRAM + 1
    counted = np.arange(reach) < keys[:, -1:]
    same = shared == keys.shape[1]
    earliest = _earliest(same, orders)
    first = np.flatnonzero(~same)
    kind = np.cumsum(~same) - 1
    gram = np.cumsum(shared[first] < GRAM) - 1
    several = np.flatnonzero(np.bincount(gram)[gram] > 1)
    gram = gram[several]
    held = np.zeros((len(first), reach), bool)
    at = 0
    while at < len(several):
        to = np.searchsorted(gram, gram[min(at + COMPARED_KEYS, len(several)) - 1], "right")
        chosen = several[at:to]
        key, own = keys[first[chosen]].astype(np.uint8), earliest[first[chosen]]
        before = key[:, -2:-1].astype(np.int64) - 1
        place = np.arange(length + reach - 1)
        source = np.where(place < before, length + before - 1 - place, np.minimum(place - before, length - 1))
        which, string = np.nonzero(counted[first[chosen]])
        strings = np.lib.stride_tricks.sliding_window_view(np.take_along_axis(key, source, 1), length, axis=1)[which, string]
        by = np.argsort(np.ascontiguousarray(strings).view(f"S{length}").ravel(), kind="stable")
        strings, which, string = strings[by], which[by], string[by]
        equal = np.r_[False, (strings[1:] == strings[:-1]).all(axis=1)]
        held[chosen[which], string] = _earliest(equal, own[which]) < own[which]
        at = to
    return counted & (held[kind] | (orders > earliest)[:, None])


def _shared(keys: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the row before it."""
    differ = keys[1:] != keys[:-1]
    return np.r_[0, np.where(differ.any(axis=1), differ.argmax(axis=1), keys.shape[1])].astype(np.uint8)[: len(keys)]


def front_coded(windows: np.ndarray, shared: np.ndarray) -> bytes:
    """The bytes of each row after its shared prefix."""
    return windows[np.arange(windows.shape[1]) >= shared[:, None]].tobytes()


def front_decoded(shared: np.ndarray, tails: bytes, length: int) -> np.ndarray:
    """The rows again: a byte comes from the last row that spelt out its column."""
    spelt = np.arange(length) >= shared[:, None]
    at = np.full(spelt.shape, -1, dtype=np.int64)
    at[spelt] = np.arange(spelt.sum())
    return np.frombuffer(tails, np.uint8)[np.maximum.accumulate(at, axis=0)]


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs with a loser tree; returns (run, index) in order and each one's prefix shared with the one before.

    ``runs`` holds rows and the prefix length that each shares with the row before it.
    A node keeps the loser and the prefix that it shares with the last winner. Of two
    rows, the one that shares more with the last winner is the smaller; bytes are
    compared only when both share as much, and only after that prefix.
    """
    width = 1
    while width < len(runs):
        width *= 2
    at = [0] * len(runs)
    ended = (-1, 0)  # (run, shared); run -1 loses against all

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """(winner, loser), the loser with the prefix that it shares with the winner."""
        if a[0] < 0 or b[0] < 0:
            return (b, a) if a[0] < 0 else (a, b)
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        x, y, k = runs[a[0]][0][at[a[0]]], runs[b[0]][0][at[b[0]]], a[1]
        while k < len(x) and x[k] == y[k]:
            k += 1
        return (a, (b[0], k)) if k == len(x) or x[k] < y[k] else (b, (a[0], k))

    losers: list[tuple[int, int]] = [ended] * width

    def build(node: int) -> tuple[int, int]:
        if node >= width:
            run = node - width
            return (run, 0) if run < len(runs) and runs[run][0] else ended
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    order, shared = [], []
    while winner[0] >= 0:
        run, known = winner
        order.append((run, at[run]))
        shared.append(known)
        at[run] += 1
        rows, prefixes = runs[run]
        winner = (run, prefixes[at[run]]) if at[run] < len(rows) else ended
        node = (run + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return order, shared


def _spans(rows: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ranges of string starts as (row, begin, end); those that touch become one."""
    by = np.lexsort((begins, rows))
    rows, begins, ends = rows[by], begins[by], ends[by]
    new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (begins[1:] != ends[:-1])][: len(rows)])
    return np.stack([rows[new], begins[new], ends[np.r_[new[1:], len(rows)][: len(new)] - 1]], 1).astype(np.int64)


def _span_table(spans: list[np.ndarray]) -> pa.Table:
    return pa.table(dict(zip(("row", "begin", "end"), np.concatenate([np.empty((0, 3), np.int64), *spans]).T.copy())))


def _merged_items(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The items of all runs of one part in order: keys, prefixes shared with the one before, document orders, rows and starts."""
    width = 2 * length - GRAM + 2
    runs, sources, keys = [], [], []
    for k in range(len(table)):
        row = {c: table[c][k].as_py() for c in ("lead", "tails", "orders", "rows", "starts")}
        shared = np.frombuffer(row["lead"], np.uint8)
        tails = pa.decompress(row["tails"], int(width * len(shared) - shared.sum(dtype=np.int64)), "zstd")
        keys.append(front_decoded(shared, tails, width))
        flat = keys[-1].tobytes()
        runs.append(([flat[k : k + width] for k in range(0, len(flat), width)], shared.tolist()))
        sources.append([np.frombuffer(pa.decompress(row[c], len(shared) * 8, "zstd"), np.int64) for c in ("orders", "rows", "starts")])
    order, shared = merge_runs(runs)
    run, index = np.array(order, dtype=np.int64).reshape(-1, 2).T
    first = np.cumsum([0, *[len(s[0]) for s in sources]])[run] + index
    orders, rows, starts = (np.concatenate([s[k] for s in sources])[first] for k in range(3))
    return np.concatenate(keys)[first], np.array(shared, np.uint8), orders, rows, starts


def _merged_spans(table: pa.Table, length: int) -> pa.Table:
    """Repeated strings found among the runs of one part, beside those that the runs had found themselves."""
    decided = [np.frombuffer(d, np.int64).reshape(-1, 3) for d in table["decided"].drop_null().to_pylist()]
    table = table.filter(table["lead"].is_valid())
    if not len(table):
        return _span_table(decided)
    keys, shared, orders, rows, starts = _merged_items(table, length)
    repeated = repeated_strings(keys, shared, orders, length)
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (item, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return _span_table([*decided, _spans(rows[item], starts[item] + begin, starts[item] + end)])


def _gathered(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Texts laid end to end in runs of about ``RUN_BYTES``; longer ones as pieces that overlap by a string less one byte."""
    pieces, size = [], 0

    def run() -> pa.RecordBatch:
        texts, orders, rows, offsets = zip(*pieces)
        packed = [pa.compress(b"".join(texts), "zstd", asbytes=True), *[np.array(c, np.int64).tobytes() for c in ([len(t) for t in texts], orders, rows, offsets)]]
        return pa.RecordBatch.from_arrays([pa.array([size], pa.int64()), *[pa.array([p], pa.binary()) for p in packed]], names=["bytes", "text", "sizes", "orders", "rows", "offsets"])

    for batch in batches:
        for order, row, value in zip(batch["order"].to_pylist(), batch["row"].to_pylist(), batch["text"]):
            text = value.as_py()
            for offset in range(0, len(text) - length + 1, RUN_BYTES):
                pieces.append((text[offset : offset + RUN_BYTES + length - 1], order, row, offset))
                size += len(pieces[-1][0])
                if size >= RUN_BYTES:
                    yield run()
                    pieces, size = [], 0
    if pieces:
        yield run()


def _run_items(row: dict, length: int):
    """The text of a run, its items, and the document order, row and offset of each."""
    data = np.frombuffer(pa.decompress(row["text"], row["bytes"], "zstd"), np.uint8)
    sizes, orders, rows, offsets = (np.frombuffer(row[c], np.int64) for c in ("sizes", "orders", "rows", "offsets"))
    anchor, first, count, hashes = _anchors(data, sizes, length)
    ends = np.cumsum(sizes)
    piece = np.searchsorted(ends, first, "right")
    return data, anchor, first, count, hashes, orders[piece], rows[piece], first - (ends - sizes)[piece] + offsets[piece]


def _shared_grams(table: pa.Table) -> pa.Table:
    """For each run's grams of one part, whether several documents hold them, as bits."""
    grams = [np.frombuffer(g, np.uint32) for g in table["grams"].to_pylist()]
    several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(g)) for s, g in zip(table["several"].to_pylist(), grams)]
    _, which = np.unique(np.concatenate(grams), return_inverse=True)
    found = np.bincount(which, weights=1 + np.concatenate(several))[which] > 1
    bits = [np.packbits(b).tobytes() for b in np.split(found, np.cumsum([len(g) for g in grams])[:-1])]
    return pa.table({"of": table["run"], "part": table["part"], "bits": pa.array(bits, pa.binary()), "n": pa.array([len(g) for g in grams], pa.int32())})


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add the remaining bytes of each text as ``kept_bytes``, with ``n_removed`` bytes and ``n_spans`` removed runs.

    A byte goes when a string of ``length`` bytes (24 to 120) that covers it also
    starts in a document with a smaller id. Texts are taken as UTF-8; a null text is
    empty. A null id counts as larger than all others, and rows with equal ids don't
    remove each other's passages. Columns with the three names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.withColumn("__row", F.xxhash64(F.col(doc_id), F.col(text)))
    source = keyed.select(F.coalesce(F.col(doc_id), F.lit(LAST)).cast("long").alias("order"), F.col("__row").alias("row"), whole.alias("text"))
    gathered = source.where(F.octet_length("text") >= length).mapInArrow(lambda b: _gathered(b, length), RUN)
    runs = stable(gathered.select(F.monotonically_increasing_id().alias("run"), "*"), "text-runs")
    parts = max(1, -(-(runs.agg(F.sum("bytes")).first()[0] or 0) // part_bytes))

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, _, _, hashes, orders, _, _ = _run_items(row, length)
                codes, which = np.unique(_gram_codes(hashes, parts), return_inverse=True)
                low, high = np.full(len(codes), LAST), np.full(len(codes), -LAST)
                np.minimum.at(low, which, orders), np.maximum.at(high, which, orders)
                owners, begins = np.unique(codes >> np.uint64(32), return_index=True)
                ends = np.r_[begins[1:], len(codes)].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(owners.astype(np.int32)), pa.array([row["run"]] * len(owners), pa.int64()),
                    pa.array([codes[a:b].astype(np.uint32).tobytes() for a, b in zip(begins, ends)], pa.binary()),
                    pa.array([np.packbits(low[a:b] < high[a:b]).tobytes() for a, b in zip(begins, ends)], pa.binary()),
                ], names=["part", "run", "grams", "several"])

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("lead", "tails", "orders", "rows", "starts", "decided")]])
        for batch in batches:
            for row in batch.to_pylist():
                data, anchor, first, count, hashes, orders, rows, starts = _run_items(row, length)
                codes, which = np.unique(_gram_codes(hashes, parts), return_inverse=True)
                answers = sorted(row["found"], key=lambda f: f["part"])
                shared = np.concatenate([np.unpackbits(np.frombuffer(f["bits"], np.uint8), count=f["n"]) for f in answers]).astype(bool)
                at = np.flatnonzero(shared[which])
                keys = _keys(data, anchor[at], first[at], count[at], length)
                by = np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable")
                by = by[np.argsort(codes[which[at[by]]] >> np.uint64(32), kind="stable")]
                at, keys = at[by], keys[by]
                again = orders[at] > _earliest(_shared(keys) == keys.shape[1], orders[at])
                own = {"part": row["run"] % parts, "decided": _spans(rows[at[again]], starts[at[again]], (starts + count)[at[again]]).tobytes()}
                at, keys = at[~again], keys[~again]
                owners, begins = np.unique(codes[which[at]] >> np.uint64(32), return_index=True)
                out = []
                for part, a, b in zip(owners.tolist(), begins, np.r_[begins[1:], len(at)].astype(np.int64)):
                    lead = _shared(keys[a:b])
                    blobs = {"tails": front_coded(keys[a:b], lead), "orders": orders[at[a:b]].tobytes(), "rows": rows[at[a:b]].tobytes(), "starts": starts[at[a:b]].tobytes()}
                    out.append({"part": part, "lead": lead.tobytes(), **{c: pa.compress(v, "zstd", asbytes=True) for c, v in blobs.items()}})
                yield pa.RecordBatch.from_pylist([own, *out], schema=schema)

    grams = runs.mapInArrow(list_grams, "part: int, run: bigint, grams: binary, several: binary")
    answers = grams.groupBy("part").applyInArrow(_shared_grams, "of: bigint, part: int, bits: binary, n: int")
    found = stable(answers.groupBy("of").agg(F.collect_list(F.struct("part", "bits", "n")).alias("found")), "shared-grams")
    lists = runs.join(found, F.col("run") == F.col("of")).drop("of").mapInArrow(sort_runs, SORTED)
    every = lists.groupBy("part").applyInArrow(lambda t: _merged_spans(t, length), SPANS)
    spans = stable(every.groupBy(F.col("row").alias("__of")).agg(F.collect_list(F.struct("begin", "end")).alias("__spans")), "repeated-spans")

    @F.arrow_udf("struct<kept: binary, removed: bigint, runs: bigint>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts.to_pylist(), found):
            change = np.zeros(len(value) + 1, dtype=np.int64)
            if own.is_valid:
                begins, ends = (np.asarray(c) for c in own.values.flatten())
                np.add.at(change, begins, 1)
                np.add.at(change, ends + length - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            out.append({"kept": np.frombuffer(value, np.uint8)[~gone].tobytes(), "removed": int(gone.sum()), "runs": int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.int64()), ("runs", pa.int64())]))

    joined = keyed.join(spans, F.col("__row") == F.col("__of"), "left").withColumn("__cut", cut(whole, F.col("__spans")))
    new = {"kept_bytes": F.col("__cut")["kept"], "n_removed": F.col("__cut")["removed"], "n_spans": F.col("__cut")["runs"]}
    return joined.withColumns(new).select(*[c for c in docs.columns if c not in new], *new)
