"""Hashed word shingles of whole Arrow batches.

Words are split at ASCII white space and A-Z is lower-cased, on the UTF-8 bytes.
A word's hash is a difference of running sums over the batch, so no Python object
is made for a word; long buffers are worked through a megabyte at a time.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, PIECE), _powers(pow(_BASE, -1, 2**64), PIECE)


def _words(data: np.ndarray, new_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of ``data``; ``new_text`` marks bytes where another text starts."""
    up, down = (_UP, _DOWN) if len(data) <= PIECE else (_powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data)))
    space = _IS_SPACE[data]
    edge = np.r_[True, space[:-1]] | new_text
    starts = np.flatnonzero(edge & ~space)
    ends = np.flatnonzero(np.r_[edge[1:] | space[1:], True] & ~space) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * up[: len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * down[starts]), starts


def batch_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string array in order, and how many each text has; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:  # a piece ends where a word does
            ahead = np.flatnonzero(_IS_SPACE[data[end : end + PIECE]])
            end = end + int(ahead[0]) if len(ahead) else min(end + PIECE, len(data))
        new_text = np.zeros(end - at, dtype=bool)
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        new_text[inside] = True
        h, s = _words(data[at:end], new_text)
        hashes.append(h), starts.append(s + at)
        at = end
    counts = np.diff(np.searchsorted(np.concatenate(starts), offsets))
    return np.concatenate(hashes), counts


def shingle_sets(texts: pa.Array, words: int = 3) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A shorter text has one shingle, its whole sequence of words; a text without words has none.
    """
    hashes, counts = batch_words(texts)
    ends = np.cumsum(counts)
    for end, n in zip(ends.tolist(), counts.tolist()):
        own = hashes[end - n : end]
        width = min(n, words)
        joined = np.full(max(n - width + 1, 0) if n else 0, width, dtype=np.uint64)
        for k in range(width):
            joined = _mixed(joined * np.uint64(_BASE) + own[k : n - width + 1 + k])
        yield np.unique(joined)
