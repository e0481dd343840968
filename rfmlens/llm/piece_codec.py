"""Exact SentencePiece BPE encoding by backtracking, and decoding.

A merge-type encoding is the only sequence of pieces in which every adjacent
pair, joined and merged again from single characters, comes apart into the
same two pieces. So a text need not be merged from its characters: one
Aho-Corasick pass finds every vocabulary piece that starts at each position,
the encoder takes the longest one, checks it against the piece before it, and
steps back when no piece fits. A bitfield of positions that led nowhere keeps
the search linear.

No piece of such a vocabulary holds a space after a letter, so each word
with the spaces before it is encoded on its own, and repeated words come from
a bounded cache.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import text_steps

SPACE = "▁"
CACHED_WORDS = 300_000
LONGEST_CACHED_WORD = 48
KNOWN_PAIRS = 1_000_000


class BacktrackingEncoder:
    """Encodes text to the ids that the SentencePiece library gives for the same model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        size = lib.get_piece_size()
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.id_of = {lib.id_to_piece(i): i for i in plain}
        self.score = {lib.id_to_piece(i): lib.get_score(i) for i in plain}
        self.byte_id = {int(lib.id_to_piece(i)[3:5], 16): i for i in range(size) if lib.is_byte(i)}
        self.unknown = lib.unk_id()
        self.piece = {i: p for p, i in self.id_of.items()}
        self.automaton = ahocorasick.Automaton()
        formed = {p: i for p, i in self.id_of.items() if self._merge(p) == [p]}  # merging never gives the others
        for p, i in formed.items():
            self.automaton.add_word(p, (len(p) - 1, i))
        self.shorter = {i: next((formed[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in formed), None) for p, i in formed.items()}
        self.automaton.make_automaton()
        spans_words = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.id_of)
        self.words = re.compile("(?s).+" if spans_words else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.fits: dict[tuple[int, int], bool] = {}
        self.cache: dict[str, tuple[int, ...]] = {}

    def _merge(self, text: str) -> list[str]:
        """Merge from single characters: best score first, then leftmost."""
        parts, score = list(text), self.score
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two pieces side by side come out of merging as themselves."""
        if left < 0 or right < 0:  # a character outside the vocabulary merges with nothing
            return True
        if len(self.fits) >= KNOWN_PAIRS:
            self.fits.clear()
        pair = [self.piece[left], self.piece[right]]
        fit = self.fits[left, right] = self._merge("".join(pair)) == pair
        return fit

    def _word_ids(self, word: str) -> tuple[int, ...]:
        """Longest pieces first, stepping back where neighbours do not fit."""
        n = len(word)
        longest: list[int | None] = [-1] * n  # -1: a character outside the vocabulary
        for end, (back, i) in self.automaton.iter(word):
            longest[end - back] = i  # matches come by growing end, so the longest stays
        fits, piece, shorter = self.fits, self.piece, self.shorter
        failed = 0  # bit p: what was chosen before p leaves no encoding of the rest
        out: list[int] = []
        starts: list[int] = []
        at, left, i = 0, None, longest[0]
        while True:
            while i is not None:
                end = at + (len(piece[i]) if i >= 0 else 1)
                if not failed >> end & 1 and (left is None or (fit := fits.get((left, i))) or fit is None and self._fit(left, i)):
                    break
                i = shorter[i] if i >= 0 else None
            if i is None:
                failed |= 1 << at
                at, i = starts.pop(), out.pop()
                i = shorter[i] if i >= 0 else None
                left = out[-1] if out else None
                continue
            out.append(i)
            if end == n:
                break
            starts.append(at)
            at, left, i = end, i, longest[end]
        return tuple(out) if min(out) >= 0 else self._with_unknown(word, out)

    def _with_unknown(self, word: str, pieces: list[int]) -> tuple[int, ...]:
        """Spell characters outside the vocabulary as bytes, or as one unknown id a run."""
        ids: list[int] = []
        at = 0
        for i in pieces:
            if i >= 0:
                ids.append(i)
            elif self.byte_id:
                ids.extend(self.byte_id[b] for b in word[at].encode("utf-8"))
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            at += len(self.piece[i]) if i >= 0 else 1
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        cache, out = self.cache, []
        for word in self.words.findall(self.library.normalize(text)):
            ids = cache.get(word)
            if ids is None:
                ids = self._word_ids(word)
                if len(word) <= LONGEST_CACHED_WORD:
                    if len(cache) >= CACHED_WORDS:
                        cache.clear()
                    cache[word] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> BacktrackingEncoder:
    """One encoder per Python worker, so its word cache lasts over tasks."""
    return BacktrackingEncoder(model)


def model_bytes(path: str) -> bytes:
    """The vocabulary file, read where the job is started and sent with the tasks (about half a megabyte)."""
    with open(path, "rb") as f:
        return f.read()


def with_pieces(docs: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """Add the piece ids of each whole text and the text that they decode to.

    A null text counts as empty and gets no ids and an empty text. Columns named
    as the two new ones are replaced; all others pass through untouched.
    """
    model = model_bytes(model_path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = encoder(model)
        for batch in text_steps(batches):
            lists, texts = [], []
            for value in batch:
                found = codec.encode(value.as_py() or "")
                lists.append(np.array(found, dtype=np.int32))
                texts.append(codec.decode(found) if found else "")
            offsets = np.zeros(len(lists) + 1, dtype=np.int32)
            np.cumsum([len(x) for x in lists], out=offsets[1:])
            flat = np.concatenate(lists) if lists else np.empty(0, np.int32)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, flat), pa.array(texts, pa.string())], names=["ids", "decoded"])

    found = "__pieces"
    return (
        docs.withColumn(found, encode_and_decode(F.col(text)))
        .withColumns({ids: F.col(found)["ids"], decoded: F.col(found)["decoded"]})
        .drop(found)
    )
