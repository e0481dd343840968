"""Token counts of whole texts, with huge documents counted in overlapping chunks.

A vocabulary piece never holds a space after another character, so a position
where a space follows a non-space is a token boundary whatever surrounds it.
A huge text is encoded in chunks that overlap, with character offsets: both
encodings of an overlap must place a token at the same proven boundary, where
the counts are spliced. An overlap without one is widened until it has one, at
the most to the whole text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .piece_codec import SPACE, model_bytes

WINDOW = 65_536
OVERLAP = 512


class TokenCounter:
    """Counts tokens as the SentencePiece library's own encoding of the whole text would."""

    def __init__(self, model: bytes, window: int = WINDOW, overlap: int = OVERLAP):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.window, self.overlap = window, overlap
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        self.splits_at_spaces = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)

    def count_all(self, texts: list[str]) -> list[int]:
        spliced = self.splits_at_spaces  # a vocabulary without proven boundaries needs whole texts
        return [self.count_spliced(t) if spliced and len(t) > self.window else len(self.library.encode(t)) for t in texts]

    def _token_starts(self, text: str, begin: int, end: int) -> np.ndarray:
        offsets = self.library.encode_as_offset_mapping(text[begin:end])["offsets"]
        return np.array([a for a, _ in offsets], dtype=np.int64) + begin

    def count_spliced(self, text: str) -> int:
        """Tokens of one text from overlapping chunks of at most ``window`` characters."""
        text = text.replace(SPACE, " ")
        n, window, overlap = len(text), self.window, self.overlap
        total = counted = begin = 0  # tokens before position `counted` are in `total`
        end = min(n, window)
        tokens = self._token_starts(text, begin, end)
        while end < n:
            after = end - overlap
            if after <= counted:  # no boundary since the last splice: take a longer chunk
                window *= 2
                begin, end = max(0, counted - 1), min(n, counted + window)  # from the character before the boundary
                tokens = self._token_starts(text, begin, end)
                overlap = self.overlap
                continue
            after_end = min(n, after + window)
            following = self._token_starts(text, after, after_end)
            shared = np.intersect1d(tokens[tokens > after], following)
            splice = next((p for p in shared[::-1].tolist() if text[p] == " " and text[p - 1] != " "), None)
            if splice is None:
                overlap *= 2
                continue
            total += int(np.count_nonzero((tokens >= counted) & (tokens < splice)))
            counted, begin, end, tokens = splice, after, after_end, following
            window, overlap = self.window, self.overlap
        return total + int(np.count_nonzero(tokens >= counted))


@lru_cache(maxsize=2)
def counter(model: bytes, window: int, overlap: int) -> TokenCounter:
    """One counter per Python worker, so the vocabulary is loaded once."""
    return TokenCounter(model, window, overlap)


def with_token_count(docs: DataFrame, model_path: str, text: str = "text", out: str = "n_tokens", window: int = WINDOW, overlap: int = OVERLAP) -> DataFrame:
    """Add the number of tokens of each whole text; a null or empty text has none.

    ``window`` must be over ``overlap``. A column named ``out`` is replaced, all
    others pass through.
    """
    if not 0 < overlap < window:
        raise ValueError("overlap must be positive and less than window")
    model = model_bytes(model_path)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = counter(model, window, overlap)
        for batch in batches:
            yield pa.array(tokens.count_all([v or "" for v in batch.to_pylist()]), pa.int64())

    return docs.withColumn(out, count(F.col(text)))
