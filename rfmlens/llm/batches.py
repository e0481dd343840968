"""Smaller steps through the texts that a Python worker gets.

Spark sends texts in batches of many thousand rows. What an operator holds for each
text while it works is often several times the text itself, so taking a whole
batch at once costs every worker hundreds of megabytes.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP_BYTES = 2 << 20


def text_steps(batches: Iterable[pa.Array], step_bytes: int = STEP_BYTES) -> Iterator[pa.Array]:
    """All texts in their order, in arrays of about ``step_bytes``; a longer text comes with few others, never cut."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy(), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // step_bytes)) + 1).tolist(), len(batch)]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)
