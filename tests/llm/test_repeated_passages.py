import tracemalloc

import numpy as np

from rfmlens.llm.repeated_passages import GRAM, LENGTH, repeated_strings


def test_comparing_strings_takes_little_memory():
    reach, pairs = LENGTH - GRAM + 1, 10_000
    keys = np.random.default_rng(1).integers(97, 123, (2 * pairs, LENGTH + reach + 1), np.uint8)  # letters at random, as made-up text
    keys[1::2, :GRAM] = keys[::2, :GRAM]  # two items for each gram
    keys[:2, LENGTH - 1 :] = keys[0, LENGTH - 1 :]
    keys[:2, GRAM:LENGTH] = keys[0, GRAM:LENGTH]
    keys[0, LENGTH] += 1  # the first two differ only in the byte before the gram
    keys[:, -2:] = reach
    shared = np.tile([0, GRAM], pairs)
    shared[1] = LENGTH
    tracemalloc.start()
    try:
        found = repeated_strings(keys, shared, np.arange(2 * pairs), LENGTH)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.argwhere(found).tolist() == [[1, reach - 1]]  # the string that begins with the gram
    assert most < 60e6
