"""Text quality scores from gradient-boosted trees over document statistics.

The trees are trained with histograms on a bounded sample of labelled documents.
All trees have the same depth and lie in three flat arrays, so a batch of
documents walks down every tree with a few numpy operations a level.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .batches import text_steps

# Labelled documents used for training at the most, chosen by a hash of their id.
TRAINING_ROWS = 20_000

SYMBOLS = "#$%&*|<>{}[]=_~^\\/@"
# Statistics of the text's bytes: the share of each class of ASCII characters.
BYTE_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": b" \t\r\x0b\x0c", "line_end": b"\n",
    "stop": b".?", "comma": b",;:", "exclamation": b"!", "symbol": SYMBOLS.encode(), "other_byte": range(128, 256), "control": [*range(9), *range(14, 32), 127],
}
STATISTICS = (*BYTE_CLASSES, "log_length", "word_length", "distinct_words", "repeated_next", "distinct_lines", "longest_word", "line_length", "lone_letters")


def document_statistics(texts: list[str]) -> np.ndarray:
    """One row of statistics per text; shares of nothing are 0."""
    out = np.zeros((len(texts), len(STATISTICS)))
    names = {name: k for k, name in enumerate(STATISTICS)}
    classes = np.zeros((256,), dtype=np.int64)
    for k, members in enumerate(BYTE_CLASSES.values(), 1):
        classes[list(members)] = k
    for row, text in zip(out, texts):
        data = text.encode("utf-8", "replace")
        if not data:
            continue
        counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        row[: len(BYTE_CLASSES)] = np.bincount(classes, weights=counts, minlength=len(BYTE_CLASSES) + 1)[1:] / len(data)
        row[names["log_length"]] = np.log1p(len(text))
        words, lines = text.split(), text.split("\n")
        if words:
            n = len(words)
            row[names["word_length"]] = len(text) / n
            row[names["distinct_words"]] = len(set(words)) / n
            row[names["repeated_next"]] = sum(map(str.__eq__, words, words[1:])) / n
            row[names["longest_word"]] = np.log1p(max(map(len, words)))
            row[names["lone_letters"]] = sum(1 for w in words if len(w) == 1) / n
        row[names["distinct_lines"]] = len(set(lines)) / len(lines)
        row[names["line_length"]] = np.log1p(len(text) / len(lines))
    return out


@dataclass
class BoostedTrees:
    """Trees of equal depth: node ``i`` of a tree leads to ``2i + 1`` or, above the threshold, ``2i + 2``."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 48, rate: float = 0.15, least_weight: float = 2.0, ridge: float = 1.0) -> BoostedTrees:
    """Fit logistic boosted trees; without rows, or with one label only, every text gets the labels' smoothed share."""
    inner, n_features = 2**depth - 1, x.shape[1]
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(y)) < 2:
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)  # (bins - 1, features)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(n_features)], axis=1)
    cell = binned + np.arange(n_features) * bins
    total = np.full(len(y), model.base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (n_features * bins) + cell).ravel()
            shape = (width, n_features, bins)
            g, h = (np.bincount(at, np.repeat(v, n_features), width * n_features * bins).reshape(shape).cumsum(axis=2) for v in (slope, weight))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < least_weight) | (h_all - h < least_weight)] = 0
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-6
            f, b = best // (bins - 1), best % (bins - 1)
            feature[first : first + width][split] = f[split]
            threshold[first : first + width][split] = edges[b, f][split]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, weight))
        leaf = rate * g / (h + ridge)
        total += leaf[node - inner]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return BoostedTrees(model.base, np.array(features), np.array(thresholds), np.array(leaves))


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in text_steps(batches):
        yield pa.array(list(document_statistics([t or "" for t in texts.to_pylist()])), pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Train on at most ``rows`` labelled documents (label 0 or 1), chosen by a hash of their id."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("__id"), F.col(label).alias("__label"))
    sample = usable.orderBy(F.xxhash64("__id"), "__id", "__label").limit(rows)
    found = docs.join(F.broadcast(sample), F.col(doc_id) == F.col("__id"))  # at most `rows` labels
    table = found.select(_statistics(F.col(text)).alias("x"), F.col("__label").alias("y")).orderBy(F.xxhash64("x"), "y").limit(2 * rows).toArrow()
    x = np.array(table["x"].to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
    return train(x, table["y"].to_numpy().astype(float))


def with_quality(docs: DataFrame, model: BoostedTrees, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality; a null text is scored as an empty one.

    A column named ``out`` is replaced, all others pass through.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_steps(batches):
            yield pa.array(model.probability(document_statistics([t or "" for t in batch.to_pylist()])), pa.float64())

    return docs.withColumn(out, score(F.col(text)))
