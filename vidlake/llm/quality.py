"""Text quality by supervised subword embeddings.

Words, pairs of words and character n-grams are hashed to learned vectors. A
text is the average of its vectors, and a softmax layer turns it into the
chance that the text is good. Trained by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import WHITE_SPACE, Words, mix
from .samples import labelled_features
from .worker import text_blocks

BUCKETS = 1 << 17
CHARACTERS = 4
SAMPLE_ROWS = 3000
REPEATED = np.uint64(0x5EED)


def _features(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of every feature of a block, by kind; both in the order of the texts.

    A word that repeats the one before makes the same pair whatever the word.
    """
    words = Words(data, bounds, WHITE_SPACE, lower=False)
    hashes = words.hashes()
    after, before = hashes[1:], hashes[:-1]
    together = words.texts[1:] == words.texts[:-1]
    pairs = np.where(after == before, REPEATED, mix(before) + after)[together]
    n = max(0, len(data) - CHARACTERS + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(CHARACTERS):
        grams = (grams << np.uint64(8)) | data[k:k + n]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[:n] == text[CHARACTERS - 1:][:n]
    shift = np.uint64(64 - 17)
    bucket = lambda x, kind: ((x + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)
    return [(words.texts, bucket(hashes, 1)), (words.texts[1:][together], bucket(pairs, 2)), (text[:n][whole], bucket(grams[whole], 3))]


def counted_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and their counts for each text."""
    for _, data, bounds in text_blocks(column):
        texts, buckets = (np.concatenate(x) for x in zip(*_features(data, bounds)))
        keys, counts = np.unique(texts * BUCKETS + buckets, return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(bounds)) * BUCKETS)
        for first, last in zip(ends[:-1], ends[1:]):
            yield keys[first:last] % BUCKETS, counts[first:last]


@dataclass
class QualityModel:
    """What each bucket adds to the log odds that a text is good, and the odds to begin with."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> Iterator[np.ndarray]:
        for _, data, bounds in text_blocks(column):
            total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
            for texts, buckets in _features(data, bounds):
                total += np.bincount(texts, self.weights[buckets], len(total))
                count += np.bincount(texts, minlength=len(total))
            yield 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def fit(sample: list[tuple[int, np.ndarray, np.ndarray]], size: int = 8, epochs: int = 3, rate: float = 0.3, seed: int = 7) -> QualityModel:
    """Train vectors and softmax layer on (label, buckets, counts); without rows, every text scores 0.5."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS, size), np.float32)
    layer = rng.normal(0, 1, (size, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    rows = [(y, f.astype(np.int64), (c / c.sum()).astype(np.float32)) for y, f, c in sample if len(f)]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            y, buckets, share = rows[i]
            hidden = share @ vectors[buckets]
            odds = hidden @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[y] -= 1
            back = layer @ error
            layer -= 0.1 * step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            vectors[buckets] -= np.outer(share * (step / np.sqrt(share @ share)), back) * 10
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` rows of ``labels`` (doc_id, quality), their texts read whole from ``docs``."""
    return fit(labelled_features(docs, labels.where("quality in (0, 1)"), "quality", rows, counted_features))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with the chance (0 to 1) that each whole text is good. Null and empty texts get the model's prior."""
    weights, bias = model.weights, model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*QualityModel(weights, bias).score(texts), np.zeros(0)]))

    return docs.withColumn(name, score(F.col(text_column)))
