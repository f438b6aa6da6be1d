"""Toxicity categories by a chain of linear classifiers.

The labels only tell toxic texts from others. Their kinds are found in the
labelled texts: toxic ones that share telling words form a kind, and the kinds
are the first categories. Each category has its own logistic model over words and word beginnings. The
models stand in a chain: each also sees the probabilities of the categories
before it, in training those from folds that the row took no part in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import NOT_LETTERS, Words
from .samples import labelled_features
from .worker import text_blocks

SAMPLE_ROWS = 5000
PREFIXES = (None, 4, 5, 6)
FOLDS = 5
CATEGORIES = ("first_kind", "second_kind", "toxic")


def _word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(texts, features) of a block: each word in lower case, and its first 4, 5 and 6 bytes."""
    words = Words(data, bounds, NOT_LETTERS)
    return np.tile(words.texts, len(PREFIXES)), np.concatenate([words.hashes(p) ^ np.uint64(0 if p is None else p) for p in PREFIXES])


def present_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of each text, with counts."""
    for _, data, bounds in text_blocks(column):
        texts, features = _word_features(data, bounds)
        order = np.argsort(texts, kind="stable")
        ends = np.searchsorted(texts[order], np.arange(len(bounds)))
        for first, last in zip(ends[:-1], ends[1:]):
            yield np.unique(features[order[first:last]], return_counts=True)


@dataclass
class ToxicityChain:
    """Chosen features in order, and per category their weights, those of earlier categories, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: np.ndarray

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """Rows by categories, from a matrix of rows by chosen features."""
        sums = present @ self.weights.T
        out = np.zeros_like(sums)
        for k in range(sums.shape[1]):
            out[:, k] = _sigmoid(sums[:, k] + out[:, :k] @ self.earlier[k, :k] + self.bias[k])
        return out

    def score(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Probabilities for whole texts; only the few chosen features are looked at."""
        quick = np.zeros(1 << 16, bool)
        quick[(self.features >> np.uint64(48)).astype(np.int64)] = True
        for _, data, bounds in text_blocks(column):
            texts, features = _word_features(data, bounds)
            maybe = quick[(features >> np.uint64(48)).astype(np.int64)]
            texts, features = texts[maybe], features[maybe]
            place = np.minimum(np.searchsorted(self.features, features), max(0, len(self.features) - 1))
            real = self.features[place] == features if len(self.features) else np.zeros(len(features), bool)
            rows, inverse = np.unique(texts[real], return_inverse=True)
            present = np.zeros((len(rows) + 1, len(self.features)), np.float32)
            present[inverse, place[real]] = 1
            found = self.probabilities(present)
            out = np.repeat(found[-1:], len(bounds) - 1, axis=0)
            out[rows] = found[:-1]
            yield out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 120) -> np.ndarray:
    """Weights and bias (last) of a logistic model, by accelerated gradient descent."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    rate = 4 / max(1e-9, float((x * x).sum(axis=1).mean()) + 1)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        new = ahead - rate * (x.T @ (_sigmoid(x @ ahead) - y) / max(1, len(y)) + penalty * ahead)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


def kinds(present: np.ndarray, wanted: int = len(CATEGORIES) - 1, steps: int = 30) -> np.ndarray:
    """The kind of each text (0 is the most frequent), from a matrix of texts by telling features; -1 without any.

    Texts are grouped by the angle between them. The groups start from the text
    with the most features and from those least like the starts before.
    """
    size = np.sqrt(present.sum(axis=1))
    told = np.flatnonzero(size)
    out = np.full(len(present), -1)
    if not len(told):
        return out
    rows = present[told] / size[told, None]
    starts = [int(size[told].argmax())]
    while len(starts) < wanted:
        starts.append(int((rows @ rows[starts].T).max(axis=1).argmin()))
    centres = rows[starts]
    for _ in range(steps):
        group = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[group == k].sum(axis=0) for k in range(wanted)])
        centres = sums / np.maximum(np.sqrt((sums * sums).sum(axis=1)), 1e-9)[:, None]
    order = np.argsort(-np.bincount(group, minlength=wanted), kind="stable")
    out[told] = np.argsort(order)[group]
    return out


def fit(sample: list[tuple[int, np.ndarray, np.ndarray]], chosen: int = 256, least: int = 5) -> ToxicityChain:
    """Fit the chain on (toxic, features, counts).

    Features are those that stand in at least ``least`` toxic texts and whose
    share there most exceeds that elsewhere, with a smoothed log ratio of at
    least 2. Without toxic rows, every text gets a probability near 0.
    """
    toxic = np.array([y for y, _, _ in sample], np.float32)
    none = np.zeros(0, np.uint64)
    with_it, n_with = np.unique(np.concatenate([none, *(f for y, f, _ in sample if y)]), return_counts=True)
    without, n_without = np.unique(np.concatenate([none, *(f for y, f, _ in sample if not y)]), return_counts=True)
    at = np.minimum(np.searchsorted(without, with_it), max(0, len(without) - 1))
    elsewhere = np.where(without[at] == with_it, n_without[at], 0) if len(without) else np.zeros(len(with_it))
    ratio = np.log((n_with + 0.5) / (toxic.sum() + 1)) - np.log((elsewhere + 0.5) / ((1 - toxic).sum() + 1))
    good = np.flatnonzero((n_with >= least) & (ratio >= 2))
    features = np.sort(with_it[good[np.argsort(-ratio[good] * np.sqrt(n_with[good]), kind="stable")[:chosen]]])
    present = np.array([np.isin(features, f) for _, f, _ in sample], np.float32).reshape(len(sample), len(features))
    kind = np.full(len(sample), -1)
    kind[toxic > 0] = kinds(present[toxic > 0])
    labels = np.column_stack([*(kind == c for c in range(len(CATEGORIES) - 1)), toxic]).astype(np.float32)

    k = labels.shape[1]
    model = ToxicityChain(features, np.zeros((k, len(features)), np.float32), np.zeros((k, k), np.float32), np.zeros(k, np.float32))
    fold = np.arange(len(sample)) % FOLDS
    unseen = np.zeros((len(sample), 0), np.float32)
    for j in range(k):
        x = np.column_stack([present, unseen])
        w = _logistic(x, labels[:, j])
        model.weights[j], model.earlier[j, :j], model.bias[j] = w[:len(features)], w[len(features):-1], w[-1]
        held = np.zeros(len(sample), np.float32)
        for f in range(FOLDS):
            part = _logistic(x[fold != f], labels[fold != f, j])
            held[fold == f] = _sigmoid(x[fold == f] @ part[:-1] + part[-1])
        unseen = np.column_stack([unseen, held])
    if not toxic.any():
        model.bias[:] = -10
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityChain:
    """Fit on at most ``rows`` rows of ``labels`` (doc_id, toxic), their texts read whole from ``docs``."""
    return fit(labelled_features(docs, labels.where("toxic in (0, 1)"), "toxic", rows, present_features))


def score_toxicity(docs: DataFrame, model: ToxicityChain, text_column: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a struct of the probability of each of CATEGORIES, from the whole text.

    Null and empty texts get what a text without any telling word gets.
    """
    parts = (model.features, model.weights, model.earlier, model.bias)

    @F.arrow_udf(", ".join(f"{c} double" for c in CATEGORIES))
    def score(texts: pa.Array) -> pa.Array:
        found = np.concatenate([*ToxicityChain(*parts).score(texts), np.zeros((0, len(CATEGORIES)))]).astype(float)
        return pa.StructArray.from_arrays([pa.array(x) for x in found.T.copy()], list(CATEGORIES))

    return docs.withColumn(name, score(F.col(text_column)))
