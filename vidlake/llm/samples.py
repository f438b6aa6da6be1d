"""A bounded sample of labelled rows, brought to the driver to fit a model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _narrow(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, all in the smallest type that holds the largest."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _wide(stored: pa.BinaryScalar, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers of ``_narrow`` as ``kind``."""
    return np.frombuffer(stored.as_buffer(), f"u{max(1, len(stored.as_buffer()) // max(1, n))}").astype(kind)


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, rows: int, features: Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]],
                      text_column: str = "text", id_column: str = "doc_id") -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(label, features, counts) of at most ``rows`` labelled texts, each read whole.

    The sample is the labelled ids with the smallest hashes: the same rows for
    the same tables, spread over all. Only its ids are broadcast, so ``docs``
    is read without a shuffle. Features and counts are whole numbers and
    travel in as few bytes as those of a text need. Null labels and ids are left out; repeated ids
    count as often as they stand in ``docs``.
    """
    chosen = (labels.select(F.col(id_column).alias("_id"), F.col(label).cast("long").alias("_label")).dropna()
              .orderBy(F.xxhash64("_id"), "_label").limit(rows))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(chosen), "_id").select("_label", "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(features(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(f) for f, _ in found], pa.int64()), *(pa.array([_narrow(x[i]) for x in found], pa.binary()) for i in (0, 1))],
                ["label", "n", "features", "counts"])

    table = texts.mapInArrow(run, "label long, n long, features binary, counts binary").toArrow()
    found = [(y.as_py(), _wide(f, n.as_py(), np.uint64), _wide(c, n.as_py(), np.float32)) for y, n, f, c in zip(*table.columns)]
    return sorted(found, key=lambda x: (x[0], len(x[1]), x[1][:1].tolist(), float(x[2].sum())))
