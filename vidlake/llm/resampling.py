"""Drawing documents that resemble a target, by importance of their word sequences.

Texts become bags of hashed features. How much more common a feature is in
the target than in the corpus gives its gain; a document's gains add up to its
weight, and Gumbel noise turns the highest sums into a draw without replacement.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .numbering import number_in_order
from .worker import text_lists

BUCKETS = 10_000
# A-Z in lower case; digits, letters and everything outside ASCII stay; all other bytes become blanks.
_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def split_words(text: str) -> list[bytes]:
    """The words of a text as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_WORDS).split()


def features(words: list[bytes], longest: int = 3) -> np.ndarray:
    """The crc32 of every run of 1 to ``longest`` words, joined by one blank.

    Each run's checksum goes on from that of the run without its last word.
    """
    sums = list(map(zlib.crc32, words))
    found, following = [*sums], [b" " + word for word in words]
    for width in range(1, longest):
        sums = list(map(zlib.crc32, following[width:], sums))
        found += sums
    return np.array(found, np.int64)


def count_features(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends its totals only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for _, block in text_lists(batch.column(0)):
                for text in block:
                    counts.update((features(split_words(text)) % buckets).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over that in the corpus, smoothed by one; floors go down."""
    all_target, all_corpus = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    return np.array([floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target))) for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight) for every row; a text without words weighs 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, block in text_lists(batch.column(1)):
                for text in block:
                    words = split_words(text)
                    found = features(words)
                    rows.append((len(words), len(found), int(gain[found % len(gain)].sum())))
            columns = zip(*rows) if rows else [[], [], []]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["id", "n_words", "n_features", "weight"])

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(run, "id long, n_words long, n_features long, weight long")
            .withColumnRenamed("id", id_column))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_column: str = "doc_id", text_column: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, by their likeness to the texts of ``target``.

    One row per document, drawn or not: its id, n_features, weight, score and
    rank (from 1, highest score first, ties to the smaller id; null where not
    drawn). The score adds Gumbel noise, hashed from ``seed`` and the id, to the
    weight, so the same tables give the same draw. Null texts are empty; rows
    that repeat are documents of their own. Both tables' counts cover all
    their texts; an empty target makes features rare in the corpus weigh more.
    """
    work_dir(docs.sparkSession)
    gain = gains(count_features(target, text_column, buckets), count_features(docs, text_column, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), id_column), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = (weigh(docs, gain, id_column, text_column)
              .select(id_column, "n_features", "weight", (F.col("weight") + noise).cast("long").alias("score"), (F.col("n_words") >= least_words).alias("_eligible"))
              .checkpoint())
    drawn = percent * scored.where("_eligible").count() // 100
    ordered = number_in_order(scored, [F.desc("_eligible"), F.desc("score"), F.asc(id_column)], "_place")
    return ordered.select(id_column, "n_features", "weight", "score", F.when(F.col("_place") < drawn, F.col("_place") + 1).alias("rank"))
