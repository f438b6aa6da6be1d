"""Packing tokenised texts into sequences of a fixed length.

A text gives full windows and one shorter rest. The rests' lengths are counted,
and only these counts reach the driver: combinations of two or three lengths
that fill a window are weighted by non-negative least squares, and what
rounding leaves is packed greedily.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .numbering import number_within
from .tokens import SpacedWords, fingerprint, id_bytes
from .worker import kept, text_lists

WINDOW = 4096
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_into_pieces(docs: DataFrame, model: str, end_id: int, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) for every piece of at most ``window`` ids.

    ``model`` is a tokenizer's JSON; ``end_id`` closes every text. A null text is empty.
    """
    name = fingerprint(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = kept(("spaced words", name), lambda: SpacedWords(model)), id_bytes([end_id])
        for batch in batches:
            keys, rows = batch.column(0).to_pylist(), []
            for first, texts in text_lists(batch.column(1)):
                for key, ids in zip(keys[first:], words.texts([words.split(t) for t in texts])):
                    ids += end
                    total = len(ids) // 4
                    rows += [(key, at, min(window, total - at), zlib.crc32(ids[4 * at:4 * (at + window)]), total) for at in range(0, total, window)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, _PIECES)


def _combinations(counts: np.ndarray, window: int, slack: int = 32, common: int = 48) -> list[tuple[int, ...]]:
    """Two or three lengths that fill a window but for ``slack`` ids: the best partner of each length, and of each pair of common ones."""
    present = np.flatnonzero(counts).tolist()
    best = lambda room: present[i - 1] if (i := bisect_right(present, room)) else None
    often = sorted(np.argsort(-counts, kind="stable")[:common].tolist())
    found = {tuple(sorted((a, b))) for a in present if (b := best(window - a))}
    found |= {tuple(sorted((a, b, c))) for a in often for b in often if a <= b and a and counts[a] and counts[b] and (c := best(window - a - b))}
    return sorted(x for x in found if window - sum(x) <= slack)


def _repeats(combinations: list[tuple[int, ...]], counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """How often to use each combination: x >= 0 with the least squared error of the lengths used against ``counts``.

    Multiplicative updates keep x from turning negative.
    """
    column = np.repeat(np.arange(len(combinations)), [len(c) for c in combinations])
    length = np.array([x for c in combinations for x in c], np.int64)
    x = np.ones(len(combinations))
    aim = np.bincount(column, counts[length], len(x))
    for _ in range(steps):
        used = np.bincount(length, x[column], len(counts))
        x *= aim / np.maximum(np.bincount(column, used[length], len(x)), 1e-9)
    return x


def plan(counts: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Where rests go: (length, first, last, sequence, offset).

    The rests of a length numbered first..last go to the sequences from
    ``sequence`` on, one each, at ``offset``. ``counts[n]`` is the number of
    rests of n ids. The plan has some rows for each length at most, however
    many rests there are.
    """
    left, taken, rows, sequence = counts.astype(np.int64), np.zeros(len(counts), np.int64), [], 0

    def use(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for n in lengths:
            rows.append((n, int(taken[n]), int(taken[n]) + times - 1, sequence, offset))
            taken[n] += times
            left[n] -= times
            offset += n
        sequence += times

    combinations = _combinations(counts, window)
    if combinations:
        for lengths, times in zip(combinations, np.floor(_repeats(combinations, counts)).astype(int)):
            times = min([int(times), *(int(left[n]) // lengths.count(n) for n in lengths)])
            if times > 0:
                use(list(lengths), times)
    present = np.flatnonzero(left).tolist()
    while present:
        lengths, room, end = [], window, len(present)
        while end:
            n = present[end - 1]
            fitting = min(room // n, int(left[n]))
            lengths += [n] * fitting
            room -= n * fitting
            end = bisect_right(present, room, 0, end - 1)
        use(lengths, min(int(left[n]) // lengths.count(n) for n in set(lengths)))
        present = [n for n in present if left[n]]
    return rows


def pack(docs: DataFrame, model: str, end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``window`` ids.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. Full windows are sequences of their own; rests
    share sequences by ``plan`` and aren't cut. An empty table gives no rows.
    """
    spark = docs.sparkSession
    work_dir(spark)
    pieces = cut_into_pieces(docs, model, end_id, window).checkpoint()
    counts = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    full, counts[window] = int(counts[window]), 0
    rows = [(n, a, b, s + full, o) for n, a, b, s, o in plan(counts, window)] + [(window, 0, full - 1, 0, 0)]
    places = F.broadcast(spark.createDataFrame(rows, "length long, first long, last long, sequence long, offset long"))
    return (number_within(pieces.withColumn("key", F.struct("doc_id", "start")), "length", "key", "place").join(places, "length").where("place between first and last")
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("sequence") + F.col("place") - F.col("first")).alias("sequence_id"), "offset"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
