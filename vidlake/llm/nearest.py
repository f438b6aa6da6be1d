"""Nearest neighbours by multi-index hashing.

Vectors get learned binary codes, split into substrings; a table for each
substring lists the codes with each of its values. Codes within a Hamming
radius must agree with the query's nearly whole in some substring, so probing
the tables around the query's substrings retrieves all of them. The retrieved
are reranked by their vectors.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .codes import learn_codes, matrix, usable

SUBSTRINGS = 32  # of eight bits each
INDEX_ROWS, QUERY_ROWS = 8192, 4096
LENGTH_RATIO = 1.1  # between the longest and the shortest vector of a class


class HammingTables:
    """An index of codes (rows of bytes): for each substring and value, the codes that hold it, as a bitmap."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, self.words = codes, np.ascontiguousarray(codes).view(np.uint64)
        holds = codes.T[:, None, :] == np.arange(256, dtype=np.uint8)[None, :, None]
        self._levels = [np.packbits(holds, axis=2)]

    def _level(self, radius: int) -> np.ndarray:
        """Per substring and value, the codes whose substring differs from it in ``radius`` bits at most."""
        while len(self._levels) <= radius:
            inner = self._levels[-1]
            outer = inner.copy()
            for bit in range(8):
                outer |= inner[:, np.arange(256) ^ (1 << bit)]
            self._levels.append(outer)
        return self._levels[radius]

    def within(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, code) for every code within each query's radius: the smallest that holds ``wanted`` codes, or all there are.

        With m substrings, codes fewer than m * (a + 1) bits away differ in at
        most a bits in some substring. So a grows until enough codes lie
        within that distance.
        """
        if wanted >= len(self.codes):
            return np.repeat(np.arange(len(queries)), len(self.codes)), np.tile(np.arange(len(self.codes)), len(queries))
        m = self.codes.shape[1]
        found, waiting = [], np.arange(len(queries))
        words = np.ascontiguousarray(queries).view(np.uint64)
        for a in range(9):
            level = self._level(a)
            met = np.bitwise_or.reduce([level[j, queries[waiting, j]] for j in range(m)])
            line, code = np.nonzero(np.unpackbits(met, axis=1, count=len(self.codes)))
            distance = sum(np.bitwise_count(words[waiting[line], k] ^ self.words[code, k]).astype(np.int64) for k in range(words.shape[1]))
            near = distance < m * (a + 1) if a < 8 else np.ones(len(distance), bool)
            line, code, distance = line[near], code[near], distance[near]
            tally = np.zeros((len(waiting), 8 * m + 1), np.int64)
            np.add.at(tally, (line, distance), 1)
            total = np.cumsum(tally, axis=1)
            done = total[:, -1] >= wanted
            radius = (total < wanted).sum(axis=1)
            keep = done[line] & (distance <= radius[line])
            found.append((waiting[line[keep]], code[keep]))
            waiting = waiting[~done]
            if not len(waiting):
                break
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def index_columns(counts: list[int]) -> list[tuple[int, int]]:
    """(first column, columns) of the index for classes of so many vectors: large ones are dealt into several, small neighbours share one."""
    places, column, filled = [], 0, 0
    for n in counts:
        if filled and filled + n > INDEX_ROWS:
            column, filled = column + 1, 0
        parts = -(-n // INDEX_ROWS)
        places.append((column, parts))
        column, filled = (column, filled + n) if parts == 1 else (column + parts, 0)
    return places


def _search(vectors: DataFrame, asked: DataFrame, k: int, effort: int) -> DataFrame:
    """(query_id, id, score) of the best in each block of the index, for vectors with the same number of components.

    Vectors may have any length: those of similar length form a class, and each
    is extended by one component that makes its class equally long, which turns
    largest inner products into smallest angles. A single class would not do:
    next to one long vector, all others would point almost the same way.
    """
    length = F.greatest(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, c: s + c * c)), F.lit(1e-150))
    classed = vectors.withColumn("length", length).withColumn("class", F.round(F.log("length") / math.log(LENGTH_RATIO)).cast("int"))
    classes = classed.groupBy("class").agg(F.max("length").alias("longest"), F.count("*").alias("n")).orderBy("class").collect()
    places = index_columns([c["n"] for c in classes])
    layout = vectors.sparkSession.createDataFrame([(c["class"], c["longest"], *place) for c, place in zip(classes, places)], "class int, longest double, first int, parts int")
    extension = F.sqrt(F.greatest(F.col("longest") * F.col("longest") - F.col("length") * F.col("length"), F.lit(0.0)))
    stored = classed.join(F.broadcast(layout), "class").withColumn("vector", F.concat("vector", F.array(extension)))
    codes = learn_codes(stored.withColumn("vector", F.transform("vector", lambda c: c / F.col("longest"))), 8 * SUBSTRINGS)
    sought = vectors.join(asked, "id", "left_semi").withColumn("vector", F.concat("vector", F.array(F.lit(0.0)))).checkpoint()
    lines, columns = max(1, -(-sought.count() // QUERY_ROWS)), max((first + parts for first, parts in places), default=1)
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    deal = lambda parts: F.pmod(F.xxhash64("id"), parts).cast("int")
    cells = (stored.select("id", "vector", "class", (F.col("first") + deal(F.col("parts"))).alias("column"), every(lines).alias("line"))
             .unionByName(sought.select("id", "vector", F.lit(None).cast("int").alias("class"), every(columns).alias("column"), deal(F.lit(lines)).alias("line"))))

    def search(cell: pa.Table) -> pa.Table:
        ids, every_vector = cell.column("id").to_numpy(), matrix(cell.column("vector"))
        query, classes = cell.column("class").is_null().to_numpy(), cell.column("class").fill_null(0).to_numpy()
        own, others = np.flatnonzero(query), np.flatnonzero(~query)
        packed = np.packbits(codes.bits(every_vector), axis=1)
        out = []
        if len(own) and len(others):
            members = [others[classes[others] == c] for c in np.unique(classes[others])]
            tables = [HammingTables(packed[m]) for m in members]
            for first in range(0, len(own), 64):
                part = own[first:first + 64]
                met = [table.within(packed[part], effort * k + 1) for table in tables]
                line = np.concatenate([part[line] for line, _ in met])
                code = np.concatenate([m[code] for m, (_, code) in zip(members, met)])
                real = ids[line] != ids[code]
                line, code = line[real], code[real]
                score = np.einsum("ij,ij->i", every_vector[line, :-1], every_vector[code, :-1])
                order = np.lexsort((ids[code], -score, line))
                starts = np.searchsorted(line[order], part)
                for q, a, b in zip(part, starts, [*starts[1:], len(order)]):
                    best = order[a:min(b, a + k)]
                    out.append((ids[q], ids[code[best]], score[best]))
        return pa.table([pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.list_(pa.int64())), pa.array([x[2] for x in out], pa.list_(pa.float64()))], ["query_id", "ids", "scores"])

    return (cells.groupBy("line", "column").applyInArrow(search, "query_id long, ids array<long>, scores array<double>")
            .select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("x")).select("query_id", F.col("x.ids").alias("id"), F.col("x.scores").alias("score")))


def nearest(rows: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", effort: int = 16) -> DataFrame:
    """(query_id, rank, id, score): for each row where ``queries`` holds, the ``k`` others with the largest inner products.

    Ties go to the smaller id. Every query gets ``k`` rows, or all others if
    there are fewer. In each block of the index, ``effort`` times ``k`` codes
    at least of every class are reranked for a query, all that tie with the
    last included. Vectors that can't be compared take no part; those with
    different numbers of components are no neighbours. Of rows that repeat an id one
    takes part.
    """
    work_dir(rows.sparkSession)
    if not rows.where(F.col(id_column).isNotNull()).groupBy(id_column).count().where("count > 1").isEmpty():
        rows = rows.dropDuplicates([id_column]).checkpoint()
    asked = rows.where(queries).select(F.col(id_column).cast("long").alias("id")).distinct()
    found = reduce(DataFrame.unionByName, [_search(vectors, asked, k, effort) for vectors in usable(rows, id_column, vector_column)])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
