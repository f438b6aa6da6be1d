"""Nearest-neighbour search over vector columns, for whole batches of queries.

Queries travel to the corpus: they are cut into chunks of a bounded size, each
chunk is broadcast, and every corpus partition is scored where it lies, a
block at a time, with one matrix product. A task keeps only the best ``k``
rows per query of all it has read; a final top-k (planned as a partial
``WindowGroupLimit``) merges the tasks. The corpus is never shuffled, no pair
of rows is written out, and memory depends on the chunk size, not on the data.

Equality filters that must hold (same channel) decide which queries a row is
scored against at all; optional filters (a null filter matches everything)
are masks over the scores.

``CellIndex`` makes the search approximate and cheaper: vectors are dealt into
trained cells, and a query is scored against the cells nearest to it only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path
from .best import DIGITS, Best, top_k

HALF = "half"          # (1 + cos) / 2
PLUS_ONE = "plus_one"  # cos + 1

SCORES_AT_ONCE = 1 << 22  # scores of one block, 32 MB


@dataclass
class SearchSpec:
    """How one batch of queries meets its candidates."""

    k: int
    score: str = HALF
    optional_filters: Sequence[tuple[str, str]] = ()   # (query column, corpus column); null query value = no filter
    required_keys: Sequence[tuple[str, str]] = ()      # (query column, corpus column) that must be equal
    exclude_col: str | None = None                     # query column holding an id the results must not contain
    missing_score: float | None = None                 # score of candidates without a vector; None = not candidates
    chunk_bytes: int = 64 << 20                        # query vectors sent to every task at a time


@dataclass
class _Chunk:
    """Queries as arrays. ``members`` lists, per key of corpus rows, the queries to score such rows against."""

    ids: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray] = field(default_factory=list)
    excluded: np.ndarray | None = None
    members: dict[tuple, np.ndarray] | None = None


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return matrix / norms


def _score_block(chunk: _Chunk, asked: np.ndarray, rows: pd.DataFrame, spec: SearchSpec, best: Best) -> None:
    """Score ``rows`` against the queries ``asked`` and keep each query's best."""
    has_vector = rows["vec"].notna().to_numpy()
    ids = rows["id"].to_numpy().astype(object)
    corpus = _unit_rows(rows["vec"][has_vector]) if has_vector.any() else None
    step = max(1, SCORES_AT_ONCE // len(rows))
    for first in range(0, len(asked), step):
        some = asked[first:first + step]
        scores = np.full((len(some), len(rows)), -np.inf if spec.missing_score is None else spec.missing_score)
        if corpus is not None:
            cosine = chunk.vectors[some] @ corpus.T
            scores[:, has_vector] = (1.0 + cosine) / 2.0 if spec.score == HALF else cosine + 1.0
        for (_, column), wanted in zip(spec.optional_filters, chunk.filters):
            wanted = wanted[some]
            scores[pd.notna(wanted)[:, None] & (wanted[:, None] != rows[column].to_numpy().astype(object)[None, :])] = -np.inf
        if chunk.excluded is not None:
            scores[chunk.excluded[some][:, None] == ids[None, :]] = -np.inf
        rounded = np.round(scores, DIGITS)
        if len(rows) > spec.k:
            least = np.partition(rounded, len(rows) - spec.k, axis=1)[:, [len(rows) - spec.k]]
            query, row = np.nonzero((rounded >= least) & (rounded > -np.inf))
        else:
            query, row = np.nonzero(rounded > -np.inf)
        best.add(some[query], ids[row], scores[query, row])


def _search(chunk: _Chunk, corpus: DataFrame, keys: list[str], spec: SearchSpec, id_type: str) -> DataFrame:
    """Each task's best hits of a chunk: (query_id, id, score)."""
    shipped = corpus.sparkSession.sparkContext.broadcast(chunk)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = shipped.value
        best, everyone = Best(spec.k, len(queries.ids)), np.arange(len(queries.ids))
        for batch in batches:
            if queries.members is None:
                if len(batch):
                    _score_block(queries, everyone, batch, spec, best)
                continue
            for key, rows in batch.groupby(keys, sort=False).indices.items():
                asked = queries.members.get(key if isinstance(key, tuple) else (key,))
                if asked is not None:
                    _score_block(queries, asked, batch.iloc[rows], spec, best)
        found = best.reduce()
        yield pd.DataFrame({"query_id": queries.ids[found["query"].to_numpy()], "id": found["id"], "score": found["score"]})

    return corpus.mapInPandas(run, f"query_id {id_type}, id string, score double")


def _chunks(queries: DataFrame, chunk_bytes: int) -> Iterator[pd.DataFrame]:
    """The queries, a bounded number at a time; one empty chunk if there are none."""
    size = queries.agg(F.sum(F.size("qvec") * 8)).first()[0] or 0
    parts = math.ceil(size / chunk_bytes) or 1
    for part in range(parts):
        yield (queries.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part) if parts > 1 else queries).toPandas()


def exact_knn(queries: DataFrame, corpus: DataFrame, spec: SearchSpec, qid: str = "query_id", qvec: str = "qvec",
              cid: str = "id", cvec: str = "vec") -> DataFrame:
    """Per query the ``spec.k`` best candidates: ``(query_id, id, score, rank)``.

    Queries without a vector, or with a null in a required key, give no rows.
    With required keys, corpus rows are first joined to the keys that queries
    ask for, so others are never scored.
    """
    optional, required = [q for q, _ in spec.optional_filters], [q for q, _ in spec.required_keys]
    asked = queries.select(F.col(qid).alias("query_id"), F.col(qvec).alias("qvec"), *(F.col(c).alias(f"filter{i}") for i, c in enumerate(optional)),
                           *(F.col(c).alias(f"key{i}") for i, c in enumerate(required)), *([F.col(spec.exclude_col).alias("excluded")] if spec.exclude_col else []))
    keys = [f"key{i}" for i in range(len(required))]
    asked = asked.dropna(subset=["qvec", *keys])
    rows = corpus.select(F.col(cid).alias("id"), F.col(cvec).alias("vec"), *{c: F.col(c) for _, c in spec.optional_filters}.values(),
                         *(F.col(c).alias(key) for (_, c), key in zip(spec.required_keys, keys)))
    if spec.missing_score is None:
        rows = rows.where(F.col("vec").isNotNull())
    if keys:
        rows = rows.join(asked.select(*keys).distinct(), keys, "left_semi")
    found = None
    for part in _chunks(asked, spec.chunk_bytes):
        chunk = _Chunk(part["query_id"].to_numpy(), _unit_rows(part["qvec"]) if len(part) else np.zeros((0, 0)),
                       [part[f"filter{i}"].to_numpy().astype(object) for i in range(len(optional))],
                       part["excluded"].to_numpy().astype(object) if spec.exclude_col else None,
                       {key if isinstance(key, tuple) else (key,): at for key, at in part.groupby(keys).indices.items()} if keys else None)
        hits = _search(chunk, rows if len(part) else rows.limit(0), keys, spec, asked.schema["query_id"].dataType.simpleString())
        found = hits if found is None else found.unionByName(hits)
    return top_k(found, "query_id", spec.k).select("query_id", "id", "score", "rank")


# ------------------------------------------------------------ approximate

SAMPLED_VECTORS, SAMPLED_QUERIES, MOST_CELLS = 1 << 15, 500, 4096


def train_cells(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Centres of ``cells`` groups of unit vectors (k-means by cosine)."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), cells, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(vectors[order], first, axis=0)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[used] = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres[used])
    return centres


def _low_hashes(rows: DataFrame, total: int) -> DataFrame:
    """About twice as many of ``total`` rows as are sampled, those with the lowest hashes.

    The driver gets the lowest of every partition; without this filter, that
    would be a whole sample from each.
    """
    if total <= 2 * SAMPLED_VECTORS:
        return rows
    return rows.where(F.xxhash64("id") < F.lit((2 * SAMPLED_VECTORS << 64) // total - (1 << 63)))


@dataclass
class CellIndex:
    """Vectors stored by the trained cell whose centre is nearest.

    ``rows`` is a written table (id, vec, cell), sorted by cell within files.
    The centres, the size of each cell and a sample of the vectors stay with the
    driver; all are bounded by MOST_CELLS and SAMPLED_VECTORS.
    """

    rows: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    sample: np.ndarray

    @classmethod
    def build(cls, corpus: DataFrame, cid: str = "id", cvec: str = "vec") -> CellIndex:
        """Train cells on a sample, as many as the square root of the corpus has rows, and store every vector by its cell.

        Rows without a vector are left out.
        """
        spark = corpus.sparkSession
        rows = corpus.select(F.col(cid).alias("id"), F.col(cvec).alias("vec")).where(F.col("vec").isNotNull())
        total = rows.count()
        sample = _low_hashes(rows, total).orderBy(F.xxhash64("id"), "id").limit(SAMPLED_VECTORS).toPandas()
        vectors = _unit_rows(sample["vec"]) if len(sample) else np.zeros((0, 1))
        centres = train_cells(vectors, min(MOST_CELLS, max(1, round(total ** 0.5)))) if total else np.zeros((1, 1))
        shipped = spark.sparkContext.broadcast(centres)

        def nearest_cell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(cell=np.argmax(_unit_rows(batch["vec"]) @ shipped.value.T, axis=1))

        path = fresh_path(spark, "vector-cells")
        rows.mapInPandas(nearest_cell, "id string, vec array<float>, cell long").sortWithinPartitions("cell").write.parquet(path)
        stored = spark.read.parquet(path)
        sizes = np.zeros(len(centres), np.int64)
        for cell, count in stored.groupBy("cell").count().collect():
            sizes[cell] = count
        return cls(stored, centres, sizes, vectors)

    def probes(self, queries: np.ndarray, k: int, recall: float) -> int:
        """How many cells a query must visit to find ``recall`` of its ``k`` nearest, measured on the sample.

        Vectors of a sample lie further apart than those of the whole corpus, so
        true neighbours of a larger corpus need no more cells than these.
        """
        if not len(queries) or not len(self.sample):
            return 1
        near = np.argsort(-(queries @ self.sample.T), axis=1, kind="stable")[:, :k]
        cell_of = np.argmax(self.sample @ self.centres.T, axis=1)
        places = np.argsort(np.argsort(-(queries @ self.centres.T), axis=1, kind="stable"), axis=1)
        needed = np.sort(np.take_along_axis(places, cell_of[near], axis=1).ravel())
        return int(needed[math.ceil(recall * len(needed)) - 1]) + 1

    def search(self, queries: DataFrame, k: int = 10, recall: float = 0.97, qid: str = "query_id", qvec: str = "qvec",
               chunk_bytes: int = 64 << 20) -> DataFrame:
        """Per query about its ``k`` nearest vectors: ``(query_id, id, score, rank)`` with exact scores ``(1 + cos) / 2``.

        Each chunk of queries visits as many cells as its own sample needs for
        ``recall``, so queries far from the data, whose neighbours are spread
        over many cells, visit more. Cells are added until they hold ``k`` vectors.
        """
        asked = queries.select(F.col(qid).alias("query_id"), F.col(qvec).alias("qvec")).where(F.col("qvec").isNotNull())
        found, spec = None, SearchSpec(k)
        for part in _chunks(asked, chunk_bytes):
            rows, members = self.rows.limit(0), {}
            vectors = _unit_rows(part["qvec"]) if len(part) else np.zeros((0, 1))
            if len(part) and self.sizes.any():
                order = np.argsort(-(vectors @ self.centres.T), axis=1, kind="stable")
                enough = (np.cumsum(self.sizes[order], axis=1) < k).sum(axis=1) + 1
                sampled = np.random.default_rng(0).permutation(len(vectors))[:SAMPLED_QUERIES]
                visited = np.arange(order.shape[1]) < np.maximum(enough, self.probes(vectors[sampled], k, recall))[:, None]
                query, place = np.nonzero(visited)
                members = {(cell,): at.index.to_numpy() for cell, at in pd.Series(order[query, place], index=query).groupby(order[query, place])}
                rows = self.rows.where(F.col("cell").isin([int(c) for (c,) in members])) if len(members) < len(self.sizes) else self.rows
            hits = _search(_Chunk(part["query_id"].to_numpy(), vectors, members=members), rows, ["cell"], spec, asked.schema["query_id"].dataType.simpleString())
            found = hits if found is None else found.unionByName(hits)
        return top_k(found, "query_id", k).select("query_id", "id", "score", "rank")


def approx_knn(queries: DataFrame, corpus: DataFrame, k: int = 10, recall: float = 0.97, qid: str = "query_id",
               qvec: str = "qvec", cid: str = "id", cvec: str = "vec") -> DataFrame:
    """Approximate top-k by cosine; keep a ``CellIndex`` to search the same corpus again."""
    return CellIndex.build(corpus, cid, cvec).search(queries, k, recall, qid, qvec)
