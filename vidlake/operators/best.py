"""The best hits per query: among rows of a table, and among all that one task has scored."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGITS = 6  # scores are compared after rounding


def top_k(df: DataFrame, group: str | Sequence[str], k: int, score: str = "score", tiebreak: str = "id",
          rank: str = "rank") -> DataFrame:
    """The ``k`` best rows per group: score rounded to 6 decimals descending, ties by ``tiebreak``."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.round(F.col(score), DIGITS).desc(), F.col(tiebreak).asc())
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


class Best:
    """The best ``k`` hits per query among all that were added: score rounded, then id.

    ``carry`` names further columns of a hit. ``least`` has the score below
    which a query's hits can't be among its best any more.
    """

    def __init__(self, k: int, queries: int, carry: Sequence[str] = ()):
        self.k, self.limit, self.size, self.parts = k, max(4 * k * queries, 1 << 16), 0, []
        self.names, self.least = ["query", "id", "score", *carry], np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray, *carried: np.ndarray) -> None:
        self.parts.append((query, ids, scores, *carried))
        self.size += len(query)
        if self.size > self.limit:
            self.reduce()

    def reduce(self) -> pd.DataFrame:
        none = [np.zeros(0, int), np.zeros(0, object), np.zeros(0), *[np.zeros(0, object)] * (len(self.names) - 3)]
        columns = [np.concatenate(c) for c in zip(*self.parts)] if self.parts else none
        query, ids, scores = columns[:3]
        order = np.lexsort((pd.factorize(ids, sort=True)[0], -np.round(scores, DIGITS), query))
        place = np.arange(len(query)) - np.searchsorted(query[order], query[order])
        columns = [c[order[place < self.k]] for c in columns]
        last = order[place == self.k - 1]
        self.least[query[last]] = scores[last] - 10.0 ** -DIGITS
        self.parts, self.size = [tuple(columns)], len(columns[0])
        return pd.DataFrame(dict(zip(self.names, columns)))
