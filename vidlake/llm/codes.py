"""Binary codes of vectors by iterative quantisation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def usable(rows: DataFrame, id_column: str, vector_column: str) -> list[DataFrame]:
    """(id, vector) of the vectors that can be compared, in double precision: a table for each number of components, one at least.

    Null, empty and zero vectors and those with a null or non-finite component
    are left out, as are null ids.
    """
    x = F.col("vector")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(x, lambda c: c != 0)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & F.coalesce(fine, F.lit(False)))
    sizes = sorted(r["n"] for r in rows.select(F.size(x).alias("n")).distinct().collect())
    return [rows.where(F.size(x) == n) for n in sizes or [0]]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


@dataclass
class Codes:
    """Hyperplanes through the origin whose sides are the bits of a vector's code."""

    planes: np.ndarray

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.planes > 0


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def fit_codes(sample: np.ndarray, bits: int, rounds: int = 20, seed: int = 11) -> Codes:
    """Codes of ``bits`` bits from rotations learned on a sample of vectors.

    The sample is turned to its principal axes, but not centred, as angles from
    the origin matter. From a random start, each rotation is fitted in
    ``rounds`` steps so that the turned vectors lie close to the corners of a
    cube. One rotation gives as many bits as a vector has components; longer
    codes take several.
    """
    axes = np.linalg.svd(sample.T @ sample)[0] if len(sample) else np.eye(1)
    turned, rng, planes = sample @ axes, np.random.default_rng(seed), []
    while sum(p.shape[1] for p in planes) < bits:
        rotation = np.linalg.qr(rng.normal(size=axes.shape))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(turned.T @ np.where(turned @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        planes.append(axes @ rotation)
    return Codes(np.concatenate(planes, axis=1)[:, :bits])


def learn_codes(vectors: DataFrame, bits: int, rows: int = SAMPLE_ROWS) -> Codes:
    """``fit_codes`` on at most ``rows`` rows of (id, vector), those with the smallest hashes of their ids."""
    table = vectors.orderBy(F.xxhash64("id"), "id").limit(rows).select("vector").toArrow()
    return fit_codes(matrix(table.column(0)), bits)
