"""Near copies among vectors: binary codes, tables of substrings, exact cosines."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .codes import SAMPLE_ROWS, Codes, fit_codes, matrix, unit, usable
from .components import connected_components

CELL_ROWS = 1024
MISSED = 1e-4


def substring_bits(rows: int) -> int:
    """Bits of each table's substrings, so that a bucket holds a few of the rows."""
    return min(30, max(12, math.ceil(math.log2(max(rows, 1) / 8))))


def tables_needed(codes: Codes, sample: np.ndarray, bits: int, cosine: float, seed: int = 3) -> int:
    """How many substrings the codes must have, so that all but ``MISSED`` of the pairs at ``cosine`` share one.

    Measured on pairs made from the sample: each vector with one turned away from
    it by just that angle, in a random direction.
    """
    away = np.random.default_rng(seed).normal(size=sample.shape)
    away -= np.einsum("ij,ij->i", away, sample)[:, None] * sample
    turned = cosine * sample + math.sqrt(1 - cosine ** 2) * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    equal = (codes.bits(sample) == codes.bits(turned)).reshape(len(sample), -1, bits).all(axis=2)
    shared = max(float(equal.mean()), 1e-3)
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-shared))) if shared < 1 else 1


def _classes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((id, vector, n) of one vector for all that are equal, (id, class, n) of every id).

    A class is named by its smallest id; ``n`` is its number of ids. Vectors
    are told apart by two 64-bit hashes, so equal ones never gather in a task.
    Of an id that stands with several vectors, the one with the smaller hashes counts.
    """
    hashed = vectors.withColumn("mark", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    ids = hashed.groupBy("id").agg(F.min("mark").alias("mark"))
    sizes = ids.groupBy("mark").agg(F.min("id").alias("class"), F.count("*").alias("n"))
    members = ids.join(sizes, "mark").select("id", "class", "n", "mark").checkpoint()
    first = members.where("id = class").select("id", "mark", "n")
    return hashed.join(first, ["id", "mark"]).dropDuplicates(["id", "mark"]).select("id", "vector", "n").checkpoint(), members.drop("mark")


def _links(vectors: DataFrame, cosine: float) -> DataFrame:
    """(id, n, root): parts of the link counts and of a spanning forest, for distinct vectors (id, vector, n) with the same number of components.

    Codes come from learned rotations. Pairs are compared within buckets of equal
    substrings, and counted in the first table where they meet, as often as
    the other vector stands. A large bucket is dealt into cells, each pair of
    cells a task of its own; only counts and a spanning forest leave a task.
    """
    bits = substring_bits(vectors.count())
    sample = unit(matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow().column(0)))
    tables = tables_needed(fit_codes(sample, 8 * bits), sample, bits, cosine) if len(sample) else 1
    codes = fit_codes(sample, tables * bits)

    def encode(batches):
        powers = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            values = (codes.bits(matrix(batch.column(1))).reshape(-1, tables, bits) @ powers if len(batch) else np.zeros((0, tables))).astype(np.int32)
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["id", "vector", "n", "codes"])

    kind = vectors.schema["vector"].dataType.simpleString()
    coded = vectors.mapInArrow(encode, f"id long, vector {kind}, n long, codes array<int>").checkpoint()
    placed = coded.select("id", "vector", "n", "codes", F.posexplode("codes").alias("table", "value"))
    sizes = coded.select(F.posexplode("codes").alias("table", "value")).groupBy("table", "value").count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / CELL_ROWS).cast("int")).drop("count")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    cells = (placed.join(sizes, ["table", "value"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("cell", F.struct(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
             .withColumn("deal", F.when(F.col("parts") > 1, F.xxhash64("value", "cell")).otherwise(F.pmod(F.xxhash64("value"), F.lit(max(1, (1 << bits) // 64))))))

    def link(group: pa.Table) -> pa.Table:
        ids, table, value, own_part, times = (group.column(x).to_numpy() for x in ("id", "table", "value", "own", "n"))
        low, high = (group.column("cell").combine_chunks().field(i).to_numpy() for i in (0, 1))
        vector, code = unit(matrix(group.column("vector"))), matrix(group.column("codes"))
        order = np.lexsort((high, low, value))
        changes = np.flatnonzero(np.any([np.diff(x[order]) != 0 for x in (value, low, high)], axis=0)) + 1
        counts, component = np.zeros(len(ids), np.int64), ids.copy()
        for rows_of in np.split(order, changes):
            if len(rows_of) < 2:
                continue
            a, b = np.nonzero(np.triu(vector[rows_of] @ vector[rows_of].T >= cosine, 1))
            a, b = rows_of[a], rows_of[b]
            new = ~(code[a, :table[0]] == code[b, :table[0]]).any(axis=1) & ((own_part[a] != own_part[b]) | (low[a] == high[a]))
            a, b = a[new], b[new]
            np.add.at(counts, a, times[b])
            np.add.at(counts, b, times[a])
            while len(a):
                before = component[rows_of]
                smaller = np.minimum(component[a], component[b])
                np.minimum.at(component, a, smaller)
                np.minimum.at(component, b, smaller)
                if (before == component[rows_of]).all():
                    break
        linked = counts > 0
        return pa.table({"id": ids[linked], "n": counts[linked], "root": component[linked]})

    return cells.groupBy("table", "deal").applyInArrow(link, "id long, n long, root long").checkpoint()


def near_vectors(rows: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Vectors are linked if their cosine, in double precision, is at least
    ``cosine``; equal ones are compared with others once for all. Vectors that
    can't be compared (null, zero, non-finite) link with nothing, nor do vectors
    with different numbers of components. Rows that repeat an id are the same
    vector: it counts once as a partner, and each of its rows gets the same
    result. Rows without an id are left out.
    """
    work_dir(rows.sparkSession)
    # Single precision travels as such; tasks compute in double precision.
    kind = rows.schema[vector_column].dataType
    found = [_classes(vectors.withColumn("vector", F.col("vector").cast(kind))) for vectors in usable(rows, id_column, vector_column)]
    members = reduce(DataFrame.unionByName, [m for _, m in found])
    linked = reduce(DataFrame.unionByName, [_links(vectors, cosine) for vectors, _ in found])
    components = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_class = linked.groupBy(F.col("id").alias("class")).agg(F.sum("n").alias("others")).join(components.withColumnRenamed("node", "class"), "class", "full")
    of_member = members.join(of_class, "class", "left").select("id", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component"))
    return (rows.select(F.col(id_column).cast("long").alias("id")).where("id is not null").join(of_member, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))
