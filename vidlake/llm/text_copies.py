"""Near copies among texts: fast similarity sketches, banding, exact verification.

A text is the set of its word shingles. Texts with equal sets form a class at
once. One text of each class is sketched and banded; texts that share a band
are candidates, and a link counts only if the full sets confirm it. Links are
joined into components, named by the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .components import connected_components
from .hashing import WHITE_SPACE, Words, mix
from .worker import kept, text_blocks

COORDINATES, ROWS_PER_BAND = 180, 6
CELL_ROWS = 128
_VALUE_BITS, _ROUND_BITS = 47, 9
_SETS = "id long, n_shingles long, high long, low long, bands array<long>"


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The set of ``width``-word shingles of each text, as sorted 64-bit hashes.

    Words are runs without white space, A-Z in lower case. A text of fewer
    words is one shingle, a text without words has none.
    """
    factors = mix(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    for _, data, bounds in text_blocks(column):
        words = Words(data, bounds, WHITE_SPACE)
        hashes = words.hashes()
        joined = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            joined += hashes[k:k + len(joined)] * factors[k]
        joined = mix(joined)
        for first, last in zip(words.first_of_text[:-1], words.first_of_text[1:]):
            if last - first >= width:
                yield np.unique(joined[first:last - width + 1])
            elif last > first:
                yield mix((hashes[first:last] * factors[:last - first]).sum(keepdims=True) + np.uint64(last - first))
            else:
                yield joined[:0]


def sketch(items: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Fast similarity sketch of a set that isn't empty: equal coordinates estimate the Jaccard similarity.

    In each round every item falls into one hashed bin; a bin keeps the
    smallest value of the first round that reaches it. From round
    ``coordinates`` on, all items fall into one given bin a round, so after
    twice as many rounds every bin is full. Large sets need only a few rounds.
    """
    seeds = kept(("sketch seeds", coordinates), lambda: mix(np.arange(2 * coordinates, dtype=np.uint64) + np.uint64(1 << 40)))
    out = np.zeros(coordinates, np.uint64)
    empty = np.ones(coordinates, bool)
    done = 0
    while done < 2 * coordinates and empty.any():
        rounds = np.arange(done, min(2 * coordinates, done + 1 + 1024 // len(items)), dtype=np.uint64)
        drawn = mix(items[None, :] ^ seeds[rounds][:, None])
        bins = np.where(rounds[:, None] < coordinates, (drawn & np.uint64(0x1FFFF)) % np.uint64(coordinates), (rounds[:, None] - np.uint64(coordinates)))
        keys = np.sort((bins << np.uint64(_VALUE_BITS + _ROUND_BITS) | rounds[:, None] << np.uint64(_VALUE_BITS) | drawn >> np.uint64(17)).ravel())
        reached = (keys >> np.uint64(_VALUE_BITS + _ROUND_BITS)).astype(np.int64)
        firsts = np.flatnonzero(np.concatenate(([True], reached[1:] != reached[:-1])))
        firsts = firsts[empty[reached[firsts]]]
        out[reached[firsts]] = keys[firsts]
        empty[reached[firsts]] = False
        done += len(rounds)
    return out


def _bands(items: np.ndarray) -> np.ndarray:
    """One hash per band of the set's sketch."""
    values = sketch(items).reshape(-1, ROWS_PER_BAND)
    return mix((values * (mix(np.arange(ROWS_PER_BAND, dtype=np.uint64)) | np.uint64(1))).sum(axis=1) + np.arange(len(values), dtype=np.uint64))


def _sketched(texts: DataFrame, width: int) -> DataFrame:
    """Per text: size and 128-bit fingerprint of its shingle set, and its band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, bands = [], [], [], []
            for items in shingle_sets(batch.column(1), width):
                sizes.append(len(items))
                high.append(mix(items).sum(dtype=np.uint64))
                low.append(np.bitwise_xor.reduce(mix(items + np.uint64(1))))
                bands.append(_bands(items) if len(items) else items)
            ends = np.concatenate(([0], np.cumsum([len(x) for x in bands]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([*bands, np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (high, low)), lists],
                ["id", "n_shingles", "high", "low", "bands"])

    return texts.mapInArrow(run, _SETS)


def _confirmed(pairs: DataFrame, needed: DataFrame, width: int, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``similarity`` per cent alike."""
    sides = (pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [
                _alike(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), similarity)
                for x, y in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return sides.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _links_across(in_band: DataFrame, found: DataFrame, needed: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links (a, b) between texts that share a band but not yet a component.

    In each band with several components, every text outside the largest one
    meets all others. The two sides are dealt into cells of about
    ``CELL_ROWS`` texts a side, so a band of any size is many small tasks;
    only confirmed links leave them, one for each text and component.
    """
    placed = in_band.join(found.withColumnRenamed("node", "id"), "id", "left").select("band", "hash", "id", F.coalesce("component", "id").alias("component"))
    open_bands = (placed.groupBy("band", "hash", "component").agg(F.count("*").alias("n"))
                  .groupBy("band", "hash").agg(F.sum("n").alias("n"), F.count("*").alias("components"), F.max(F.struct("n", "component")).alias("home"))
                  .where("components > 1 and n > 2")
                  .select("band", "hash", F.col("home.component").alias("home"), F.ceil(F.col("n") / CELL_ROWS).alias("columns"), F.ceil((F.col("n") - F.col("home.n")) / CELL_ROWS).alias("lines")))
    # Stored, as the cells take these few rows twice and would compute the joins before them again.
    rows = placed.join(open_bands, ["band", "hash"]).checkpoint()
    deal = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    of_cell = ["band", "hash", "line", "column"]
    cells = (rows.withColumn("column", deal("columns")).withColumn("line", every("lines")).withColumn("stray", F.lit(False))
             .unionByName(rows.where("component <> home").withColumn("line", deal("lines")).withColumn("column", every("columns")).withColumn("stray", F.lit(True)))
             .select(*of_cell, "id", "component", "stray").join(needed, "id"))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids, components, stray = (cell.column(x).to_numpy() for x in ("id", "component", "stray"))
        sets = [x for chunk in cell.column("text").chunks for x in shingle_sets(chunk, width)]
        others = np.flatnonzero(~stray)
        sizes = np.array([len(sets[i]) for i in others], np.int64)
        items = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in others)])
        order = np.argsort(items)
        items, owners = items[order], np.repeat(np.arange(len(others)), sizes)[order]
        links = []
        for i in np.flatnonzero(stray):
            first, last = (np.searchsorted(items, sets[i], side) for side in ("left", "right"))
            reached = np.repeat(first - np.concatenate(([0], np.cumsum(last - first)[:-1])), last - first) + np.arange((last - first).sum())
            common = np.bincount(owners[reached], minlength=len(others))
            linked = others[_alike(common, sizes, len(sets[i]), similarity) & (components[others] != components[i])]
            links += [(ids[i], ids[linked[k]]) for k in np.unique(components[linked], return_index=True)[1]]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return cells.groupBy(*of_cell).applyInArrow(compare, "a long, b long")


def _alike(common: int | np.ndarray, a: int | np.ndarray, b: int, similarity: int) -> bool | np.ndarray:
    """Whether ``common`` items make sets of ``a`` and ``b`` items ``similarity`` per cent alike."""
    return 100 * common >= similarity * (a + b - common)


def near_copies(docs: DataFrame, id_column: str | Column = "doc_id", text_column: str | Column = "text", width: int = 5, similarity: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two texts are linked if 100 * intersection >= ``similarity`` * union holds
    for their sets of ``width``-word shingles. ``component_id`` is the
    smallest id that can be reached by links and ``kept`` marks its row. Null,
    empty and blank texts have no shingles and are linked with nothing. Ids
    are integers that don't repeat; rows with a null id are left out, as no
    row can be named by it.

    Texts that share a band are compared with one of them, drawn anew for each
    band. What these links leave outside a band's largest component is then
    compared with the rest of the band. So a large group of copies costs a few
    comparisons a text, and no link between texts that share a band is lost.
    """
    work_dir(docs.sparkSession)
    texts = docs.select((F.col(id_column) if isinstance(id_column, str) else id_column).cast("long").alias("id"),
                        (F.col(text_column) if isinstance(text_column, str) else text_column).alias("text")).where("id is not null")
    sets = _sketched(texts, width).checkpoint()
    of_set = ["high", "low", "n_shingles"]
    classes = sets.where("n_shingles > 0").groupBy(*of_set).agg(F.min("id").alias("class_id"))
    members = sets.select("id", *of_set).join(classes, of_set, "left").select("id", "n_shingles", F.coalesce("class_id", "id").alias("class_id")).checkpoint()
    banded = (sets.join(members.where("id = class_id"), "id", "left_semi")
              .select("id", "n_shingles", F.posexplode("bands").alias("band", "hash")))
    drawn = F.min(F.struct(F.xxhash64("id", "band").alias("draw"), F.col("id").alias("b"), F.col("n_shingles").alias("n_b")))
    shared = banded.groupBy("band", "hash").agg(drawn.alias("head"), F.count("*").alias("n")).where("n > 1")
    in_band = banded.join(shared.select("band", "hash", "head.b", "head.n_b"), ["band", "hash"]).checkpoint()
    needed = texts.join(in_band.select("id").distinct(), "id", "left_semi").checkpoint()
    pairs = in_band.where((F.col("id") != F.col("b")) & (100 * F.least("n_shingles", "n_b") >= similarity * F.greatest("n_shingles", "n_b")))
    links = _confirmed(pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct(), needed, width, similarity).checkpoint()
    found = connected_components(links)
    across = _links_across(in_band, found, needed, width, similarity).checkpoint()
    if across.limit(1).count():
        found = connected_components(links.unionByName(across))
    return (members.join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))
