"""How document filters overlap, whatever order they run in.

Each document's failures are one bit mask. Counting documents by mask is all
that the figures of every order of the filters need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path
from .worker import text_lists

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, REPEATED = (1 << i for i in range(5))
_CAPITALS = bytes(range(0x41, 0x5B))
_SYMBOLS = b"#$%&*|"
# Counters per text, and the most counters: a bit of each reaches every task, 128 MB at most.
CELLS_PER_TEXT, MOST_CELLS = 16, 1 << 30
_BITMAP = 1 << 15  # bits in one of Spark's bitmaps


def failures(text: str) -> int:
    """The filters that a text fails by itself: too few words, few distinct ones, many capitals, or symbols."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    return (SHORT * (len(words) < 200) | REPETITIVE * (100 * len(set(words)) < 50 * len(words))
            | SHOUTING * (100 * (len(data) - len(data.translate(None, _CAPITALS))) > 3 * len(text)) | SYMBOLS * (len(data) != len(data.translate(None, _SYMBOLS))))


def _cells(text_hash: Column, cells: int) -> list[Column]:
    """The two counters of a text."""
    return [F.pmod(text_hash, F.lit(cells)), F.pmod(F.xxhash64(text_hash), F.lit(cells))]


def crowded_cells(hashes: DataFrame, cells: int) -> np.ndarray:
    """One bit for each counter of a counting Bloom filter that two or more texts have raised.

    Every task counts its own texts, the sketches are merged by adding their
    counters, and bits of the merged one reach the driver. A text with a counter
    that only it has raised is certainly unique.
    """
    raised = hashes.select(F.explode(F.array_distinct(F.array(*_cells(F.col("hash"), cells)))).alias("cell"))
    crowded = raised.groupBy("cell").count().where("count > 1")
    bitmaps = crowded.groupBy(F.shiftright("cell", 15).alias("block")).agg(F.bitmap_construct_agg(F.col("cell").bitwiseAND(_BITMAP - 1)).alias("bits"))
    merged = np.zeros((cells // _BITMAP, _BITMAP // 8), np.uint8)
    for row in bitmaps.collect():
        merged[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return merged.reshape(-1)


def mark(docs: DataFrame, part_column: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, part, hash, mask, text) per row: failures of the text alone; ``text`` only where it may stand more than once."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    hashed = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), text.alias("text"))
    cells = min(MOST_CELLS, 1 << max(16, (CELLS_PER_TEXT * docs.count() - 1).bit_length()))
    shipped = docs.sparkSession.sparkContext.broadcast(crowded_cells(hashed.select("hash"), cells))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowded = shipped.value
        for batch in batches:
            at = [batch.column(name).to_numpy() for name in ("first", "second")]
            possible = np.logical_and(*(crowded[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 for cell in at)).astype(bool)
            masks = [failures(text) for _, texts in text_lists(batch.column("text")) for text in texts]
            repeated = pc.if_else(pa.array(possible), batch.column("text"), pa.scalar(None, batch.column("text").type))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), batch.column("hash"), pa.array(masks, pa.int32()), repeated], ["id", "part", "hash", "mask", "text"])

    first, second = _cells(F.col("hash"), cells)
    return hashed.withColumns({"first": first, "second": second}).mapInArrow(run, "id long, part string, hash long, mask int, text string")


def _steps() -> list[tuple[int, str, int, int, int, int, int, int]]:
    """For every mask, order and step: whether such documents are kept, removed, redundant or fail this filter only, and their share in the filter's removals over all orders."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    rows = []
    for mask in range(1 << len(FILTERS)):
        fails = {f for i, f in enumerate(FILTERS) if mask >> i & 1}
        for order in orders:
            for step, f in enumerate(order, 1):
                before = bool(fails & set(order[:step - 1]))
                rows.append((mask, order, step, not before and f not in fails, not before and f in fails, before and f in fails, fails == {f}, len(orders) // len(fails) if f in fails else 0))
    return [tuple(int(x) if isinstance(x, bool) else x for x in row) for row in rows]


def audit_filters(docs: DataFrame, labels: DataFrame, part_column: str = "lang", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What five filters remove in each of their 120 orders, per value of ``part_column``.

    A document fails A with under 200 words, B if under half of its words are
    distinct, C if over 3 per cent of its characters are capitals A-Z, D if it
    holds any of ``#$%&*|``, and E if a document with a smaller id, of any part and
    whether removed or not, has the same text. One row per part, filter_order and
    step (1 to 5; its filter is that letter of the order), with numbers of
    documents: kept after the step; removed by it; redundant (failing it, removed
    earlier); unique_fails (failing no other filter); good_lost and toxic_lost
    (removed here though labelled of good quality, or labelled toxic); and
    shapley, the filter's removals summed over all orders.

    Null texts are empty, null parts ''. A repeated id with one text is no copy
    of itself; a null id is no copy and has none. A repeated label counts once,
    as the greatest. A text is compared with others only if counters of
    a counting Bloom filter leave it possible that it stands twice; copies
    are joined within each task before texts are shuffled.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "filter-marks")
    mark(docs, part_column, id_column, text_column).write.parquet(path)
    marked = spark.read.parquet(path)
    first = (marked.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("id").alias("id"))
             .select("id", F.xxhash64("text").alias("hash"), F.lit(True).alias("first")).distinct())
    labelled = labels.groupBy(F.col(id_column).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    copy = F.col("text_repeats") & F.col("first").isNull() & F.col("id").isNotNull()
    masks = (marked.select("id", "part", "hash", "mask", F.col("text").isNotNull().alias("text_repeats"))
             .join(first, ["id", "hash"], "left").join(labelled, "id", "left")
             .groupBy("part", (F.col("mask") + F.when(copy, REPEATED).otherwise(0)).alias("mask"))
             .agg(F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("bad")))
    steps = spark.createDataFrame(_steps(), "mask int, filter_order string, step int, kept int, removed int, redundant int, only int, share int")
    total = lambda count, factor: F.sum(F.col(count) * F.col(factor)).cast("long")
    return (masks.join(F.broadcast(steps), "mask").groupBy("part", "filter_order", "step")
            .agg(total("n", "kept").alias("kept"), total("n", "removed").alias("removed"), total("n", "redundant").alias("redundant"), total("n", "only").alias("unique_fails"),
                 total("good", "removed").alias("good_lost"), total("bad", "removed").alias("toxic_lost"), total("n", "share").alias("shapley")))
