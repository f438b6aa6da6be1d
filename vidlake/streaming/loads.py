"""Loads fed as streams: videos, comments and channel upserts.

Each stream reads a feed folder of Parquet files with Structured Streaming and
cuts it into micro-batches. A batch checks its rows and stores them, rejects
with their reason, in a folder of its own. The table is what the batch load's
rule picks per key from the rows of all folders, so neither the split into
batches nor their order matters.

A batch is written under another name and renamed when it is complete. After
a stop at any point it is there whole or not at all, and a batch that the
stream repeats is not stored again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..sources import fs

BATCH, MERGED = "batch=", "merged="


@dataclass
class StreamRun:
    """Where a stream keeps its checked rows and its checkpoint."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _folders(spark: SparkSession, run: StreamRun) -> tuple[int, list[str]]:
    """The last stored batch (-1 without one), and the folders to read: the newest merged one and the batches after it."""
    names = fs.list_names(spark, run.rows)
    merged = max((n for n in names if n.startswith(MERGED)), default=f"{MERGED}-1")
    upto = int(merged.removeprefix(MERGED))
    later = [n for n in names if n.startswith(BATCH) and int(n.removeprefix(BATCH)) > upto]
    last = int(later[-1].removeprefix(BATCH)) if later else upto
    return last, [f"{run.rows}/{n}" for n in [*([merged] if upto >= 0 else []), *later]]


def _store(rows: DataFrame, run: StreamRun, name: str) -> None:
    unfinished = f"{run.root}/unfinished/{uuid.uuid4().hex}"
    rows.write.parquet(unfinished)
    fs.rename(rows.sparkSession, unfinished, f"{run.rows}/{name}")


def merge_batches(spark: SparkSession, run: StreamRun) -> None:
    """Rewrite the small files of all batches as fewer large ones, while the stream is stopped.

    The folders of merged batches are not read any more and may be removed.
    """
    last, folders = _folders(spark, run)
    if len(folders) > 1:
        _store(spark.read.parquet(*folders), run, f"{MERGED}{last:012d}")


def _stream(spark: SparkSession, source_path: str, run: StreamRun, check: Callable[[DataFrame], DataFrame],
            max_files_per_trigger: int) -> DataFrame:
    """Run the stream over the files that have arrived; returns the checked rows of all batches."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, source_path):
        stream = reader.parquet(source_path)
    else:
        # A single Parquet file: stream its folder, restricted to that file's name.
        parent, name = source_path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(parent)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > _folders(spark, run)[0]:
            _store(check(batch), run, f"{BATCH}{batch_id:012d}")

    (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", run.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    empty = check(spark.createDataFrame([], schema))
    folders = _folders(spark, run)[1]
    return spark.read.schema(empty.schema).parquet(*folders) if folders else empty


def rejects(spark: SparkSession, run: StreamRun, entity: str) -> DataFrame:
    """(entity, id, reason) of every row that the stream has rejected; it must have run once."""
    rows = spark.read.parquet(*_folders(spark, run)[1])
    return rows.filter(F.col("reason") != ingest.FILTERED).select(F.lit(entity).alias("entity"), "id", "reason")


def _named(parents: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The ids of ``parents`` that ``column`` of a batch names.

    The batch's ids, the parents and the batch itself are joined by shuffles:
    none of them passes through the driver, however large a batch is and
    however many batches there are. The result gives up its partitioning, so
    that the join with the batch shuffles both sides and may split the rows
    of a parent that most of them name.
    """
    named = rows.select(F.col(column).alias("id")).distinct()
    partitions = max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return parents.select("id").join(named.hint("merge"), "id", "left_semi").coalesce(partitions).hint("merge")


def video_stream(spark: SparkSession, source_path: str, channels: DataFrame, summaries: DataFrame, run: StreamRun,
                 allowed=ingest.ALLOWED_CATEGORIES, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream landed video items into the video table, first write wins; returns the final table.

    Items of other categories are stored too: a video's topic may come from the title of any of its items.
    """
    def check(batch: DataFrame) -> DataFrame:
        others = ingest.video_items(ingest.filtered_video_items(batch, allowed))
        known = _named(channels, ingest.video_items(batch), "id_channel")
        return ingest.video_rows(batch, known, allowed).unionByName(others.withColumn("reason", F.lit(ingest.FILTERED)))

    rows = _stream(spark, source_path, run, check, max_files_per_trigger)
    return ingest.keep_videos(rows, ingest.topics_of_items(rows, summaries))


def comment_stream(spark: SparkSession, source_path: str, videos: DataFrame, run: StreamRun,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the comment export into the comment table, first write wins; returns the final table."""
    def check(batch: DataFrame) -> DataFrame:
        return ingest.comment_rows(batch, _named(videos, batch, "id_video"))

    return ingest.keep_comments(_stream(spark, source_path, run, check, max_files_per_trigger))


def channel_stream(spark: SparkSession, source_path: str, run: StreamRun, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the channel feed as upserts, last write wins; returns the final table."""
    return ingest.keep_channels(_stream(spark, source_path, run, ingest.channel_rows, max_files_per_trigger))
