"""Loads into existing tables: upsert or insert-if-new, with quarantine and counts.

Each entity's batch winners come from the load rules of ``ingest``; they are
then merged into a versioned table under ``root/<entity>``: categories and
channels by upsert (the row fetched last stays, whichever feed came first), videos and
comments by insert-if-new (the stored row stays). Rejected input rows are
written to ``root/rejects/<entity>/batch=<n>``. Loading the same feeds again
changes no table and reports no insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import documents, ingest
from ..sources.tables import read_table


def _store(spark: SparkSession, root: str, entity: str) -> documents.DocumentStore:
    return documents.DocumentStore(spark, f"{root.rstrip('/')}/{entity}")


def _count_updates(store: documents.DocumentStore, rows: DataFrame) -> tuple[int, int]:
    stored = store.read()
    if stored is None:
        return rows.count(), 0
    flagged = rows.select(store.key, "fetched_at").join(stored.select(store.key, F.col("fetched_at").alias("__s")), store.key, "left")
    c = flagged.agg(F.count_if(F.col("__s").isNull()).alias("i"), F.count_if(F.col("fetched_at") >= F.col("__s")).alias("u")).first()
    return int(c["i"]), int(c["u"])


def load_into(spark: SparkSession, folder: str, root: str, batch: int) -> DataFrame:
    """Load the feeds of ``folder`` into the tables under ``root``; one count row per entity."""
    def feed(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    counts = []
    rejects_root = f"{root.rstrip('/')}/rejects"

    categories = ingest.load_categories(feed("category_feed"), fetch_time=True)
    store = _store(spark, root, "category")
    inserted, updated = _count_updates(store, categories)
    store.publish(categories, order=["fetched_at", "title"])
    counts.append(("category", inserted, updated, 0, 0))

    channels = ingest.load_channels(feed("channel_feed"), fetch_time=True)
    store = _store(spark, root, "channel")
    inserted, updated = _count_updates(store, channels)
    store.publish(channels, order=["fetched_at", "subscriber_count", "name"])
    rejected = ingest.channel_rejects(feed("channel_feed"))
    rejected.write.mode("overwrite").parquet(f"{rejects_root}/channel/batch={batch}")
    counts.append(("channel", inserted, updated, 0, rejected.count()))

    channel_table = _store(spark, root, "channel").read()
    topics = ingest.video_topics(feed("video_api"), feed("video_summaries"))
    videos = ingest.load_videos(feed("video_api"), topics, channel_table)
    report = documents.insert_new(_store(spark, root, "video"), videos)
    rejected = ingest.video_rejects(feed("video_api"), channel_table)
    rejected.write.mode("overwrite").parquet(f"{rejects_root}/video/batch={batch}")
    counts.append(("video", report.inserted, 0, report.duplicates, rejected.count()))

    video_table = _store(spark, root, "video").read()
    comments = ingest.load_comments(feed("comment_feed"), video_table)
    report = documents.insert_new(_store(spark, root, "comment"), comments)
    rejected = ingest.comment_rejects(feed("comment_feed"), video_table)
    rejected.write.mode("overwrite").parquet(f"{rejects_root}/comment/batch={batch}")
    counts.append(("comment", report.inserted, 0, report.duplicates, rejected.count()))

    return spark.createDataFrame(counts, "entity string, inserted bigint, updated bigint, duplicates bigint, "
                                         "rejected bigint")
