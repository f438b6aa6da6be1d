"""The whole load, from raw feeds to tables, vectors, search documents and triples.

Targets are written in dependency order; each child reads its parents from
their written tables, never from a re-computed plan, so lineage stays short
and a failed run resumes from the first target without a done marker. A
target is rewritten whole (never appended), so a rerun over the same feeds
gives the same tables and counts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..operators import documents, graph, ingest, vectors
from ..sources import fs
from ..sources.tables import read_table

TARGETS = ("category", "channel", "video", "comment", "video_documents", "comment_documents", "channel_documents",
           "triples")


def refresh_all(spark: SparkSession, folder: str, out_root: str, resume: bool = True) -> DataFrame:
    """Run every load into ``out_root``; returns ``(target, rows)`` per target.

    A target is done for the feed files it was built from: after a stop the
    rest is built, and after a change of any feed everything.
    """
    out_root = out_root.rstrip("/")

    def feed(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{out_root}/{name}")

    def videos() -> DataFrame:
        topics = ingest.video_topics(feed("video_api"), feed("video_summaries"))
        return ingest.load_videos(feed("video_api"), topics, table("channel"))

    steps = {
        "category": lambda: ingest.load_categories(feed("category_feed")),
        "channel": lambda: ingest.load_channels(feed("channel_feed")),
        "video": videos,
        "comment": lambda: ingest.load_comments(feed("comment_feed"), table("video")),
        "video_documents": lambda: documents.video_documents(
            table("video"), vectors.attach_video_vectors(table("video"), feed("video_vectors"))),
        "comment_documents": lambda: documents.comment_documents(
            table("comment"), vectors.attach_comment_vectors(table("comment"), feed("comment_vectors"))),
        "channel_documents": lambda: documents.channel_documents(table("channel")),
        "triples": lambda: graph.build_triples(table("channel"), table("category"), table("video"), table("comment")),
    }
    feeds = hashlib.sha256(repr(fs.fingerprint(spark, folder)).encode()).hexdigest()
    for name in TARGETS:
        done = f"{out_root}/_done/{name}"
        if resume and fs.read_marker(spark, done) == feeds:
            continue
        steps[name]().write.mode("overwrite").parquet(f"{out_root}/{name}")
        fs.write_marker(spark, done, feeds)
    write_load_report(spark, folder, out_root)
    counts = [(name, table(name).count()) for name in TARGETS]
    return spark.createDataFrame(counts, "target string, rows bigint")


def write_load_report(spark: SparkSession, folder: str, out_root: str) -> None:
    """The per-entity load report of the same feeds, next to the targets."""
    tables = ingest.LoadedTables(
        categories=spark.read.parquet(f"{out_root}/category"), channels=spark.read.parquet(f"{out_root}/channel"),
        topics=None, videos=spark.read.parquet(f"{out_root}/video"),
        comments=spark.read.parquet(f"{out_root}/comment"),
        feeds={n: read_table(spark, folder, n) for n in
               ("category_feed", "channel_feed", "video_api", "video_summaries", "comment_feed")})
    ingest.load_report(tables).write.mode("overwrite").parquet(f"{out_root}/load_report")
