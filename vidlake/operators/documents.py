"""Search documents of videos, comments and channels, and a store that replaces them by id.

A document is the search projection of a loaded row: null strings become
'', null numbers 0, instants and dates ISO text, vectors copied as they are.

The store keeps whole documents in one folder and those changed since in
another, so a small change leaves the files of all other documents as they
are. A small marker file names both folders and moves last: a failed publish
leaves the previous version intact, and a repeated one the same documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..sources import fs
from .merge import pick_per_key

VIDEO_STRINGS = ("title_raw", "title_processed", "description", "language", "thumbnails", "topic", "id_channel",
                 "id_category")
VIDEO_NUMBERS = ("duration", "view_count", "like_count", "comment_count")
VIDEO_DOCUMENT_COLUMNS = ["id", "title_raw", "title_processed", "description", "published_at", "language", "duration",
                          "view_count", "like_count", "comment_count", "thumbnails", "topic", "id_channel", "id_category",
                          "title_embedding", "description_embedding", "topic_embedding"]


def _s(c: str):
    return F.coalesce(F.col(c), F.lit("")).alias(c)


def _n(c: str, t: str = "bigint"):
    return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)


def video_documents(videos: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """One document per loaded video with its attached vectors, which are columns of ``videos`` already if not given."""
    v = videos if vectors is None else videos.join(vectors, "id", "left")
    cols = {c: _s(c) for c in VIDEO_STRINGS}
    cols.update({c: _n(c) for c in VIDEO_NUMBERS})
    cols["id"] = F.col("id")
    cols["published_at"] = F.coalesce(F.date_format("published_at", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("")).alias(
        "published_at")
    for c in ("title_embedding", "description_embedding", "topic_embedding"):
        cols[c] = F.col(c)
    return v.select(*[cols[c] for c in VIDEO_DOCUMENT_COLUMNS])


def comment_documents(comments: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """One document per loaded comment with its attached vector, a column of ``comments`` already if not given."""
    c = comments if vectors is None else comments.join(vectors, "id", "left")
    return c.select(
        "id", _s("text"),
        F.coalesce(F.date_format("published_at", "yyyy-MM-dd"), F.lit("")).alias("published_at"),
        _n("like_count"), _n("sentiment_score", "int"), _s("id_video"), "comment_embedding")


def channel_documents(channels: DataFrame) -> DataFrame:
    """One document per loaded channel."""
    return channels.select("id", _s("name"), _s("language"), _s("description"), _n("subscriber_count"), _s("banner"),
                           _s("category_link"))


@dataclass
class PublishReport:
    written: int
    failed: int
    total: int
    version: str


class DocumentStore:
    """Documents under ``root``, one per ``key``.

    ``version=<n>`` holds whole documents, ``changes=<n>`` every document stored
    or deleted since. When the changes outgrow ``SHARE`` of the whole, both are
    written together as the next whole.
    """

    MARKER = "_CURRENT"
    SHARE = 0.1

    def __init__(self, spark: SparkSession, root: str, key: str = "id"):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key

    def current_version(self) -> str | None:
        """The folders that make up the current documents, separated by a blank."""
        text = fs.read_marker(self.spark, f"{self.root}/{self.MARKER}")
        return text.strip() if text else None

    def next_number(self) -> int:
        """One more than the number of the folder written last."""
        current = self.current_version()
        return int(current.rpartition("=")[2]) + 1 if current else 1

    def _folders(self, version: str | None) -> list[DataFrame]:
        return [self.spark.read.parquet(f"{self.root}/{name}") for name in (version or "").split()]

    def _joined(self, version: str | None) -> DataFrame | None:
        folders = self._folders(version)
        if len(folders) < 2:
            return folders[0] if folders else None
        whole, changes = folders
        return (whole.join(changes.select(self.key), self.key, "left_anti")
                .unionByName(changes.where(~F.col("_deleted")).drop("_deleted")).select(*whole.columns))

    def read(self) -> DataFrame | None:
        return self._joined(self.current_version())

    def change(self, documents: DataFrame, deleted: DataFrame | None = None) -> str:
        """Store ``documents`` (one per key) in place of those with the same keys, and drop those whose keys are in ``deleted``."""
        current, number = self.current_version(), self.next_number()
        version, folders = f"version={number:06d}", self._folders(current)
        if not folders:
            documents.write.mode("errorifexists").parquet(f"{self.root}/{version}")
        else:
            touched = documents.withColumn("_deleted", F.lit(False))
            if deleted is not None:
                touched = touched.unionByName(deleted.select(self.key, F.lit(True).alias("_deleted")), allowMissingColumns=True)
            if len(folders) == 2:
                touched = touched.unionByName(folders[1].join(touched.select(self.key), self.key, "left_anti"))
            changes = f"changes={number:06d}"
            touched.write.mode("errorifexists").parquet(f"{self.root}/{changes}")
            joined = f"{current.split()[0]} {changes}"
            if self.spark.read.parquet(f"{self.root}/{changes}").count() > self.SHARE * folders[0].count():
                self._joined(joined).write.mode("errorifexists").parquet(f"{self.root}/{version}")
            else:
                version = joined
        fs.write_marker(self.spark, f"{self.root}/{self.MARKER}", version)
        return version

    def publish(self, docs: DataFrame, order: Sequence[str] = ()) -> PublishReport:
        """Replace documents by id; create the store when it is absent.

        With ``order``, the greater row by these columns stays, stored or new,
        so an older batch that comes late changes nothing.

        Documents without an id cannot be addressed and count as failed.
        Within one publish the last document per id is not defined by order,
        so callers pass one document per id (the builders above do).
        """
        # Written and failed counts are observed while the documents are written, in the same pass.
        obs = Observation(f"publish-{self.next_number()}")
        observed = docs.observe(obs, F.count_if(F.col(self.key).isNotNull()).alias("written"),
                                F.count_if(F.col(self.key).isNull()).alias("failed"))
        good, stored = observed.filter(F.col(self.key).isNotNull()), self.read()
        if stored is not None and order:
            met = stored.join(good.select(self.key), self.key, "left_semi")
            good = pick_per_key(met.unionByName(good), self.key, order, latest=True).select(*stored.columns)
        version = self.change(good)
        counts = obs.get
        return PublishReport(int(counts["written"]), int(counts["failed"]), self.read().count(), version)


@dataclass
class SyncReport:
    written: int
    deleted: int
    total: int


def sync(store: DocumentStore, wanted: DataFrame) -> tuple[DataFrame, SyncReport]:
    """Bring an existing store into line with ``wanted``, one document per id, and touch only what differs.

    Returns a row for each document touched, with the ``action``: 'delete' of an
    id that isn't wanted any more, 'insert' of one not stored yet, 'replace'
    where some field differs. Documents are compared by 64-bit hashes of their
    fields, so only ids and hashes are shuffled, not texts and vectors.
    """
    stored, key = store.read(), store.key
    wanted = wanted.where(F.col(key).isNotNull()).select(*stored.columns)
    content = F.xxhash64(*[x for c in stored.columns if c != key for x in (F.col(c), F.col(c).isNull())])
    both = stored.select(key, content.alias("_stored")).join(wanted.select(key, content.alias("_wanted")), key, "full_outer")
    action = F.when(F.col("_wanted").isNull(), "delete").when(F.col("_stored").isNull(), "insert").otherwise("replace")
    path = f"{store.root}/actions={store.next_number():06d}-{uuid.uuid4().hex[:8]}"
    both.where(~F.col("_stored").eqNullSafe(F.col("_wanted"))).select(key, action.alias("action")).write.parquet(path)
    actions = store.spark.read.parquet(path)
    deleted = actions.where("action = 'delete'")
    counts = actions.agg(F.count_if(F.col("action") != "delete").alias("written"), F.count_if(F.col("action") == "delete").alias("deleted")).first()
    if counts["written"] or counts["deleted"]:
        store.change(wanted.join(actions.where("action <> 'delete'").select(key), key, "left_semi"), deleted)
    return actions, SyncReport(counts["written"], counts["deleted"], store.read().count())


def publish_checked(store: DocumentStore, docs: DataFrame) -> PublishReport:
    """Publish and check the stored count: one document per distinct id, and
    exactly the published documents when the store was created by this call."""
    fresh = store.current_version() is None
    report = store.publish(docs)
    if fresh and report.total != report.written:
        raise RuntimeError(f"store holds {report.total} documents, {report.written} were written")
    stored = store.read()
    distinct_ids = stored.select(store.key).distinct().count()
    if distinct_ids != report.total:
        raise RuntimeError(f"store holds {report.total} documents for {distinct_ids} ids")
    return report


@dataclass
class InsertReport:
    inserted: int
    duplicates: int
    total: int
    version: str


def insert_new(store: DocumentStore, rows: DataFrame) -> InsertReport:
    """First write wins: add rows whose id is not stored yet, keep every stored row.

    ``rows`` holds one row per id (the batch's winners). Returns how many ids
    were new and how many were already stored.
    """
    stored = store.read()
    good = rows.filter(F.col(store.key).isNotNull())
    obs = Observation(f"insert-{store.next_number()}")
    if stored is not None:
        flagged = good.join(stored.select(store.key).withColumn("__stored", F.lit(True)), store.key, "left")
        flagged = flagged.observe(obs, F.count_if(F.col("__stored").isNull()).alias("inserted"),
                                  F.count_if(F.col("__stored").isNotNull()).alias("duplicates"))
        new = flagged.filter(F.col("__stored").isNull()).drop("__stored")
    else:
        new = good.observe(obs, F.count(F.lit(1)).alias("inserted"), F.lit(0).cast("bigint").alias("duplicates"))
    version = store.change(new)
    counts = obs.get
    return InsertReport(int(counts["inserted"]), int(counts["duplicates"]), store.read().count(), version)
