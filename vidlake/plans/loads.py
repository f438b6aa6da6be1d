"""Loaded tables of one feed folder, shared by the jobs.

``catalog(spark, folder)`` builds the loaded tables and the search and graph
tables derived from them once, and writes them as Parquet tables in the
session's shared checkpoint folder. Every job then reads those tables, as a
production pipeline reads its written tables, instead of re-deriving them
from the raw feeds; lineage stays short, and a lost executor re-reads the
written files rather than recomputing from the feeds. The catalog is keyed by a
fingerprint of the feed files (name, size, modification time), so changed
feeds are loaded afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import documents, duplicates, graph, ingest, textsearch, vectors, vectorsearch
from ..operators.ingest import LoadedTables, load_all
from ..session import fresh_path
from ..sources import fs, ntriples
from ..sources.tables import read_table

_CATALOGS: dict = {}


class FeedCatalog:
    """Lazily built, written tables of one feed folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tables: dict[str, DataFrame] = {}
        self._title_cells: vectorsearch.CellIndex | None = None

    def feed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def _get(self, name: str, build, sort_by: tuple[str, ...] = ()) -> DataFrame:
        """Build a table once and keep it as Parquet in the shared working folder.

        Parquet rather than an RDD checkpoint: later jobs then read only the
        columns they use and push their filters into the scan. With
        ``sort_by`` every file is sorted on those columns, so the min/max
        statistics of its row groups let a filter on them (one predicate of
        a graph, one field or term of the postings) skip most of the file,
        without the many small files a partitioned layout would make.
        """
        if name not in self._tables:
            path = fresh_path(self.spark, f"table-{name}")
            df = build()
            if sort_by:
                df = df.sortWithinPartitions(*sort_by)
            df.write.mode("errorifexists").parquet(path)
            self._tables[name] = self.spark.read.parquet(path)
        return self._tables[name]

    # ------------------------------------------------------------ loads
    @property
    def categories(self) -> DataFrame:
        return self._get("categories", lambda: ingest.load_categories(self.feed("category_feed")))

    @property
    def channels_with_handles(self) -> DataFrame:
        return self._get("channels_with_handles",
                         lambda: ingest.load_channels_with_handles(self.feed("channel_feed")))

    @property
    def channels(self) -> DataFrame:
        return self.channels_with_handles.select(*ingest.CHANNEL_COLUMNS)

    @property
    def topics(self) -> DataFrame:
        return self._get("topics", lambda: ingest.video_topics(self.feed("video_api"), self.feed("video_summaries")))

    @property
    def videos(self) -> DataFrame:
        return self._get("videos", lambda: ingest.load_videos(self.feed("video_api"), self.topics, self.channels))

    @property
    def comments(self) -> DataFrame:
        return self._get("comments", lambda: ingest.load_comments(self.feed("comment_feed"), self.videos))

    @property
    def duplicate_groups(self) -> DataFrame:
        return self._get("duplicate_groups", lambda: duplicates.duplicate_groups(self.comments))

    def loaded(self, with_comments: bool = True) -> LoadedTables:
        feeds = {n: self.feed(n) for n in ("category_feed", "channel_feed", "video_api", "video_summaries")}
        if with_comments:
            feeds["comment_feed"] = self.feed("comment_feed")
        return LoadedTables(self.categories, self.channels, self.topics, self.videos,
                            self.comments if with_comments else None, feeds)

    # ------------------------------------------------------------ documents
    @property
    def video_vectors(self) -> DataFrame:
        return self._get("video_vectors", lambda: vectors.attach_video_vectors(self.videos, self.feed("video_vectors")))

    @property
    def comment_vectors(self) -> DataFrame:
        return self._get("comment_vectors",
                         lambda: vectors.attach_comment_vectors(self.comments, self.feed("comment_vectors")))

    @property
    def video_documents(self) -> DataFrame:
        return self._get("video_documents", lambda: documents.video_documents(self.videos, self.video_vectors))

    @property
    def comment_documents(self) -> DataFrame:
        return self._get("comment_documents", lambda: documents.comment_documents(self.comments, self.comment_vectors))

    @property
    def title_cells(self) -> vectorsearch.CellIndex:
        """Videos by title vector, indexed once for all approximate searches."""
        if self._title_cells is None:
            self._title_cells = vectorsearch.CellIndex.build(self.video_documents, cvec="title_embedding")
        return self._title_cells

    # ------------------------------------------------------------ postings
    @property
    def video_term_stats(self) -> DataFrame:
        stats = self._get("video_term_stats", lambda: textsearch.term_stats(
            self.videos, textsearch.VIDEO_FIELDS, carry=["id_channel"]), ("field", "term"))
        return stats.select("field", "id", "term", "tf", "dl", "df", "n_docs", "avgdl", "id_channel")

    @property
    def comment_term_stats(self) -> DataFrame:
        stats = self._get("comment_term_stats", lambda: textsearch.term_stats(
            self.comments, textsearch.COMMENT_FIELDS, carry=["id_video"]), ("field", "term"))
        return stats.select("field", "id", "term", "tf", "dl", "df", "n_docs", "avgdl", "id_video")

    # ------------------------------------------------------------ graphs
    # Triples are stored sorted by predicate: every graph pattern filters on one predicate (or a few),
    # so it reads only the row groups of those predicates.
    def _triples(self, name: str, build) -> DataFrame:
        return self._get(name, build, ("p", "s")).select(*ntriples.TRIPLE_COLUMNS)

    def built_triples(self, *entities: str) -> DataFrame:
        """Triples of the named loaded tables (all four without names), each table's stored apart, so that
        a query about channels never builds or reads those of comments."""
        tables = {"channel": (graph.channel_triples, lambda: self.channels), "category": (graph.category_triples, lambda: self.categories),
                  "video": (graph.video_triples, lambda: self.videos), "comment": (graph.comment_triples, lambda: self.comments)}
        parts = [self._triples(f"{e}_triples", lambda e=e: tables[e][0](tables[e][1]())) for e in entities or tables]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _kg(self) -> tuple[DataFrame, DataFrame]:
        lines = self.feed("kg_lines").unionByName(self.feed("kg_ref_lines"))
        return ntriples.parse_lines(lines)

    @property
    def kg_triples(self) -> DataFrame:
        return self._triples("kg_triples", lambda: self._kg()[0].select(*ntriples.TRIPLE_COLUMNS))

    @property
    def kg_rejects(self) -> DataFrame:
        return self._get("kg_rejects", lambda: self._kg()[1])

    @property
    def channel_graph(self) -> DataFrame:
        return self.kg_triples.filter(F.col("graph") == "channel")

    @property
    def external_graph(self) -> DataFrame:
        return self.kg_triples.filter(F.col("graph") == "external")

    @property
    def link_graph(self) -> DataFrame:
        """Loaded channels with their links to external entities."""
        return self.built_triples("channel").unionByName(self.channel_graph)


def catalog(spark: SparkSession, folder: str) -> FeedCatalog:
    """The catalog of ``folder`` for this Spark application (rebuilt when the feed files change)."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), fs.fingerprint(spark, folder))
    if key not in _CATALOGS:
        _CATALOGS[key] = FeedCatalog(spark, folder)
    return _CATALOGS[key]


def loaded(spark: SparkSession, folder: str, with_comments: bool = True) -> LoadedTables:
    """Categories, channels, topics, videos and (optionally) comments of a feed folder."""
    return catalog(spark, folder).loaded(with_comments)


def load_from_feeds(spark: SparkSession, folder: str, with_comments: bool = True) -> LoadedTables:
    """The same tables as one lazy plan from the raw feeds, without checkpoints."""
    feeds = {name: read_table(spark, folder, name)
             for name in ("category_feed", "channel_feed", "video_api", "video_summaries")}
    comment_feed = read_table(spark, folder, "comment_feed") if with_comments else None
    return load_all(feeds["category_feed"], feeds["channel_feed"], feeds["video_api"], feeds["video_summaries"],
                    comment_feed)
