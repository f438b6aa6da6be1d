"""Jobs over a feed folder: each takes ``(spark, folder)`` and returns a DataFrame.

These are the runnable entry points. Each one takes the tables it needs
from the folder's catalog (the loaded tables, documents, postings and
triples, built from the raw feeds once and checkpointed) and applies one
operator to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import parse_vector
from ..operators import (analytics, cascade, communities, documents, duplicates, enrich, extracts, graph, history,
                         ingest, lookups, pairs, textsearch, trends, vectors, vectorsearch)
from ..operators.vectorsearch import PLUS_ONE, SearchSpec
from ..session import fresh_path
from ..sources import ntriples
from ..sources.files import read_csv, write_csv_export
from ..sources.tables import read_table
from ..streaming import loads as streams
from . import refresh
from .loads import catalog, loaded


# ----------------------------------------------------------------- loads

def ingest_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category table from the fetched category list, last write wins per id."""
    return catalog(spark, folder).categories


def ingest_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channel table: bad records quarantined, last write wins per id."""
    return catalog(spark, folder).channels


def video_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topic per fetched video: latest summary without prompt echoes, else the title."""
    return catalog(spark, folder).topics


def ingest_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Video table: allowed categories, validated, first write wins per id."""
    return loaded(spark, folder, with_comments=False).videos


def ingest_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comment table: coerced, validated against loaded videos, first write wins per id."""
    return loaded(spark, folder).comments


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected channel, video and comment input row with its reason."""
    return loaded(spark, folder).rejects()


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Input, inserted, duplicate, rejected and filtered counts per entity."""
    return ingest.load_report(loaded(spark, folder))


def resolve_channel_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requested channel keys resolved to loaded channel ids."""
    return ingest.resolve_channel_requests(read_table(spark, folder, "channel_requests"),
                                           catalog(spark, folder).channels_with_handles)


def flatten_channel_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Landed channel API resources as flat channel records."""
    return ingest.flatten_channel_resources(read_table(spark, folder, "channel_api"))


def cascade_parent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Videos and comments after the key changes and deletes of their parents; every change's outcome is written."""
    t = loaded(spark, folder)
    tables = {"channel": t.channels, "category": t.categories, "video": t.videos, "comment": t.comments}
    path = fresh_path(spark, "parent-change-outcomes")
    cascade.judge_changes(tables, read_table(spark, folder, "parent_changes")).write.parquet(path)
    after = cascade.apply_changes(tables, spark.read.parquet(path))
    none = F.lit(None).cast("string")
    return (after["video"].select(F.lit("video").alias("child"), "id", "id_channel", "id_category", none.alias("id_video"))
            .unionByName(after["comment"].select(F.lit("comment").alias("child"), "id", none.alias("id_channel"), none.alias("id_category"), "id_video")))


# --------------------------------------------------------- raw extract files

def _merge_extract_files(spark: SparkSession, folder: str) -> extracts.MergedExtracts:
    """Merge all extract files of the folder into new tables, written with the rejects and the list of unreadable files."""
    root = fresh_path(spark, "extracts")

    def keep(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    merged = extracts.merge_extracts(read_table(spark, folder, "extract_files"), keep=keep)
    merged.rejects, merged.unreadable = keep("rejects", merged.rejects), keep("unreadable", merged.unreadable)
    return merged


def load_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """The crawler's raw files loaded into four tables; one row per loaded record."""
    return extracts.loaded_rows(_merge_extract_files(spark, folder).tables)


def merge_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """What each raw file inserts, updates and leaves as it is when the files are merged one by one."""
    return _merge_extract_files(spark, folder).counts


# ------------------------------------------------------------ statistics

def channel_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Mean minutes, likes and comments per channel name, and minutes per like and comment."""
    t = loaded(spark, folder, with_comments=False)
    return analytics.channel_engagement(t.videos, t.channels)


def seasonal_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Like-comment correlation per channel name in holiday and school months."""
    t = loaded(spark, folder, with_comments=False)
    return analytics.seasonal_correlation(t.videos, t.channels)


def seasonal_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Channels with enough videos in both seasons, by their strongest correlation."""
    return analytics.seasonal_contrast(seasonal_correlation(spark, folder))


def daypart_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Video statistics per six-hour band of Madrid local publication time."""
    return analytics.daypart_stats(loaded(spark, folder, with_comments=False).videos)


def sentiment_like_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of comment likes and sentiment per channel name."""
    t = loaded(spark, folder)
    return analytics.sentiment_like_correlation(t.comments, t.videos, t.channels)


def trending_comment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the terms whose share of comments rose most clearly above the month before."""
    return trends.trending_terms(loaded(spark, folder).comments)


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched version of channels and videos, with the time it held; the fetches are stored for later merges."""
    observed = history.merge_observations(history.observed_channels(read_table(spark, folder, "channel_feed")),
                                          history.observed_videos(read_table(spark, folder, "video_api"), catalog(spark, folder).channels))
    path = fresh_path(spark, "record-history")
    observed.write.parquet(path)
    return history.versions(spark.read.parquet(path))


# ------------------------------------------------------------ duplicates

def duplicate_comment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Comment texts posted two or more times."""
    return duplicates.duplicate_groups(loaded(spark, folder).comments)


def duplicate_comment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment whose exact text is duplicated."""
    comments = loaded(spark, folder).comments
    return duplicates.duplicate_rows(comments, duplicates.duplicate_groups(comments))


def duplicate_comment_report(spark: SparkSession, folder: str) -> DataFrame:
    """The most repeated comment texts with labels and example ids."""
    comments = loaded(spark, folder).comments
    # Stored, since the report uses the top groups twice.
    groups = catalog(spark, folder).duplicate_groups
    return duplicates.duplicate_report(groups, comments)


def duplicate_comment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Overall duplicate-comment figures."""
    return duplicates.duplicate_totals(duplicates.duplicate_groups(loaded(spark, folder).comments))


# --------------------------------------------------------------- look-ups

def videos_of_request_channels(spark: SparkSession, folder: str) -> DataFrame:
    """All loaded videos of each channel named as a request filter."""
    return lookups.videos_of_request_channels(read_table(spark, folder, "search_requests"),
                                              loaded(spark, folder, with_comments=False).videos)


def comments_of_seed_videos(spark: SparkSession, folder: str) -> DataFrame:
    """All loaded comments of each request's seed video."""
    return lookups.comments_of_seed_videos(read_table(spark, folder, "search_requests"), loaded(spark, folder).comments)


def allowed_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded videos whose id is on the allow-list."""
    return lookups.allowed_videos(loaded(spark, folder, with_comments=False).videos,
                                  read_table(spark, folder, "video_allow_list"))


# ------------------------------------------------------ vectors, documents

def attach_video_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """First exported vector row per loaded video, malformed fields nulled."""
    return catalog(spark, folder).video_vectors


def attach_comment_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """First exported vector row per loaded comment, malformed vectors nulled."""
    return catalog(spark, folder).comment_vectors


def video_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents of the loaded videos with their vectors, as the catalog keeps them."""
    return catalog(spark, folder).video_documents


def comment_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents of the loaded comments with their vectors, as the catalog keeps them."""
    return catalog(spark, folder).comment_documents


def channel_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents of the loaded channels."""
    return documents.channel_documents(catalog(spark, folder).channels)


def _publish(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    store = documents.DocumentStore(spark, fresh_path(spark, name))
    documents.publish_checked(store, docs)
    return store.read()


def publish_video_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Video search documents with vectors, published to a new store and read back."""
    return _publish(spark, video_documents(spark, folder), "video-documents")


def publish_comment_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Comment search documents with vectors, published to a new store and read back."""
    return _publish(spark, comment_documents(spark, folder), "comment-documents")


def publish_channel_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Channel search documents, published to a new store and read back."""
    return _publish(spark, channel_documents(spark, folder), "channel-documents")


def sync_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Search documents that the key changes of their parents touch: target, id and whether it is deleted, inserted or replaced.

    The documents are published as loaded, then brought into line with the
    changed tables. Written, deleted and total counts per target are stored beside them.
    """
    t = catalog(spark, folder)
    root = fresh_path(spark, "search-documents")
    tables = {"channel": t.channels, "category": t.categories, "video": t.videos.join(t.video_vectors, "id", "left"),
              "comment": t.comments.join(t.comment_vectors, "id", "left")}
    build = {"channel": documents.channel_documents, "video": documents.video_documents, "comment": documents.comment_documents}
    cascade.judge_changes(tables, read_table(spark, folder, "parent_changes")).write.parquet(f"{root}/outcomes")
    after = cascade.apply_changes(tables, spark.read.parquet(f"{root}/outcomes"))
    touched, reports = [], []
    for target, documents_of in build.items():
        store = documents.DocumentStore(spark, f"{root}/{target}")
        documents.publish_checked(store, documents_of(tables[target]))
        actions, report = documents.sync(store, documents_of(after[target]))
        touched.append(actions.select(F.lit(target).alias("target"), "id", "action"))
        reports.append((target, report.written, report.deleted, report.total))
    spark.createDataFrame(reports, "target string, written long, deleted long, total long").write.parquet(f"{root}/report")
    return touched[0].unionByName(touched[1]).unionByName(touched[2])


def export_comment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded comments written as CSV parts of at most 10,000 rows and read back."""
    comments = loaded(spark, folder).comments
    path = fresh_path(spark, "comment-export")
    write_csv_export(comments, path)
    return read_csv(spark, path, comments.schema)


# ------------------------------------------------------------ text search

def _video_stats(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder).video_term_stats


def _comment_stats(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder).comment_term_stats


def term_stats_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Per-field postings of the video documents: the table the catalog writes, partitioned by field,
    and every video search reads."""
    return _video_stats(spark, folder).select(*textsearch.STATS_COLUMNS)


def term_stats_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of the comment texts: the table the catalog writes and the comment searches read."""
    return _comment_stats(spark, folder).select(*[c for c in textsearch.STATS_COLUMNS if c != "field"])


def best_fields_search(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten videos per request text by the best of boosted title and topic BM25."""
    return textsearch.best_fields_search(_video_stats(spark, folder), read_table(spark, folder, "search_requests"),
                                         {"title_raw": 2.0, "topic": 1.0})


def _seed_videos(spark: SparkSession, folder: str) -> DataFrame:
    req = read_table(spark, folder, "search_requests")
    return req.filter(F.col("seed_video_id").isNotNull()).select("query_id", F.col("seed_video_id").alias("seed_id"))


def similar_videos_in_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Same-channel videos most similar to each seed video by topic and title BM25."""
    videos = loaded(spark, folder, with_comments=False).videos
    return textsearch.similar_in_channel(_video_stats(spark, folder), videos, _seed_videos(spark, folder))


def _seed_comments(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    req = read_table(spark, folder, "search_requests").filter(F.col("seed_comment_id").isNotNull())
    return req.select("query_id", F.col("seed_comment_id").alias("id")).join(
        docs.select("id", "text", "id_video"), "id").withColumnRenamed("id", "seed_id")


def more_like_this_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments best matching each seed comment's most distinctive terms."""
    docs = comment_documents(spark, folder)
    stats = _comment_stats(spark, folder)
    seeds = _seed_comments(spark, folder, docs)
    terms = textsearch.seed_terms_from_texts(seeds.select("query_id", "text"), stats)
    return textsearch.more_like_this(stats, terms)


def similar_comments_for_video(spark: SparkSession, folder: str, max_seed_comments: int = 80) -> DataFrame:
    """Comments on a seed video's similar videos that resemble its own comments (or its title and topic)."""
    t = loaded(spark, folder)
    videos = t.videos
    vstats = _video_stats(spark, folder)
    cdocs = comment_documents(spark, folder)
    cstats = _comment_stats(spark, folder)
    seeds = _seed_videos(spark, folder)
    similar = textsearch.similar_in_channel(vstats, videos, seeds)
    has_similar = similar.select("query_id").distinct()
    seeds = seeds.join(has_similar, "query_id", "left_semi")
    own = seeds.join(cdocs.select(F.col("id_video").alias("seed_id"), "id", "text"), "seed_id")
    w = Window.partitionBy("query_id").orderBy("id")
    own = own.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= max_seed_comments)
    own = own.filter(F.col("text") != "").select("query_id", "text")
    fallback = (seeds.join(own.select("query_id").distinct(), "query_id", "left_anti")
                .join(videos.select(F.col("id").alias("seed_id"), "title_raw", "topic"), "seed_id")
                .select("query_id", F.concat_ws(" ", F.coalesce("title_raw", F.lit("")),
                                                F.coalesce("topic", F.lit(""))).alias("text")))
    terms = textsearch.seed_terms_from_texts(own.unionByName(fallback), cstats)
    allowed = similar.select("query_id", F.col("id").alias("id_video"))
    return textsearch.more_like_this(cstats, terms, allowed_groups=allowed, doc_groups=cdocs.select("id", "id_video"))


def similar_comments_for_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Comments on videos similar to a seed comment's video that resemble its text, the seed excluded."""
    t = loaded(spark, folder)
    videos = t.videos
    vstats = _video_stats(spark, folder)
    cdocs = comment_documents(spark, folder)
    cstats = _comment_stats(spark, folder)
    seeds = _seed_comments(spark, folder, cdocs)
    similar = textsearch.similar_in_channel(vstats, videos, seeds.select("query_id", F.col("id_video").alias("seed_id")))
    terms = textsearch.seed_terms_from_texts(seeds.select("query_id", "text"), cstats)
    allowed = similar.select("query_id", F.col("id").alias("id_video"))
    return textsearch.more_like_this(cstats, terms, allowed_groups=allowed, doc_groups=cdocs.select("id", "id_video"),
                                     exclude=seeds.select("query_id", F.col("seed_id").alias("id")))


# ---------------------------------------------------------- vector search

def _request_vectors(spark: SparkSession, folder: str) -> DataFrame:
    req = read_table(spark, folder, "search_requests")
    return req.withColumn("qvec", parse_vector(F.col("query_embedding")))


def knn_title_search(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ten nearest videos by title vector for each request vector."""
    docs = video_documents(spark, folder).select("id", F.col("title_embedding").alias("vec"))
    res = vectorsearch.exact_knn(_request_vectors(spark, folder), docs, SearchSpec(k=10))
    return res.select("query_id", "id", "score", "rank")


def approx_knn_title_search(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ten nearest videos by title vector, from the trained cells near each request vector."""
    return catalog(spark, folder).title_cells.search(_request_vectors(spark, folder), k=10)


def approx_knn_far_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The same for separately exported request vectors, which lie far from every topic."""
    exported = read_table(spark, folder, "extra_vectors").where(F.col("kind") == "request")
    requests = exported.select(F.col("export_seq").alias("query_id"), parse_vector("embedding").alias("qvec"))
    return catalog(spark, folder).title_cells.search(requests, k=10)


def topic_search_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered nearest videos by topic vector; requests without a hit fall back to text search."""
    docs = video_documents(spark, folder)
    req = _request_vectors(spark, folder)
    corpus = docs.select("id", F.col("topic_embedding").alias("vec"), "id_channel", "language")
    spec = SearchSpec(k=10, optional_filters=[("channel_id", "id_channel"), ("language", "language")])
    hits = vectorsearch.exact_knn(req, corpus, spec).select("query_id", "id", "score", "rank",
                                                            F.lit("vector").alias("source"))
    missing = req.join(hits.select("query_id").distinct(), "query_id", "left_anti")
    stats = _video_stats(spark, folder)
    text = textsearch.best_fields_search(stats, missing, {"topic": 2.0, "description": 1.0, "title_raw": 1.0})
    return hits.unionByName(text.withColumn("source", F.lit("text")))


def search_from_text(spark: SparkSession, folder: str, k_videos: int = 10, k_comments: int = 50, model_factory=None) -> DataFrame:
    """Nearest videos for each request's text, and nearest comments for each seed comment's text.

    One model embeds both sides, each distinct text once: the vectors are
    stored by text and every search reads them from there. Texts that are blank, or
    that the model gives an all-zero vector, neither search nor are found.
    """
    t = loaded(spark, folder)
    requests = read_table(spark, folder, "search_requests")
    titles = t.videos.select("id", F.col("title_raw").alias("text"))
    comments = t.comments.select("id", "text")
    asked = requests.select("query_id", F.col("query_text").alias("text"))
    seeds = requests.select("query_id", F.col("seed_comment_id").alias("id")).join(comments, "id").select("query_id", F.col("id").alias("seed_id"), "text")
    path = fresh_path(spark, "text-vectors")
    enrich.text_vectors(titles.select("text").unionByName(comments.select("text")).unionByName(asked.select("text")), model_factory).write.parquet(path)
    stored = spark.read.parquet(path)

    def nearest(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
        return vectorsearch.exact_knn(queries.join(stored.withColumnRenamed("embedding", "qvec"), "text"), corpus.join(stored.withColumnRenamed("embedding", "vec"), "text"), SearchSpec(k))

    videos = nearest(asked, titles, k_videos).select("query_id", F.lit("video").alias("target"), "id", "score", "rank")
    similar = nearest(seeds, comments, k_comments).join(seeds.select("query_id", F.col("seed_id").alias("id")), ["query_id", "id"], "left_anti")
    return videos.unionByName(similar.select("query_id", F.lit("comment").alias("target"), "id", "score", "rank"))


def _seed_comment_vectors(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    req = read_table(spark, folder, "search_requests").filter(F.col("seed_comment_id").isNotNull())
    return req.select("query_id", F.col("seed_comment_id").alias("seed_id")).join(
        docs.select(F.col("id").alias("seed_id"), F.col("comment_embedding").alias("qvec"), "id_video"), "seed_id")


def similar_comments_by_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest comments by stored vector per seed comment; the seed dropped after the top fifty."""
    docs = comment_documents(spark, folder)
    seeds = _seed_comment_vectors(spark, folder, docs)
    corpus = docs.select("id", F.col("comment_embedding").alias("vec"))
    res = vectorsearch.exact_knn(seeds, corpus, SearchSpec(k=50))
    return (res.join(seeds.select("query_id", "seed_id"), "query_id").filter(F.col("id") != F.col("seed_id"))
            .select("query_id", "id", "score", "rank"))


def similar_comments_in_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest comments by vector among comments on videos of the seed's channel."""
    docs = comment_documents(spark, folder)
    videos = loaded(spark, folder, with_comments=False).videos.select(F.col("id").alias("id_video"), "id_channel")
    seeds = _seed_comment_vectors(spark, folder, docs).join(videos, "id_video")
    corpus = docs.select("id", F.col("comment_embedding").alias("vec"), "id_video").join(videos, "id_video")
    spec = SearchSpec(k=50, required_keys=[("id_channel", "id_channel")])
    res = vectorsearch.exact_knn(seeds, corpus, spec)
    return (res.join(seeds.select("query_id", "seed_id"), "query_id").filter(F.col("id") != F.col("seed_id"))
            .select("query_id", "id", "score", "rank"))


def positive_comments_for_topic(spark: SparkSession, folder: str, min_likes: int = 5,
                                min_sentiment: int = 1) -> DataFrame:
    """Liked, non-negative comments ranked by cosine to each request vector, with total hits."""
    docs = comment_documents(spark, folder)
    qualifying = docs.filter((F.col("like_count") >= min_likes) & (F.col("sentiment_score") >= min_sentiment))
    corpus = qualifying.select("id", F.col("comment_embedding").alias("vec"))
    # Every qualifying comment competes for every request, so their number is each request's total.
    total = corpus.count()
    spec = SearchSpec(k=20, score=PLUS_ONE, missing_score=0.0)
    res = vectorsearch.exact_knn(_request_vectors(spark, folder), corpus, spec)
    return res.select("query_id", "id", "score", (F.col("score") - 1).alias("similarity"), "rank",
                      F.lit(total).cast("bigint").alias("total_hits"))


def nearest_allowed_video(spark: SparkSession, folder: str) -> DataFrame:
    """The closest other allow-listed video by title vector for each seed video."""
    docs = video_documents(spark, folder)
    allowed = lookups.restrict_to_ids(docs, read_table(spark, folder, "video_allow_list"))
    seeds = _seed_videos(spark, folder).join(
        docs.select(F.col("id").alias("seed_id"), F.col("title_embedding").alias("qvec")), "seed_id")
    corpus = allowed.select("id", F.col("title_embedding").alias("vec"))
    res = vectorsearch.exact_knn(seeds, corpus, SearchSpec(k=1, exclude_col="seed_id"))
    return res.join(seeds.select("query_id", "seed_id"), "query_id").select(
        "query_id", "seed_id", F.col("id").alias("neighbour_id"), "score")


def paired_comment_sets(spark: SparkSession, folder: str, min_comments: int = 10) -> DataFrame:
    """Comment vectors of each seed video and its nearest allowed video, when both have enough."""
    return pairs.paired_comment_sets(nearest_allowed_video(spark, folder), comment_documents(spark, folder),
                                     min_comments)


def _extra_comment_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(id, id_video, comment_embedding) of the loaded comments with a vector among those exported apart."""
    exported = read_table(spark, folder, "extra_vectors").where(F.col("kind") == "comment").withColumnRenamed("embedding", "comment_embedding")
    comments = loaded(spark, folder).comments.select("id", "id_video").join(exported.select("id").distinct(), "id", "left_semi")
    vectored = vectors.attach_comment_vectors(comments, exported).where(F.col("comment_embedding").isNotNull())
    return vectored.join(comments, "id").select("id", "id_video", "comment_embedding")


def paired_comment_sets_coverage(spark: SparkSession, folder: str, min_comments: int = 10) -> DataFrame:
    """Comment vectors of every video with vectored comments and of the most similar such video, when both have enough."""
    comments = _extra_comment_vectors(spark, folder)
    docs = video_documents(spark, folder).where(F.col("title_embedding").isNotNull()).select("id", F.col("title_embedding").alias("vec"))
    candidates = docs.join(comments.select(F.col("id_video").alias("id")).distinct(), "id", "left_semi")
    seeds = candidates.select(F.col("id").alias("query_id"), F.col("vec").alias("qvec"), F.col("id").alias("seed_id"))
    nearest = vectorsearch.exact_knn(seeds, candidates, SearchSpec(k=1, exclude_col="seed_id"))
    neighbours = nearest.select("query_id", F.col("query_id").alias("seed_id"), F.col("id").alias("neighbour_id"))
    sets = pairs.paired_comment_sets(neighbours, comments, min_comments)
    return sets.select(F.col("query_id").alias("seed_id"), "role", "id_video", "id", "comment_embedding")


def audience_communities(spark: SparkSession, folder: str, min_comments: int = 10) -> DataFrame:
    """Communities of videos whose comments have similar vectors."""
    return communities.audience_communities(_extra_comment_vectors(spark, folder), min_comments)


def project_pairs_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Joint two-dimensional coordinates of the paired comment vectors."""
    return pairs.project_2d(paired_comment_sets(spark, folder))


# ---------------------------------------------------------- knowledge graph

def build_graph_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded tables as typed triples per entity graph, written as N-Triples and read back."""
    path = fresh_path(spark, "graph-triples")
    ntriples.write_triples(catalog(spark, folder).built_triples(), path)
    triples, _ = ntriples.read_triples(spark, path)
    return triples.select(*ntriples.TRIPLE_COLUMNS)


def load_kg_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Knowledge-graph lines parsed into a set of triples; malformed lines quarantined."""
    return catalog(spark, folder).kg_triples


def load_kg_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Knowledge-graph lines that do not parse, with graph and line number."""
    return catalog(spark, folder).kg_rejects


def _video_graph(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder).built_triples("channel", "category", "video")


def _links(spark: SparkSession, folder: str, prefix: str | None = graph.ENTITY) -> DataFrame:
    return graph.channel_entity_links(catalog(spark, folder).link_graph, prefix)


def channel_entity_links(spark: SparkSession, folder: str) -> DataFrame:
    """Local channels linked to external entities, with the channel name."""
    return _links(spark, folder)


def top_commented_videos_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most commented videos of the graph with title and channel name."""
    return graph.top_commented_videos(_video_graph(spark, folder))


def videos_per_channel_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Video count per channel name in the graph, top ten."""
    return graph.videos_per_channel(_video_graph(spark, folder))


def top_video_per_channel_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's most viewed videos per named category, ties kept."""
    return graph.top_video_per_channel_category(_video_graph(spark, folder))


def linked_properties(spark: SparkSession, folder: str) -> DataFrame:
    """External predicates describing the entities channels are linked to."""
    return graph.linked_properties(catalog(spark, folder).channel_graph, catalog(spark, folder).external_graph)


def linked_labels(spark: SparkSession, folder: str) -> DataFrame:
    """English label and description of each linked external entity."""
    return graph.linked_labels(_links(spark, folder, prefix=None), catalog(spark, folder).external_graph)


def creator_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Person behind each linked channel and their nationality."""
    return graph.creator_nationality(_links(spark, folder), catalog(spark, folder).external_graph)


def subscribers_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Linked channels and their subscribers per continent group; subscribers are those of the loaded channels."""
    tables = catalog(spark, folder)
    return graph.subscribers_by_continent(_links(spark, folder), tables.built_triples("channel"), tables.external_graph)


def top_video_by_category_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Most viewed video per continent group and category."""
    return graph.top_video_by_category_continent(_video_graph(spark, folder), _links(spark, folder), catalog(spark, folder).external_graph)


def like_view_ratio_by_birth(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum likes over maximum views per linked channel with a known birth date."""
    return graph.like_view_ratio_by_birth(_links(spark, folder), _video_graph(spark, folder), catalog(spark, folder).external_graph)


def match_channels_to_entities(spark: SparkSession, folder: str) -> DataFrame:
    """External entities that channels match by name or handle, next to the declared links."""
    tables = catalog(spark, folder)
    return graph.match_channels(tables.channels, _links(spark, folder), tables.external_graph)


def creator_universities(spark: SparkSession, folder: str) -> DataFrame:
    """Universities of linked entities or their creators, with English names."""
    return graph.creator_attribute(_links(spark, folder), catalog(spark, folder).external_graph, graph.UNIVERSITY, "university", True)


def creator_handles(spark: SparkSession, folder: str) -> DataFrame:
    """Social handles of linked entities or their creators."""
    return graph.creator_attribute(_links(spark, folder), catalog(spark, folder).external_graph, graph.HANDLE, "handle", False)


# ------------------------------------------------------------- enrichment

def embed_texts(spark: SparkSession, folder: str, model_factory=None) -> DataFrame:
    """Sentence vectors of video titles, descriptions and topics, comment texts and request texts.

    One row per (source, id): source names the embedded field. Each distinct
    text is embedded once.
    """
    t = loaded(spark, folder, with_comments=False)
    topics = t.topics
    items = ingest.video_items(read_table(spark, folder, "video_api"))
    first = (items.filter(F.col("id").isNotNull())
             .groupBy("id").agg(F.min(F.struct("fetched_at", "title", "description")).alias("f"))
             .select("id", "f.title", "f.description").join(topics, "id", "left"))
    comments = read_table(spark, folder, "comment_feed").filter(F.col("id").isNotNull())
    comments = comments.groupBy("id").agg(F.min(F.struct("export_seq", "text")).alias("f")).select("id", "f.text")
    requests = read_table(spark, folder, "search_requests")
    texts = (first.select(F.lit("video_title").alias("source"), "id", F.col("title").alias("text"))
             .unionByName(first.select(F.lit("video_description").alias("source"), "id",
                                       F.col("description").alias("text")))
             .unionByName(first.select(F.lit("video_topic").alias("source"), "id", F.col("topic").alias("text")))
             .unionByName(comments.select(F.lit("comment").alias("source"), "id", "text"))
             .unionByName(requests.select(F.lit("query").alias("source"), F.col("query_id").cast("string").alias("id"),
                                          F.col("query_text").alias("text"))))
    return enrich.embed_column(texts, "text", model_factory).select("source", "id", "embedding")


def embed_missing_comment_vectors(spark: SparkSession, folder: str, model_factory=None) -> DataFrame:
    """Every loaded comment with a vector: the stored one, else its text embedded."""
    docs = comment_documents(spark, folder)
    missing = docs.filter(F.col("comment_embedding").isNull()).select("id", "text")
    embedded = enrich.embed_column(missing, "text", model_factory).select(
        "id", F.col("embedding").alias("comment_embedding"), F.lit("embedded").alias("vector_source"))
    stored = docs.filter(F.col("comment_embedding").isNotNull()).select(
        "id", "comment_embedding", F.lit("stored").alias("vector_source"))
    return stored.unionByName(embedded)


def score_comment_sentiment(spark: SparkSession, folder: str, model_factory=None) -> DataFrame:
    """Five-label sentiment of each exported comment row, mapped to 1..5."""
    feed = read_table(spark, folder, "comment_feed").select("id", "export_seq", "text")
    return enrich.sentiment_score(feed, "text", model_factory).select("id", "export_seq", "sentiment_label",
                                                                      "sentiment_score")


def label_comment_sentiment(spark: SparkSession, folder: str, model_factory=None) -> DataFrame:
    """Second sentiment label of each exported comment row, from its first 512 characters."""
    feed = read_table(spark, folder, "comment_feed").select("id", "export_seq", "text")
    return enrich.sentiment_label(feed, "text", model_factory).select("id", "export_seq", "sentiment_label")


def summarize_videos(spark: SparkSession, folder: str, model_factory=None) -> DataFrame:
    """A short deterministic summary per fetched video from its title and description."""
    items = ingest.video_items(read_table(spark, folder, "video_api")).filter(F.col("id").isNotNull())
    first = items.groupBy("id").agg(F.min(F.struct("fetched_at", "title", "description")).alias("f")).select(
        "id", "f.title", "f.description")
    return enrich.summarize(first, "title", "description", model_factory).select("id", "summary")


# --------------------------------------------------------------- streams

def _stream_run(spark: SparkSession, name: str) -> streams.StreamRun:
    return streams.StreamRun(fresh_path(spark, name))


def stream_video_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Video items streamed into the video table in micro-batches, first write wins."""
    channels = catalog(spark, folder).channels
    return streams.video_stream(spark, f"{folder.rstrip('/')}/video_api.parquet", channels,
                                read_table(spark, folder, "video_summaries"), _stream_run(spark, "video-stream"))


def stream_comment_load(spark: SparkSession, folder: str) -> DataFrame:
    """The comment export streamed into the comment table in micro-batches, first write wins."""
    videos = loaded(spark, folder, with_comments=False).videos
    return streams.comment_stream(spark, f"{folder.rstrip('/')}/comment_feed.parquet", videos,
                                  _stream_run(spark, "comment-stream"))


def stream_channel_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """The channel feed applied as a stream of upserts, last write wins."""
    return streams.channel_stream(spark, f"{folder.rstrip('/')}/channel_feed.parquet",
                                  _stream_run(spark, "channel-stream"))


def stream_duplicate_comment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate-comment groups of the comments that have streamed in, each comment counted once."""
    videos = loaded(spark, folder, with_comments=False).videos
    comments = streams.comment_stream(spark, f"{folder.rstrip('/')}/comment_feed.parquet", videos,
                                      _stream_run(spark, "comment-group-stream"))
    return duplicates.duplicate_groups(comments)


# ------------------------------------------------------------- whole load

def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run every load from raw feeds to tables, documents and triples into a new folder."""
    return refresh.refresh_all(spark, folder, fresh_path(spark, "refresh"))
