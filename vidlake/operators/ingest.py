"""Load jobs: raw feeds to the category, channel, video and comment tables.

Each loader validates, quarantines and deduplicates in one lazy plan:

* a ``reason`` column marks rejects (first applicable reason wins),
* parents are checked with a left join against the loaded parent ids,
* one row per id is picked with a partial aggregate (see ``merge``).

Parents load before children: videos need channel ids, comments video ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (blank_to_null, clean_summary, comment_date, is_blank, iso_duration_seconds,
                                 truncated_int, utc_instant_ntz, whole_int)
from .merge import pick_per_key

ALLOWED_CATEGORIES = ("27", "28", "35")
NO_THUMBNAIL = "No thumbnail available"
UNKNOWN_CATEGORY = "Desconocido"  # name given to a category id missing from the category list
TOPIC_MAX_CHARS = 500
FILTERED = "filtered"  # reason of an item outside the allowed categories, where it is kept at all

CATEGORY_COLUMNS = ["id", "title", "assignable", "channel_id"]
CHANNEL_COLUMNS = ["id", "name", "language", "description", "subscriber_count", "banner", "category_link"]
VIDEO_COLUMNS = ["id", "title_raw", "title_processed", "description", "published_at", "language", "duration",
                 "view_count", "like_count", "thumbnails", "comment_count", "topic", "id_channel", "id_category"]
COMMENT_COLUMNS = ["id", "text", "published_at", "like_count", "sentiment_score", "id_video"]
REJECT_COLUMNS = ["entity", "id", "reason"]


def _first_reason(*rules: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for cond, name in reversed(rules):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def _known(df: DataFrame, col: str, parent_ids: DataFrame, flag: str) -> DataFrame:
    """Left join a boolean ``flag``: does ``col`` name a loaded parent id?

    ``parent_ids`` holds one row per id, so the join never multiplies rows.
    """
    ids = parent_ids.select(F.col("id").alias(col)).withColumn(flag, F.lit(True))
    return df.join(ids, col, "left")


# ---------------------------------------------------------------- categories

def load_categories(feed: DataFrame, fetch_time: bool = False) -> DataFrame:
    """Category table: per id the latest fetch wins; ties go to the greatest title. ``fetch_time`` adds ``fetched_at``."""
    rows = feed.filter(F.col("id").isNotNull()).select(
        "id", "fetched_at", "title", F.coalesce("assignable", F.lit(False)).alias("assignable"), "channel_id")
    picked = pick_per_key(rows, "id", ["fetched_at", "title"], ["title", "assignable", "channel_id"], latest=True)
    return picked.select(*CATEGORY_COLUMNS, *["fetched_at"] * fetch_time)


# ------------------------------------------------------------------ channels

def channel_reason(feed: DataFrame) -> Column:
    return _first_reason(
        (is_blank(F.col("id")), "missing_id"),
        (is_blank(F.col("name")) | is_blank(F.col("banner")) | F.col("subscriber_count").isNull(), "missing_field"),
    )


def channel_rows(feed: DataFrame) -> DataFrame:
    """Every channel feed row with its normalised columns and reject reason."""
    link = F.when(~is_blank(F.col("custom_url")), F.col("custom_url")).otherwise(F.col("handle"))
    return feed.select("id", "name", "language", "description", "subscriber_count", "banner",
                       link.alias("category_link"), "handle", "fetched_at", channel_reason(feed).alias("reason"))


def load_channels(feed: DataFrame, fetch_time: bool = False) -> DataFrame:
    """Channel table: accepted rows only, per id the latest fetch wins.

    Ties on fetch time go to the greater subscriber count, then the greater
    name. A rejected newer row never hides an older accepted one, because
    rejects are removed before the pick. ``fetch_time`` adds ``fetched_at``.
    """
    return keep_channels(channel_rows(feed), fetch_time)


def keep_channels(rows: DataFrame, fetch_time: bool = False) -> DataFrame:
    """The channel table from checked rows, those of ``channel_rows``."""
    ok = rows.filter(F.col("reason").isNull())
    picked = pick_per_key(ok, "id", ["fetched_at", "subscriber_count", "name"],
                          ["name", "language", "description", "subscriber_count", "banner", "category_link", "handle"],
                          latest=True)
    return picked.select(*CHANNEL_COLUMNS, *["fetched_at"] * fetch_time)


def load_channels_with_handles(feed: DataFrame) -> DataFrame:
    """Loaded channels plus the handle of the kept row (for request resolution)."""
    ok = channel_rows(feed).filter(F.col("reason").isNull())
    return pick_per_key(ok, "id", ["fetched_at", "subscriber_count", "name"],
                        ["name", "language", "description", "subscriber_count", "banner", "category_link", "handle"],
                        latest=True)


def channel_rejects(feed: DataFrame) -> DataFrame:
    return (channel_rows(feed).filter(F.col("reason").isNotNull())
            .select(F.lit("channel").alias("entity"), "id", "reason"))


# -------------------------------------------------------------------- topics

def video_topics(video_api: DataFrame, summaries: DataFrame, max_chars: int = TOPIC_MAX_CHARS) -> DataFrame:
    """Topic per video: its latest summary, cleaned, else its first-fetched title; cut to ``max_chars``."""
    return topics_of_items(video_api.select("id", "fetched_at", F.col("snippet.title").alias("title")), summaries, max_chars)


def topics_of_items(items: DataFrame, summaries: DataFrame, max_chars: int = TOPIC_MAX_CHARS) -> DataFrame:
    """The same from items flattened to (id, fetched_at, title)."""
    first_title = pick_per_key(items.filter(F.col("id").isNotNull()).select("id", "fetched_at", "title"),
                               "id", ["fetched_at"], ["title"], latest=False)
    latest = pick_per_key(summaries.select(F.col("video_id").alias("id"), "generated_at", "summary"),
                          "id", ["generated_at", "summary"], ["summary"], latest=True)
    joined = first_title.join(latest, "id", "left")
    cleaned = blank_to_null(clean_summary(F.col("summary")))
    topic = F.substring(F.coalesce(cleaned, F.col("title")), 1, max_chars)
    return joined.select("id", topic.alias("topic"))


# -------------------------------------------------------------------- videos

def video_items(video_api: DataFrame) -> DataFrame:
    """Landed API items flattened to one row of raw fields each."""
    return video_api.select(
        "id", "fetched_at",
        F.col("snippet.title").alias("title"),
        F.col("snippet.description").alias("description"),
        F.col("snippet.publishedAt").alias("published_raw"),
        F.col("snippet.categoryId").alias("id_category"),
        F.col("snippet.channelId").alias("id_channel"),
        F.coalesce(F.col("snippet.defaultAudioLanguage"), F.col("snippet.defaultLanguage"), F.lit("")).alias("language"),
        F.col("snippet.thumbnails.default.url").alias("thumb_url"),
        F.col("statistics.viewCount").alias("views_raw"),
        F.col("statistics.likeCount").alias("likes_raw"),
        F.col("statistics.commentCount").alias("comments_raw"),
        F.col("contentDetails.duration").alias("duration_raw"),
    )


def video_rows(video_api: DataFrame, channels: DataFrame, allowed: Sequence[str] = ALLOWED_CATEGORIES) -> DataFrame:
    """Items of the allowed categories with a reject reason (null for valid items)."""
    items = video_items(video_api).filter(F.col("id_category").isin(list(allowed)))
    items = _known(items, "id_channel", channels, "__channel_known")
    reason = _first_reason(
        (is_blank(F.col("id")), "missing_id"),
        (F.col("title").isNull() | F.col("id_channel").isNull(), "missing_field"),
        (F.col("__channel_known").isNull(), "unknown_parent"),
    )
    return items.withColumn("reason", reason).drop("__channel_known")


def load_videos(video_api: DataFrame, topics: DataFrame, channels: DataFrame,
                allowed: Sequence[str] = ALLOWED_CATEGORIES, published_fallback: Column | None = None) -> DataFrame:
    """Video table: valid items of the allowed categories, per id the earliest fetch wins."""
    return keep_videos(video_rows(video_api, channels, allowed), topics, published_fallback)


def keep_videos(rows: DataFrame, topics: DataFrame, published_fallback: Column | None = None) -> DataFrame:
    """The video table from checked items, those of ``video_rows``."""
    raw_cols = ["title", "description", "published_raw", "id_category", "id_channel", "language", "thumb_url",
                "views_raw", "likes_raw", "comments_raw", "duration_raw"]
    ok = rows.filter(F.col("reason").isNull())
    picked = pick_per_key(ok, "id", ["fetched_at"], raw_cols, latest=False)
    return normalize_videos(picked, topics, published_fallback)


def normalize_videos(picked: DataFrame, topics: DataFrame, published_fallback: Column | None = None) -> DataFrame:
    published = utc_instant_ntz(F.col("published_raw"))
    if published_fallback is not None:
        published = F.coalesce(published, published_fallback.cast("timestamp_ntz"))
    return picked.join(topics, "id", "left").select(
        "id",
        F.col("title").alias("title_raw"),
        F.col("title").alias("title_processed"),
        "description",
        published.alias("published_at"),
        "language",
        iso_duration_seconds(F.col("duration_raw")).alias("duration"),
        whole_int("views_raw").alias("view_count"),
        whole_int("likes_raw").alias("like_count"),
        F.coalesce(F.col("thumb_url"), F.lit(NO_THUMBNAIL)).alias("thumbnails"),
        whole_int("comments_raw").alias("comment_count"),
        "topic",
        "id_channel",
        "id_category",
    )


def video_rejects(video_api: DataFrame, channels: DataFrame, allowed: Sequence[str] = ALLOWED_CATEGORIES) -> DataFrame:
    return (video_rows(video_api, channels, allowed).filter(F.col("reason").isNotNull())
            .select(F.lit("video").alias("entity"), "id", "reason"))


def filtered_video_items(video_api: DataFrame, allowed: Sequence[str] = ALLOWED_CATEGORIES) -> DataFrame:
    """Items outside the category filter (a null category is outside too)."""
    cat = F.col("snippet.categoryId")
    return video_api.filter(cat.isNull() | ~cat.isin(list(allowed)))


# ------------------------------------------------------------------ comments

def comment_rows(feed: DataFrame, videos: DataFrame) -> DataFrame:
    rows = _known(feed, "id_video", videos, "__video_known")
    reason = _first_reason(
        (is_blank(F.col("id")), "missing_id"),
        (is_blank(F.col("id_video")) | F.col("sentiment_score").isNull(), "missing_field"),
        (F.col("__video_known").isNull(), "unknown_parent"),
    )
    return rows.withColumn("reason", reason).drop("__video_known")


def load_comments(feed: DataFrame, videos: DataFrame, published_fallback: Column | None = None) -> DataFrame:
    """Comment table: valid rows, per id the smallest export position wins."""
    return keep_comments(comment_rows(feed, videos), published_fallback)


def keep_comments(rows: DataFrame, published_fallback: Column | None = None) -> DataFrame:
    """The comment table from checked rows, those of ``comment_rows``."""
    ok = rows.filter(F.col("reason").isNull())
    picked = pick_per_key(ok, "id", ["export_seq"], ["text", "published_at", "like_count", "sentiment_score", "id_video"],
                          latest=False)
    return normalize_comments(picked, published_fallback)


def normalize_comments(picked: DataFrame, published_fallback: Column | None = None) -> DataFrame:
    published = comment_date(F.col("published_at"))
    if published_fallback is not None:
        published = F.coalesce(published, published_fallback.cast("date"))
    return picked.select(
        "id",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        published.alias("published_at"),
        truncated_int("like_count").alias("like_count"),
        F.col("sentiment_score").cast("int").alias("sentiment_score"),
        "id_video",
    )


def comment_rejects(feed: DataFrame, videos: DataFrame) -> DataFrame:
    return (comment_rows(feed, videos).filter(F.col("reason").isNotNull())
            .select(F.lit("comment").alias("entity"), "id", "reason"))


# ---------------------------------------------------------- the whole load

@dataclass
class LoadedTables:
    """The four loaded tables and the feeds they came from."""

    categories: DataFrame
    channels: DataFrame
    topics: DataFrame
    videos: DataFrame
    comments: DataFrame | None
    feeds: dict

    def rejects(self, allowed: Sequence[str] = ALLOWED_CATEGORIES) -> DataFrame:
        parts = [channel_rejects(self.feeds["channel_feed"]),
                 video_rejects(self.feeds["video_api"], self.channels, allowed)]
        if "comment_feed" in self.feeds:
            parts.append(comment_rejects(self.feeds["comment_feed"], self.videos))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*REJECT_COLUMNS)


def load_all(category_feed: DataFrame, channel_feed: DataFrame, video_api: DataFrame, video_summaries: DataFrame,
             comment_feed: DataFrame | None = None, allowed: Sequence[str] = ALLOWED_CATEGORIES) -> LoadedTables:
    """Run the loaders in parent-before-child order, lazily."""
    categories = load_categories(category_feed)
    channels = load_channels(channel_feed)
    topics = video_topics(video_api, video_summaries)
    videos = load_videos(video_api, topics, channels, allowed)
    comments = load_comments(comment_feed, videos) if comment_feed is not None else None
    feeds = {"category_feed": category_feed, "channel_feed": channel_feed, "video_api": video_api,
             "video_summaries": video_summaries}
    if comment_feed is not None:
        feeds["comment_feed"] = comment_feed
    return LoadedTables(categories, channels, topics, videos, comments, feeds)


def load_report(tables: LoadedTables, allowed: Sequence[str] = ALLOWED_CATEGORIES) -> DataFrame:
    """True per-entity counts of one load into empty targets.

    Every counted thing becomes an ``(entity, metric)`` row; one grouped count
    then yields all figures in a single small aggregation.
    """
    f = tables.feeds

    def tag(df: DataFrame, entity: str, metric: str) -> DataFrame:
        return df.select(F.lit(entity).alias("entity"), F.lit(metric).alias("metric"))

    events = [
        tag(f["category_feed"], "category", "input_rows"), tag(tables.categories, "category", "inserted"),
        tag(f["channel_feed"], "channel", "input_rows"), tag(tables.channels, "channel", "inserted"),
        tag(f["video_api"], "video", "input_rows"), tag(tables.videos, "video", "inserted"),
        tag(filtered_video_items(f["video_api"], allowed), "video", "filtered"),
        tables.rejects(allowed).select("entity", F.lit("rejected").alias("metric")),
    ]
    if tables.comments is not None:
        events += [tag(f["comment_feed"], "comment", "input_rows"), tag(tables.comments, "comment", "inserted")]
    entities = ["category", "channel", "video"] + (["comment"] if tables.comments is not None else [])
    # Every entity appears even when a metric has no rows.
    spark = f["category_feed"].sparkSession
    base = spark.createDataFrame([(e, "entity") for e in entities], "entity string, metric string")
    allrows = base
    for e in events:
        allrows = allrows.unionByName(e)
    counts = allrows.groupBy("entity").agg(
        *[F.count_if(F.col("metric") == m).cast("bigint").alias(m) for m in ("input_rows", "inserted", "rejected", "filtered")])
    return counts.select(
        "entity", "input_rows", "inserted",
        (F.col("input_rows") - F.col("inserted") - F.col("rejected") - F.col("filtered")).alias("duplicates"),
        "rejected", "filtered",
        F.when(F.col("input_rows") > 0, F.round(F.col("inserted") / F.col("input_rows"), 4)).cast("double")
        .alias("success_rate"),
    )


# ----------------------------------------------------- requests and raw API

def resolve_channel_requests(requests: DataFrame, channels_with_handles: DataFrame) -> DataFrame:
    """Resolve each request to a channel id: handle, user name, exact name, then fallback id.

    Each step is an equi-join against the loaded channels (smallest id per
    lookup value), so the work is four joins, never a scan per request.
    """
    ch = channels_with_handles
    by_handle = ch.filter(F.col("handle").isNotNull()).groupBy("handle").agg(F.min("id").alias("cid"))
    by_name = ch.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min("id").alias("cid"))
    by_id = ch.select(F.col("id").alias("fallback_id"), F.col("id").alias("cid"))
    pk = F.col("preferred_key")
    req = requests.select(
        "request_id",
        F.when(pk.startswith("@"), pk).alias("k_handle"),
        F.when((pk != "") & ~pk.contains("@"), F.concat(F.lit("@"), pk)).alias("k_user"),
        "display_name", "fallback_id")
    out = (req
           .join(by_handle.select(F.col("handle").alias("k_handle"), F.col("cid").alias("c1")), "k_handle", "left")
           .join(by_handle.select(F.col("handle").alias("k_user"), F.col("cid").alias("c2")), "k_user", "left")
           .join(by_name.select(F.col("name").alias("display_name"), F.col("cid").alias("c3")), "display_name", "left")
           .join(by_id.select("fallback_id", F.col("cid").alias("c4")), "fallback_id", "left"))
    matched = (F.when(F.col("c1").isNotNull(), "handle").when(F.col("c2").isNotNull(), "username")
               .when(F.col("c3").isNotNull(), "name").when(F.col("c4").isNotNull(), "fallback"))
    return out.select("request_id", F.coalesce("c1", "c2", "c3", "c4").alias("channel_id"),
                      matched.alias("matched_by"))


def flatten_channel_resources(raw: DataFrame) -> DataFrame:
    """Channel API resources to channel records, one per resource.

    Picks the title, language, description, high thumbnail and custom URL (the
    handle too) unchanged, '' where the value or a structure around it is null.
    An absent or empty subscriber count is 0. A resource whose count is other
    text than digits is no valid record and gives no row.
    """
    text = lambda path: F.coalesce(F.col(path), F.lit(""))
    count = text("statistics.subscriberCount")
    return raw.where((count == "") | count.rlike("^[0-9]+$")).select(
        "id",
        text("snippet.title").alias("name"),
        text("snippet.defaultLanguage").alias("language"),
        text("snippet.description").alias("description"),
        whole_int(count).alias("subscriber_count"),
        text("snippet.thumbnails.high.url").alias("banner"),
        text("snippet.customUrl").alias("custom_url"),
        text("snippet.customUrl").alias("handle"),
    )


def flatten_categories(raw: DataFrame) -> DataFrame:
    """Category API responses ``{items: [{id, snippet{title, assignable, channelId}}]}`` to category rows.

    A missing ``assignable`` is false, like an unset flag.
    """
    items = raw.select(F.explode("items").alias("item"))
    return items.select(
        F.col("item.id").alias("id"),
        F.col("item.snippet.title").alias("title"),
        F.coalesce(F.col("item.snippet.assignable"), F.lit(False)).alias("assignable"),
        F.col("item.snippet.channelId").alias("channel_id"),
    )


def name_video_categories(videos: DataFrame, categories: DataFrame, unknown: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Add ``video_category``: the category title of each video, ``unknown`` when the id is not listed.

    Categories are a short fixed list, so the join broadcasts them.
    """
    names = categories.select(F.col("id").alias("id_category"), F.col("title").alias("video_category"))
    return (videos.join(F.broadcast(names), "id_category", "left")
            .withColumn("video_category", F.coalesce("video_category", F.lit(unknown))))
