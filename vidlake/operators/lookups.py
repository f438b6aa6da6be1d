"""Look-ups driven by a batch of requests: a channel's videos, a video's comments, an allow-list.

Requests are rows, so one job answers the whole batch with an equi-join
instead of one query per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _positions(df: DataFrame, group: str, order: str, out: str = "position") -> DataFrame:
    """1-based position of each row within its group, by ``order``, without one task per group.

    A plain ``row_number`` window would sort a whole group in one task, and a
    request for the hottest video would hold a large share of all comments.
    Instead the rows are range-partitioned on ``(group, order)``, so a large
    group spans many partitions in order; each partition numbers its rows,
    and a small table of per-partition counts gives every partition its
    offset within the group. The range split is checkpointed, so both uses
    see the same partitions.
    """
    spark = df.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, group, order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid", group).orderBy(order)))
    counts = ranged.groupBy("__pid", group).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", group, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    numbered = local.join(offsets, ["__pid", group])
    return numbered.withColumn(out, (F.col("__off") + F.col("__local")).cast("int")).drop("__pid", "__local", "__off")


def _rows_of_groups(requests: DataFrame, rows: DataFrame, group: str) -> DataFrame:
    """The rows of the one group that each request names, with their position by id.

    A row has the same position for every request, so rows are numbered once per
    group and meet the requests afterwards.
    """
    asked = rows.join(requests.select(group).distinct(), group, "left_semi")
    return _positions(asked, group, "id").join(requests, group)


def videos_of_request_channels(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """All videos of each request's channel filter, numbered by id; no cap."""
    req = requests.filter(F.col("channel_id").isNotNull()).select("query_id", F.col("channel_id").alias("id_channel"))
    hits = _rows_of_groups(req, videos.select("id", "title_raw", "published_at", "view_count", "id_channel"), "id_channel")
    return hits.select("query_id", "id", "title_raw", "published_at", "view_count", "position")


def comments_of_seed_videos(requests: DataFrame, comments: DataFrame) -> DataFrame:
    """All comments of each request's seed video, numbered by id; no cap."""
    req = requests.filter(F.col("seed_video_id").isNotNull()).select("query_id", F.col("seed_video_id").alias("id_video"))
    hits = _rows_of_groups(req, comments.select("id", "text", "like_count", "sentiment_score", "id_video"), "id_video")
    return hits.select("query_id", "id", "text", "like_count", "sentiment_score", "position")


def restrict_to_ids(df: DataFrame, ids: DataFrame, key: str = "id", ids_key: str = "video_id") -> DataFrame:
    """Rows of ``df`` whose key is listed in ``ids`` (listing twice changes nothing)."""
    return df.join(ids.select(F.col(ids_key).alias(key)), key, "left_semi")


def allowed_videos(videos: DataFrame, allow_list: DataFrame) -> DataFrame:
    return restrict_to_ids(videos, allow_list).select("id", "title_raw", "topic", "id_channel", "view_count")
