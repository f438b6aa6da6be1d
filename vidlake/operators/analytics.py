"""Engagement statistics over loaded videos, channels and comments.

All of them are grouped aggregations with map-side partial aggregation, so
a channel that owns a large share of the videos is pre-reduced on every
mapper. Channels are a small dimension joined to the facts; adaptive
execution broadcasts them when their measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import safe_corr

HOLIDAY_MONTHS = (7, 8)


def _with_channel_name(videos: DataFrame, channels: DataFrame) -> DataFrame:
    return videos.join(channels.select(F.col("id").alias("id_channel"), F.col("name").alias("channel")), "id_channel")


def channel_engagement(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel name: mean minutes, likes and comments; minutes per like and per comment."""
    v = videos.filter(F.col("duration").isNotNull() & F.col("like_count").isNotNull()
                      & F.col("comment_count").isNotNull())
    g = _with_channel_name(v, channels).groupBy("channel").agg(
        F.round(F.avg("duration") / 60, 2).alias("avg_minutes"),
        F.round(F.avg("like_count"), 2).alias("avg_likes"),
        F.round(F.avg("comment_count"), 2).alias("avg_comments"))
    return g.select("channel", "avg_minutes", "avg_likes", "avg_comments",
                    F.try_divide("avg_minutes", "avg_likes").alias("minutes_per_like"),
                    F.try_divide("avg_minutes", "avg_comments").alias("minutes_per_comment"))


def seasonal_correlation(videos: DataFrame, channels: DataFrame, months=HOLIDAY_MONTHS, min_n: int = 5) -> DataFrame:
    """Pearson r of likes and comments per channel name and season, groups of at least ``min_n``."""
    v = videos.filter(F.col("published_at").isNotNull() & F.col("like_count").isNotNull()
                      & F.col("comment_count").isNotNull())
    period = F.when(F.month("published_at").isin(list(months)), "vacaciones").otherwise("escolar")
    g = (_with_channel_name(v, channels).withColumn("period", period)
         .groupBy("channel", "period")
         .agg(F.round(safe_corr("like_count", "comment_count"), 3).alias("r"), F.count("*").alias("n")))
    return g.filter(F.col("n") >= min_n).select("channel", "period", "r", "n")


def seasonal_contrast(correlations: DataFrame, min_n: int = 20, top: int = 20) -> DataFrame:
    """Channels with a correlation in both seasons, ranked by the stronger absolute r."""
    c = correlations.filter(F.col("n") >= min_n)
    wide = c.groupBy("channel").agg(
        F.max(F.when(F.col("period") == "escolar", F.col("r"))).alias("r_escolar"),
        F.max(F.when(F.col("period") == "vacaciones", F.col("r"))).alias("r_vacaciones"))
    both = wide.filter(F.col("r_escolar").isNotNull() & F.col("r_vacaciones").isNotNull())
    ranked = both.withColumn("strength", F.greatest(F.abs("r_escolar"), F.abs("r_vacaciones")))
    top_rows = ranked.orderBy(F.desc("strength"), F.asc("channel")).limit(top)
    w = Window.orderBy(F.desc("strength"), F.asc("channel"))
    return top_rows.select(F.row_number().over(w).alias("rank"), "channel", "r_escolar", "r_vacaciones", "strength")


def daypart_stats(videos: DataFrame, tz: str = "Europe/Madrid") -> DataFrame:
    """Counts and like/comment statistics per six-hour band of local publication time."""
    v = videos.filter(F.col("published_at").isNotNull())
    hour = F.hour(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("published_at")))
    band = (F.when(hour < 6, "00-06").when(hour < 12, "06-12").when(hour < 18, "12-18").otherwise("18-24"))
    ratio = F.when(F.col("comment_count") > 0, F.col("like_count") / F.col("comment_count"))
    g = v.withColumn("daypart", band).withColumn("ratio", ratio).groupBy("daypart").agg(
        F.count("*").alias("num_videos"),
        F.round(F.avg("ratio"), 2).alias("avg_likes_per_comment"),
        F.round(F.stddev_samp("ratio"), 2).alias("sd_likes_per_comment"),
        F.round(F.avg("like_count"), 2).alias("avg_likes"),
        F.round(F.stddev_samp("like_count"), 2).alias("sd_likes"),
        F.round(F.avg("comment_count"), 2).alias("avg_comments"),
        F.round(F.stddev_samp("comment_count"), 2).alias("sd_comments"))
    return g


def sentiment_like_correlation(comments: DataFrame, videos: DataFrame, channels: DataFrame,
                               min_n: int = 30) -> DataFrame:
    """Pearson r of comment likes and sentiment per channel name, at least ``min_n`` comments."""
    c = comments.filter(F.col("like_count").isNotNull() & F.col("sentiment_score").isNotNull())
    vch = _with_channel_name(videos.select(F.col("id").alias("id_video"), "id_channel"), channels)
    g = c.join(vch, "id_video").groupBy("channel").agg(
        F.round(safe_corr("like_count", "sentiment_score"), 3).alias("r"), F.count("*").alias("n"))
    return g.filter(F.col("n") >= min_n).select("channel", "r", "n")
