"""Duplicate comment detection: exact texts posted two or more times.

Texts compare exactly (case, spaces and Unicode form matter). A short phrase
such as "Hi" can own a large share of all comments, so every step
pre-aggregates before shuffling on the text: first per (text, video), which
bounds a group's rows by its number of distinct videos, then per text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_COLUMNS = ["text", "frequency", "first_date", "last_date", "videos", "video_ids", "avg_likes"]


def duplicate_groups(comments: DataFrame, min_frequency: int = 2) -> DataFrame:
    """One row per text seen in at least ``min_frequency`` comments."""
    per_video = comments.groupBy("text", "id_video").agg(
        F.count("*").alias("n"), F.min("published_at").alias("first_date"), F.max("published_at").alias("last_date"),
        F.sum("like_count").alias("likes"), F.count("like_count").alias("n_likes"))
    groups = per_video.groupBy("text").agg(
        F.sum("n").alias("frequency"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.count("id_video").alias("videos"), F.sort_array(F.collect_list("id_video")).alias("video_ids"),
        (F.sum("likes") / F.sum("n_likes")).alias("avg_likes"))
    return groups.filter(F.col("frequency") >= min_frequency).select(*GROUP_COLUMNS)


def duplicate_rows(comments: DataFrame, groups: DataFrame) -> DataFrame:
    """Every comment whose text is duplicated, with the group's frequency.

    The join on text is skewed by popular phrases; adaptive execution splits
    the oversized partitions of the comment side.
    """
    return comments.join(groups.select("text", "frequency"), "text").select(
        "id", "text", "id_video", "published_at", "like_count", "frequency")


def duplicate_report(groups: DataFrame, comments: DataFrame, top: int = 15, examples: int = 5,
                     label_chars: int = 30) -> DataFrame:
    """The ``top`` most repeated texts with labels and the smallest example comment ids.

    ``comments`` is read once for the examples, next to the few texts on top.
    """
    best = groups.orderBy(F.desc("frequency"), F.asc("text")).limit(top)
    w = Window.orderBy(F.desc("frequency"), F.asc("text"))
    best = best.withColumn("rank", F.row_number().over(w))
    # ``best`` holds at most ``top`` rows, so broadcasting it is bounded.
    ex = comments.select("text", "id").join(F.broadcast(best.select("text")), "text")
    wi = Window.partitionBy("text").orderBy("id")
    ex = (ex.withColumn("k", F.row_number().over(wi)).filter(F.col("k") <= examples)
          .groupBy("text").agg(F.sort_array(F.collect_list("id")).alias("example_ids")))
    label = F.when(F.char_length("text") > label_chars,
                   F.concat(F.substring("text", 1, label_chars), F.lit("..."))).otherwise(F.col("text"))
    return best.join(ex, "text", "left").select(
        F.col("rank").cast("int").alias("rank"), "text", label.alias("label"), "frequency", "videos", "first_date",
        "last_date", "avg_likes", F.coalesce("example_ids", F.array().cast("array<string>")).alias("example_ids"))


def duplicate_totals(groups: DataFrame) -> DataFrame:
    """Duplicated comments, groups, maximum and mean frequency (0, 0, null, null without groups)."""
    return groups.agg(
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("duplicated_comments"),
        F.count("*").alias("groups"),
        F.max("frequency").alias("max_frequency"),
        F.avg("frequency").alias("mean_frequency"))
