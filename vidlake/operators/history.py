"""Dated history of records that are fetched again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import whole_int
from . import ingest

OBSERVED = ["entity", "id", "fetched_at", "label", "amount"]


def observed_channels(channel_feed: DataFrame) -> DataFrame:
    """Name and subscribers of every accepted fetch of a channel."""
    rows = ingest.channel_rows(channel_feed).where(F.col("reason").isNull())
    return rows.select(F.lit("channel").alias("entity"), "id", "fetched_at", F.col("name").alias("label"), F.col("subscriber_count").alias("amount"))


def observed_videos(video_api: DataFrame, channels: DataFrame) -> DataFrame:
    """Title and views of every accepted fetch of a video."""
    rows = ingest.video_rows(video_api, channels).where(F.col("reason").isNull())
    return rows.select(F.lit("video").alias("entity"), "id", "fetched_at", F.col("title").alias("label"), whole_int("views_raw").alias("amount"))


def merge_observations(*observed: DataFrame) -> DataFrame:
    """One row per entity, id and time of fetch; of several the greatest amount, then label, stays.

    Pass a stored table of observations with new ones to add fetches, late
    ones too: whatever the order of merging, the result is the same.
    """
    rows = observed[0].select(*OBSERVED)
    for more in observed[1:]:
        rows = rows.unionByName(more.select(*OBSERVED))
    best = rows.groupBy("entity", "id", "fetched_at").agg(F.max(F.struct("amount", "label")).alias("best"))
    return best.select("entity", "id", "fetched_at", "best.label", "best.amount")


def versions(observations: DataFrame) -> DataFrame:
    """One row per version: the time from which a label and amount held, the time of the next, and what was gained.

    Fetches that change nothing start no version, so a version may cover many of them.
    """
    by_time = Window.partitionBy("entity", "id").orderBy("fetched_at")
    value = F.struct("label", "amount")
    changed = observations.withColumn("_before", F.lag(value).over(by_time)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(value))
    return changed.select("entity", "id", F.row_number().over(by_time).alias("version"), "label", "amount", F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(by_time).alias("valid_to"), (F.col("amount") - F.lag("amount").over(by_time)).alias("gained"))
