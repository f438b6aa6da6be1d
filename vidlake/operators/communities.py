"""Communities of videos whose audiences comment alike."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .vectorsearch import PLUS_ONE, SearchSpec, exact_knn


def connected_components(links: DataFrame) -> DataFrame:
    """(id, community) for every id of ``links`` (a, b): the smallest id that links lead to, in either direction.

    Every round, an id takes the smallest community among its neighbours and
    then that community's own one, so chains halve in length. Neighbours
    are aggregated before they are shuffled; each round is checkpointed.
    """
    work_dir(links.sparkSession)
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    found = links.select(F.col("a").alias("id")).distinct().withColumn("community", F.col("id"))
    while True:
        around = links.join(found, links["b"] == found["id"]).groupBy("a").agg(F.min("community").alias("near"))
        nearer = found.join(around, F.col("id") == F.col("a")).select("id", F.col("community").alias("old"), F.least("community", "near").alias("near"))
        further = nearer.select(F.col("id").alias("step"), F.col("near").alias("end"))
        state = nearer.join(further, F.col("near") == F.col("step")).select("id", "old", F.least("near", "end").alias("community")).checkpoint()
        found = state.select("id", "community")
        if state.where("old <> community").isEmpty():
            return found


def audience_profiles(comments: DataFrame, least_comments: int = 10) -> DataFrame:
    """(id, comments, profile) of each video with enough vectored comments: the mean of their vectors, each at length 1.

    ``comments`` has id_video and comment_embedding. The means are partial
    aggregates, so a video with very many comments doesn't gather them in one task.
    """
    length = F.sqrt(F.aggregate("comment_embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    unit = F.transform("comment_embedding", lambda x: x / length)
    return (comments.where(F.col("comment_embedding").isNotNull()).groupBy(F.col("id_video").alias("id"))
            .agg(F.count("*").alias("comments"), Summarizer.mean(array_to_vector(unit)).alias("mean"))
            .where(F.col("comments") >= least_comments).select("id", "comments", vector_to_array("mean").alias("profile")))


def audience_communities(comments: DataFrame, least_comments: int = 10) -> DataFrame:
    """One row per video with enough vectored comments: id, comments, nearest_id, community and size.

    Each video is linked to the one whose profile has the greatest cosine with
    its own (rounded to 6 decimals, ties to the smaller id). A community is what links
    connect, named by its smallest id. A video without any other has a null
    ``nearest_id`` and is its own community.
    """
    work_dir(comments.sparkSession)
    members = audience_profiles(comments, least_comments).checkpoint()
    asked = members.select(F.col("id").alias("query_id"), F.col("profile").alias("qvec"), F.col("id").alias("self"))
    nearest = exact_knn(asked, members, SearchSpec(1, score=PLUS_ONE, exclude_col="self"), cvec="profile").select(
        F.col("query_id").alias("a"), F.col("id").alias("b")).checkpoint()
    community = F.coalesce("community", members["id"])
    joined = (members.join(nearest, members["id"] == F.col("a"), "left").join(connected_components(nearest).withColumnRenamed("id", "node"), members["id"] == F.col("node"), "left")
              .select(members["id"], "comments", F.col("b").alias("nearest_id"), community.alias("community")))
    sizes = joined.groupBy("community").agg(F.count("*").alias("size"))
    return joined.join(sizes, "community").select("id", "comments", "nearest_id", "community", "size")
