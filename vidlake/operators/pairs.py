"""Paired comment sets of similar videos and their joint 2-D projection."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_comment_sets(neighbours: DataFrame, comment_docs: DataFrame, min_comments: int = 10) -> DataFrame:
    """One row per vector-bearing comment of both videos of each kept pair.

    ``neighbours`` has ``(query_id, seed_id, neighbour_id)``. A pair is kept
    when each video has at least ``min_comments`` comments with a vector.
    """
    with_vec = comment_docs.filter(F.col("comment_embedding").isNotNull()).select("id", "id_video", "comment_embedding")
    counts = with_vec.groupBy("id_video").agg(F.count("*").alias("n"))
    roles = neighbours.select("query_id", F.explode(F.array(
        F.struct(F.lit("seed").alias("role"), F.col("seed_id").alias("id_video")),
        F.struct(F.lit("neighbour").alias("role"), F.col("neighbour_id").alias("id_video")))).alias("x")
    ).select("query_id", "x.role", "x.id_video")
    enough = roles.join(counts, "id_video").filter(F.col("n") >= min_comments)
    kept = enough.groupBy("query_id").agg(F.count("*").alias("sides")).filter(F.col("sides") == 2)
    members = roles.join(kept.select("query_id"), "query_id")
    return members.join(with_vec, "id_video").select("query_id", "role", "id_video", "id", "comment_embedding")


def project_2d(pairs: DataFrame, vector: str = "comment_embedding") -> DataFrame:
    """Two principal components of all paired vectors together, as ``x`` and ``y``.

    PCA is fitted by Spark ML from a distributed covariance, so the
    projection scales with the number of vectors; only the 2 x d component
    matrix reaches the driver.
    """
    rows = pairs.withColumn("__v", array_to_vector(F.col(vector)))
    if rows.isEmpty():
        return rows.select("query_id", "role", "id_video", "id", F.lit(None).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("y"))
    model = PCA(k=2, inputCol="__v", outputCol="__p").fit(rows)
    out = model.transform(rows).withColumn("__a", vector_to_array("__p"))
    return out.select("query_id", "role", "id_video", "id", F.col("__a")[0].alias("x"), F.col("__a")[1].alias("y"))
