"""Exported sentence vectors: parse, validate and attach them to loaded rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_vector
from .merge import pick_per_key

VIDEO_VECTOR_FIELDS = ("title_embedding", "description_embedding", "topic_embedding")
COMMENT_VECTOR_FIELDS = ("comment_embedding",)


def attach_vectors(rows: DataFrame, vectors: DataFrame, fields: Sequence[str], key: str = "id",
                   order: str = "export_seq", dims: int = 384) -> DataFrame:
    """One row per loaded key with its first vector row's fields parsed.

    The first vector row per key (smallest ``order``) is picked with a
    partial aggregate before the join, so repeated exports never multiply
    rows. Vectors of unknown keys drop out in the left join. A malformed
    field becomes null on its own; the row always stays.
    """
    first = pick_per_key(vectors.withColumn(key, F.col(key).cast("string")), key, [order], list(fields), latest=False)
    joined = rows.select(key).join(first, key, "left")
    return joined.select(key, *[parse_vector(F.col(f), dims).alias(f) for f in fields])


def attach_video_vectors(videos: DataFrame, vectors: DataFrame, dims: int = 384) -> DataFrame:
    return attach_vectors(videos, vectors, VIDEO_VECTOR_FIELDS, dims=dims)


def attach_comment_vectors(comments: DataFrame, vectors: DataFrame, dims: int = 384) -> DataFrame:
    return attach_vectors(comments, vectors, COMMENT_VECTOR_FIELDS, dims=dims)
