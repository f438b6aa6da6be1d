"""Parquet feeds and tables by name.

A feed folder holds one Parquet file (or directory) per table, named
``<table>.parquet``. Scans stay lazy, so Catalyst prunes columns and pushes
filters into the Parquet reader for every job built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "category_feed", "channel_feed", "channel_requests", "video_api", "video_summaries",
    "comment_feed", "video_vectors", "comment_vectors", "search_requests", "video_allow_list",
    "kg_lines", "kg_ref_lines", "extract_files", "channel_api", "parent_changes", "extra_vectors",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Projected scan of one stored table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a table keeping only ``columns`` (all when None)."""
    df = read_table(spark, folder, name)
    return df.select(*columns) if columns else df
