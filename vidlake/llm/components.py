"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def _towards_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node.

    The smallest neighbour is a partial aggregate joined back, so that a node
    with very many neighbours doesn't gather them in one task.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else edges
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    joined = both.join(smallest, "a")
    linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if upwards else (
        joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        .select("e.a", "e.b"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps that link all larger, then all smaller neighbours of
    a node to the smallest one, until every node links to the smallest node it
    can reach: a number of rounds in the logarithm of the longest path. Edges
    stay distributed; each step is checkpointed. Self links and nulls are
    dropped, an empty table gives an empty result.
    """
    work_dir(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        # Each step reads its edges several times, so one plan of both steps would repeat the first one's.
        edges = _towards_smallest(_towards_smallest(edges, upwards=True).checkpoint(), upwards=False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
