"""Key changes and deletes of parent rows, applied to the tables and every reference to them.

A change (change_id, entity, old_id, new_id) renames a key, or deletes the row
when ``new_id`` is null. All changes are judged on the rows as loaded and then
applied together, with joins on the keys, so any number of them takes one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

APPLIED, REFUSED, DROPPED = "applied", "refused", "dropped"


@dataclass(frozen=True)
class Reference:
    """A column of one table that names rows of another."""

    child: str
    column: str
    parent: str
    restricts: bool   # a parent row with children can't be deleted; else its delete empties the column


REFERENCES = (Reference("video", "id_channel", "channel", True), Reference("video", "id_category", "category", False),
              Reference("comment", "id_video", "video", True))


def judge_changes(tables: dict[str, DataFrame], changes: DataFrame, references: Sequence[Reference] = REFERENCES) -> DataFrame:
    """``changes`` with their ``outcome``.

    Dropped: changes of keys that aren't loaded, and all but the smallest
    change_id of one key. Refused: renames to a key that is loaded already, all but
    the smallest change_id of several renames to one new key, and deletes of rows
    that a restricting reference names. Everything else is applied.
    """
    keys = None
    for entity, table in tables.items():
        own = table.select(F.lit(entity).alias("entity"), F.col("id").alias("key"))
        keys = own if keys is None else keys.unionByName(own)
    used = None
    for r in (r for r in references if r.restricts):
        named = tables[r.child].select(F.lit(r.parent).alias("entity"), F.col(r.column).alias("key")).distinct()
        used = named if used is None else used.unionByName(named)

    def flag(rows: DataFrame, known: DataFrame, column: str, name: str) -> DataFrame:
        return rows.join(known.distinct().select("entity", F.col("key").alias(column), F.lit(True).alias(name)), ["entity", column], "left")

    known = flag(changes.select("change_id", "entity", "old_id", "new_id"), keys, "old_id", "_loaded")
    first = known.where("_loaded").groupBy("entity", "old_id").agg(F.min("change_id").alias("_first"))
    judged = flag(flag(known.join(first, ["entity", "old_id"], "left"), keys, "new_id", "_taken"), used, "old_id", "_used")
    standing = F.col("_loaded") & (F.col("change_id") == F.col("_first"))
    winners = judged.where(standing & F.col("_taken").isNull() & F.col("new_id").isNotNull()).groupBy("entity", "new_id").agg(F.min("change_id").alias("_winner"))
    refused = F.when(F.col("new_id").isNull(), F.col("_used")).otherwise(F.col("_taken").isNotNull() | (F.col("change_id") != F.col("_winner")))
    outcome = F.when(F.coalesce(~standing, F.lit(True)), DROPPED).when(refused, REFUSED).otherwise(APPLIED)
    return judged.join(winners, ["entity", "new_id"], "left").select("change_id", "entity", "old_id", "new_id", outcome.alias("outcome"))


def apply_changes(tables: dict[str, DataFrame], judged: DataFrame, references: Sequence[Reference] = REFERENCES) -> dict[str, DataFrame]:
    """The tables after all applied changes of ``judged``: keys renamed, rows deleted, references renamed or emptied."""
    applied = judged.where(F.col("outcome") == APPLIED)

    def renamed(rows: DataFrame, column: str, entity: str, deletes: bool = False) -> DataFrame:
        moves = applied.where(F.col("entity") == entity).select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
        joined = rows.join(moves, F.col(column) == F.col("_old"), "left")
        if deletes:
            joined = joined.where(F.col("_old").isNull() | F.col("_new").isNotNull())
        return joined.withColumn(column, F.when(F.col("_old").isNull(), F.col(column)).otherwise(F.col("_new"))).select(*rows.columns)

    after = {}
    for entity, rows in tables.items():
        for r in references:
            if r.child == entity:
                rows = renamed(rows, r.column, r.parent)
        after[entity] = renamed(rows, "id", entity, deletes=True)
    return after
