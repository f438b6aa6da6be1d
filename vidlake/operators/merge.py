"""Keyed merges: pick one row per key, upsert, insert-if-new, validate keys.

One row per key is chosen with a ``max``/``min`` over a struct whose leading
fields are the ordering columns. That is an ordinary hash aggregate with a
map-side partial step, so a key holding a third of all rows is reduced on
every mapper before the shuffle instead of landing whole in one task (which a
``row_number`` window would do).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[Column | str], payload: Sequence[str]) -> Column:
    fields = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.alias(f"__o{i}"))
    fields += [F.col(c) for c in payload]
    return F.struct(*fields)


def pick_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str],
                 payload: Sequence[str] | None = None, latest: bool = True) -> DataFrame:
    """One row per key: the greatest (``latest``) or smallest ``order`` tuple wins.

    Ties on ``order`` fall to the payload columns in the given order, so the
    result never depends on input order. Null sorts lowest in the comparison.
    Ordering columns named by string are returned too, so that a picked table
    can be merged again with the same rule.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in (payload or df.columns) if c not in keys]
    picked = (F.max if latest else F.min)(_order_struct(order, payload)).alias("__pick")
    extra = [F.col(f"__pick.__o{i}").alias(c) for i, c in enumerate(order)
             if isinstance(c, str) and c not in payload and c not in keys]
    return df.groupBy(*keys).agg(picked).select(*keys, *extra, *[F.col(f"__pick.{c}").alias(c) for c in payload])


def upsert(target: DataFrame | None, batch: DataFrame, key: str, order: Sequence[Column | str]) -> tuple[DataFrame, DataFrame]:
    """Last write wins: the batch's latest row per key replaces the stored row.

    Returns ``(merged, counts)`` where counts has one row with the inserted and
    updated key counts. Loading the same batch twice gives the same table.
    """
    cols = [c for c in batch.columns]
    winners = pick_per_key(batch, key, order, payload=[c for c in cols if c != key], latest=True).select(*cols)
    if target is None:
        counts = winners.agg(F.count("*").alias("inserted"), F.lit(0).cast("bigint").alias("updated"))
        return winners, counts
    target_cols = target.columns
    winners = winners.select(*target_cols) if set(target_cols) <= set(cols) else winners
    kept = target.join(winners.select(key), key, "left_anti")
    merged = kept.unionByName(winners.select(*target_cols))
    flagged = winners.select(key).join(target.select(key).withColumn("__stored", F.lit(True)), key, "left")
    counts = flagged.agg(F.count_if(F.col("__stored").isNull()).alias("inserted"),
                         F.count_if(F.col("__stored")).alias("updated"))
    return merged, counts


def insert_new(target: DataFrame | None, batch: DataFrame, key: str, order: Sequence[Column | str],
               ) -> tuple[DataFrame, DataFrame]:
    """First write wins: the batch's earliest row per key, only for keys not stored yet.

    Returns ``(merged, counts)``; counts has one row with the inserted key count.
    """
    cols = batch.columns
    winners = pick_per_key(batch, key, order, payload=[c for c in cols if c != key], latest=False).select(*cols)
    if target is None:
        merged = winners
        new = winners
    else:
        new = winners.join(target.select(key), key, "left_anti").select(*target.columns)
        merged = target.unionByName(new)
    return merged, new.agg(F.count("*").alias("inserted"))


def check_constraints(df: DataFrame, not_null: Sequence[str] = (), key: str | None = None,
                      foreign: Sequence[tuple[str, DataFrame, str]] = ()) -> tuple[DataFrame, DataFrame]:
    """Not-null, unique-key and foreign-key checks.

    Returns ``(ok, rejects)``; rejects carry a ``reason``. A null foreign key
    passes, like a nullable reference column in a relational table. Duplicate
    keys are all rejected, since none of them is more right than another.
    """
    reason = F.lit(None).cast("string")
    checked = df
    for c in not_null:
        reason = F.when(reason.isNull() & F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    for i, (col, parent, parent_key) in enumerate(foreign):
        flag = f"__fk{i}"
        ids = parent.select(F.col(parent_key).alias(col)).distinct().withColumn(flag, F.lit(True))
        checked = checked.join(ids, col, "left")
        reason = F.when(reason.isNull() & F.col(col).isNotNull() & F.col(flag).isNull(),
                        F.lit(f"unknown_{col}")).otherwise(reason)
    if key is not None:
        dup = df.groupBy(key).count().filter("count > 1").select(key).withColumn("__dup", F.lit(True))
        checked = checked.join(dup, key, "left")
        reason = F.when(reason.isNull() & F.col("__dup").isNotNull(), F.lit("duplicate_key")).otherwise(reason)
    checked = checked.withColumn("reason", reason)
    out_cols = df.columns
    return (checked.filter(F.col("reason").isNull()).select(*out_cols),
            checked.filter(F.col("reason").isNotNull()).select(*out_cols, "reason"))
