"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as the column ``name``.

    Rows are dealt by a hash of ``key`` into as many buckets as the square
    root of the table's length and numbered there; the totals of the buckets
    before are added. So neither a bucket nor the list of totals outgrows a
    task, even if one group holds most of the rows. ``rows`` is read three
    times: pass a stored table. Null groups and keys are numbered like others.
    """
    buckets = max(1, round(rows.count() ** 0.5))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy("_group").orderBy("_bucket_of").rowsBetween(Window.unboundedPreceding, -1)
    totals = (dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_bucket_of")).count()
              .withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = Window.partitionBy(group, "_bucket").orderBy(key)
    return (dealt.withColumn("_place", F.row_number().over(within) - 1)
            .join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_bucket_of")))
            .withColumn(name, F.col("_place") + F.col("_before"))
            .drop("_bucket", "_place", "_group", "_bucket_of", "_before"))


def number_in_order(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all ``rows`` from 0 without gaps in the given order, as the column ``name`` (long).

    Rows are dealt to partitions by ranges of ``order`` and numbered there;
    only the number of rows of each partition reaches the driver. ``rows`` is
    read twice, the first time for a sample: pass a stored table. Rows equal in
    all of ``order`` are numbered in any order.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    # The id holds the partition in its upper 31 bits and the place there in the lower 33.
    partition, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    totals = sorted(sorted_rows.groupBy(partition.cast("int").alias("partition")).count().collect())
    before, start = {}, 0
    for number, count in totals:
        before[number], start = start, start + count
    starts = F.array(*(F.lit(before.get(n, 0)).cast("long") for n in range(max(before, default=0) + 1)))
    return sorted_rows.withColumn(name, F.element_at(starts, partition.cast("int") + 1) + place).drop("_id")
