"""Raw extract files, one per row, merged into category, channel, video and comment tables.

A file holds a JSON array of records (or one lone record), a JSON object from
name to record, or CSV, by its entity. Files may arrive late and repeat what
others hold: each table keeps one winner per id, by export time, so the order
of arrival never changes it. What each file has changed follows from the best
row stored before it, a running maximum per id, so all files merge in one pass.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import is_blank, truncated_int, whole_int
from .merge import pick_per_key


@dataclass(frozen=True)
class Extract:
    """The records of one entity: their fields, and which of them name, rank and link a record."""

    fields: tuple[str, ...]
    key: str
    label: str
    amount: tuple[str, Callable[[str], Column]] | None = None   # a field, and how it is read as a number
    parents: tuple[tuple[str, str], ...] = ()   # (field, entity that it must name)
    optional_parents: tuple[str, ...] = ()      # of these, the fields that may be null
    required: tuple[str, ...] = ()              # fields that may be neither null nor empty
    not_null: tuple[str, ...] = ()              # fields that may be empty but not null
    latest_wins: bool = False                   # else the earliest export
    blank_label: bool = False                   # a null label reads as ''


EXTRACTS = {
    "category": Extract(("id", "title", "assignable"), "id", "title", latest_wins=True),
    "channel": Extract(("id", "name", "language", "description", "subscriber_count", "banner", "custom_url", "handle"), "id", "name", ("subscriber_count", whole_int),
                       required=("name", "banner", "subscriber_count"), latest_wins=True),
    "video": Extract(("video_id", "id_channel", "title", "description", "language", "published_at", "view_count", "like_count", "comment_count", "duration",
                      "thumbnails", "tags", "video_category_id", "summary"), "video_id", "title", ("view_count", whole_int),
                     (("id_channel", "channel"), ("video_category_id", "category")), ("video_category_id",), not_null=("title",)),
    "comment": Extract(("id", "text", "published_at", "like_count", "sentiment_score", "id_video"), "id", "text", ("like_count", truncated_int),
                       (("id_video", "video"),), required=("sentiment_score",), blank_label=True),
}
ORDER = ["latest", "label", "amount", "parent_id"]


# ------------------------------------------------------------------- parsing

def _csv_records(files: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """CSV files with a header line to an array of records each; null for a file without the key's column or with rows of another width.

    A quoted value may hold line ends and doubled quotes. An empty file has no header, so it doesn't parse.
    """
    record = pa.struct([(f, pa.string()) for f in fields])

    def parse(text: str) -> list[dict] | None:
        try:
            rows = [r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r]
        except csv.Error:
            return None
        if not rows or fields[0] not in rows[0] or any(len(r) != len(rows[0]) for r in rows):
            return None
        return [dict(zip(rows[0], r)) for r in rows[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 31)
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                yield pa.RecordBatch.from_arrays([row.column(0), row.column(1), pa.array([parse(row.column(2)[0].as_py())], pa.list_(record))], ["file_no", "exported_at", "records"])

    kinds = ",".join(f"{f}:string" for f in fields)
    return files.select("file_no", "exported_at", "content").mapInArrow(run, f"file_no long, exported_at timestamp_ntz, records array<struct<{kinds}>>")


def parsed_files(files: DataFrame, entity: str) -> DataFrame:
    """(file_no, exported_at, records) for each file of ``entity``; ``records`` is null where the file doesn't parse.

    All values are read as text, nested ones as their JSON.
    """
    extract = EXTRACTS[entity]
    own = files.where(F.col("entity") == entity).withColumn("content", F.coalesce("content", F.lit("")))
    if entity == "comment":
        return _csv_records(own, extract.fields)
    record = "struct<" + ",".join(f"{f}:string" for f in extract.fields) + ">"
    content = F.col("content")
    records = F.map_values(F.from_json(content, f"map<string,{record}>")) if entity == "channel" else F.from_json(content, f"array<{record}>")
    return own.select("file_no", "exported_at", records.alias("records"))


# ------------------------------------------------------------------- merging

def _ranked(rows: DataFrame, extract: Extract) -> DataFrame:
    """Add what decides between rows of one id: label, amount, parent_id and ``latest``, greater for the export that wins."""
    age = F.col("exported_at") - F.lit("1970-01-01T00:00:00").cast("timestamp_ntz")
    amount = F.lit(None).cast("bigint") if extract.amount is None else extract.amount[1](extract.amount[0])
    label = F.coalesce(extract.label, F.lit("")) if extract.blank_label else F.col(extract.label)
    parent = F.col(extract.parents[0][0]) if extract.parents else F.lit(None).cast("string")
    return rows.withColumns({"latest": age if extract.latest_wins else -age, "label": label, "amount": amount, "parent_id": parent})


def _reason(extract: Extract) -> Column:
    missing = [is_blank(f) for f in extract.required] + [F.col(f).isNull() for f in extract.not_null]
    reason = F.when(is_blank(extract.key), "missing_id")
    for condition in missing:
        reason = reason.when(condition, "missing_field")
    for at, (name, _) in enumerate(extract.parents):
        unknown = F.col(f"_known{at}").isNull()
        reason = reason.when(unknown & F.col(name).isNotNull() if name in extract.optional_parents else unknown, "unknown_parent")
    return reason


@dataclass
class MergedExtracts:
    """The tables after a merge, what each file did, and what was turned away."""

    tables: dict[str, DataFrame] = field(default_factory=dict)   # per entity: its fields, label, amount, parent_id and exported_at
    counts: DataFrame | None = None                              # per file: records, inserted, updated, ignored and rejected
    rejects: DataFrame | None = None                             # (file_no, entity, id, reason) of every rejected record
    unreadable: DataFrame | None = None                          # (file_no, entity) of files that don't parse or hold no known entity


def merge_extracts(files: DataFrame, stored: dict[str, DataFrame] | None = None, keep=lambda name, rows: rows) -> MergedExtracts:
    """Merge files (file_no, entity, exported_at, content) into ``stored`` tables, as if one by one by ``file_no``.

    Categories come first, then channels, videos and comments, so that parents
    are known before their children. ``stored`` holds the tables of an earlier
    merge; without it the tables are new. For categories and channels the
    latest export of an id wins, for videos and comments the earliest; ties go
    to the greatest label, amount and parent_id in turn, then to the greatest
    other fields, so no order of files changes the tables. ``keep(name, rows)`` may write an intermediate or final table and
    return it as read back; it is called once for each entity's parsed records
    and once for its table.
    """
    merged = MergedExtracts()
    rejects, changes, readable = [], [], []
    for entity, extract in EXTRACTS.items():
        parsed = parsed_files(files, entity)
        readable.append(parsed.where(F.col("records").isNotNull()).select("file_no"))
        rows = parsed.select("file_no", "exported_at", F.explode("records").alias("r")).select("file_no", "exported_at", *(F.col(f"r.{f}").alias(f) for f in extract.fields))
        for at, (name, parent) in enumerate(extract.parents):
            known = merged.tables[parent].select(F.col(EXTRACTS[parent].key).alias(f"_id{at}"), F.lit(True).alias(f"_known{at}"))
            rows = rows.join(known, F.col(name) == F.col(f"_id{at}"), "left").drop(f"_id{at}")
        checked = keep(f"{entity}-records", _ranked(rows, extract).withColumn("reason", _reason(extract)).drop(*(f"_known{at}" for at in range(len(extract.parents)))))

        columns = [f for f in dict.fromkeys([*extract.fields, "label", "amount", "parent_id", "exported_at"]) if f != extract.key]
        accepted = checked.where(F.col("reason").isNull()).drop("reason")
        before = (stored or {}).get(entity)
        if before is not None:
            accepted = accepted.unionByName(_ranked(before, extract).withColumn("file_no", F.lit(None).cast("long")).select(*accepted.columns))
        table = pick_per_key(accepted, extract.key, ORDER, columns, latest=True)
        merged.tables[entity] = keep(entity, table.select(extract.key, *columns))

        # A file's best row per id, against the best one stored before the file.
        best = accepted.groupBy(extract.key, "file_no").agg(F.max(F.struct(*ORDER)).alias("best"))
        earlier = Window.partitionBy(extract.key).orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
        change = best.withColumn("stored", F.max("best").over(earlier)).where(F.col("file_no").isNotNull())
        changes.append(change.groupBy("file_no").agg(F.count_if(F.col("stored").isNull()).alias("inserted"), F.count_if(F.col("best") > F.col("stored")).alias("updated")))
        changes[-1] = checked.groupBy("file_no").agg(F.count("*").alias("records"), F.count("reason").alias("rejected")).join(changes[-1], "file_no", "left")
        rejects.append(checked.where(F.col("reason").isNotNull()).select("file_no", F.lit(entity).alias("entity"), F.col(extract.key).alias("id"), "reason"))

    together = lambda parts: parts[0] if len(parts) == 1 else parts[0].unionByName(together(parts[1:]))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    per_file = files.select("file_no", "entity").join(together(changes), "file_no", "left").select("file_no", "entity", *(zero(c).alias(c) for c in ("records", "inserted", "updated", "rejected")))
    ignored = F.col("records") - F.col("rejected") - F.col("inserted") - F.col("updated")
    merged.counts = per_file.select("file_no", "entity", "records", "inserted", "updated", ignored.alias("ignored"), "rejected")
    merged.rejects = together(rejects)
    merged.unreadable = files.select("file_no", "entity").join(together(readable), "file_no", "left_anti")
    return merged


def loaded_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded record of any entity: (entity, id, label, parent_id, amount, exported_at)."""
    rows = None
    for entity, table in tables.items():
        part = table.select(F.lit(entity).alias("entity"), F.col(EXTRACTS[entity].key).alias("id"), "label", "parent_id", "amount", "exported_at")
        rows = part if rows is None else rows.unionByName(part)
    return rows
