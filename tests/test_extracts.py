"""Extract files against a plain, one-by-one merge; all files are made up for the tests or read from the feed folder."""

import csv
import io
import json
import os
import random
from datetime import datetime, timedelta

import duckdb
import pytest

from vidlake.operators.extracts import EXTRACTS, loaded_rows, merge_extracts
from vidlake.plans import jobs

FILES = "file_no long, entity string, exported_at timestamp_ntz, content string"
DAY = datetime(2026, 1, 1)
LATEST = ("category", "channel")


def read_plainly(entity, content):
    try:
        if entity == "comment":
            head, *rows = [r for r in csv.reader(io.StringIO(content, newline=""), strict=True) if r]
            return [dict(zip(head, r, strict=True)) for r in rows]
        data = json.loads(content)
    except (ValueError, csv.Error):
        return []
    return list(data.values()) if entity == "channel" else data if isinstance(data, list) else [data]


def number(value, truncated):
    try:
        return int(float(value)) if truncated else int(value)
    except (TypeError, ValueError):
        return 0


def merge_plainly(files):
    """The tables and the counts per file, from merging file by file in nested loops."""
    tables, counts = {e: {} for e in EXTRACTS}, {f[0]: [f[1], 0, 0, 0, 0, 0] for f in files}
    fields = {"category": ("id", "title", None, None), "channel": ("id", "name", None, "subscriber_count"), "video": ("video_id", "title", "id_channel", "view_count"), "comment": ("id", "text", "id_video", "like_count")}
    for entity in EXTRACTS:
        key, label, parent, amount = fields[entity]
        for file_no, _, exported, content in sorted(f for f in files if f[1] == entity):
            records, best, rejected = read_plainly(entity, content), {}, 0
            for r in records:
                r = r or {}
                bad = not r.get(key)
                bad |= entity == "channel" and (not r.get("name") or not r.get("banner") or r.get("subscriber_count") in (None, ""))
                bad |= entity == "video" and (r.get("title") is None or r.get("id_channel") not in tables["channel"] or (r.get("video_category_id") is not None and r["video_category_id"] not in tables["category"]))
                bad |= entity == "comment" and (not r.get("sentiment_score") or r.get("id_video") not in tables["video"])
                if bad:
                    rejected += 1
                    continue
                age = (exported - DAY).total_seconds()
                row = (age if entity in LATEST else -age, r.get(label) or "", number(r.get(amount), entity == "comment") if amount else 0, r.get(parent) or "")
                best[r[key]] = max(row, best.get(r[key], row))
            inserted = [k for k in best if k not in tables[entity]]
            updated = [k for k in best if k in tables[entity] and best[k] > tables[entity][k]]
            tables[entity].update({k: best[k] for k in [*inserted, *updated]})
            counts[file_no] = [entity, len(records), len(inserted), len(updated), len(records) - rejected - len(inserted) - len(updated), rejected]
    rows = {(e, k, r[1], r[3], r[2], abs(r[0])) for e, table in tables.items() for k, r in table.items()}
    return rows, {(n, *c) for n, c in counts.items()}


def rows_of(tables):
    return {(r["entity"], r["id"], r["label"] or "", r["parent_id"] or "", r["amount"] or 0, (r["exported_at"] - DAY).total_seconds()) for r in loaded_rows(tables).collect()}


def made_up_files(seed, n=40):
    draw = random.Random(seed)
    pick, files = lambda *values: draw.choice(values), []
    for file_no in range(n):
        entity = pick("category", "channel", "video", "video", "comment", "comment", "playlist")
        if entity == "category":
            data = [{"id": str(draw.randrange(5)), "title": pick("A", "b", None), "assignable": True} for _ in range(4)]
        elif entity == "channel":
            data = {f"n{i}": pick(None, *[{"id": f"c{draw.randrange(5)}", "name": pick("N", "ñ", ""), "subscriber_count": pick(0, 7, "12", None), "banner": pick("x", "x", "")}] * 6) for i in range(4)}
        elif entity == "video":
            data = [{"video_id": f"v{draw.randrange(9)}", "title": pick("T", "t", "", None), "id_channel": f"c{draw.randrange(6)}", "view_count": pick(3, "44", "3.5", None), "video_category_id": pick("1", "2", None, "99"), "tags": ["a"]} for _ in range(5)]
            data = data[0] if draw.random() < 0.2 else data
        else:
            out = io.StringIO()
            writer = csv.writer(out, lineterminator=pick("\n", "\r\n"))
            writer.writerow(["id", "text", "published_at", "like_count", "sentiment_score", "id_video"])
            writer.writerows([[f"k{draw.randrange(30)}", pick("hi", 'say "hi",\nthen go', ""), "", pick("3.7", "2", "x", ""), pick("1", "5", ""), f"v{draw.randrange(10)}"] for _ in range(12)])
            data = out.getvalue()
        content = data if isinstance(data, str) else json.dumps(data, indent=1)
        files.append((file_no, entity, DAY + timedelta(hours=draw.randrange(12)), content[:-9] if draw.random() < 0.1 and entity != "comment" else content))
    return files


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_equals_merging_one_by_one(spark, seed):
    files = made_up_files(seed)
    rows, counts = merge_plainly(files)
    merged = merge_extracts(spark.createDataFrame(files, FILES))
    assert rows_of(merged.tables) == rows
    assert {tuple(r) for r in merged.counts.collect()} == counts
    assert merged.rejects.count() == sum(c[-1] for c in counts)


def test_merging_into_stored_tables(spark, scratch):
    def keep(part):
        def write(name, rows):
            rows.write.parquet(f"{scratch}/{part}/{name}")
            return spark.read.parquet(f"{scratch}/{part}/{name}")
        return write

    files = [f for f in made_up_files(5) if f[1] in LATEST] + [(f[0] + 100, *f[1:]) for f in made_up_files(6)]
    early, late = [f for f in files if f[0] < 115], [f for f in files if f[0] >= 115]
    first = merge_extracts(spark.createDataFrame(early, FILES), keep=keep("first"))
    second = merge_extracts(spark.createDataFrame(late, FILES), first.tables, keep("second"))
    again = merge_extracts(spark.createDataFrame(late, FILES), second.tables, keep("again"))
    assert all(r["inserted"] == r["updated"] == 0 for r in again.counts.collect())
    assert rows_of(again.tables) == rows_of(second.tables) >= rows_of({"category": second.tables["category"]})
    for entity in ("category", "channel"):
        whole = merge_extracts(spark.createDataFrame(files, FILES)).tables
        assert rows_of({entity: second.tables[entity]}) == rows_of({entity: whole[entity]})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_files(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    files = duckdb.connect().execute(f"SELECT file_no, entity, exported_at, content FROM read_parquet('{path}/extract_files.parquet')").fetchall()
    rows, counts = merge_plainly(files)
    found = jobs.load_extract_files(spark, path).collect()
    assert {(r["entity"], r["id"], r["label"] or "", r["parent_id"] or "", r["amount"] or 0, (r["exported_at"] - DAY).total_seconds()) for r in found} == rows
    assert len(found) == len(rows) and {tuple(r) for r in jobs.merge_extract_files(spark, path).collect()} == counts


def test_files_that_do_not_parse_are_listed(spark):
    files = spark.createDataFrame([(1, "video", DAY, "[{"), (2, "comment", DAY, 'id,text\na,"b'), (3, "playlist", DAY, "[]"), (4, "category", DAY, "[]"), (5, "channel", DAY, None)], FILES)
    merged = merge_extracts(files)
    assert sorted(r["file_no"] for r in merged.unreadable.collect()) == [1, 2, 3, 5]
    assert merged.counts.count() == 5 and loaded_rows(merged.tables).count() == 0
    assert merge_extracts(files.limit(0)).counts.count() == 0
