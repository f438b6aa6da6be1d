"""Streams in several micro-batches with a restart; CSV export and document store round trips."""

import os

import pytest
from pyspark.sql import functions as F

from vidlake.operators import documents, duplicates, ingest
from vidlake.sources import fs
from vidlake.sources.files import read_csv, write_csv_export
from vidlake.streaming import loads as streams

FEED_SCHEMA = ("id string, text string, published_at string, like_count string, sentiment_score int, "
               "id_video string, export_seq bigint")


# Made-up export rows; the last file holds the smaller export position of c1, which must win.
COMMENT_PARTS = [
    [("c1", "second", "2024-01-02T10:00:00Z", "5", 4, "v1", 9), ("c2", "Hi", "2024-01-01", "3.7", 5, "v2", 2)],
    [("c3", None, "junk", "x", 1, "v9", 3), ("c4", "Hi", None, None, 2, "v1", 4), ("c5", "x", None, "1", None, "v1", 5)],
    [("c1", "first", "2024-01-01T10:00:00Z", "1", 3, "v1", 1), ("c2", "Hi", "2024-01-01", "3.7", 5, "v2", 2)],
]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def write_parts(spark, path, parts, schema):
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_comment_stream_matches_batch_load_in_any_split(spark, scratch):
    videos = spark.createDataFrame([("v1",), ("v2",)], "id string")
    src, run = os.path.join(scratch, "feed"), streams.StreamRun(os.path.join(scratch, "run"))
    write_parts(spark, src, COMMENT_PARTS, FEED_SCHEMA)
    feed = spark.createDataFrame([r for p in COMMENT_PARTS for r in p], FEED_SCHEMA)
    batch = ingest.load_comments(feed, videos)
    streamed = streams.comment_stream(spark, src, videos, run)
    assert rows_of(streamed) == rows_of(batch)
    assert streamed.filter(F.col("id") == "c1").first().text == "first"
    assert rows_of(streams.rejects(spark, run, "comment")) == rows_of(ingest.comment_rejects(feed, videos))
    groups = duplicates.duplicate_groups(streamed)
    assert rows_of(groups) == rows_of(duplicates.duplicate_groups(batch))
    assert [r.frequency for r in groups.collect()] == [2]
    # A restart without new files changes nothing; neither does merging the batches before more arrive.
    assert rows_of(streams.comment_stream(spark, src, videos, run)) == rows_of(batch)
    streams.merge_batches(spark, run)
    late = [("c6", "late", None, "1", 3, "v2", 10), ("c4", "older", None, None, 2, "v1", 0)]
    write_parts(spark, src, [late], FEED_SCHEMA)
    want = ingest.load_comments(feed.unionByName(spark.createDataFrame(late, FEED_SCHEMA)), videos)
    assert rows_of(streams.comment_stream(spark, src, videos, run)) == rows_of(want)
    assert len(os.listdir(run.rows)) == 5


def test_a_batch_meets_only_the_videos_that_it_names(spark, scratch, monkeypatch):
    videos = spark.range(500).selectExpr("concat('v', id) as id")
    src, run = os.path.join(scratch, "feed"), streams.StreamRun(os.path.join(scratch, "run"))
    write_parts(spark, src, COMMENT_PARTS, FEED_SCHEMA)
    met, check = [], ingest.comment_rows
    monkeypatch.setattr(ingest, "comment_rows", lambda batch, known: met.append(known.count()) or check(batch, known))
    assert {r.id for r in streams.comment_stream(spark, src, videos, run).collect()} == {"c1", "c2", "c3", "c4"}
    assert len(met) >= 3 and max(met) == 2


def test_a_batch_sends_no_ids_through_the_driver(spark, scratch, monkeypatch):
    videos = spark.createDataFrame([("v1",), ("v2",)], "id string")
    src, run = os.path.join(scratch, "feed"), streams.StreamRun(os.path.join(scratch, "run"))
    write_parts(spark, src, COMMENT_PARTS, FEED_SCHEMA)
    plans, check = [], ingest.comment_rows

    def checked(batch, known):
        rows = check(batch, known)
        if batch.count():
            rows.collect()
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(ingest, "comment_rows", checked)
    assert {r.id for r in streams.comment_stream(spark, src, videos, run).collect()} == {"c1", "c2", "c4"}
    assert len(plans) >= 3 and not any("Broadcast" in p for p in plans)


@pytest.mark.parametrize("stored", [False, True])
def test_a_stream_stopped_around_the_storing_of_a_batch_goes_on_without_loss_or_repeats(spark, scratch, monkeypatch, stored):
    videos = spark.createDataFrame([("v1",), ("v2",)], "id string")
    src, run = os.path.join(scratch, "feed"), streams.StreamRun(os.path.join(scratch, "run"))
    write_parts(spark, src, COMMENT_PARTS, FEED_SCHEMA)
    feed = spark.createDataFrame([r for p in COMMENT_PARTS for r in p], FEED_SCHEMA)
    rename = fs.rename

    def stop(session, source, target):
        if stored or not target.endswith("1"):
            rename(session, source, target)
        if target.endswith("1"):
            raise RuntimeError("stopped")

    monkeypatch.setattr(fs, "rename", stop)
    with pytest.raises(Exception, match="stopped"):
        streams.comment_stream(spark, src, videos, run)
    assert len(os.listdir(run.rows)) == 1 + stored
    monkeypatch.setattr(fs, "rename", rename)
    assert rows_of(streams.comment_stream(spark, src, videos, run)) == rows_of(ingest.load_comments(feed, videos))
    assert rows_of(streams.rejects(spark, run, "comment")) == rows_of(ingest.comment_rejects(feed, videos))


def test_csv_export_round_trip(spark, scratch):
    # Made-up comment texts with commas, quotes, newlines, spaces and an empty text.
    rows = [("c1", 'a, "quoted"\nline', "2024-01-01", 1), ("c2", "", None, 0), ("c3", "  spaced  ", "2024-01-02", 2),
            ("c4", "ünïcode ✓ \r\n end", None, 3)]
    df = spark.createDataFrame(rows, "id string, text string, published_at string, like_count bigint").withColumn(
        "published_at", F.to_date("published_at"))
    path = os.path.join(scratch, "csv")
    write_csv_export(df, path, rows_per_file=2)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) >= 2


def test_document_store_replaces_by_id(spark, scratch):
    store = documents.DocumentStore(spark, os.path.join(scratch, "store"))
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "id string, v int")
    report = documents.publish_checked(store, first)
    assert (report.written, report.failed, report.total) == (2, 1, 2)
    second = spark.createDataFrame([("b", 20), ("c", 30)], "id string, v int")
    report = store.publish(second)
    assert report.total == 3
    assert sorted(map(tuple, store.read().collect())) == [("a", 1), ("b", 20), ("c", 30)]
    store.publish(second)
    assert sorted(map(tuple, store.read().collect())) == [("a", 1), ("b", 20), ("c", 30)]


def test_video_stream_keeps_the_earliest_fetch_arriving_last(spark, scratch, data_root):
    feed = spark.read.parquet(os.path.join(data_root, "odd", "video_api.parquet"))
    channels = ingest.load_channels(spark.read.parquet(os.path.join(data_root, "odd", "channel_feed.parquet")))
    summaries = spark.read.parquet(os.path.join(data_root, "odd", "video_summaries.parquet"))
    src = os.path.join(scratch, "videos")
    # Latest fetches first, earliest last, one file per micro-batch.
    with_s = feed.withColumn("__s", F.unix_micros(F.col("fetched_at").cast("timestamp")))
    mid = with_s.approxQuantile("__s", [0.5], 0.0)[0]
    with_s.filter(F.col("__s") > mid).drop("__s").coalesce(1).write.mode("append").parquet(src)
    with_s.filter(F.col("__s") <= mid).drop("__s").coalesce(1).write.mode("append").parquet(src)
    run = streams.StreamRun(os.path.join(scratch, "run"))
    batch = rows_of(ingest.load_videos(feed, ingest.video_topics(feed, summaries), channels))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of(streams.video_stream(spark, src, channels, summaries, run, max_files_per_trigger=1)) == batch
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(os.listdir(run.rows)) == 2
    assert rows_of(streams.rejects(spark, run, "video")) == rows_of(ingest.video_rejects(feed, channels))


def test_json_export_in_bounded_parts(spark, scratch):
    from vidlake.sources.files import write_json_export
    from vidlake.sources.tables import scan
    df = spark.range(25).select(F.col("id").cast("string").alias("id"), (F.col("id") * 2).alias("v"))
    path = os.path.join(scratch, "json")
    write_json_export(df.coalesce(1), path, rows_per_file=10)
    parts = sorted(f for f in os.listdir(path) if f.endswith(".json"))
    assert len(parts) == 3
    back = spark.read.schema(df.schema).json(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    df.write.parquet(os.path.join(scratch, "t.parquet"))
    assert scan(spark, scratch, "t", ["v"]).columns == ["v"]


def test_channel_stream_keeps_the_latest_fetch_when_an_older_one_arrives_later(spark, scratch):
    from datetime import datetime
    schema = ("lookup_name string, id string, name string, language string, description string, "
              "subscriber_count bigint, banner string, custom_url string, handle string, fetched_at timestamp_ntz")
    newer = [("A", "UC1", "A", "es", None, 20, "b", None, "@a", datetime(2026, 2, 1))]
    older = [("A", "UC1", "A", "es", None, 10, "b", None, "@a", datetime(2026, 1, 1)),
             ("B", "UC2", "B", None, None, None, "b", None, "@b", datetime(2026, 1, 1))]   # rejected
    src = os.path.join(scratch, "channels")
    for rows in (newer, older):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    run = streams.StreamRun(os.path.join(scratch, "run"))
    got = [tuple(r) for r in streams.channel_stream(spark, src, run, max_files_per_trigger=1).collect()]
    assert got == [("UC1", "A", "es", None, 20, "b", "@a")]
    rejected = streams.rejects(spark, run, "channel").collect()
    assert [(r.id, r.reason) for r in rejected] == [("UC2", "missing_field")]


def test_small_changes_leave_stored_files_alone(spark, scratch):
    root = os.path.join(scratch, "store")
    store = documents.DocumentStore(spark, root)
    rows = {f"d{i}": (i, [float(i)], None) for i in range(200)}
    table = lambda: spark.createDataFrame([(k, *v) for k, v in rows.items()], "id string, n int, v array<float>, w array<float>")
    store.publish(table())
    for step in range(3):
        rows.pop(f"d{step}")
        rows[f"new{step}"] = (step, None, None)
        rows["d50"] = (50, None, [50.0]) if step == 0 else (step, [1.0], None)
        actions, report = documents.sync(store, table())
        assert {tuple(r) for r in actions.collect()} == {(f"d{step}", "delete"), (f"new{step}", "insert"), ("d50", "replace")}
        assert (report.written, report.deleted, report.total) == (2, 1, 200)
        assert {r[0]: tuple(r)[1:] for r in store.read().collect()} == rows
        assert documents.sync(store, table())[0].isEmpty()
    assert [f for f in os.listdir(root) if f.startswith("version=")] == ["version=000001"]
    rows = {k: (-1, None, None) for k in rows}
    assert documents.sync(store, table())[1].written == 200
    assert {r[0]: tuple(r)[1:] for r in store.read().collect()} == rows and " " not in store.current_version()


def test_fingerprints_change_with_the_files(spark, scratch):
    folder = os.path.join(scratch, "feeds; path=x")
    assert fs.fingerprint(spark, folder) == ()
    for name in ("a/one", "a/b/two, three", "four"):
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w") as f:
            f.write(name)
    seen = fs.fingerprint(spark, folder)
    assert [(path, n) for path, n, _ in seen] == [("/a/b/two, three", 14), ("/a/one", 5), ("/four", 4)]
    os.utime(os.path.join(folder, "four"), (1, 1))
    assert fs.fingerprint(spark, folder) != seen and len(fs.fingerprint(spark, folder)) == 3
