"""Load rules on small built feeds: rejects, winners, idempotence and order."""

from datetime import datetime

from pyspark.sql import functions as F

from vidlake.operators import ingest, merge

T1, T2 = datetime(2026, 1, 1), datetime(2026, 2, 1)
CHANNEL_SCHEMA = ("lookup_name string, id string, name string, language string, description string, "
                  "subscriber_count bigint, banner string, custom_url string, handle string, fetched_at timestamp_ntz")


def test_channel_rules(spark):
    rows = [
        ("A", "UC1", "A", "", None, 0, "b", None, "@a", T1),          # zero subscribers is valid
        ("A", "UC1", "A", "", None, 5, "", None, "@a", T2),            # newer but rejected: empty banner
        ("B", "UC2", "B", None, "d", None, "b", "cu", "@b", T1),       # null subscribers
        ("C", "", "C", None, None, 1, "b", None, None, T1),            # empty id
        ("D", "UC3", "D", "es", "d", 7, "b", "", "@d", T1),
        ("D", "UC3", "D", "es", "d", 7, "b", "", "@d", T1),            # exact repeat
    ]
    feed = spark.createDataFrame(rows, CHANNEL_SCHEMA)
    got = {r.id: r for r in ingest.load_channels(feed).collect()}
    assert set(got) == {"UC1", "UC3"}
    assert got["UC1"].subscriber_count == 0
    assert got["UC3"].category_link == "@d"
    reasons = sorted((r.id, r.reason) for r in ingest.channel_rejects(feed).collect())
    assert reasons == [("", "missing_id"), ("UC1", "missing_field"), ("UC2", "missing_field")]


def test_category_ties_and_reload(spark):
    rows = [("27", "Education", True, "o", T1), ("27", "Education ", None, "o", T2), ("27", " Education", True, "o", T2),
            ("28", None, None, None, T1)]
    feed = spark.createDataFrame(rows, "id string, title string, assignable boolean, channel_id string, "
                                       "fetched_at timestamp_ntz")
    got = {r.id: r for r in ingest.load_categories(feed).collect()}
    assert got["27"].title == "Education "        # greatest title among the latest
    assert got["27"].assignable is False          # null becomes false
    assert got["28"].assignable is False
    shuffled = ingest.load_categories(feed.repartition(3).orderBy(F.rand(1)))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, ingest.load_categories(feed).collect()))


def test_upsert_and_insert_new_are_idempotent(spark):
    batch = spark.createDataFrame([("k1", 1, "a"), ("k1", 2, "b"), ("k2", 1, "c")], "id string, seq int, v string")
    first, counts = merge.upsert(None, batch, "id", ["seq"])
    assert sorted(map(tuple, first.collect())) == [("k1", 2, "b"), ("k2", 1, "c")]
    again, counts = merge.upsert(first, batch, "id", ["seq"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    assert counts.first().asDict() == {"inserted": 0, "updated": 2}
    kept, _ = merge.insert_new(None, batch, "id", ["seq"])
    assert sorted(map(tuple, kept.collect())) == [("k1", 1, "a"), ("k2", 1, "c")]
    kept2, ins = merge.insert_new(kept, batch, "id", ["seq"])
    assert kept2.count() == 2 and ins.first().inserted == 0


def test_check_constraints(spark):
    parent = spark.createDataFrame([("v1",)], "id string")
    child = spark.createDataFrame([("c1", "v1", "x"), ("c2", "v9", "y"), ("c3", None, "z"), ("c3", "v1", None)],
                                  "id string, id_video string, text string")
    ok, bad = merge.check_constraints(child, not_null=["text"], key="id", foreign=[("id_video", parent, "id")])
    assert sorted(r.id for r in ok.collect()) == ["c1"]
    assert sorted((r.id, r.reason) for r in bad.collect()) == [
        ("c2", "unknown_id_video"), ("c3", "duplicate_key"), ("c3", "null_text")]


def test_reload_feed_folder_twice(spark, data_root):
    from vidlake.plans.loads import load_from_feeds
    a = load_from_feeds(spark, f"{data_root}/odd").comments
    b = load_from_feeds(spark, f"{data_root}/odd").comments
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == a.select("id").distinct().count()


def test_unknown_categories_are_named(spark):
    videos = spark.createDataFrame([("v1", "27"), ("v2", "99"), ("v3", None)], "id string, id_category string")
    cats = spark.createDataFrame([("27", "Education")], "id string, title string")
    got = {r.id: r.video_category for r in ingest.name_video_categories(videos, cats).collect()}
    assert got == {"v1": "Education", "v2": "Desconocido", "v3": "Desconocido"}


def test_request_resolution_order_and_ties(spark):
    channels = spark.createDataFrame([
        ("UC2", "Eco TV", "@eco"), ("UC1", "Eco TV", "@eco"), ("UC3", "Iris", "@iris"), ("UC4", "Lab", None)],
        "id string, name string, handle string")
    requests = spark.createDataFrame([
        (1, "@eco", None, None), (2, "iris", None, None), (3, None, "Eco TV", "UC4"), (4, "@nowhere", " eco tv", "UC4"),
        (5, "", None, None), (6, "@iris", "Lab", "UC9"), (7, None, None, None)],
        "request_id bigint, preferred_key string, display_name string, fallback_id string")
    got = {r.request_id: (r.channel_id, r.matched_by) for r in
           ingest.resolve_channel_requests(requests, channels).collect()}
    assert got == {1: ("UC1", "handle"), 2: ("UC3", "username"), 3: ("UC1", "name"), 4: ("UC4", "fallback"),
                   5: (None, None), 6: ("UC3", "handle"), 7: (None, None)}
