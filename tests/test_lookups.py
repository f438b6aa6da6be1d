"""Request look-ups: positions stay exact when one request spans many partitions."""

from pyspark.sql import functions as F

from vidlake.operators import lookups


def test_positions_of_a_large_group_across_partitions(spark):
    rows = [(1, f"id{i:05d}") for i in range(3000)] + [(2, "b"), (2, "a"), (3, "z")]
    df = spark.createDataFrame(rows, "query_id bigint, id string").repartition(7)
    got = lookups._positions(df, "query_id", "id")
    pos = {(r.query_id, r.id): r.position for r in got.collect()}
    assert len(pos) == len(rows)
    assert all(pos[(1, f"id{i:05d}")] == i + 1 for i in range(3000))
    assert pos[(2, "a")] == 1 and pos[(2, "b")] == 2 and pos[(3, "z")] == 1


def test_allow_list_listed_twice_and_unknown_ids(spark):
    videos = spark.createDataFrame([("v1", "t", "x", "c", 1), ("V1", "t", "x", "c", 2)],
                                   "id string, title_raw string, topic string, id_channel string, view_count bigint")
    allow = spark.createDataFrame([("v1",), ("v1",), ("v9",)], "video_id string")
    assert [r.id for r in lookups.allowed_videos(videos, allow).collect()] == ["v1"]
    assert lookups.allowed_videos(videos, allow).filter(F.col("id") == "V1").count() == 0


def test_rows_are_numbered_once_however_many_requests_name_their_video(spark, monkeypatch):
    comments = spark.createDataFrame([(f"c{i}", "t", 1, 3, "v1") for i in range(9)] + [("d", "t", 1, 3, "v2"), ("e", "t", 1, 3, "v3")],
                                     "id string, text string, like_count bigint, sentiment_score int, id_video string")
    requests = spark.createDataFrame([(1, "v1"), (2, "v1"), (3, "v1"), (4, "v2"), (5, None), (6, "v9")], "query_id bigint, seed_video_id string")
    numbered, positions = [], lookups._positions
    monkeypatch.setattr(lookups, "_positions", lambda df, *by: numbered.append(df.count()) or positions(df, *by))
    got = sorted((r.query_id, r.id, r.position) for r in lookups.comments_of_seed_videos(requests, comments).collect())
    assert got == [(q, f"c{i}", i + 1) for q in (1, 2, 3) for i in range(9)] + [(4, "d", 1)]
    assert numbered == [10]
