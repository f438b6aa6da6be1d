"""Engagement statistics and duplicate comments on small built tables."""

from datetime import date, datetime

from vidlake.operators import analytics, duplicates

VIDEO_SCHEMA = "id string, id_channel string, duration bigint, like_count bigint, comment_count bigint, published_at timestamp_ntz"


def channels(spark):
    return spark.createDataFrame([("c1", "Same"), ("c2", "Same"), ("c3", "Other")], "id string, name string")


def test_channel_engagement_groups_by_name_and_nulls_zero_ratio(spark):
    v = spark.createDataFrame([
        ("v1", "c1", 120, 10, 5, None), ("v2", "c2", 240, 30, 15, None),
        ("v3", "c3", 60, 0, 0, None), ("v4", "c3", None, 5, 5, None)], VIDEO_SCHEMA)
    got = {r.channel: r for r in analytics.channel_engagement(v, channels(spark)).collect()}
    assert got["Same"].avg_minutes == 3.0 and got["Same"].avg_likes == 20.0
    assert got["Same"].minutes_per_like == 3.0 / 20.0
    assert got["Other"].avg_likes == 0.0 and got["Other"].minutes_per_like is None


def test_seasonal_correlation_thresholds_and_constant_groups(spark):
    rows = []
    for i in range(5):   # five school-month videos, likes constant: r is null
        rows.append((f"a{i}", "c3", 60, 7, i, datetime(2024, 3, 1 + i)))
    for i in range(4):   # four holiday videos: below the threshold
        rows.append((f"b{i}", "c3", 60, i, i, datetime(2024, 7, 1 + i)))
    v = spark.createDataFrame(rows, VIDEO_SCHEMA)
    got = [tuple(r) for r in analytics.seasonal_correlation(v, channels(spark)).collect()]
    assert got == [("Other", "escolar", None, 5)]


def test_daypart_uses_madrid_summer_time(spark):
    v = spark.createDataFrame([
        ("v1", "c1", 1, 4, 2, datetime(2024, 7, 1, 22, 30)), ("v2", "c1", 1, 6, 0, datetime(2024, 1, 1, 22, 30))],
        VIDEO_SCHEMA)
    got = {r.daypart: r for r in analytics.daypart_stats(v).collect()}
    assert set(got) == {"00-06", "18-24"}
    assert got["00-06"].avg_likes_per_comment == 2.0 and got["00-06"].sd_likes is None
    assert got["18-24"].avg_likes_per_comment is None


def test_duplicate_groups_are_exact_and_case_sensitive(spark):
    c = spark.createDataFrame([
        ("1", "Hi", date(2024, 1, 2), 1, "v1"), ("2", "Hi", date(2024, 1, 1), 3, "v1"), ("3", "hi", None, 0, "v2"),
        ("4", "", None, 0, "v2"), ("5", "", None, 2, "v3")],
        "id string, text string, published_at date, like_count bigint, id_video string")
    groups = {r.text: r for r in duplicates.duplicate_groups(c).collect()}
    assert set(groups) == {"Hi", ""}
    hi = groups["Hi"]
    assert (hi.frequency, hi.first_date, hi.last_date, hi.videos, hi.video_ids, hi.avg_likes) == (
        2, date(2024, 1, 1), date(2024, 1, 2), 1, ["v1"], 2.0)
    assert groups[""].first_date is None and groups[""].video_ids == ["v2", "v3"]
    rows = duplicates.duplicate_rows(c, duplicates.duplicate_groups(c))
    assert sorted(r.id for r in rows.collect()) == ["1", "2", "4", "5"]
    totals = duplicates.duplicate_totals(duplicates.duplicate_groups(c)).first()
    assert (totals.duplicated_comments, totals.groups, totals.max_frequency, totals.mean_frequency) == (4, 2, 2, 2.0)
    report = duplicates.duplicate_report(duplicates.duplicate_groups(c), rows, top=1, examples=1).collect()
    assert [(r.rank, r.text, r.example_ids) for r in report] == [(1, "", ["4"])]


def test_duplicate_totals_without_groups(spark):
    c = spark.createDataFrame([("1", "a", None, 0, "v")],
                              "id string, text string, published_at date, like_count bigint, id_video string")
    t = duplicates.duplicate_totals(duplicates.duplicate_groups(c)).first()
    assert tuple(t) == (0, 0, None, None)
