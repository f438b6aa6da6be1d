"""Field parsers on edge values."""

from datetime import date, datetime

from pyspark.sql import functions as F

from vidlake.functions import parsing as P


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_iso_duration(spark):
    got = one_col(spark, ["PT1H2M3S", "P1DT1S", "P0D", "", None, "PT", "P", "P1W", "PT90S", "PT1.5S"], P.iso_duration_seconds)
    assert got == [3723, 86401, 0, None, None, None, None, 604800, 90, 1]


def test_clock_seconds(spark):
    assert one_col(spark, ["01:02:03", "02:03", None, "75", "x"], P.clock_seconds) == [3723, 0, 0, 75, 0]


def test_whole_and_truncated_int(spark):
    values = ["3.7", "x", None, "12", "", "-3.7"]
    assert one_col(spark, values, P.whole_int) == [0, 0, 0, 12, 0, 0]
    assert one_col(spark, values, P.truncated_int) == [3, 0, 0, 12, 0, -3]
    assert one_col(spark, ["12d", "9007199254740993", "1e3", ".5", ".", "NaN", "9" * 30], P.truncated_int) == [0, 9007199254740993, 1000, 0, 0, 0, 0]


def test_utc_instant_ignores_the_session_zone(spark):
    """Both readings of the hour that a clock change repeats stay apart."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["2024-11-03T05:30:00Z", "2024-11-03T06:30:00Z", "1730611800000", "2024-11-03T01:30:00", "0" * 20 + "1000", "9" * 18], lambda c: P.utc_instant_ntz(c).cast("string"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-11-03 05:30:00", "2024-11-03 06:30:00", "2024-11-03 05:30:00", "2024-11-03 01:30:00", "1970-01-01 00:00:01", None]


def test_vectors_need_finite_numbers(spark):
    assert one_col(spark, ["[1, 2]", "[1, Infinity]", "[NaN, 1]", "[0, 0]"], lambda c: P.parse_vector(c, 2)) == [[1.0, 2.0], None, None, None]


def test_utc_instant(spark):
    got = one_col(spark, ["2024-07-01T22:30:00Z", "1719873000000", "2024-07-01T22:30:00.000Z", "not a date", None],
                  P.utc_instant_ntz)
    same = datetime(2024, 7, 1, 22, 30)
    assert got == [same, same, same, None, None]


def test_comment_date(spark):
    got = one_col(spark, ["2024-07-01T22:30:00Z", "2024-07-01", "junk", None, "2024-02-30"], P.comment_date)
    assert got == [date(2024, 7, 1), date(2024, 7, 1), None, None, None]


def test_clean_summary(spark):
    text = ("This are the title and description of the video.Summary text. Here you have the summary: "
            "core (do not take in count urls and social media) end")
    assert one_col(spark, [text], P.clean_summary) == ["Summary text.  core  end"]


def test_parse_vector(spark):
    good = "[" + ", ".join(["0.5"] * 4) + "]"
    got = one_col(spark, [good, "[0, 0, 0, 0]", "[1, x, 2, 3]", "[1, 2, 3]", "", None, "1, 2, 3, 4"],
                  lambda c: P.parse_vector(c, dims=4))
    assert got[0] == [0.5, 0.5, 0.5, 0.5]
    assert got[1:] == [None] * 6
