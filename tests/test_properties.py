"""Properties of the loads: results ignore partitioning and order; every input row is accounted for."""

import os

from pyspark.sql import functions as F

from vidlake.operators import duplicates, ingest
from vidlake.sources.tables import read_table

FEEDS = ("category_feed", "channel_feed", "video_api", "video_summaries", "comment_feed")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_loads_ignore_partitioning_and_order(spark, data_root):
    folder = os.path.join(data_root, "odd")
    plain = {n: read_table(spark, folder, n) for n in FEEDS}
    shuffled = {n: df.repartition(5).orderBy(F.rand(7)) for n, df in plain.items()}
    a = ingest.load_all(*[plain[n] for n in FEEDS])
    b = ingest.load_all(*[shuffled[n] for n in FEEDS])
    for name in ("categories", "channels", "videos", "comments"):
        assert _rows(getattr(a, name)) == _rows(getattr(b, name)), name
    assert _rows(duplicates.duplicate_groups(a.comments)) == _rows(duplicates.duplicate_groups(b.comments))


def test_every_input_row_is_accounted_for(spark, data_root):
    folder = os.path.join(data_root, "odd")
    feeds = {n: read_table(spark, folder, n) for n in FEEDS}
    tables = ingest.load_all(*[feeds[n] for n in FEEDS])
    for r in ingest.load_report(tables).collect():
        assert r.input_rows == r.inserted + r.duplicates + r.rejected + r.filtered
        assert r.duplicates >= 0 and r.inserted >= 0
    accepted = ingest.comment_rows(feeds["comment_feed"], tables.videos).filter(F.col("reason").isNull()).count()
    rejected = ingest.comment_rejects(feeds["comment_feed"], tables.videos).count()
    assert accepted + rejected == feeds["comment_feed"].count()
