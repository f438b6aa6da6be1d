"""Raw file readers, enrichment runners and the resumable whole load."""

import json
import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from vidlake.operators import documents, enrich, ingest
from vidlake.plans import refresh
from vidlake.sources import files, fs, ntriples
from vidlake.sources.files import read_json_records, read_keyed_json

CATEGORY = StructType([StructField("id", StringType()), StructField("title", StringType()),
                       StructField("assignable", BooleanType()), StructField("channelId", StringType())])


def test_json_records_array_and_lone_object(spark, scratch):
    with open(os.path.join(scratch, "a.json"), "w") as f:
        json.dump([{"id": "1", "title": "Film", "assignable": True}, {"id": "2", "title": None}], f, indent=1)
    with open(os.path.join(scratch, "b.json"), "w") as f:
        json.dump({"id": "3", "title": "Music", "channelId": "UC"}, f)
    got = sorted(tuple(r) for r in read_json_records(spark, scratch, CATEGORY).collect())
    assert got == [("1", "Film", True, None), ("2", None, None, None), ("3", "Music", None, "UC")]


def test_keyed_json(spark, scratch):
    value = StructType([StructField("id", StringType()), StructField("subscriber_count", LongType())])
    path = os.path.join(scratch, "channels.json")
    with open(path, "w") as f:
        json.dump({"Eco TV": {"id": "UC1", "subscriber_count": 5}, "Iris": None}, f, indent=2)
    got = sorted((r.lookup_name, r.id) for r in read_keyed_json(spark, path, value).collect())
    assert got == [("Eco TV", "UC1"), ("Iris", None)]


def test_flatten_channel_resources(spark):
    schema = """id string, snippet struct<title:string,description:string,customUrl:string,defaultLanguage:string,thumbnails:struct<high:struct<url:string>>>,
                statistics struct<subscriberCount:string>"""
    rows = [("c1", (" Name ", "d", "@n", None, (("u",),)), ("12",)), ("c2", None, None), ("c3", ("N", None, None, "es", (None,)), ("",)), ("c4", None, ("many",)), ("c5", None, ("-3",)), ("c2", None, None)]
    got = sorted(tuple(r) for r in ingest.flatten_channel_resources(spark.createDataFrame(rows, schema)).collect())
    assert got == [("c1", " Name ", "", "d", 12, "u", "@n", "@n"), *[("c2", "", "", "", 0, "", "", "")] * 2, ("c3", "N", "es", "", 0, "", "", "")]


def test_flatten_categories(spark):
    raw = spark.createDataFrame(
        [([("27", ("Education", None, "UC"))],)],
        "items array<struct<id string, snippet struct<title string, assignable boolean, channelId string>>>")
    assert [tuple(r) for r in ingest.flatten_categories(raw).collect()] == [("27", "Education", False, "UC")]


class FailingModel:
    """A model that fails on every text containing 'boom' (made-up failure for the test)."""

    def predict(self, texts):
        if any("boom" in t for t in texts):
            raise ValueError("model failure")
        return ["Very Positive" for _ in texts]


def failing_model():
    return FailingModel()


def test_enrichment_falls_back_per_text(spark):
    df = spark.createDataFrame([("a", "fine"), ("b", "boom"), ("c", None)], "id string, text string")
    got = {r.id: r.sentiment_score for r in enrich.sentiment_score(df, "text", failing_model).collect()}
    assert got == {"a": 5, "b": 3, "c": 5}
    emb = {r.id: r.embedding for r in enrich.embed_column(df, "text", dims=8).collect()}
    assert len(emb["a"]) == 8 and abs(sum(x * x for x in emb["a"]) - 1) < 1e-5
    assert emb["c"] == [0.0] * 8
    summary = enrich.summarize(spark.createDataFrame([("t", "d " * 300)], "title string, description string"))
    assert len(summary.first().summary.split()) == 150


def test_refresh_resumes_and_reruns(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "refresh")
    first = {r.target: r.rows for r in refresh.refresh_all(spark, folder, out).collect()}
    assert set(first) == set(refresh.TARGETS)
    # A failed run leaves some targets unfinished: only those are rebuilt, with the same counts.
    os.remove(os.path.join(out, "_done", "triples"))
    again = {r.target: r.rows for r in refresh.refresh_all(spark, folder, out).collect()}
    assert again == first
    assert spark.read.parquet(os.path.join(out, "load_report")).count() == 4


def test_an_older_batch_changes_nothing(spark, scratch):
    """Made-up channels, merged in both orders."""
    schema = "id string, name string, fetched_at int"
    old, new = spark.createDataFrame([("a", "old", 1), ("b", "old", 1)], schema), spark.createDataFrame([("a", "new", 2)], schema)
    tables = []
    for k, batches in enumerate(((old, new), (new, old))):
        store = documents.DocumentStore(spark, f"{scratch}/{k}")
        for batch in batches:
            store.publish(batch, order=["fetched_at"])
        tables.append(sorted(map(tuple, store.read().collect())))
    assert tables[0] == tables[1] == [("a", "new", 2), ("b", "old", 1)]


def test_refresh_rebuilds_after_a_feed_changed(spark, data_root, scratch):
    folder, out = os.path.join(scratch, "feeds"), os.path.join(scratch, "out")
    shutil.copytree(os.path.join(data_root, "odd"), folder, copy_function=shutil.copyfile)
    before = {r.target: r.rows for r in refresh.refresh_all(spark, folder, out).collect()}
    gone = spark.read.parquet(os.path.join(out, "video")).groupBy("id_channel").count().orderBy(F.desc("count")).first()["id_channel"]
    kept = spark.read.parquet(os.path.join(data_root, "odd", "channel_feed.parquet")).where(F.col("id") != gone).toPandas()
    os.chmod(folder, 0o755)
    kept.to_parquet(os.path.join(folder, "channel_feed.parquet"), coerce_timestamps="us")
    after = {r.target: r.rows for r in refresh.refresh_all(spark, folder, out).collect()}
    assert after["channel"] == before["channel"] - 1 and after["video"] < before["video"]


def test_loading_into_existing_tables_twice(spark, data_root, scratch):
    from vidlake.plans import store_loads
    folder = os.path.join(data_root, "odd")
    root = os.path.join(scratch, "tables")
    first = {r.entity: r for r in store_loads.load_into(spark, folder, root, batch=1).collect()}
    assert first["video"].inserted > 0 and first["comment"].inserted > 0 and first["channel"].rejected >= 0
    second = {r.entity: r for r in store_loads.load_into(spark, folder, root, batch=2).collect()}
    assert all(second[e].inserted == 0 for e in second)
    assert second["category"].updated == first["category"].inserted
    assert second["video"].duplicates == first["video"].inserted
    stored = documents.DocumentStore(spark, os.path.join(root, "comment")).read()
    assert stored.count() == first["comment"].inserted


def test_exports_keep_odd_texts_and_iris(spark, scratch):
    """The texts are made up to look like markers and escapes."""
    texts = spark.createDataFrame([("\\N",), ("",), (None,), ("NULL",), ('"',)], "text string")
    files.write_csv_export(texts, f"{scratch}/csv")
    assert {r[0] for r in files.read_csv(spark, f"{scratch}/csv", texts.schema).collect()} == {"\\N", "", None, "NULL", '"'}
    rows = [("g", "http://a.example/x y<z>", "http://a.example/p\\u0020", "nul \u0000 and \\u0000", False, None, None), ("g", "http://a.example/s", "http://a.example/p", "http://a.example/{o}", True, None, None)]
    triples = spark.createDataFrame(rows, "graph string, s string, p string, o string, o_is_iri boolean, datatype string, lang string")
    ntriples.write_triples(triples, f"{scratch}/nt")
    back, rejects = ntriples.read_triples(spark, f"{scratch}/nt")
    assert {tuple(r) for r in back.select(*triples.columns).collect()} == set(rows) and rejects.count() == 0
