"""N-Triples round trip, dump parsing and graph patterns on small built graphs."""

from pyspark.sql import functions as F

from vidlake.operators import graph
from vidlake.sources import ntriples

E = graph.ENTITY
P = graph.PROP


def test_round_trip_keeps_tricky_literals(spark, scratch):
    # Made-up literals for the test: quotes, backslashes, newlines, tabs and accents.
    rows = [("comment", "http://x/c1", "http://x/p", 'say "hi"\\n\nnext\tcolumn é', False, None, None),
            ("comment", "http://x/c1", "http://x/q", "http://x/v1", True, None, None),
            ("video", "http://x/v1", "http://x/n", "42", False, graph.XSD_INTEGER, None),
            ("video", "http://x/v1", "http://x/l", "hola", False, None, "es")]
    triples = spark.createDataFrame(rows, "graph string, s string, p string, o string, o_is_iri boolean, "
                                          "datatype string, lang string")
    ntriples.write_triples(triples, f"{scratch}/nt")
    back, rejects = ntriples.read_triples(spark, f"{scratch}/nt")
    assert rejects.count() == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, triples.collect()))


def test_malformed_lines_are_quarantined(spark):
    lines = spark.createDataFrame([
        ("external", 1, '<http://e/Q1> <http://p/label> "Iris"@en .'),
        ("external", 2, '<http://e/Q1> <http://p/label> "Iris"@en .'),
        ("external", 3, '<http://e/Q1>\t<http://p/P69> <http://e/U1> .'),
        ("external", 4, '<http://e/Q1> <http://p/P69> <http://e/U1> garbage'),
        ("external", 5, '<http://e/Q1> <http://p/label> "unterminated .'),
        ("external", 6, '<http://e/Q1> <http://p/d> "1990-01-01T00:00:00Z"^^<http://t/dateTime> .')],
        "graph string, line_no bigint, line string")
    triples, rejects = ntriples.parse_lines(lines)
    assert triples.count() == 3
    assert sorted(r.line_no for r in rejects.collect()) == [4, 5]
    dt = triples.filter(F.col("datatype").isNotNull()).first()
    assert (dt.o, dt.datatype, dt.o_is_iri) == ("1990-01-01T00:00:00Z", "http://t/dateTime", False)


def test_links_and_continents(spark):
    L = graph.LOCAL
    local = spark.createDataFrame([
        ("channel", L + "channel_A", graph.RDF_TYPE, graph.CHANNEL_CLASS, True, None, None),
        ("channel", L + "channel_A", graph.SCHEMA_NAME, "A", False, None, None),
        ("channel", L + "channel_A", P + "P3744", "10", False, graph.XSD_INTEGER, None),
        ("channel", L + "channel_A", graph.OWL_SAME_AS, E + "Q1", True, None, None),
        ("channel", L + "channel_A", graph.OWL_SAME_AS, "http://other/Q1", True, None, None),
        ("channel", L + "channel_B", graph.OWL_SAME_AS, E + "Q2", True, None, None)],   # untyped channel
        "graph string, s string, p string, o string, o_is_iri boolean, datatype string, lang string")
    ext = spark.createDataFrame([
        ("external", E + "Q1", P + "P175", E + "P1", True, None, None),
        ("external", E + "Q1", P + "P175", E + "P2", True, None, None),   # two presenters, one continent
        ("external", E + "P1", P + "P27", E + "C1", True, None, None),
        ("external", E + "P2", P + "P27", E + "C2", True, None, None),
        ("external", E + "C1", P + "P30", E + "Q9100001", True, None, None),
        ("external", E + "C2", P + "P30", E + "Q9100001", True, None, None)],
        "graph string, s string, p string, o string, o_is_iri boolean, datatype string, lang string")
    links = graph.channel_entity_links(local)
    assert [tuple(r) for r in links.collect()] == [(L + "channel_A", "A", E + "Q1")]
    subs = [tuple(r) for r in graph.subscribers_by_continent(links, local, ext).collect()]
    assert subs == [("Europe", 1, 10)]


def test_nationality_labels_and_universities(spark):
    L = graph.LOCAL
    schema = "graph string, s string, p string, o string, o_is_iri boolean, datatype string, lang string"
    lbl = graph.RDFS_LABEL
    links = spark.createDataFrame([(L + "channel_A", "A", E + "Q1"), (L + "channel_B", "B", E + "Q2"),
                                   (L + "channel_C", None, E + "Q3")],
                                  "channel string, channel_name string, entity string")
    ext = spark.createDataFrame([
        ("external", E + "Q1", lbl, "Entity One", False, None, "en"),
        ("external", E + "Q1", P + "P27", E + "C1", True, None, None),
        ("external", E + "Q1", P + "P170", E + "P1", True, None, None),
        ("external", E + "P1", lbl, "Person One", False, None, "EN"),          # tag case does not matter
        ("external", E + "P1", P + "P27", E + "C2", True, None, None),
        ("external", E + "C1", lbl, "Country One", False, None, "en"),
        ("external", E + "C2", lbl, "Country Two", False, None, "en"),
        ("external", E + "Q2", lbl, "Entity Two", False, None, "en"),
        ("external", E + "Q2", P + "P175", E + "P2", True, None, None),        # presenter without a label
        ("external", E + "Q2", P + "P69", E + "U1", True, None, None),
        ("external", E + "Q2", P + "P69", E + "U2", True, None, None),
        ("external", E + "U1", lbl, "Uni One", False, None, "en"),
        ("external", E + "U2", lbl, "Uni Dos", False, None, "es"),             # no English label: dropped
        ("external", E + "Q3", lbl, "Entity Three", False, None, "en"),
        ("external", E + "Q2", graph.SCHEMA_DESCRIPTION, "about two", False, None, "En"),
        ("external", E + "Q1", graph.SCHEMA_DESCRIPTION, "sobre uno", False, None, "es")], schema)
    nat = sorted(map(tuple, graph.creator_nationality(links, ext).collect()), key=str)
    assert nat == [(L + "channel_A", "A", "Person One", "Country Two"), (L + "channel_B", "B", "Entity Two", None)]
    uni = [tuple(r) for r in graph.creator_attribute(links, ext, graph.UNIVERSITY, "university", True).collect()]
    assert uni == [(L + "channel_B", "B", "Entity Two", "Uni One")]
    labels = [tuple(r) for r in graph.linked_labels(links, ext).collect()]
    assert labels == [(L + "channel_B", "B", E + "Q2", "Entity Two", "about two")]
