"""BM25 postings and searches against scores computed by hand."""

import math
import random
from collections import Counter

from vidlake.operators import textsearch


def bm25(tf, dl, df, n, avgdl):
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))


def docs(spark):
    return spark.createDataFrame([
        ("d1", "Café GPU-3 café", "cats"), ("d2", "gpu", "Café café café"), ("d3", "", "dogs")],
        "id string, title_raw string, topic string")


def test_term_stats(spark):
    stats = {(r.field, r.id, r.term): r for r in textsearch.term_stats(docs(spark), ["title_raw", "topic"]).collect()}
    r = stats[("title_raw", "d1", "café")]
    assert (r.tf, r.dl, r.df, r.n_docs) == (2, 4, 1, 3)
    assert abs(r.avgdl - 5 / 3) < 1e-12
    assert stats[("title_raw", "d1", "gpu")].df == 2 and ("title_raw", "d1", "3") in stats


def test_best_fields_takes_the_boosted_maximum(spark):
    stats = textsearch.term_stats(docs(spark), ["title_raw", "topic"])
    q = spark.createDataFrame([(1, "CAFÉ"), (2, "   "), (3, "zebra")], "query_id bigint, query_text string")
    got = {(r.query_id, r.id): r.score for r in
           textsearch.best_fields_search(stats, q, {"title_raw": 2.0, "topic": 1.0}).collect()}
    assert set(got) == {(1, "d1"), (1, "d2")}
    d1 = max(2 * bm25(2, 4, 1, 3, 5 / 3), 0.0)
    d2 = max(0.0, bm25(3, 3, 1, 3, 5 / 3))
    assert abs(got[(1, "d1")] - d1) < 1e-9 and abs(got[(1, "d2")] - d2) < 1e-9


def test_more_like_this_requires_enough_terms(spark):
    c = spark.createDataFrame([("c1", "red fox jumps"), ("c2", "red fox"), ("c3", "blue sky"), ("c4", "")],
                              "id string, text string")
    stats = textsearch.term_stats(c, ["text"])
    seeds = spark.createDataFrame([(1, "red fox jumps")], "query_id bigint, text string")
    terms = textsearch.seed_terms_from_texts(seeds, stats)
    assert sorted(r.term for r in terms.collect()) == ["fox", "jumps", "red"]
    got = [r.id for r in textsearch.more_like_this(stats, terms).orderBy("rank").collect()]
    assert got == ["c1", "c2"]


def test_common_terms_only_add_to_candidates(spark):
    """Every document holds some of the frequent words; the result equals scoring all postings of all terms."""
    draw = random.Random(5)
    texts = {f"c{i}": " ".join(draw.choices(["the", "of", "and", "to", "in"], k=6) + draw.sample([f"w{j}" for j in range(40)], 5)) for i in range(300)}
    stats = textsearch.term_stats(spark.createDataFrame(list(texts.items()), "id string, text string"), ["text"])
    terms = textsearch.seed_terms_from_texts(spark.createDataFrame([(i, texts[f"c{i}"]) for i in range(20)], "query_id long, text string"), stats)
    assert terms.where("common and term like 'w%'").isEmpty() and not terms.where("common").isEmpty()
    found = {(r.query_id, r.id): round(r.score, 6) for r in textsearch.more_like_this(stats, terms, size=1000).collect()}
    rows = {k: t.split() for k, t in texts.items()}
    df = Counter(w for t in rows.values() for w in set(t))
    asked = {}
    for r in terms.collect():
        asked.setdefault(r.query_id, (r.min_match, set()))[1].add(r.term)
    plain = {(q, k): round(sum(bm25(t.count(w), len(t), df[w], 300, 11) for w in want & set(t)), 6)
             for q, (least, want) in asked.items() for k, t in rows.items() if len(want & set(t)) >= least}
    assert found.keys() == plain.keys() and all(abs(found[k] - plain[k]) < 2e-6 for k in plain)
