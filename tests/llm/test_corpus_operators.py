"""Corpus operators on small rows, against brute force; all texts, ids and numbers are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vidlake.llm import licenses, quality, queries, tokens, toxicity
from vidlake.llm.nearest import nearest
from vidlake.llm.packing import pack, plan, tokenizer_file
from vidlake.llm.personal_data import find_personal_data, redact
from vidlake.llm.pieces import decode_pieces, encode_pieces
from vidlake.llm.sharding import grown, layout, place
from vidlake.llm.text_copies import near_copies, sketch
from vidlake.llm.vector_copies import near_vectors

DOCS = "doc_id long, text string, id string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def test_sketch_estimates_similarity():
    a, b = np.arange(0, 900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)
    same = np.mean([np.mean(sketch(a + np.uint64(k << 20)) == sketch(b + np.uint64(k << 20))) for k in range(20)])
    assert abs(same - 0.8) < 0.03
    assert (sketch(a[:1]) == sketch(a[:1])).all() and (sketch(a[:1]) > 0).all()


def test_near_copies_equal_brute_force(spark):
    base, texts = words(1, 120), [None, "", " \n ", "one", "ONE", "one two"]
    for k in range(40):
        text = list(base)
        for at in random.Random(k).sample(range(120), k // 4):
            text[at] = f"x{k}"
        texts.append(" ".join(text))
    texts += [texts[-1], texts[8].upper(), " ".join(words(2, 80))]
    found = {r["id"]: r for r in near_copies(spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], DOCS), width=2).collect()}
    split = [(t or "").lower().split() for t in texts]
    sets = [set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set() for w in split]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_plans_of_dropping_near_copies_do_not_repeat_their_steps(spark, monkeypatch):
    groups = [[w[:i] + [f"new{i}"] + w[i + 1:] for i in range(12)] for w in (words(k, 60) for k in range(4))]
    docs = spark.createDataFrame([(i, " ".join(w), "made up") for i, w in enumerate(sum(groups, []))], DOCS)
    sources, store = [], type(docs).checkpoint
    count = lambda df: sources.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
    monkeypatch.setattr(type(docs), "checkpoint", lambda df, *how: count(df) or store(df, *how))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    count(kept)
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [0, 12, 24, 36]
    assert max(sources) <= 6


@pytest.mark.parametrize("operator", [near_copies, lambda d: pack(d, tokenizer_file("word_bpe_49k.json").decode()), lambda d: redact(find_personal_data(d)), licenses.scan_licenses])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_personal_data_is_confirmed_and_redacted(spark):
    text = "\U0001f600 write a@b.example_c@d.example or +1 (212) 555-0100, card 4111 1111 1111 1111, not 4111 1111 1111 1112, host 10.0.0.1 or 10.0.0.999, IBAN GB82WEST12345698765432"
    found = find_personal_data(spark.createDataFrame([(1, text, None), (2, None, None), (3, "", None)], DOCS))
    spans = [(s["kind"], text[s["start"]:s["end"]]) for s in found.where("doc_id = 1").first()["pii_spans"]]
    assert spans == [("email", "a@b.example"), ("email", "_c@d.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100"), ("iban", "GB82WEST12345698765432")]
    clean = {r["doc_id"]: r["text"] for r in redact(found).collect()}
    assert clean[1] == "\U0001f600 write [EMAIL][EMAIL] or [PHONE], card [CARD], not 4111 1111 1111 1112, host [IP] or 10.0.0.999, IBAN [IBAN]"
    assert clean[2] is None and clean[3] == ""


def test_a_card_of_single_digits_is_redacted(spark):
    text = "pay 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1"  # made up: a common test number
    docs = spark.createDataFrame([(1, text, None), (2, text.replace(" 1", "-1"), None)], DOCS)
    assert [r["text"] for r in redact(find_personal_data(docs)).orderBy("doc_id").collect()] == ["pay [CARD]"] * 2


def test_license_expressions():
    parse = licenses.parse_expression
    assert parse("(MIT or Apache-2.0) and GPL-2.0 with Classpath-exception-2.0") == ["mit", "apache-2.0", "or", "gpl-2.0", "classpath-exception-2.0", "with", "and"]
    assert licenses.expression_choices(parse("MIT OR BSD AND ISC")) == [{"mit"}, {"bsd", "isc"}]
    assert [parse(x) for x in ("", "MIT OR", "(MIT", "MIT)", "MIT BSD")] == [None] * 5
    count, places, tagged, readable = licenses.scan_text("SPDX-License-Identifier: MIT OR ISC\nUnder the MIT-License, under the mit license; CC BY NC")
    assert (count, places, tagged, readable) == (17, [(0, licenses.TAG), (6, "under the mit license"), (10, "under the mit license"), (14, "cc by nc")], ["isc", "mit"], True)


def test_license_tags_are_read_when_words_follow():
    tagged = lambda text: licenses.scan_text(f"SPDX-License-Identifier: {text}")[2:]
    assert tagged("MIT Copyright 2020 A. Writer") == (["mit"], True)
    assert tagged("(MIT OR ISC) AND Zlib. All of it (see below)") == (["isc", "mit", "zlib"], True)
    assert tagged("MIT */ and more SPDX-License-Identifier: ISC int main()") == (["mit", "isc"], True)
    assert tagged("MIT) OR") == (["mit"], True) and tagged("(MIT") == tagged("OR MIT") == ([], False)


def test_license_tags_of_any_length_and_in_prose():
    tagged = lambda text: licenses.scan_text(f"SPDX-License-Identifier: {text}")[2:]
    pairs = " AND ".join(f"(L{i}-1.0 OR M{i}-2.0)" for i in range(4000))
    start = time.perf_counter()
    assert len(tagged(pairs)[0]) == 8000 and time.perf_counter() - start < 5
    assert tagged("tags in every file") == tagged("some words") == ([], True)
    assert tagged("GPL-2.0 WITH Classpath-exception-2.0 and some") == (["gpl-2.0 with classpath-exception-2.0"], True)


def test_license_notices_equal_plain_expressions(spark, scratch):
    draw = random.Random(7)
    pieces = ["under the MIT license", "Apache License, Version 2", "cc", "by", "nc", "CC-BY-NC", "under", "the", "mit", " ", "\n", ", ", "É", "x1", "'"]
    texts = [None, "", *(draw.choice([" ", "-", ""]).join(draw.choices(pieces, k=draw.randrange(1, 30))) for _ in range(2000))]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in queries.license_labels(spark, scratch).collect():
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[row["doc_id"]] or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = sorted((i, label) for phrase, label in licenses.NOTICES.items() for i in range(len(found)) if found[i:i + len(phrase.split())] == phrase.split())
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(found), len(places), ",".join(sorted({label for _, label in places})))
        assert (row["first_word"], row["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))


def test_shards_join_one_by_one(spark):
    rows = spark.range(20_000).select(*(place(F.col("id"), layout(n)).alias(str(n)) for n in (15, 16, 17, 18)), place(F.col("id"), grown(layout(16), 16)).alias("grown")).toPandas()
    assert (rows["17"] == rows["grown"]).all()
    for n in (16, 17):
        assert set(rows[str(n + 1)][rows[str(n)] != rows[str(n + 1)]]) == {n}
    assert rows["18"].value_counts().between(850, 1400).all()


def test_word_ids_equal_the_tokenizers(spark):
    model, draw = tokenizer_file("word_bpe_49k.json").decode(), random.Random(9)
    pieces = [*"aAbBİiIıΣσςßẞJjTtKÅéÉ.,;:!?'\"-()<>|/ \n\t_", "\u030c", "\u0307", "\u0301", "\u00a0", "²", "Ⅷ", "5", "日", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", " ", " "]
    texts = ["TATİLİ.", "", *("".join(draw.choices(pieces, k=draw.randrange(1, 25))) for _ in range(20_000))]
    words = tokens.SpacedWords(model)
    real = tokens.Tokenizer.from_str(model).encode_batch(texts, add_special_tokens=False)
    assert words.texts([words.split(t) for t in texts]) == [tokens.id_bytes(e.ids) for e in real]


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = layout(16)
    rows = spark.range(20_000).select(place(F.col("id"), tree).alias("a"), place(F.col("id"), grown(tree, 16)).alias("b")).toPandas()
    assert set(rows.b[rows.a != rows.b]) == {16}
    assert rows.groupby("a").size().between(1000, 1500).all() and 900 < (rows.b == 16).sum() < 1450


def test_packing_keeps_every_id_once(spark):
    model = tokenizer_file("word_bpe_49k.json").decode()
    texts = [None, "", "Hello, WORLD!!", "it's <|endoftext|> 12", *(" ".join(words(k, 40 * k)) for k in range(1, 30)), " ".join(words(99, 6000))]
    rows = pack(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS), model).toPandas().sort_values(["sequence_id", "offset"])
    encoded = [tokens.id_bytes(e.ids + [2]) for e in tokens.Tokenizer.from_str(model).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert all(zlib.crc32(encoded[d][4 * s:4 * (s + n)]) == c for d, s, n, c in zip(rows.doc_id, rows.start, rows.length, rows.ids_crc32))
    assert rows.length.sum() == sum(map(len, encoded)) // 4
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all() and rows.groupby("sequence_id").length.sum().max() <= 4096


def test_plan_fills_sequences():
    lengths = np.random.default_rng(0).integers(1, 4096, 5000)
    rows = plan(np.bincount(lengths, minlength=4097))
    assert sum(b - a + 1 for _, a, b, _, _ in rows) == 5000
    assert lengths.sum() / 4096 / max(s + b - a + 1 for _, a, b, s, _ in rows) > 0.98


def test_pieces_match_the_library_and_decode(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    texts = [None, "", "Hello  world ", " añb\n\nc", "日本 \U0001f600", *(" ".join(words(k, 30)) for k in range(5))]
    rows = decode_pieces(encode_pieces(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS), model), model).orderBy("doc_id").collect()
    library = tokens.PieceIds(model).library
    assert [r["ids"] for r in rows] == [library.encode(t or "") for t in texts]
    assert [r["text"] for r in rows] == [t or "" for t in texts] and all(r["parity"] and r["restored"] for r in rows)


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [float(x) for x in v], "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, vector string")


def test_nearest_finds_nine_tenths(spark):
    x = np.random.default_rng(3).normal(size=(3000, 32)).astype(np.float32) * np.linspace(0.5, 1.5, 3000, dtype=np.float32)[:, None]
    found = nearest(vectors(spark, [*x, None, [0] * 32, [float("nan")] * 32]), F.col("vec_id") % 50 == 0, k=10).toPandas()
    exact = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = sum(len(set(np.argsort(-exact[q])[:10]) & set(g.id)) for q, g in found.groupby("query_id"))
    assert found.groupby("query_id").size().eq(10).all() and hits >= 0.9 * 600
    assert np.allclose(found.score, exact[found.query_id, found.id])
    assert nearest(vectors(spark, [[1, 0], [0, 1], None]), F.lit(True)).count() == 2
    assert nearest(vectors(spark, []), F.lit(True)).count() == 0
    twice = vectors(spark, [[1, 0], [0, 1], [1, 1]])
    assert nearest(twice.unionByName(twice), F.lit(True), k=2).select("query_id", "id").distinct().count() == 6


def test_one_long_vector_hides_no_neighbours(spark):
    x = np.random.default_rng(5).normal(size=(8192, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 3
    x = x.astype(np.float32)
    found = nearest(vectors(spark, x), F.col("vec_id") % 50 == 0, k=20).toPandas()
    exact = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = sum(len(set(np.argsort(-exact[q])[:20]) & set(g.id)) for q, g in found.groupby("query_id"))
    assert len(found) == 20 * 164 and hits >= 0.9 * len(found)


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(500, 32)), np.repeat(rng.normal(size=(10, 32)), 40, axis=0) + rng.normal(size=(400, 32)) * 0.12, np.ones((30, 32))]).astype(np.float32)
    rows = near_vectors(vectors(spark, [*x, None, [0] * 32])).orderBy("id").toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert (rows.n_links[:len(x)] == links).mean() > 0.999 and rows.n_links[len(x):].eq(0).all()
    assert rows.component_id[900:930].eq(900).all() and rows.kept[len(x):].all()


def test_near_vectors_with_a_common_direction_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(500, 32)) + 2
    x = np.concatenate([x, x + rng.normal(size=x.shape) * 0.7]).astype(np.float32)
    rows = near_vectors(vectors(spark, x)).orderBy("id").toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    assert (rows.n_links == (unit @ unit.T >= 0.95).sum(axis=1) - 1).mean() > 0.998


def test_equal_vectors_and_repeated_ids(spark):
    same, near = [1.0] * 16, [1.0] * 15 + [1.2]
    rows = spark.createDataFrame([(i, same, "x") for i in range(3, 6000)] + [(1, near, "x"), (1, near, "x"), (2, [-1.0] * 16, "x"), (None, same, "x")], "vec_id long, embedding array<float>, vector string")
    found = near_vectors(rows).toPandas().set_index("id")
    assert len(found) == 6000 and (found.n_links[1] == 5997).all() and found.n_links[2] == 0
    assert (found.n_links[found.index > 2] == 5997).all() and (found.component_id[found.index != 2] == 1).all()


def test_vectors_of_every_dimension_take_part(spark):
    rows = vectors(spark, [[1, 0, 0], [1, 0, 0], [0, 1, 0], [3, 4], [3, 4], [1]])
    found = nearest(rows, F.lit(True), k=5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["id"]) for r in found] == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1), (3, 4), (4, 3)]
    assert [(r["n_links"], r["component_id"]) for r in near_vectors(rows).orderBy("id").collect()] == [(1, 0), (1, 0), (0, 2), (1, 3), (1, 3), (0, 5)]


def test_models_learn_from_labels(spark):
    good = [" ".join(words(k, 60)) for k in range(150)]
    bad = [" ".join([words(k, 1)[0]] * 50) for k in range(150, 300)]
    rude = [f"{t} you pathetic moron" for t in good[:60]]
    texts = good + bad + rude + [None, ""]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(not 150 <= i < 300), int(i >= 300)) for i in range(0, 360, 2)], "doc_id long, quality int, toxic int")
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels)).orderBy("doc_id").toPandas().quality_score
    assert scores[1:150:2].min() > 0.7 > scores[151:300:2].max() and scores.between(0, 1).all()
    chain = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select("doc_id", "toxicity.*").orderBy("doc_id").toPandas()
    assert chain.toxic[301:360:2].min() > 0.3 > chain.toxic[:300].max() and chain.first_kind[301] > 0.3


def test_kinds_of_abuse_come_from_the_texts(spark):
    """The abuse is made up: two sets of invented words that never meet in a text."""
    abuse = [["grobble", "snarfer", "plunkhead"], ["vexwort", "drimbler", "quagnose"]]
    texts = [" ".join([*words(k, 40), *(random.Random(k).sample(abuse[k % 3], 2) if k % 3 < 2 else [])]) for k in range(600)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate([*texts, None, "", "grobble " * 200_000])], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 < 2)) for i in range(300)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select("doc_id", "toxicity.*").orderBy("doc_id").toPandas()
    held = found[300:600]
    first, second, clean = (held[held.doc_id % 3 == k] for k in range(3))
    assert min(first.toxic.min(), second.toxic.min()) > 0.5 > 0.3 > clean.toxic.max()
    one, other = ("first_kind", "second_kind") if first.first_kind.mean() > 0.5 else ("second_kind", "first_kind")
    assert first[one].min() > 0.5 > first[other].max() and second[other].min() > 0.5 > second[one].max()
    assert found.toxic[600:602].max() < 0.3 < found.toxic[602]
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), labels)).count() == 0


def test_pipeline_keeps_whole_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    per_document = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("whole"))
    assert 0 < per_document.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
    assert per_document.where("n <> whole").count() == 0
