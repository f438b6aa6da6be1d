"""Audience communities, comment sets and searches from text against plain versions."""

import os
from collections import defaultdict

import numpy as np
import pytest

from vidlake.operators.communities import audience_communities, connected_components
from vidlake.operators.enrich import HashingEmbedder
from vidlake.plans import jobs
from vidlake.plans.loads import loaded

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def plain_communities(comments, least=10):
    """Communities from (id_video, vector) pairs, by comparing all videos and following links."""
    by_video = defaultdict(list)
    for video, vector in comments:
        v = np.asarray(vector, float)
        by_video[video].append(v / np.linalg.norm(v))
    profile = {video: np.mean(vs, axis=0) for video, vs in by_video.items() if len(vs) >= least}
    unit = {video: p / np.linalg.norm(p) for video, p in profile.items()}
    nearest = {a: min((b for b in unit if b != a), key=lambda b: (-round(float(unit[a] @ unit[b]), 6), b), default=None) for a in unit}
    name = {a: a for a in unit}
    for _ in unit:
        for a, b in nearest.items():
            if b is not None:
                name[a] = name[b] = min(name[a], name[b])
    return {(a, len(by_video[a]), nearest[a], name[a], sum(n == name[a] for n in name.values())) for a in unit}


def test_communities_equal_a_plain_version(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 12))
    comments = [(f"v{v:02d}", [float(x) for x in np.float32(centres[v % 6] + rng.standard_normal(12) * 0.7)]) for v in range(40) for _ in range(7 + v % 9)]
    rows = spark.createDataFrame([*comments, ("v00", None)], "id_video string, comment_embedding array<float>")
    found = {tuple(r) for r in audience_communities(rows).collect()}
    assert found == plain_communities(comments) and len({r[3] for r in found}) > 1
    alone = audience_communities(rows.where("id_video = 'v08'")).collect()
    assert [tuple(r) for r in alone] == [("v08", 15, None, "v08", 1)]
    assert audience_communities(rows.limit(0)).count() == 0


def test_long_chains_are_one_community(spark):
    links = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x", "y")], "a string, b string")
    found = {r["id"]: r["community"] for r in connected_components(links).collect()}
    assert found == {f"n{i:03d}": "n000" for i in range(61)} | {"x": "x", "y": "x"}


@FOLDERS
def test_feed_communities_and_sets(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    comments = [(r["id_video"], r["id"], r["comment_embedding"]) for r in jobs._extra_comment_vectors(spark, path).collect()]
    assert {tuple(r) for r in jobs.audience_communities(spark, path).collect()} == plain_communities([(v, e) for v, _, e in comments])
    titles = {r["id"]: np.asarray(r["title_embedding"], float) for r in jobs.video_documents(spark, path).where("title_embedding is not null").collect()}
    sets, expected = defaultdict(set), set()
    for video, comment, _ in comments:
        sets[video].add(comment)
    titles = {v: t / np.linalg.norm(t) for v, t in titles.items() if v in sets}
    for seed, vector in titles.items():
        near = min((v for v in titles if v != seed), key=lambda v: (-round((1 + float(vector @ titles[v])) / 2, 6), v), default=None)
        if near and len(sets[seed]) >= 10 and len(sets[near]) >= 10:
            expected |= {(seed, role, v, c) for role, v in (("seed", seed), ("neighbour", near)) for c in sets[v]}
    assert {tuple(r)[:4] for r in jobs.paired_comment_sets_coverage(spark, path).collect()} == expected


@FOLDERS
def test_search_from_text_equals_comparing_all(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    t, model = loaded(spark, path), HashingEmbedder()
    requests = spark.read.parquet(f"{path}/search_requests.parquet").collect()

    def embed(rows):
        vectors = {key: model.predict([text])[0].astype(float) for key, text in rows if text}
        return {key: v for key, v in vectors.items() if v.any()}

    def best(vector, corpus, k):
        keys, matrix = corpus
        return sorted(zip(keys, (1 + matrix @ vector) / 2), key=lambda hit: (-round(hit[1], 6), hit[0]))[:k]

    comments = embed((r["id"], r["text"]) for r in t.comments.collect())
    corpora = {"video": embed((r["id"], r["title_raw"]) for r in t.videos.collect()), "comment": comments}
    corpora = {target: (list(found), np.stack(list(found.values()))) for target, found in corpora.items()}
    asked = embed((r["query_id"], r["query_text"]) for r in requests)
    expected = {(q, "video", key, rank) for q, v in asked.items() for rank, (key, _) in enumerate(best(v, corpora["video"], 10), 1)}
    seeds = {r["query_id"]: r["seed_comment_id"] for r in requests if r["seed_comment_id"] in comments}
    expected |= {(q, "comment", key, rank) for q, seed in seeds.items() for rank, (key, _) in enumerate(best(comments[seed], corpora["comment"], 50), 1) if key != seed}
    found = jobs.search_from_text(spark, path).collect()
    assert {(r["query_id"], r["target"], r["id"], r["rank"]) for r in found} == expected and len(found) == len(expected)
