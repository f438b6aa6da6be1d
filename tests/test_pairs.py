"""Paired comment sets keep only pairs with enough vectors on both sides; the projection keeps structure."""

import numpy as np

from vidlake.operators import pairs


def comment_docs(spark, counts, dims=6, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for video, n in counts.items():
        for i in range(n):
            rows.append((f"{video}-c{i}", video, [float(x) for x in rng.standard_normal(dims)]))
    rows.append(("novec", "va", None))
    return spark.createDataFrame(rows, "id string, id_video string, comment_embedding array<float>")


def test_pairs_need_ten_vectored_comments_each(spark):
    docs = comment_docs(spark, {"va": 10, "vb": 10, "vc": 9})
    neighbours = spark.createDataFrame([(1, "va", "vb"), (2, "va", "vc"), (3, "vb", "va")],
                                       "query_id bigint, seed_id string, neighbour_id string")
    out = pairs.paired_comment_sets(neighbours, docs)
    got = sorted({(r.query_id, r.role, r.id_video) for r in out.collect()})
    assert got == [(1, "neighbour", "vb"), (1, "seed", "va"), (3, "neighbour", "va"), (3, "seed", "vb")]
    assert out.filter("query_id = 1").count() == 20


def test_projection_matches_two_principal_components(spark):
    docs = comment_docs(spark, {"va": 10, "vb": 12})
    neighbours = spark.createDataFrame([(1, "va", "vb")], "query_id bigint, seed_id string, neighbour_id string")
    sets = pairs.paired_comment_sets(neighbours, docs)
    proj = {r.id: (r.x, r.y) for r in pairs.project_2d(sets).collect()}
    vecs = {r.id: np.asarray(r.comment_embedding, dtype=np.float64) for r in sets.collect()}
    ids = sorted(vecs)
    m = np.stack([vecs[i] for i in ids])
    centred = m - m.mean(axis=0)
    _, _, vt = np.linalg.svd(centred, full_matrices=False)
    want = centred @ vt[:2].T
    got = np.array([proj[i] for i in ids])
    got = got - got.mean(axis=0)
    # Components are defined up to sign, so compare pairwise distances.
    def dist(a):
        return np.linalg.norm(a[:, None, :] - a[None, :, :], axis=-1)

    assert np.allclose(dist(got), dist(want), atol=1e-6)
