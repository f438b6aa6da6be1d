"""Vector search against brute force, and approximate search recall."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlake.operators import vectorsearch
from vidlake.operators.vectorsearch import PLUS_ONE, SearchSpec


def frames(spark, n=300, q=7, dims=16, seed=3, clusters=None):
    rng = np.random.default_rng(seed)
    if clusters:
        centres = rng.standard_normal((clusters, dims))
        corpus = centres[rng.integers(0, clusters, n)] + 0.3 * rng.standard_normal((n, dims))
    else:
        corpus = rng.standard_normal((n, dims))
    if clusters:
        # Queries close to the data, as texts about one of its topics are.
        queries = centres[rng.integers(0, clusters, q)] + 0.3 * rng.standard_normal((q, dims))
    else:
        queries = rng.standard_normal((q, dims))
    cdf = spark.createDataFrame([(f"d{i:04d}", [float(x) for x in v], f"g{i % 3}") for i, v in enumerate(corpus)],
                                "id string, vec array<float>, grp string")
    qdf = spark.createDataFrame([(i, [float(x) for x in v], "g1" if i % 2 else None) for i, v in enumerate(queries)],
                                "query_id bigint, qvec array<float>, grp_filter string")
    return corpus.astype(np.float32).astype(np.float64), queries.astype(np.float32).astype(np.float64), cdf, qdf


def brute(corpus, queries, k, mask=None):
    cn = corpus / np.linalg.norm(corpus, axis=1, keepdims=True)
    out = {}
    for i, v in enumerate(queries):
        s = (1 + cn @ (v / np.linalg.norm(v))) / 2
        idx = [j for j in range(len(corpus)) if mask is None or mask(i, j)]
        order = sorted(idx, key=lambda j: (-round(s[j], 6), f"d{j:04d}"))[:k]
        out[i] = [(f"d{j:04d}", s[j]) for j in order]
    return out


def test_exact_knn_matches_brute_force(spark):
    corpus, queries, cdf, qdf = frames(spark)
    res = vectorsearch.exact_knn(qdf, cdf, SearchSpec(k=5)).collect()
    want = brute(corpus, queries, 5)
    for i in range(len(queries)):
        got = sorted([(r.rank, r.id, r.score) for r in res if r.query_id == i])
        assert [g[1] for g in got] == [w[0] for w in want[i]]
        assert all(abs(g[2] - w[1]) < 1e-6 for g, w in zip(got, want[i]))


def test_chunked_queries_match_brute_force(spark):
    corpus, queries, cdf, qdf = frames(spark)
    spec = SearchSpec(k=5, chunk_bytes=300, required_keys=[("grp_filter", "grp")])
    res = vectorsearch.exact_knn(qdf, cdf, spec).collect()
    want = brute(corpus, queries, 5, mask=lambda i, j: j % 3 == 1)
    for i in range(len(queries)):
        got = [r.id for r in sorted((r for r in res if r.query_id == i), key=lambda r: r.rank)]
        assert got == ([w[0] for w in want[i]] if i % 2 else [])
    in_place = vectorsearch.exact_knn(qdf, cdf, SearchSpec(k=5, required_keys=[("grp_filter", "grp")])).collect()
    assert sorted((r.query_id, r.id, r.rank) for r in in_place) == sorted((r.query_id, r.id, r.rank) for r in res)


def test_optional_filters_and_exclusion(spark):
    corpus, queries, cdf, qdf = frames(spark)
    spec = SearchSpec(k=3, optional_filters=[("grp_filter", "grp")], chunk_bytes=200)
    res = vectorsearch.exact_knn(qdf, cdf, spec).collect()
    want = brute(corpus, queries, 3, mask=lambda i, j: i % 2 == 0 or j % 3 == 1)
    for i in range(len(queries)):
        assert [r.id for r in sorted((r for r in res if r.query_id == i), key=lambda r: r.rank)] == [
            w[0] for w in want[i]]


def test_missing_vectors_score_given_value(spark):
    cdf = spark.createDataFrame([("a", [1.0, 0.0]), ("b", None)], "id string, vec array<float>")
    qdf = spark.createDataFrame([(1, [0.0, 1.0])], "query_id bigint, qvec array<float>")
    res = {r.id: r.score for r in vectorsearch.exact_knn(qdf, cdf, SearchSpec(k=5, score=PLUS_ONE,
                                                                               missing_score=0.0)).collect()}
    assert res == {"a": 1.0, "b": 0.0}


def test_equal_vectors_keep_the_smallest_ids(spark):
    cdf = spark.createDataFrame([(f"d{i:05d}", [1.0, 1.0]) for i in range(5000)], "id string, vec array<float>").repartition(7)
    qdf = spark.createDataFrame([(i, [1.0, i / 100]) for i in range(300)] + [(900, None)], "query_id bigint, qvec array<float>")
    rows = vectorsearch.exact_knn(qdf, cdf, SearchSpec(k=3)).toPandas()
    assert len(rows) == 900 and set(rows["id"]) == {"d00000", "d00001", "d00002"}
    assert vectorsearch.exact_knn(qdf.where("qvec is null"), cdf, SearchSpec(k=3)).count() == 0
    assert vectorsearch.approx_knn(qdf, cdf, k=3).count() == 900 and vectorsearch.approx_knn(qdf, cdf.limit(0), k=3).count() == 0
    assert vectorsearch.approx_knn(qdf, cdf.limit(2), k=3).count() == 600


@pytest.mark.parametrize("near", [True, False])
@pytest.mark.parametrize("size", [50, 3000])
def test_approx_knn_recall(spark, near, size):
    """Queries near the data's clusters, and queries far from all of them."""
    corpus, queries, cdf, qdf = frames(spark, n=size, q=60, dims=32, clusters=40)
    if not near:
        _, queries, _, qdf = frames(spark, n=1, q=60, dims=32, seed=11)
    approx = vectorsearch.approx_knn(qdf, cdf, k=10).toPandas()
    want = brute(corpus, queries, 10)
    exact = {(i, name): score for i, hits in brute(corpus, queries, size).items() for name, score in hits}
    assert approx.groupby("query_id").size().eq(10).all() and approx["query_id"].nunique() == 60
    assert all(abs(score - exact[i, name]) < 1e-6 for i, name, score in zip(approx["query_id"], approx["id"], approx["score"]))
    assert np.mean([len(set(hits["id"]) & {w[0] for w in want[i]}) / 10 for i, hits in approx.groupby("query_id")]) >= 0.9


def test_near_queries_visit_few_cells(spark):
    _, queries, cdf, _ = frames(spark, n=3000, q=60, dims=32, clusters=40)
    index = vectorsearch.CellIndex.build(cdf)
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    assert index.sizes.sum() == 3000 and index.probes(unit, 10, 0.97) < len(index.sizes) / 3


def test_a_sample_for_training_is_picked_from_few_rows(spark, monkeypatch):
    monkeypatch.setattr(vectorsearch, "SAMPLED_VECTORS", 100)
    rows = spark.range(5000).selectExpr("cast(id as string) id")
    low = vectorsearch._low_hashes(rows, 5000)
    assert 100 < low.count() < 300
    first = lambda df: df.orderBy(F.xxhash64("id"), "id").limit(100).collect()
    assert first(low) == first(rows)
