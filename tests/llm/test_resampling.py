"""Importance resampling against a plain version; texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from math import floor, log

from vidlake.llm.queries import resampled_documents
from vidlake.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})


def split(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(CAPITALS))


def runs(text: str | None) -> list[int]:
    words = split(text)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plainly(docs: list[tuple[int, str | None]], target: list[str | None]) -> list[tuple]:
    corpus, aim = [b for _, text in docs for b in runs(text)], [b for text in target for b in runs(text)]
    gain = {b: floor(1000 * log((aim.count(b) + 1) * (len(corpus) + 10_000) / ((corpus.count(b) + 1) * (len(aim) + 10_000)))) for b in set(corpus)}
    rows = {}
    for key, text in docs:
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs(text))
        rows[key] = (len(runs(text)), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))))
    long = sorted((key for key, text in docs if len(split(text)) >= 20), key=lambda key: (-rows[key][2], key))
    rank = {key: i for i, key in enumerate(long[:5 * len(long) // 100], 1)}
    return [(key, *rows[key], rank.get(key)) for key, _ in docs]


def test_resampling_equals_a_plain_version(spark, scratch):
    draw = random.Random(3)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "été", "x1", "don't", "日本", "GAMMA", "\U0001f600", "delta-four", "İ", "a\x00b", "é"]
    docs = [(i, " ".join(draw.choices(vocabulary[:4 + i % 10], k=draw.randrange(0, 60)))) for i in range(300)] + [(300, None), (301, ""), (302, docs_text := "alpha " * 30), (303, docs_text)]
    target = [None, "", "alpha beta gamma", "alpha beta gamma delta"]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(t,) for t in target], "text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert [tuple(r) for r in resampled_documents(spark, scratch).orderBy("doc_id").collect()] == plainly(docs, target)


def test_odd_tables(spark):
    schema = "doc_id long, text string, rank string, weight string"
    target = spark.createDataFrame([("alpha beta",)], "text string")
    assert resample(spark.createDataFrame([], schema), target).count() == 0
    rows = resample(spark.createDataFrame([(1, "alpha " * 40, None, None)] * 40 + [(None, None, None, None)], schema), target.limit(0)).collect()
    assert len(rows) == 41 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
