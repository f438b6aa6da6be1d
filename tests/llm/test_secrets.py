"""Secrets in texts; every password, key and token here is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from vidlake.llm.queries import document_secrets
from vidlake.llm.secrets import find_secrets

DOCS = "doc_id long, text string, secrets string"
PLAIN = [
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6, "assign"),
    (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20, "access"),
    (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24, "hex"),
]


def random_string(seed: int, n: int, characters: str = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") -> str:
    return "".join(random.Random(seed).choices(characters, k=n))


def found_in(spark, texts: list[str | None]) -> list[list]:
    return [r["secrets"] for r in find_secrets(spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()]


def test_base_spans_equal_plain_expressions(spark, scratch):
    pieces = ["password", "PassWd", "token", "api_key", "APIKEY", "secret", '"', "'", " ", "  ", ":", "=", "abc", "1f", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "ñ", "\U0001f600", ".", "\n", "ſ", "-"]
    draw = random.Random(1)
    texts = [None, "", *("".join(draw.choices(pieces, k=draw.randrange(1, 40))) for _ in range(3000))]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = document_secrets(spark, scratch).orderBy("doc_id").collect()
    order = [kind for _, _, kind in PLAIN]
    for row, text in zip(rows, texts, strict=True):
        spans = sorted((m.start(), order.index(kind), m.end()) for pattern, real, kind in PLAIN for m in pattern.finditer(text or "") if real(m))
        listed = ",".join(f"{order[kind]}:{start}:{end}" for start, kind, end in spans)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in order] == [sum(k == i for _, k, _ in spans) for i in range(3)]
        assert [s for s in row["spans"].split(",") if s and not s.startswith("random")] == (listed.split(",") if listed else [])


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    key, digits = random_string(2, 40), random_string(3, 40, "0123456789ABCDEF")
    harmless = ["thisIsAVeryLongNameOfSomeFunctionInTheProgram", "readVersion2HeadersFromLongFiles", "z1" * 30, "your_api_key_goes_right_here_1", "123e4567-e89b-12d3-a456-426614174000",
                "https://host.example/articles/about/the/history/of/gardens", "ABCDEFGHIJ0123456789KLMNOPQ", "----------------------------------------"]
    spans = found_in(spark, [f"\U0001f600 use {key} here", f"id {digits}", f"password: {key}", *harmless])
    assert [(s["kind"], s["start"], s["end"]) for s in spans[0]] == [("random_base64", 6, 46)] and spans[0][0]["entropy"] > 3.95
    assert [(s["kind"], s["start"], s["end"]) for s in spans[1]] == [("random_hex", 3, 43)]
    assert [s["kind"] for s in spans[2]] == ["assign"]
    assert spans[3:] == [[]] * len(harmless)


def test_long_texts_take_time_in_proportion(spark):
    text = random_string(5, 1_000_000) + " " + "aB" * 500_000 + " " + "words" * 100_000 + " " + "token " * 100_000 + " " * 500_000 + "f" * 500_000
    start = time.perf_counter()
    spans = found_in(spark, [text])[0]
    assert time.perf_counter() - start < 60
    assert spans[-1]["kind"] == "hex" and spans[-1]["end"] == len(text)
    assert sum(s["end"] - s["start"] for s in spans[:-1]) > 900_000 and spans[-2]["end"] <= 1_000_000


def test_odd_tables(spark):
    assert find_secrets(spark.createDataFrame([], DOCS)).count() == 0
    rows = spark.createDataFrame([(None, "token=abcdef", None), (1, None, None), (1, None, None)], DOCS)
    assert sorted(len(r["secrets"]) for r in find_secrets(rows).collect()) == [0, 0, 1]
