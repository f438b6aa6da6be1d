"""Personal data against plain expressions; all addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

from vidlake.llm.personal_data import find_personal_data, redact
from vidlake.llm.queries import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def real(kind: str, match: re.Match) -> bool:
    digits = re.sub("[^0-9]", "", match[0])
    checks = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match[0].split(".")), "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}
    return checks[kind]()


def test_base_spans_equal_plain_expressions(spark, scratch):
    draw = random.Random(2)
    pieces = ["a@b.c", "me", "@", ".", "-", " ", "+1", "(555)", "0100", "10", "255", "256", "4111", "1111", "4111 1111 1111 1111", "\U0001f600", "ñ", "\n", "card", "0", "192.168.0.1"]
    texts = [None, "", *("".join(draw.choices(pieces, k=draw.randrange(1, 50))) for _ in range(2000)), " ".join("10.0.0.1 a@b.cd" for _ in range(900))]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in personal_data(spark, scratch).collect():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items() for m in re.finditer(pattern, texts[row["doc_id"]] or "") if real(kind, m)]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_long_texts_take_time_in_proportion(spark):
    numbers = "\U0001f600 " + "10.0.0.1 and me@host.example, " * 66_000
    docs = spark.createDataFrame([(1, numbers), (2, "7 " * 1_000_000)], "doc_id long, text string")
    start = time.perf_counter()
    clean = {r["doc_id"]: r["text"] for r in redact(find_personal_data(docs)).collect()}
    assert time.perf_counter() - start < 90
    assert clean == {1: "\U0001f600 " + "[IP] and [EMAIL], " * 66_000, 2: "7 " * 1_000_000}
