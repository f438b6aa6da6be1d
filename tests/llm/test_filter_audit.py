"""The filter audit against running every order of the filters; texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from vidlake.llm import filter_audit
from vidlake.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def plainly(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, list[int]]:
    first: dict[str, int] = {}
    for key, text, *_ in docs:
        first[text or ""] = min(key, first.get(text or "", key))
    fails = []
    for key, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text) is not None, first[text] < key]
        fails.append({f for f, failed in zip("ABCDE", checks) if failed})
    rows, removals = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        alive = {part: set() for part in {doc[2] or "" for doc in docs}}
        for i, doc in enumerate(docs):
            alive[doc[2] or ""].add(i)
        everyone = {part: set(members) for part, members in alive.items()}
        for step, f in enumerate(order, 1):
            for part, members in alive.items():
                gone = {i for i in members if f in fails[i]}
                label = lambda at: sum(labels.get(docs[i][0], (0, 0))[at] == 1 for i in gone)
                redundant = sum(f in fails[i] for i in everyone[part] - members)
                members -= gone
                removals[part, f] += len(gone)
                rows[part, order, step] = [len(members), len(gone), redundant, sum(fails[i] == {f} for i in everyone[part]), label(0), label(1)]
    return {key: [*row, removals[key[0], key[1][key[2] - 1]]] for key, row in rows.items()}


def made_up_documents() -> list[tuple]:
    draw = random.Random(4)
    docs = []
    for i in range(150):
        words = [f"w{draw.randrange(60 if i % 4 == 0 else 4000)}" for _ in range(draw.choice([50, 199, 200, 400]))]
        words += ["UPPER"] * draw.choice([0, 0, 40]) + ["50%"] * draw.choice([0, 0, 1])
        docs.append((i, draw.choice([" ", "\n", "\xa0 "]).join(words), draw.choice(["en", "es", None]), 7))
    return docs + [(200 + i, docs[i % 5][1], "fr", None) for i in range(40)] + [(300, None, "en", None), (301, "", "en", None), (302, " ", "en", None)]


def test_audit_equals_running_every_order(spark, monkeypatch):
    docs = made_up_documents()
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 303, 3)}
    expected = plainly(docs, labels)
    tables = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(k, *v) for k, v in labels.items()], LABELS)
    for most_cells in (filter_audit.MOST_CELLS, 1 << 15):
        monkeypatch.setattr(filter_audit, "MOST_CELLS", most_cells)
        found = {tuple(r[:3]): list(r[3:]) for r in audit_filters(*tables).collect()}
        assert found == expected


def test_unique_texts_are_cleared(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", None) for i in range(20_000)] + [(i, "copy", "en", None) for i in range(50)], DOCS)
    possible = filter_audit.mark(docs, "lang").where("text is not null").groupBy("text").count().collect()
    assert ("copy", 50) in [tuple(r) for r in possible] and len(possible) < 1000


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, None, None), (1, 1, 0), (None, 1, 1)], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
    rows = audit_filters(spark.createDataFrame([(1, "a", "x", None)] * 2 + [(None, "a", "x", None)], DOCS), labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["kept"], r["removed"]) for r in rows] == [(3, 0)]
