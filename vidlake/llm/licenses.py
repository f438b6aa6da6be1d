"""Licence tags and notices in texts.

An Aho-Corasick automaton finds identifier tags and notice phrases in one
pass; a shunting-yard parser reads the and/or/with expression behind a tag.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from .worker import kept

# Notice phrases as words in lower case, and the label that each stands for.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"
# Word characters are digits, letters and everything outside ASCII; A-Z are read in lower case.
_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_TAG_START = re.compile("spdx-license-identifier:", re.I)
_TAG_END = re.compile(r"[\r\n]|\*/|-->")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9+](?:[.:-]*[A-Za-z0-9+])*")
# Licence identifiers that are one plain word. Others have a version number, name an exception or refer to a licence's text.
PLAIN_NAMES = {"mit", "isc", "zlib", "unlicense", "wtfpl", "beerware", "curl", "ncsa", "openssl", "postgresql", "ruby", "vim", "apache", "bsd", "gpl", "lgpl", "agpl", "mpl"}
_IDENTIFIER = re.compile("[a-z].*[0-9]|^[0-9]+[a-z]|exception|^licenseref-.")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def parse_expression(text: str) -> list[str] | None:
    """A licence expression in postfix order, or None if it isn't well formed.

    ``with`` binds closer than ``and``, that closer than ``or``; round brackets
    group. Other punctuation is ignored.
    """
    output, waiting, operand = [], [], True
    for token in _TOKEN.findall(text):
        word = token.lower()
        if operand:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in _PRECEDENCE:
                return None
            else:
                output.append(word)
                operand = False
        elif word == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif word in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand = True
        else:
            return None
    return None if operand or "(" in waiting else output + waiting[::-1]


def leading_expression(text: str) -> str:
    """The longest beginning of a text that is a well-formed expression, or nothing: other words may follow a tag on its line."""
    end, depth, operand = 0, 0, True
    for token in _TOKEN.finditer(text):
        word = token[0].lower()
        if operand != (word == "(" or word != ")" and word not in _PRECEDENCE):
            break
        depth += (word == "(") - (word == ")")
        if depth < 0:
            break
        operand = word == "(" or word in _PRECEDENCE
        if not operand and not depth:
            end = token.end()
    return text[:end]


def expression_choices(postfix: list[str]) -> list[frozenset[str]]:
    """The sets of licences that satisfy an expression: any one set will do."""
    stack: list[list[frozenset[str]]] = []
    for word in postfix:
        if word not in _PRECEDENCE:
            stack.append([frozenset([word])])
            continue
        right, left = stack.pop(), stack.pop()
        if word == "or":
            stack.append(list(dict.fromkeys(left + right)))
        elif word == "and":
            stack.append(list(dict.fromkeys(x | y for x in left for y in right)))
        else:
            stack.append([frozenset(f"{a} with {b}" for a in x for b in y) for x in left for y in right])
    return stack[0]


def licences_named(postfix: list[str]) -> list[str]:
    """The licences of an expression, each with its exception if it has one, in time proportional to its length.

    Words that can't be a licence's identifier are left out: after a tag that is
    only spoken of, prose follows.
    """
    stack: list[list[str]] = []
    for word in postfix:
        if word not in _PRECEDENCE:
            stack.append([word] if word in PLAIN_NAMES or _IDENTIFIER.search(word) else [])
            continue
        right, left = stack.pop(), stack.pop()
        if word == "with" and len(right) == 1:
            stack.append([f"{name} with {right[0]}" for name in left])
        else:
            left += right
            stack.append(left)
    return stack[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*NOTICES, *MORE_NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str) -> tuple[int, list[tuple[int, str]], list[str], bool]:
    """(words, places of phrases as (first word, phrase), licences in tags, whether every tag's expression can be read)."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split()
    plain = f" {b' '.join(words).decode('latin-1')} "
    places, at, seen = [], 0, 0
    for end, phrase in kept("licence phrases", _automaton).iter(plain):
        start = end - len(phrase) - 1
        if start < at:
            at = seen = 0
        seen += plain.count(" ", at, start)
        at = start
        places.append((seen, phrase))
    tagged, readable = [], True
    if any(phrase == TAG for _, phrase in places):
        for rest in _TAG_START.split(text)[1:]:
            postfix = parse_expression(leading_expression(_TAG_END.split(rest, maxsplit=1)[0]))
            readable &= postfix is not None
            tagged += sorted(set(licences_named(postfix))) if postfix else []
    return len(words), places, tagged, readable


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences named in each whole text.

    Per row: its id, ``n_words``, ``places`` (first word and label of every
    notice of NOTICES, in order), ``labels`` (distinct, of all notices and
    tags) and ``score``: 0 without any, 0.6 for one notice, rising with more
    places, 0.95 for a tag whose expression can be read. Null texts are empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n_words, found, tagged, readable = scan_text(text or "")
                notices = [(at, p) for at, p in found if p != TAG]
                labels = sorted({(NOTICES | MORE_NOTICES)[p] for _, p in notices} | set(tagged))
                score = 0.95 if tagged and readable else 1 - 0.4 / len(notices) if notices else 0.5 if tagged else 0.0
                rows.append({"id": key, "n_words": n_words, "labels": labels, "score": score,
                             "places": [{"word": at, "label": NOTICES[p]} for at, p in sorted(notices) if p in NOTICES]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("places", pa.list_(place)), ("labels", pa.list_(pa.string())), ("score", pa.float64())])
    out = docs.select(docs[id_column].cast("long"), docs[text_column]).mapInArrow(
        run, "id long, n_words long, places array<struct<word:long,label:string>>, labels array<string>, score double")
    return out.withColumnRenamed("id", id_column)
