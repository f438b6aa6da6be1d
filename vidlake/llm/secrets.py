"""Passwords, keys and tokens left in texts.

Three plain expressions find what is written like a secret. Besides these,
strings that look random are found by their entropy, measured in a window
that slides over them, unless an allow-list knows them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .worker import text_lists

KINDS = ("assign", "access", "hex")


def _either_case(word: str) -> str:
    return re.sub("[a-z]", lambda letter: f"[{letter[0].upper()}{letter[0]}]", word)


# A name, then a value of six or more characters. The names' letters are ASCII in either case.
_ASSIGNED = re.compile(_either_case("(?:password|passwd|secret|token|api_?key)") + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""")
# Access keys, digits of hexadecimal numbers and random strings all lie in long runs of these characters.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}+")
_ACCESS = re.compile("AKIA[A-Z0-9]++")
_HEX = re.compile("[0-9a-f]{24,}+")

WINDOW = 24
# Character classes, and the bits per character from which a window of one class looks random. Of 24
# random characters, hexadecimal digits carry 3.5 bits on average and those of base 64 carry 4.2.
CLASSES = {
    "hex": (re.compile(rf"[0-9A-Fa-f]{{{WINDOW},}}+"), 3.1),
    "base64": (re.compile(rf"[A-Za-z0-9+/_-]{{{WINDOW},}}+"), 3.95),
}
# What isn't secret though it may look random: placeholders, alphabets, text without digits, names
# and paths made of words, and UUIDs.
ALLOWED = (
    r"(?i)example|sample|placeholder|your[-_]?(?:key|token|secret|api)|changeme|dummy",
    r"(?i)abcdefgh|qwertyui|0123456789|123456789",
    r"^[^0-9]+$",
    r"(?:[A-Z]?[a-z]{3,}[0-9]{0,2}){3,}",
    r"(?:(?:^|[/_-])[A-Za-z]*+(?<=[a-z]{3})){3,}",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)
_TERMS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_parts(text: str, least_bits: float) -> list[tuple[int, int, float]]:
    """(start, end, highest entropy) of the parts covered by windows of ``least_bits`` a character or more.

    Moving a window by one character changes two counts, so the time is in
    proportion to the length of ``text``.
    """
    counts, total, parts = dict.fromkeys(text, 0), 0.0, []
    for at, character in enumerate(text):
        n = counts[character]
        counts[character] = n + 1
        total += _TERMS[n + 1] - _TERMS[n]
        start = at + 1 - WINDOW
        if start < 0:
            continue
        bits = log2(WINDOW) - total / WINDOW
        if bits >= least_bits:
            if parts and start <= parts[-1][1]:
                parts[-1] = (parts[-1][0], at + 1, max(bits, parts[-1][2]))
            else:
                parts.append((start, at + 1, bits))
        n = counts[text[start]]
        counts[text[start]] = n - 1
        total += _TERMS[n - 1] - _TERMS[n]
    return parts


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap made one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start < joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def find_in_text(text: str, allowed: re.Pattern) -> list[tuple[int, str, int, float | None]]:
    """(start, kind, end, entropy) of every secret of a text, in order."""
    found = [(m.start(), 0, m.end(), None) for m in _ASSIGNED.finditer(text) if m.end() - m.start(1) >= 6]
    looks_random = []
    for candidate in _CANDIDATE.finditer(text):
        value, at = candidate[0], candidate.start()
        found += [(at + m.start(), 1, at + m.end(), None) for m in _ACCESS.finditer(value) if len(m[0]) >= 20]
        found += [(at + m.start(), 2, at + m.end(), None) for m in _HEX.finditer(value)]
        if len(value) < WINDOW:
            continue
        harmless = [m.span() for m in allowed.finditer(value)]
        for first, last in zip([0, *(end for _, end in harmless)], [*(start for start, _ in harmless), len(value)]):
            for number, (pattern, least_bits) in enumerate(CLASSES.values(), len(KINDS)):
                looks_random += [(at + m.start() + start, number, at + m.start() + end, bits)
                                 for m in pattern.finditer(value, first, last) for start, end, bits in random_parts(m[0], least_bits)]
    taken = _joined((start, end) for start, _, end, _ in found)
    starts, free_from = [start for start, _ in taken], 0
    for part in sorted(looks_random):
        before = bisect_left(starts, part[2])
        if part[0] >= free_from and (not before or taken[before - 1][1] <= part[0]):
            found.append(part)
            free_from = part[2]
    names = [*KINDS, *(f"random_{name}" for name in CLASSES)]
    return [(start, names[kind], end, bits) for start, kind, end, bits in sorted(found, key=lambda s: s[:3])]


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``secrets``) for every row: kind, start, end (code points, end exclusive) and entropy of each secret.

    Secrets come by start, then by kind: ``assign`` (a value given to a name
    such as password), ``access`` (an access key), ``hex`` (a long hexadecimal
    number), ``random_hex`` and ``random_base64`` (a string that looks random,
    with the bits a character of its most random window). The last two leave out
    what matches ``allowed``, expressions for harmless text, and don't overlap
    other secrets. Texts are read whole; null and empty ones have no
    secrets. Repeated rows are scanned each; no other columns are read.
    """
    known = "|".join(f"(?:{p})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in allowed) or r"(?!)"
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("entropy", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        harmless = re.compile(known)
        for batch in batches:
            rows = []
            for _, texts in text_lists(batch.column(1)):
                rows += [[{"kind": kind, "start": start, "end": end, "entropy": bits} for start, kind, end, bits in find_in_text(t, harmless)] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["id", "secrets"])

    found = docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        run, "id long, secrets array<struct<kind:string,start:long,end:long,entropy:double>>")
    return found.withColumnRenamed("id", id_column)
