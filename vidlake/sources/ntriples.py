"""N-Triples lines to triples tables and back.

A triples table has the columns ``(graph, s, p, o, o_is_iri, datatype,
lang)``; IRIs are stored without angle brackets and literals decoded.
Parsing is one regular expression per line, evaluated in the JVM, so a dump
of any size is read in parallel by line; lines that do not parse go to a
quarantine table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRIPLE_COLUMNS = ["graph", "s", "p", "o", "o_is_iri", "datatype", "lang"]

_IRI = r"<([^<>\s]*)>"
_SEP = r"[ \t]+"
# subject IRI, predicate IRI, then an IRI or a quoted literal with an optional @lang or ^^<datatype>, then a dot.
# The literal body is written as an unrolled loop with possessive quantifiers, so the regex engine
# iterates once per escape sequence instead of once per character (long texts would overflow its stack).
LINE_PATTERN = (
    rf"^{_IRI}{_SEP}{_IRI}{_SEP}"
    rf"(?:{_IRI}|\"([^\"\\]*+(?:\\.[^\"\\]*+)*+)\"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^{_IRI})?)"
    r"[ \t]*\.[ \t]*$"
)

# Stand-in for an escaped backslash while the other escapes are decoded; the
# NUL character cannot occur in an N-Triples line.
_HOLD = "\u0000"
_NUL = "\uffff"
# Characters that an IRI can't hold as they are, written as \\uXXXX.
_IRI_ESCAPES = {chr(i): f"\\u{i:04X}" for i in (*range(0x21), *map(ord, '<>"{}|^`\\'))}


def encode_iri(c: Column) -> Column:
    """Escape blanks, controls, brackets and the like in an IRI."""
    out = F.replace(c, F.lit("\\"), F.lit(_IRI_ESCAPES["\\"]))
    for plain, escaped in _IRI_ESCAPES.items():
        out = out if plain == "\\" else F.replace(out, F.lit(plain), F.lit(escaped))
    return F.when(c.rlike(r'[\x00-\x20<>"{}|^`\\]'), out).otherwise(c)


def decode_iri(c: Column) -> Column:
    """Undo :func:`encode_iri`."""
    out = c
    for plain, escaped in _IRI_ESCAPES.items():
        out = out if plain == "\\" else F.replace(out, F.lit(escaped), F.lit(plain))
    return F.when(c.contains("\\u"), F.replace(out, F.lit(_IRI_ESCAPES["\\"]), F.lit("\\"))).otherwise(c)


def decode_literal(c: Column) -> Column:
    """Decode the escapes ``\\\\``, ``\\"``, ``\\n``, ``\\r`` and ``\\t`` in one left-to-right reading."""
    out = F.replace(c, F.lit("\\\\"), F.lit(_HOLD))
    for escaped, plain in (('\\"', '"'), ("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t"), ("\\u0000", _NUL)):
        out = F.replace(out, F.lit(escaped), F.lit(plain))
    return F.replace(F.replace(out, F.lit(_HOLD), F.lit("\\")), F.lit(_NUL), F.lit("\u0000"))


def encode_literal(c: Column) -> Column:
    """Escape a literal for an N-Triples line (backslash first)."""
    out = c
    for plain, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"), ("\u0000", "\\u0000")):
        out = F.replace(out, F.lit(plain), F.lit(escaped))
    return out


def parse_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse ``(graph, line_no, line)`` rows; returns ``(triples, rejects)``.

    Triples are distinct; repeated lines count once. Rejects keep the graph,
    line number and the line itself.
    """
    c = F.col(line_col)
    ok = c.rlike(LINE_PATTERN)

    def grp(i: int) -> Column:
        return F.regexp_extract(c, LINE_PATTERN, i)

    obj_iri = grp(3)
    is_iri = c.rlike(rf"^{_IRI}{_SEP}{_IRI}{_SEP}{_IRI}")
    parsed = lines.filter(ok).select(
        "graph",
        decode_iri(grp(1)).alias("s"),
        decode_iri(grp(2)).alias("p"),
        F.when(is_iri, decode_iri(obj_iri)).otherwise(decode_literal(grp(4))).alias("o"),
        is_iri.alias("o_is_iri"),
        F.when(~is_iri & (grp(6) != ""), grp(6)).alias("datatype"),
        F.when(~is_iri & (grp(5) != ""), grp(5)).alias("lang"),
    ).distinct()
    rejects = lines.filter(~ok | c.isNull()).select("graph", "line_no", line_col)
    return parsed, rejects


def to_lines(triples: DataFrame) -> DataFrame:
    """Triples to ``(graph, line)`` N-Triples text."""
    obj = F.when(F.col("o_is_iri"), F.concat(F.lit("<"), encode_iri(F.col("o")), F.lit(">"))).otherwise(
        F.concat(F.lit('"'), encode_literal(F.col("o")), F.lit('"'),
                 F.when(F.col("datatype").isNotNull(), F.concat(F.lit("^^<"), F.col("datatype"), F.lit(">")))
                 .when(F.col("lang").isNotNull(), F.concat(F.lit("@"), F.col("lang")))
                 .otherwise(F.lit(""))))
    line = F.concat(F.lit("<"), encode_iri(F.col("s")), F.lit("> <"), encode_iri(F.col("p")), F.lit("> "), obj, F.lit(" ."))
    return triples.select("graph", line.alias("line"))


def write_triples(triples: DataFrame, path: str) -> None:
    """One N-Triples file set per graph under ``path/graph=<name>/``."""
    to_lines(triples).write.mode("errorifexists").partitionBy("graph").text(path)


def read_triples(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read files written by :func:`write_triples` back into a triples set."""
    text = spark.read.text(path).select(F.col("graph").cast("string").alias("graph"),
                                        F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    return parse_lines(text)
