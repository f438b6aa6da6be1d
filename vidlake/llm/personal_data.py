"""Personal data in texts, found with SQL functions only.

Regular expressions propose spans, checks confirm them (Luhn for cards,
mod 97 for bank accounts, number ranges), and words nearby adjust the score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A match may start where the one before it ended, or where no run of the
# same characters precedes it; possessive repeats never go back. So each text
# is read once, and the matches are those of the plain expressions.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
HINTS = {
    "email": ("@", "mail|contact|write|correo|courriel"),
    "ip": (".", "ip|address|host|server"),
    "card": ("", "card|visa|credit|tarjeta|karte|carte"),
    "phone": ("+", "phone|call|tel|mobile|fax"),
    "iban": ("", "iban|bank|account|konto|cuenta|compte"),
    "national_id": ("-", "ssn|social|security|id number"),
}
# What a confirmed span scores without any such word nearby; a word adds 0.2.
BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.4}
CONTEXT = 40
# Long lists and texts are worked on a block at a time: adding to a list copies it, and finding a place in a text reads up to it.
_MATCHES, _CHARACTERS = 256, 1 << 14
_SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    each = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), lambda i: doubled(F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number (no blanks, upper case) leaves 1 modulo 97."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    value = lambda i: F.conv(F.substring(turned, i, F.lit(1)), 36, 10).cast("int")
    left = F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0),
                       lambda rest, i: (rest * F.when(value(i) > 9, 100).otherwise(10) + value(i)) % 97)
    return left == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (p.try_cast("int") <= 255))
    if kind == "card":
        return F.when(digits.between(13, 19), luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return digits.between(9, 15)
    if kind == "iban":
        plain = F.replace(value, F.lit(" "))
        return F.when(F.length(plain).between(15, 34), mod_97(plain)).otherwise(False)
    return F.lit(True)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, start: Column) -> Column:
    """``start`` plus the sum of all earlier ``values``, for each of them."""
    state = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("sums"))
    step = lambda done, n: F.struct((done["sum"] + n).alias("sum"), F.concat(done["sums"], F.array(done["sum"])).alias("sums"))
    return F.aggregate(values, state, step, lambda done: done["sums"])


def _running_by_block(values: Column) -> Column:
    """The sum of all earlier ``values``, for each of them, in time proportional to their number."""
    last = lambda v: F.ceil(F.size(v) / _MATCHES).cast("int") - 1
    blocks = lambda v: F.transform(F.sequence(F.lit(0), last(v)), lambda i: F.slice(v, i * _MATCHES + 1, _MATCHES))
    total = lambda block: F.aggregate(block, F.lit(0), lambda sum, n: sum + n)
    started = lambda b: F.zip_with(b, _running(F.transform(b, total), F.lit(0)), _running)
    return _bind(values, lambda v: F.when(F.size(v) > 0, F.flatten(_bind(blocks(v), started))).otherwise(F.array().cast("array<int>")))


def _spans(text: Column, kind: str) -> Column:
    """The confirmed spans of a kind, in code points.

    What lies between the matches, and the matches themselves, give the places
    by their lengths, and the words nearby: those around a match and the one before it.
    """
    pattern, (needs, words) = PATTERNS[kind], HINTS[kind]
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    length = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["found"]), F.lit(0))

    def scored(p: Column, starts: Column) -> Column:
        def score(part: Column, i: Column) -> Column:
            start = F.get(starts, i) + F.length(part["gap"])
            earlier, later = F.get(p, i - 1), F.get(p, i + 1)
            before = F.concat(F.coalesce(F.substring(earlier["gap"], -CONTEXT, CONTEXT), F.lit("")), F.coalesce(earlier["found"], F.lit("")), F.substring(part["gap"], -CONTEXT, CONTEXT))
            after = F.concat(F.coalesce(later["gap"], F.lit("")), F.coalesce(later["found"], F.lit("")))
            near = F.concat(F.substring(before, -CONTEXT, CONTEXT), F.lit(" "), F.substring(after, 1, CONTEXT))
            score = F.lit(BASE_SCORE[kind]) + F.when(near.rlike(rf"(?i)\b(?:{words})"), 0.2).otherwise(0.0)
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(part["found"])).alias("end"), score.alias("score"))
            return F.when(part["found"].isNotNull(), F.when(_confirmed(kind, part["found"]), span))

        return F.filter(F.transform(p, score), lambda s: s.isNotNull())

    found = _bind(parts, lambda p: _bind(_running_by_block(F.transform(p, length)), lambda starts: scored(p, starts)))
    possible = F.contains(text, F.lit(needs)) if needs else text.rlike(r"[0-9][\x20-]?[0-9]" if kind == "card" else "[0-9]{2}")
    return F.when(possible, found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_personal_data(docs: DataFrame, text_column: str = "text", least_score: float = 0.5) -> DataFrame:
    """``docs`` with ``pii_spans``: kind, start, end (code points, end exclusive) and score.

    Spans come by kind as PATTERNS lists them, then by start. Kinds may
    overlap; spans of one kind don't. Spans scoring less than ``least_score``
    are left out: a number shaped like a national id needs a word nearby.
    A null text is empty and has no spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    spans = F.concat(*(_spans(text, kind) for kind in PATTERNS))
    return docs.withColumn("pii_spans", F.filter(spans, lambda s: s["score"] >= least_score))


def redact(found: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span of ``pii_spans`` in the text by its kind in brackets, and drop that column.

    Where spans overlap, the first stands for all that it covers and the rest
    of the later one is removed with it. Null texts stay null.
    """
    text = F.col(text_column)
    ordered = F.array_sort(F.transform("pii_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def clean_block(block: Column, first: Column, spans: Column) -> Column:
        """A block of the text that starts at ``first``; spans that began before it are named there."""
        state = F.struct(first.alias("at"), F.array().cast("array<string>").alias("parts"))

        def step(done: Column, s: Column) -> Column:
            new = F.array(F.substring(block, done["at"] - first + 1, s["start"] - done["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], F.concat(done["parts"], new)).otherwise(done["parts"]).alias("parts"))

        here = F.filter(spans, lambda s: (s["end"] > first) & (s["start"] < first + _CHARACTERS))
        return F.aggregate(here, state, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(block, done["at"] - first + 1, F.lit(_CHARACTERS))))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHARACTERS}}}"), F.lit(0))
    clean = _bind(ordered, lambda spans: F.array_join(F.transform(blocks, lambda block, i: clean_block(block, i * _CHARACTERS, spans)), ""))
    return found.withColumn(text_column, F.when(F.size("pii_spans") > 0, clean).otherwise(text)).drop("pii_spans")
