"""Column expressions that turn dirty extract fields into typed values.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation and never leave the JVM. Under ANSI mode the
``try_`` family keeps bad input from failing a task: a bad value becomes
null or a stated default instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 durations: weeks and days, then a time part of hours, minutes and seconds, these with a fraction at will.
ISO_DURATION = r"^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?$"
PLAIN_NUMBER = r"^\s*([+-]?\d*)(?:\.\d*)?\s*$"
SCIENTIFIC_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)[eE][+-]?\d+\s*$"
LAST_MILLISECOND = 253402300799999  # of the year 9999

# Prompt echoes a summarisation model leaves in its output, removed in this order:
# a sentence starting with the first phrase up to the next full stop, a lead-in
# up to the next colon, and one literal instruction.
SUMMARY_ECHO_PATTERNS = (
    r"(?s)This are the title and description.*?\.",
    r"(?s)Here you.*?:",
)
SUMMARY_ECHO_LITERAL = "(do not take in count urls and social media)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_duration_seconds(c) -> Column:
    """ISO 8601 duration text to whole seconds, fractions dropped; null when null, empty or invalid."""
    c = _col(c)
    parts = [F.regexp_extract(c, ISO_DURATION, i) for i in range(1, 6)]
    weights = [604800, 86400, 3600, 60, 1]
    total = None
    for part, weight in zip(parts, weights):
        term = F.coalesce(part.try_cast("bigint"), F.lit(0)) * weight
        total = term if total is None else total + term
    valid = c.rlike(ISO_DURATION) & (c != "P") & ~c.endswith("T")
    return F.when(valid, total).cast("bigint")


def clock_seconds(c) -> Column:
    """Clock text ``H:M:S`` or a plain number of seconds to whole seconds; anything else is 0.

    Only the three-part form counts as a clock: ``02:03`` is not a valid time
    and gives 0, like any other unreadable value.
    """
    c = _col(c)
    parts = F.split(c, ":")
    three = (F.size(parts) == 3)
    h, m, s = (F.element_at(parts, i).try_cast("double") for i in (1, 2, 3))
    clock = (h * 3600 + m * 60 + s).cast("bigint")
    number = c.try_cast("double").cast("bigint")
    return F.coalesce(F.when(three, clock), F.when(~c.contains(":"), number), F.lit(0)).cast("bigint")


def whole_int(c, default: int = 0) -> Column:
    """Text read as a whole integer, else ``default`` ('3.7', junk and null)."""
    return F.coalesce(_col(c).try_cast("bigint"), F.lit(default).cast("bigint"))


def truncated_int(c, default: int = 0) -> Column:
    """Text read as a number and truncated toward zero, else ``default``."""
    c = _col(c)
    whole = F.when(c.rlike(PLAIN_NUMBER) & c.rlike(r"\d"), F.regexp_extract(c, PLAIN_NUMBER, 1).try_cast("bigint"))
    large = F.when(c.rlike(SCIENTIFIC_NUMBER), c.try_cast("double"))
    return F.coalesce(whole, F.when(F.abs(large) < F.lit(9.2e18), large.cast("bigint")), F.lit(default).cast("bigint"))


def utc_instant_ntz(c) -> Column:
    """ISO 8601 instant text, or epoch milliseconds as digits, to a UTC ``timestamp_ntz``.

    Anything else is null, and so are years after 9999. Text without an offset
    is in UTC. The result counts from the epoch, so the session's zone and its
    clock changes don't matter.
    """
    c = _col(c)
    local = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?$")
    zoned = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$")
    iso = F.unix_micros(F.when(local, F.concat(c, F.lit("Z"))).when(zoned, c).try_cast("timestamp"))
    digits = F.when(c.rlike(r"^\d+$"), c.try_cast("bigint"))
    micros = F.coalesce(iso, F.when(digits <= LAST_MILLISECOND, digits * 1000))
    seconds = (micros.cast("decimal(20,0)") / 1000000).cast("decimal(18,6)")
    return F.lit("1970-01-01T00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def comment_date(c) -> Column:
    """Calendar date written before the first 'T' (or the whole value), else null."""
    c = _col(c)
    head = F.substring_index(c, "T", 1)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def clean_summary(c) -> Column:
    """Remove the prompt echoes of a model-written summary; nothing else changes."""
    out = _col(c)
    for pattern in SUMMARY_ECHO_PATTERNS:
        out = F.regexp_replace(out, pattern, "")
    return F.replace(out, F.lit(SUMMARY_ECHO_LITERAL), F.lit(""))


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def is_blank(c) -> Column:
    c = _col(c)
    return c.isNull() | (c == "")


def parse_vector(c, dims: int = 384) -> Column:
    """Vector text ``"[v1, v2, ...]"`` to ``array<float>``.

    Null when the text is null, empty, not a bracketed comma-separated list of
    finite numbers, of another length than ``dims``, or all zeros.
    """
    c = _col(c)
    arr = F.from_json(c, "array<float>")
    ok = (
        c.rlike(r"^\s*\[[^\[\]]*\]\s*$")
        & arr.isNotNull()
        & (F.size(arr) == dims)
        & ~F.exists(arr, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(arr, lambda x: x != 0)
    )
    return F.when(ok, arr)
