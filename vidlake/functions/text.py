"""Tokens and BM25 terms as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, combining marks and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

K1 = 1.2
B = 0.75


def tokens(c) -> Column:
    """Lower-cased tokens of a text, in order, repeats kept; [] for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def idf(df, n_docs) -> Column:
    """BM25 inverse document frequency ``ln(1 + (N - df + 0.5) / (df + 0.5))``."""
    return F.log(1 + (n_docs - df + 0.5) / (df + 0.5))


def bm25_term(tf, dl, df, n_docs, avgdl, k1: float = K1, b: float = B) -> Column:
    """Score of one term in one field of one document."""
    tf = tf.cast("double")
    return idf(df, n_docs) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))


def mlt_weight(tf, df, n_docs) -> Column:
    """Weight of a seed term when choosing the most distinctive ones: ``tf * (1 + ln((N + 1) / (df + 1)))``."""
    return tf * (1 + F.log((n_docs + 1) / (df + 1)))
