"""Model enrichment as batch inference jobs: embeddings, sentiment, summaries.

Every job takes a ``model_factory``: a picklable callable that returns a
model object with a ``predict(texts: list[str]) -> list`` method. The factory
runs once per task inside an iterator Pandas UDF, so weights load once per
executor task and texts travel as Arrow batches. Embeddings are computed for
distinct texts only and joined back, since identical texts (short replies,
copied comments) are common.

No model weights ship with this package. The default factories are small
deterministic stand-ins (feature hashing, a word lexicon, the lead words of
the prompt) that keep the jobs runnable and testable; pass a factory that
loads a real sentence-transformer, sentiment classifier or summariser in
production. A model error on one text gives the documented fallback for that
text only (a zero vector, ``Neutral``, an empty summary).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTIMENT_LABELS = ("Very Negative", "Negative", "Neutral", "Positive", "Very Positive")
SENTIMENT_SCORES = {"Very Negative": 1, "Negative": 2, "Neutral": 3, "Positive": 4, "Very Positive": 5}
STAR_LABELS = ("1 star", "2 stars", "3 stars", "4 stars", "5 stars")

# Prompt of the summariser, filled with a video's title and description.
SUMMARY_PROMPT = "Say in one or two sentences what this video is about.\n\nTitle: {title}\n\nDescription: {description}\n\nSummary:"
PROMPT_MAX_CHARS = 1024

_WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


# ------------------------------------------------------------ stand-in models

class HashingEmbedder:
    """Feature-hashing sentence vectors: signed token counts in ``dims`` buckets, unit length."""

    def __init__(self, dims: int = 384):
        self.dims = dims

    def predict(self, texts: Sequence[str]) -> list[np.ndarray]:
        out = []
        for text in texts:
            v = np.zeros(self.dims, dtype=np.float32)
            for tok in _WORD.findall((text or "").lower()):
                h = xxhash.xxh64_intdigest(tok)
                v[h % self.dims] += 1.0 if (h >> 32) & 1 else -1.0
            n = float(np.linalg.norm(v))
            out.append(v / n if n > 0 else v)
        return out


# Small lexicon of the stand-in sentiment models (English and Spanish).
POSITIVE_WORDS = ("good", "great", "love", "nice", "excellent", "amazing", "thanks", "awesome", "best", "genial",
                  "increíble", "gracias", "bueno", "excelente", "encanta")
NEGATIVE_WORDS = ("bad", "hate", "awful", "worst", "boring", "terrible", "wrong", "malo", "horrible", "peor",
                  "aburrido", "odio")


class LexiconSentiment:
    """Five-level sentiment from counts of positive and negative words."""

    def __init__(self, labels: Sequence[str] = SENTIMENT_LABELS, with_confidence: bool = False):
        self.labels = tuple(labels)
        self.with_confidence = with_confidence
        self.pos = set(POSITIVE_WORDS)
        self.neg = set(NEGATIVE_WORDS)

    def predict(self, texts: Sequence[str]) -> list:
        out = []
        for text in texts:
            words = _WORD.findall((text or "").lower())
            score = sum(w in self.pos for w in words) - sum(w in self.neg for w in words)
            level = 2 + max(-2, min(2, score))
            label = self.labels[level]
            out.append((label, min(1.0, 0.5 + 0.1 * abs(score))) if self.with_confidence else label)
        return out


class LeadSummarizer:
    """Extractive stand-in: the lead words of the description, 150 at most; the title comes first if they are under 30."""

    def __init__(self, min_words: int = 30, max_words: int = 150):
        self.min_words, self.max_words = min_words, max_words

    def predict(self, prompts: Sequence[str]) -> list[str]:
        out = []
        for p in prompts:
            head, _, body = (p or "").partition("Description:")
            words = body.rsplit("Summary:", 1)[0].split()
            if len(words) < self.min_words:
                words = head.rpartition("Title:")[2].split() + words
            out.append(" ".join(words[: self.max_words]))
        return out


def hashing_embedder(dims: int = 384) -> Callable[[], HashingEmbedder]:
    return lambda: HashingEmbedder(dims)


def lexicon_sentiment() -> LexiconSentiment:
    return LexiconSentiment()


def star_sentiment() -> LexiconSentiment:
    return LexiconSentiment(STAR_LABELS, with_confidence=True)


def lead_summarizer() -> LeadSummarizer:
    return LeadSummarizer()


# ------------------------------------------------------------ runners

def _safe_predict(model, texts: list[str], fallback):
    try:
        return list(model.predict(texts))
    except Exception:
        out = []
        for t in texts:
            try:
                out.append(model.predict([t])[0])
            except Exception:
                out.append(fallback)
        return out


def _embed(texts: DataFrame, model_factory: Callable | None, dims: int, out: str) -> DataFrame:
    """(__text, ``out``) for each distinct text that isn't null; a text that the model fails on gets a zero vector."""
    factory = model_factory or hashing_embedder(dims)
    zero = [0.0] * dims

    @F.pandas_udf("array<float>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in batches:
            vecs = _safe_predict(model, [t if t is not None else "" for t in texts], zero)
            fixed = []
            for v in vecs:
                arr = np.asarray(v, dtype=np.float32)
                fixed.append(arr if arr.shape == (dims,) and np.isfinite(arr).all() else np.zeros(dims, np.float32))
            yield pd.Series(fixed)

    return texts.filter(F.col("__text").isNotNull()).distinct().withColumn(out, run(F.col("__text")))


def text_vectors(texts: DataFrame, model_factory: Callable | None = None, dims: int = 384) -> DataFrame:
    """(text, embedding) for each distinct text, without blank texts and all-zero vectors."""
    filled = texts.select(F.col("text").alias("__text")).where(F.col("text").rlike(r"(?U)\S"))
    return (_embed(filled, model_factory, dims, "embedding").where(F.exists("embedding", lambda x: x != 0))
            .select(F.col("__text").alias("text"), "embedding"))


def embed_column(df: DataFrame, col: str, model_factory: Callable | None = None, dims: int = 384,
                 out: str = "embedding") -> DataFrame:
    """Add ``out``: the embedding of ``col``, computed once per distinct text."""
    vectors = _embed(df.select(F.col(col).alias("__text")), model_factory, dims, out)
    joined = df.join(vectors, df[col].eqNullSafe(vectors["__text"]), "left").drop("__text")
    # A missing text embeds like a failed one: the zero vector.
    return joined.withColumn(out, F.coalesce(F.col(out), F.array_repeat(F.lit(0.0).cast("float"), dims)))


def sentiment_labels(texts: Column, model_factory: Callable | None = None, max_chars: int | None = None,
                     fallback: str = "Neutral") -> Column:
    """Label each text with a classifier; a failure gives ``fallback``."""
    factory = model_factory or lexicon_sentiment

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for batch in batches:
            preds = _safe_predict(model, [t if t is not None else "" for t in batch], fallback)
            yield pd.Series([p[0] if isinstance(p, (tuple, list)) else p for p in preds])

    if max_chars is not None:
        texts = F.substring(texts, 1, max_chars)
    return run(texts)


def sentiment_score(df: DataFrame, col: str = "text", model_factory: Callable | None = None) -> DataFrame:
    """Five-label sentiment mapped to 1..5 (``Neutral``, 3, on failure or an unknown label)."""
    label = sentiment_labels(F.col(col), model_factory)
    scores = F.create_map(*[x for k, v in SENTIMENT_SCORES.items() for x in (F.lit(k), F.lit(v))])
    labelled = df.withColumn("sentiment_label", label)
    return labelled.withColumn("sentiment_score",
                               F.coalesce(scores[F.col("sentiment_label")], F.lit(3)).cast("int"))


def sentiment_label(df: DataFrame, col: str = "text", model_factory: Callable | None = None,
                    max_chars: int = 512) -> DataFrame:
    """Second classifier on the first ``max_chars`` characters; keeps the label, drops the confidence."""
    return df.withColumn("sentiment_label", sentiment_labels(F.col(col), model_factory or star_sentiment, max_chars))


def summary_prompt(title: Column, description: Column, max_chars: int = PROMPT_MAX_CHARS) -> Column:
    """The summariser's prompt for a title and description, cut to ``max_chars`` characters; nulls are empty."""
    head, rest = SUMMARY_PROMPT.split("{title}")
    middle, tail = rest.split("{description}")
    prompt = F.concat(F.lit(head), F.coalesce(title, F.lit("")), F.lit(middle), F.coalesce(description, F.lit("")), F.lit(tail))
    return F.substring(prompt, 1, max_chars)


def summarize(df: DataFrame, title: str = "title", description: str = "description",
              model_factory: Callable | None = None) -> DataFrame:
    """Add ``summary``: deterministic summary of each prompt (an empty text on failure)."""
    factory = model_factory or lead_summarizer

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for batch in batches:
            yield pd.Series(_safe_predict(model, list(batch), ""))

    return df.withColumn("summary", run(summary_prompt(F.col(title), F.col(description))))
