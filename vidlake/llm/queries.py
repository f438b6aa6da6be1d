"""The operators applied to the corpus tables of a folder.

Each function takes (spark, folder) and reads whole tables: ``documents``
(doc_id, text, ...), ``embeddings`` (vec_id, embedding, ...), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (text, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .filter_audit import audit_filters
from .licenses import scan_licenses
from .nearest import nearest
from .numbering import number_within
from .packing import pack, tokenizer_file
from .personal_data import find_personal_data
from .pieces import encode_pieces
from .quality import fit_quality, score_quality
from .resampling import resample
from .secrets import KINDS, find_secrets
from .sharding import grown, layout, place
from .text_copies import near_copies
from .toxicity import CATEGORIES, fit_toxicity, score_toxicity
from .vector_copies import near_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents, by two-word shingles at 80 per cent."""
    return near_copies(table(spark, folder, "documents"), width=2, similarity=80).withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data per document, a digest of the four base kinds, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"))
    base = ["email", "ip", "card", "phone"]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind in base), F.sha2(listed(F.filter("pii_spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), listed("pii_spans").alias("spans"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags per document."""
    words, labels = F.col("places.word"), F.array_distinct(F.array_sort("places.label"))
    return scan_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """A shard and a gapless slot there for every document, and its shard after one more joins."""
    work_dir(spark)
    tree = layout(shards)
    text = F.coalesce("text", F.lit(""))
    placed = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        place(F.col("doc_id"), tree).alias("shard"), place(F.col("doc_id"), grown(tree, shards)).alias("grown_shard")).checkpoint()
    return number_within(placed, "shard", "doc_id", "slot")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    found = nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings, at a cosine of 0.95."""
    return near_vectors(table(spark, folder, "embeddings"), cosine=0.95).withColumnRenamed("id", "vec_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that has seen labels of three quarters of the ids only."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, labels.where(~held_out))
    return (score_quality(docs.select("doc_id", "text"), model, name="score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Probabilities of the toxicity categories for every document, and whether the last reaches ``threshold``."""
    docs = table(spark, folder, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", *(F.col(f"toxicity.{c}").alias(c) for c in CATEGORIES)).withColumn("rejected", F.col("toxic") >= threshold)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in sequences of 4,096."""
    return pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with checks against the library and of the way back."""
    return encode_pieces(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn: five per cent."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each of their orders, per language."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of secrets per document, a digest of the three base kinds, and all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(table(spark, folder, "documents")).select(
        "doc_id", *(count(kind) for kind in KINDS), F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*KINDS))), 256).alias("base_sha256"), listed("secrets").alias("spans"))
