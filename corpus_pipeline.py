"""From raw documents to packed training sequences.

Stages run in order; each works on all that the one before kept, and its
result is stored before the next one reads it. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.packing import pack, tokenizer_file
from vidlake.llm.personal_data import find_personal_data, redact
from vidlake.llm.quality import fit_quality, score_quality
from vidlake.llm.text_copies import near_copies
from vidlake.llm.toxicity import fit_toxicity, score_toxicity
from vidlake.session import fresh_path

TOXIC = 0.3
GOOD = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is under ``TOXIC``."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, name="_toxicity").where(F.col("_toxicity.toxic") < TOXIC).drop("_toxicity")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of being of good quality is ``GOOD`` or more."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, name="_quality").where(F.col("_quality") >= GOOD).drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80 per cent), the one with the smallest id.

    A row that stands several times stays once. The ids to leave out and those
    to look at again are stored, so that reading the texts twice repeats no
    other work.
    """
    copies = near_copies(docs).where(~F.col("kept")).select(F.col("id").alias("_copy")).checkpoint()
    kept = docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")
    repeated = docs.groupBy(F.col("doc_id").alias("_repeated"), F.xxhash64("text")).count().where("count > 1").select("_repeated").distinct().checkpoint()
    same = F.col("doc_id") == F.col("_repeated")
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new lengths."""
    return redact(find_personal_data(docs)).withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 4,096: one row per piece."""
    return pack(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` of the folder; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
