"""BM25 text retrieval over postings tables, for whole batches of queries.

``term_stats`` turns documents into a postings table ``(field, id, term, tf,
dl, df, n_docs, avgdl)``: the inverted index as a DataFrame, written once and
reused by every search. A search is then an equi-join of query terms to
postings on the term, a grouped sum per (query, document), and a per-query
top-k. Corpus statistics are always those of the whole corpus, never of the
filtered candidates.

Common terms skew the join on term; adaptive execution splits the oversized
partitions and broadcasts the query side when its measured size is small.
The top-k is a ``row_number`` filter, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle, so each query keeps at most k rows
per map task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import bm25_term, mlt_weight, tokens
from ..session import fresh_path
from .best import top_k
from .termscores import best_matches

VIDEO_FIELDS = ("title_raw", "topic", "description")
COMMENT_FIELDS = ("text",)
STATS_COLUMNS = ("field", "id", "term", "tf", "dl", "df", "n_docs", "avgdl")


def term_stats(docs: DataFrame, fields: Sequence[str], key: str = "id", carry: Sequence[str] = ()) -> DataFrame:
    """Postings of ``fields``: tf, field length, document frequency, corpus size, mean length.

    ``docs`` has one row per ``key``. ``carry`` names document columns (such as the channel of a video) kept on
    every posting, so searches that restrict candidates by them need no join
    back to the documents.
    """
    carry = list(carry)

    def by_field(docs: DataFrame) -> DataFrame:
        found = docs.select(key, *carry, F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), tokens(F.col(f)).alias("toks")) for f in fields])).alias("x"))
        return found.select(key, *carry, "x.field", "x.toks", F.size("x.toks").cast("bigint").alias("dl"))

    corpus = by_field(docs).groupBy("field").agg(F.count("*").alias("n_docs"), F.avg("dl").alias("avgdl"))
    # Whole texts are dealt out by document, so that the many more rows of their terms are counted in place.
    postings = (by_field(docs.select(key, *carry, *fields).repartition(key))
                .select("field", key, *carry, "dl", F.explode("toks").alias("term"))
                .groupBy("field", key, "term", "dl", *carry).agg(F.count("*").alias("tf")))
    # Written first, so that a vocabulary which is small enough to be broadcast spares the postings a shuffle.
    vocabulary = fresh_path(docs.sparkSession, "vocabulary")
    (by_field(docs).select("field", F.explode(F.array_distinct("toks")).alias("term"))
     .groupBy("field", "term").agg(F.count("*").alias("df")).write.parquet(vocabulary))
    dfs = docs.sparkSession.read.parquet(vocabulary)
    # ``corpus`` has one row per field, so broadcasting it is bounded by the field list.
    out = postings.join(dfs, ["field", "term"]).join(F.broadcast(corpus), "field")
    return out.select("field", key, "term", "tf", "dl", "df", "n_docs", "avgdl", *carry)


def query_terms(queries: DataFrame, text: str = "query_text", qid: str = "query_id") -> DataFrame:
    """``(query_id, term, qtf)``: a repeated query token counts each time."""
    return (queries.select(qid, F.explode(tokens(F.col(text))).alias("term"))
            .groupBy(qid, "term").agg(F.count("*").alias("qtf")))


def _scored(qterms: DataFrame, stats: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    joined = qterms.join(stats, ["term", *extra_keys])
    return joined.withColumn("part", F.col("qtf") * bm25_term(F.col("tf"), F.col("dl"), F.col("df"), F.col("n_docs"),
                                                              F.col("avgdl")))


def best_fields_search(stats: DataFrame, queries: DataFrame, boosts: Mapping[str, float], size: int = 10,
                       text: str = "query_text") -> DataFrame:
    """Per query the ``size`` documents whose best boosted field scores highest."""
    qterms = query_terms(queries, text)
    boost = F.create_map(*[x for f, b in boosts.items() for x in (F.lit(f), F.lit(float(b)))])
    st = stats.filter(F.col("field").isin(list(boosts)))
    per_field = _scored(qterms, st).groupBy("query_id", "id", "field").agg(F.sum("part").alias("s"))
    scored = per_field.groupBy("query_id", "id").agg(F.max(F.col("s") * boost[F.col("field")]).alias("score"))
    return top_k(scored, "query_id", size).select("query_id", "id", "score", "rank")


def similar_in_channel(stats: DataFrame, videos: DataFrame, seeds: DataFrame, size: int = 10,
                       title_boost: float = 2.0) -> DataFrame:
    """Videos of the seed's channel most similar by topic plus boosted title BM25.

    ``seeds`` has ``(query_id, seed_id)``. The seed's own tokens are the query,
    candidates share its channel, the seed competes for the places and is
    dropped afterwards; ``rank`` is the position before dropping.
    """
    channel = videos.select(F.col("id"), "id_channel")
    s = seeds.join(channel.withColumnRenamed("id", "seed_id"), "seed_id")
    fields = ["topic", "title_raw"]
    st = stats.filter(F.col("field").isin(fields))
    seed_terms = (st.select(F.col("id").alias("seed_id"), "field", "term", F.col("tf").alias("qtf"))
                  .join(s, "seed_id"))
    # Postings built with the channel carried need no join back to the videos.
    cand = st if "id_channel" in st.columns else st.join(channel, "id")
    joined = seed_terms.join(cand, ["field", "term", "id_channel"])
    part = F.col("qtf") * bm25_term(F.col("tf"), F.col("dl"), F.col("df"), F.col("n_docs"), F.col("avgdl"))
    weight = F.when(F.col("field") == "title_raw", F.lit(title_boost)).otherwise(F.lit(1.0))
    scored = joined.groupBy("query_id", "seed_id", "id").agg(F.sum(part * weight).alias("score"))
    ranked = top_k(scored, "query_id", size)
    return ranked.filter(F.col("id") != F.col("seed_id")).select("query_id", "seed_id", "id", "score", "rank")


def seed_terms_from_texts(seed_texts: DataFrame, stats: DataFrame, max_terms: int = 50,
                          field: str = "text") -> DataFrame:
    """The most distinctive terms of each query's seed texts.

    ``seed_texts`` has ``(query_id, text)``, several texts per query allowed;
    tf counts over all of them together. Returns ``(query_id, term,
    min_match, common)``, the ``max_terms`` heaviest terms (ties by term), the
    number n of them a candidate must contain, and whether a term is among the
    n - 1 most frequent: a candidate holds at least one other.
    """
    st = stats.filter(F.col("field") == field)
    tf = (seed_texts.select("query_id", F.explode(tokens(F.col("text"))).alias("term"))
          .groupBy("query_id", "term").agg(F.count("*").alias("tf")))
    term_df = st.groupBy("term").agg(F.max("df").alias("df"))
    # The corpus size is one number: a scalar subquery, evaluated once, not a join.
    n_docs = st.select(F.max("n_docs")).scalar()
    weighted = tf.join(term_df, "term", "left")
    weighted = weighted.withColumn("w", mlt_weight(F.col("tf"), F.coalesce(F.col("df"), F.lit(0)), n_docs))
    w = Window.partitionBy("query_id").orderBy(F.col("w").desc(), F.col("term").asc())
    kept = weighted.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= max_terms)
    counts = kept.groupBy("query_id").agg(F.count("*").alias("m"))
    min_match = F.greatest(F.lit(1), F.floor(F.col("m") * 0.3)).cast("bigint")
    frequent = Window.partitionBy("query_id").orderBy(F.col("df").desc_nulls_last(), "term")
    return (kept.join(counts, "query_id").withColumn("min_match", min_match)
            .select("query_id", "term", "min_match", (F.row_number().over(frequent) < F.col("min_match")).alias("common")))


def more_like_this(stats: DataFrame, seed_terms: DataFrame, size: int = 50,
                   allowed_groups: DataFrame | None = None, doc_groups: DataFrame | None = None,
                   group: str = "id_video", exclude: DataFrame | None = None, field: str = "text") -> DataFrame:
    """Documents matching enough of each query's seed terms, by summed BM25.

    Candidates can be limited per query to documents of some groups (such as
    the comments of a few videos): ``allowed_groups`` has ``(query_id,
    group)`` and ``doc_groups`` ``(id, group)``. The group then joins the term
    as an equi-join key, so postings outside the allowed groups are never
    paired with the query. ``exclude`` removes ``(query_id, id)`` pairs.
    Returns ``(query_id, id, score, rank)`` plus the group column when given.
    """
    st = stats.filter(F.col("field") == field)
    keys, extra, spare = ["term"], [], 0
    if allowed_groups is not None:
        seed_terms = seed_terms.join(allowed_groups.select("query_id", group), "query_id")
        if group not in st.columns:
            st = st.join(doc_groups.select("id", group), "id")
        keys, extra = ["term", group], [group]
    if exclude is not None:
        # Each task keeps as many hits more as a query can lose.
        spare = exclude.groupBy("query_id").count().agg(F.max("count")).first()[0] or 0
    part = bm25_term(F.col("tf"), F.col("dl"), F.col("df"), F.col("n_docs"), F.col("avgdl"))
    hits = best_matches(seed_terms, st.select("id", *keys, part.alias("part")), keys, size + spare, extra)
    if exclude is not None:
        hits = hits.join(exclude.select("query_id", "id"), ["query_id", "id"], "left_anti")
    return top_k(hits, "query_id", size).select("query_id", "id", *extra, "score", "rank")
