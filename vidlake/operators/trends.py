"""Terms that comments take up from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens
from .textsearch import top_k


def trending_terms(comments: DataFrame, k: int = 20) -> DataFrame:
    """Per month the ``k`` terms whose share of comments rose most clearly above the month before.

    ``rise`` is the difference of the two shares in standard errors, so a rare
    term needs a larger one. A comment counts once per term. Months without comments in
    the month before give no rows.
    """
    dated = comments.where(F.col("published_at").isNotNull()).select(F.trunc("published_at", "month").alias("month"), "text")
    per_month = dated.groupBy("month").agg(F.count("*").alias("n"))
    per_term = dated.select("month", F.explode(F.array_distinct(tokens(F.col("text")))).alias("term")).groupBy("month", "term").agg(F.count("*").alias("comments"))
    next_month = F.add_months("month", 1).alias("month")
    months = per_month.join(per_month.select(next_month, F.col("n").alias("m")), "month")
    both = (per_term.join(months, "month").join(per_term.select(next_month, "term", F.col("comments").alias("comments_before")), ["month", "term"], "left")
            .withColumn("comments_before", F.coalesce("comments_before", F.lit(0))))
    share = (F.col("comments") + F.col("comments_before")) / (F.col("n") + F.col("m"))
    error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / F.col("m")))
    rise = F.try_divide(F.col("comments") / F.col("n") - F.col("comments_before") / F.col("m"), error)
    rising = both.withColumn("rise", rise).where(F.round("rise", 6) > 0)
    return top_k(rising, "month", k, score="rise", tiebreak="term").select("month", "term", "comments", "comments_before", "rise", "rank")
