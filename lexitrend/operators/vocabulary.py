"""Corpus-wide token statistics: document and collection frequency per token."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.functions.arrays import occurrences
from lexitrend.functions.text import clean_tokens
from lexitrend.functions.time import utc_month
from lexitrend.operators.corpus import latest_versions
from lexitrend.settings import stored


def corpus_document_frequencies(tokens: DataFrame) -> DataFrame:
    """df and cf per distinct token.

    Both are sums over the tokens of whole parts of the corpus, so a task holds each token once,
    not once for every article.
    """
    return occurrences(tokens, "tokens", "token", "cf", "df").select("token", "df", "cf")


def top_terms_by_document_frequency(freqs: DataFrame, k: int = 25, min_len: int = 4) -> DataFrame:
    """The k tokens of at least ``min_len`` characters in the most articles, ranked 1..k.

    A top-k: each task keeps its k best and one task merges them.
    """
    top = (freqs.where(F.char_length("token") >= min_len)
           .orderBy(F.col("df").desc(), F.col("token").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("df").desc(), F.col("token").asc()))
    return top.select(rank.cast("int").alias("rank"), "token", "df")


def monthly_document_frequencies(articles: DataFrame) -> DataFrame:
    """(month, term, n): current articles per UTC month of publication that hold each token.

    The row with a null term counts all articles of the month. Only distinct tokens, not
    texts, are shuffled to find each article's latest version.
    """
    tokens = F.array_distinct(clean_tokens("content"))
    rows = articles.select("article_id", "ingested_at", utc_month("published_at").alias("month"),
                           F.array_append(tokens, F.lit(None).cast("string")).alias("terms"))
    current = latest_versions(rows).where("terms is not null and month is not null")
    return (current.select("month", F.explode_outer("terms").alias("term"))
            .groupBy("month", "term").agg(F.count(F.lit(1)).alias("n")))


def emerging_terms(articles: DataFrame, topic_terms: DataFrame, k: int = 20) -> DataFrame:
    """The tokens whose share of a month's articles rose most over the month before.

    topic_terms: term, the words that topics cover. Months that follow a month without articles
    are left out, and tokens with the same rise share a rank, so ties can exceed ``k`` rows.
    """
    counts = stored(monthly_document_frequencies(articles), "monthly-terms")
    totals = counts.where("term is null").select("month", F.col("n").alias("total"))
    earlier = totals.select(F.add_months("month", 1).alias("month"), F.col("total").alias("earlier_total"))
    by_term = Window.partitionBy("term").orderBy("month")
    follows = F.lag("month").over(by_term) == F.add_months("month", -1)
    earlier_n = F.when(follows, F.lag("n").over(by_term)).otherwise(0)
    shares = (counts.where("term is not null").withColumn("earlier_n", earlier_n)
              .join(totals.join(earlier, "month"), "month")
              .withColumn("share", F.col("n") / F.col("total"))
              .withColumn("rise", F.round(F.col("share") - F.col("earlier_n") / F.col("earlier_total"), 9)))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.col("rise").desc()))
    top = shares.where("rise > 0").withColumn("rank", rank).where(F.col("rank") <= k)
    covered = topic_terms.select("term", F.lit(True).alias("in_topics")).distinct()
    return (top.join(covered, "term", "left")
            .select("month", "term", "share", "rise", "rank", F.coalesce("in_topics", F.lit(False)).alias("in_topics")))
