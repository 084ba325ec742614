"""The article feed: versions, repeats, validation, delivery delays and token lists.

The feed delivers one row per version of an article; rows equal in (article_id,
ingested_at) are exact copies. The *current* corpus holds, for each article_id, its
latest version, and only if that version has content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.functions.text import MOJIBAKE_SEQUENCES, clean_tokens, strip_sequences, words
from lexitrend.functions.time import utc_date

VERSION_KEY = ["article_id", "ingested_at"]
ARTICLE_COLUMNS = ["article_id", "title", "content", "section", "published_at", "ingested_at"]


def latest_versions(articles: DataFrame) -> DataFrame:
    """One row per article_id: the version with the greatest ingested_at.

    A top-1 window over article_id: one shuffle of the feed by article_id, and Spark
    plans a partial group limit before it. Ties on ingested_at are exact copies, so any
    of them may be kept.
    """
    w = Window.partitionBy("article_id").orderBy(F.col("ingested_at").desc())
    return (articles.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def current_articles(articles: DataFrame) -> DataFrame:
    """Latest version per article_id, kept only when its content is not null.

    The content filter must stay above the window: a latest version with null content
    removes the article, it does not bring back an older version.
    """
    return latest_versions(articles).where(F.col("content").isNotNull())


def drop_null_content(articles: DataFrame) -> DataFrame:
    """Rows whose content is not null; empty, blank and junk content stay."""
    return articles.where(F.col("content").isNotNull())


def strip_mojibake(articles: DataFrame, sequences: Sequence[str] = MOJIBAKE_SEQUENCES) -> DataFrame:
    """Every row, with the sequences deleted from title and content."""
    return articles.select(
        "article_id", "ingested_at",
        strip_sequences("title", sequences).alias("title"),
        strip_sequences("content", sequences).alias("content"),
    )


def dedupe_articles(articles: DataFrame) -> DataFrame:
    """One row per distinct feed row.

    Rows equal in (article_id, ingested_at) are copies, so de-duplicating on that key
    equals comparing all six columns while hashing two small ones. Revisions differ in
    ingested_at and stay.
    """
    return articles.dropDuplicates(VERSION_KEY)


def tokenize_articles(articles: DataFrame) -> DataFrame:
    """Current articles with their lower-cased ASCII words (no sequences deleted)."""
    return current_articles(articles).select("article_id", words("content").alias("words"))


def remove_stopwords(articles: DataFrame) -> DataFrame:
    """Current articles with their words minus English stop words."""
    return current_articles(articles).select(
        "article_id", clean_tokens("content", sequences=()).alias("tokens"))


def article_tokens(articles: DataFrame) -> DataFrame:
    """Current articles as clean token lists, with their cleaned title."""
    return current_articles(articles).select(
        "article_id",
        strip_sequences("title").alias("title"),
        clean_tokens("content").alias("tokens"),
    )


def article_lengths(articles: DataFrame) -> DataFrame:
    """Characters, words and tokens after stop words, per current article."""
    current = current_articles(articles).select(
        "article_id", "content", words("content").alias("_words"))
    return current.select(
        "article_id",
        F.char_length("content").cast("bigint").alias("n_chars"),
        F.size("_words").cast("bigint").alias("n_words"),
        F.size(clean_tokens("content", sequences=())).cast("bigint").alias("n_tokens"),
    )


def validate_articles(articles: DataFrame) -> DataFrame:
    """Every row with the rules it breaks, in a fixed order, and a validity flag.

    null_content: labelling drops it; null_title: results cannot be keyed by title;
    null_published: no year can be attached.
    """
    reasons = F.array_compact(F.array(
        F.when(F.col("content").isNull(), F.lit("null_content")),
        F.when(F.col("title").isNull(), F.lit("null_title")),
        F.when(F.col("published_at").isNull(), F.lit("null_published")),
    ))
    return (articles.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0))


def delay_hours() -> F.Column:
    micros = F.unix_micros("ingested_at") - F.unix_micros("published_at")
    return micros / F.lit(3_600_000_000.0)


def is_late(max_delay_hours: float) -> F.Column:
    """Whether a row came more than ``max_delay_hours`` after publication; null if that is unknown."""
    return (F.unix_micros("ingested_at") - F.unix_micros("published_at")
            > F.lit(int(round(max_delay_hours * 3_600_000_000))))


def late_columns(rows: DataFrame) -> DataFrame:
    return rows.select("article_id", "section", "published_at", "ingested_at", delay_hours().alias("delay_hours"))


def late_arrivals(articles: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """Distinct deliveries that reached the feed more than ``max_delay_hours`` late."""
    rows = (articles.select("article_id", "ingested_at", "section", "published_at")
            .where(F.col("published_at").isNotNull())
            .dropDuplicates(VERSION_KEY))
    return late_columns(rows.where(is_late(max_delay_hours)))


def section_daily_counts(articles: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """On-time and late deliveries per section (as given) and UTC publication day."""
    rows = (articles.select("article_id", "ingested_at", "section", "published_at")
            .where(F.col("published_at").isNotNull())
            .dropDuplicates(VERSION_KEY))
    late = is_late(max_delay_hours)
    return (rows.groupBy("section", utc_date("published_at").alias("day"))
            .agg(F.count_if(~late).alias("n_on_time"), F.count_if(late).alias("n_late")))


def preview_articles(articles: DataFrame, n: int = 5) -> DataFrame:
    """The n distinct rows with the smallest (article_id, ingested_at), untruncated.

    The n keys are found first on the two key columns only (a top-n over distinct keys),
    then the full rows are fetched with a broadcast join of those n keys, so the text
    columns are never shuffled. The broadcast side has at most n rows.
    """
    keys = (articles.select(*VERSION_KEY).distinct()
            .orderBy(*VERSION_KEY).limit(n))
    return (articles.join(F.broadcast(keys), VERSION_KEY, "left_semi")
            .dropDuplicates(VERSION_KEY)
            .select(*ARTICLE_COLUMNS))


def mojibake_report(articles: DataFrame, sequences: Sequence[str] = MOJIBAKE_SEQUENCES) -> DataFrame:
    """Rows whose title or content holds each sequence, zero counts included.

    One scan and one global aggregate: two conditional counts per sequence, then the
    single result row is unpivoted into one row per sequence.
    """
    aggs = []
    for i, seq in enumerate(sequences):
        aggs.append(F.count_if(F.coalesce(F.col("title").contains(seq), F.lit(False))).alias(f"t{i}"))
        aggs.append(F.count_if(F.coalesce(F.col("content").contains(seq), F.lit(False))).alias(f"c{i}"))
    wide = articles.select("title", "content").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(seq).alias("sequence"),
                 F.col(f"t{i}").cast("bigint").alias("rows_title"),
                 F.col(f"c{i}").cast("bigint").alias("rows_content"))
        for i, seq in enumerate(sequences)
    ])
    return wide.select(F.inline(rows))


def reconcile_deliveries(deliveries: DataFrame, articles: DataFrame) -> DataFrame:
    """Versions whose number of arrived rows differs from the number that the feed announced.

    deliveries: file_id, article_id, ingested_at. Returns file_id (the lowest that announces the
    version, null if none), article_id, ingested_at, announced, arrived and status: missing,
    unannounced, short or surplus. Both tables are counted in one grouping, without a join.
    """
    rows = (deliveries.select("file_id", *VERSION_KEY, F.lit(1).alias("announced"), F.lit(0).alias("arrived"))
            .unionByName(articles.select(*VERSION_KEY, F.lit(0).alias("announced"), F.lit(1).alias("arrived")), allowMissingColumns=True))
    status = (F.when(F.col("arrived") == 0, "missing").when(F.col("announced") == 0, "unannounced")
              .when(F.col("arrived") < F.col("announced"), "short").otherwise("surplus"))
    return (rows.groupBy(*VERSION_KEY)
            .agg(F.min("file_id").alias("file_id"), F.sum("announced").alias("announced"), F.sum("arrived").alias("arrived"))
            .where("announced != arrived")
            .select("file_id", *VERSION_KEY, "announced", "arrived", status.alias("status")))
