"""Jobs over the article feed and the current corpus (no topics needed)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.functions.text import MOJIBAKE_SEQUENCES, clean_tokens
from lexitrend.operators import corpus as C
from lexitrend.operators import phrases as P
from lexitrend.operators import related as R
from lexitrend.operators import sketches as K
from lexitrend.operators import topics as T
from lexitrend.operators import vocabulary as V
from lexitrend.settings import parts_for, work_path
from lexitrend.sources.tables import read_table


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def strip_mojibake(spark: SparkSession, tables_dir: str,
                   sequences: Sequence[str] = MOJIBAKE_SEQUENCES) -> DataFrame:
    return C.strip_mojibake(_articles(spark, tables_dir), sequences)


def drop_null_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_null_content(_articles(spark, tables_dir))


def dedupe_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedupe_articles(_articles(spark, tables_dir))


def validate_articles(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check every row; write valid rows onward and invalid ones, with reasons, to a quarantine.

    One pass writes both: the checked rows are partitioned by the validity flag, so
    ``output_dir/valid=true`` holds the rows passed on and ``valid=false`` the quarantine.
    """
    out = output_dir or work_path(spark, "validated-articles")
    checks = C.validate_articles(_articles(spark, tables_dir))
    checks.write.mode("errorifexists").partitionBy("valid").parquet(out)
    checked = spark.read.schema(checks.schema).parquet(out)
    return checked.select("article_id", "ingested_at", "reasons", F.col("valid").cast("boolean"))


def late_arrivals(spark: SparkSession, tables_dir: str, max_delay_hours: float = 48.0) -> DataFrame:
    return C.late_arrivals(_articles(spark, tables_dir), max_delay_hours)


def reconcile_deliveries(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compare what arrived with the feed's own list; write the files to request again as a table."""
    out = output_dir or work_path(spark, "reconciled-deliveries")
    C.reconcile_deliveries(read_table(spark, tables_dir, "deliveries"), _articles(spark, tables_dir)).write.parquet(f"{out}/differences")
    found = spark.read.parquet(f"{out}/differences")
    found.where("status in ('missing', 'short')").select("file_id").distinct().write.parquet(f"{out}/files_to_request")
    return found


def section_daily_counts(spark: SparkSession, tables_dir: str, max_delay_hours: float = 48.0) -> DataFrame:
    return C.section_daily_counts(_articles(spark, tables_dir), max_delay_hours)


def preview_articles(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return C.preview_articles(_articles(spark, tables_dir), n)


def mojibake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.mojibake_report(_articles(spark, tables_dir))


def tokenize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.tokenize_articles(_articles(spark, tables_dir))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.remove_stopwords(_articles(spark, tables_dir))


def article_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.article_tokens(_articles(spark, tables_dir))


def article_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.article_lengths(_articles(spark, tables_dir))


def corpus_document_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.corpus_document_frequencies(C.article_tokens(_articles(spark, tables_dir)))


def top_terms_by_document_frequency(spark: SparkSession, tables_dir: str, k: int = 25,
                                    min_len: int = 4) -> DataFrame:
    freqs = V.corpus_document_frequencies(C.article_tokens(_articles(spark, tables_dir)))
    return V.top_terms_by_document_frequency(freqs, k, min_len)


def emerging_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The fastest spreading words of each month and whether a topic covers them."""
    topics = T.load_topic_table(read_table(spark, tables_dir, "topics"))
    return V.emerging_terms(_articles(spark, tables_dir), T.topic_terms(topics), k)


def corpus_phrases(spark: SparkSession, tables_dir: str, max_words: int = 4, min_n: int = 5) -> DataFrame:
    """Multi-word terms of the current corpus, to describe topics by phrases."""
    articles = _articles(spark, tables_dir)
    articles = articles.repartition(parts_for(articles, P.TASK_ARTICLES), "article_id")
    return P.corpus_phrases(C.current_articles(articles), max_words, min_n)


def related_articles(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every current article, up to ``k`` others that are closest to it in wording."""
    return R.related_articles(C.article_tokens(_articles(spark, tables_dir)), k)


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = C.current_articles(_articles(spark, tables_dir))
    return K.approx_distinct_tokens(current.select("section", clean_tokens("content").alias("tokens")))


def approx_article_length_quantiles(spark: SparkSession, tables_dir: str,
                                    quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    return K.approx_length_quantiles(C.article_lengths(_articles(spark, tables_dir)), quantiles)


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_titles(_articles(spark, tables_dir))
