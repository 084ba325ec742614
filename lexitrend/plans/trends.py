"""Trend jobs over labelled headlines and over labelled articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.operators import article_trends as A
from lexitrend.operators import history as H
from lexitrend.operators import trends as T
from lexitrend.operators.scoring import corpus_features
from lexitrend.operators.topics import TopicSet, topic_set
from lexitrend.settings import exists, materialize, work_path
from lexitrend.sources.tables import read_parquet, read_table, table_path


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, TopicSet]:
    return (read_table(spark, tables_dir, "labelled_headlines"),
            topic_set(read_table(spark, tables_dir, "topics")))


def topic_label_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.topic_label_join(*_inputs(spark, tables_dir))


def topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.topic_counts(*_inputs(spark, tables_dir))


def topic_year_counts(spark: SparkSession, tables_dir: str,
                      years: Sequence[int] = T.DEFAULT_YEARS) -> DataFrame:
    return T.topic_year_counts(*_inputs(spark, tables_dir), years=years)


def topic_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.topic_year_pivot(*_inputs(spark, tables_dir))


def trend_series(spark: SparkSession, tables_dir: str,
                 years: Sequence[int] = T.DEFAULT_YEARS) -> DataFrame:
    return T.trend_series(*_inputs(spark, tables_dir), years=years)


def run_topic_trend_report(spark: SparkSession, headlines_path: str, topics_path: str,
                           output_dir: str, years: Sequence[int] = T.DEFAULT_YEARS,
                           compat: bool = False) -> DataFrame:
    """Count headlines per topic and year in one pass; write the report and print totals."""
    headlines = read_parquet(spark, headlines_path, "labelled_headlines")
    topics = topic_set(read_parquet(spark, topics_path, "topics"))
    report = T.topic_trend_report(headlines, topics, years, compat=compat)
    report.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def print_trend_report(report: DataFrame) -> None:
    """Print totals per topic and the plotted series (the report is topics x years)."""
    report.orderBy("topic_id", "pub_year").show(n=report.count(), truncate=False)


def topic_trend_report(spark: SparkSession, tables_dir: str,
                       years: Sequence[int] = T.DEFAULT_YEARS) -> DataFrame:
    return run_topic_trend_report(spark, table_path(tables_dir, "labelled_headlines"),
                                  table_path(tables_dir, "topics"),
                                  work_path(spark, "trend-report"), years)


def topic_trend_report_compat(spark: SparkSession, tables_dir: str,
                              years: Sequence[int] = T.DEFAULT_YEARS) -> DataFrame:
    return run_topic_trend_report(spark, table_path(tables_dir, "labelled_headlines"),
                                  table_path(tables_dir, "topics"),
                                  work_path(spark, "trend-report-compat"), years, compat=True)


def headlines_for_topic_year(spark: SparkSession, tables_dir: str, label: str | None = None,
                             year: int | None = T.DEFAULT_YEARS[0]) -> DataFrame:
    """Headlines carrying ``label`` (default: the first topic's label) in ``year``."""
    headlines = read_table(spark, tables_dir, "labelled_headlines")
    if label is None:
        topics = topic_set(read_table(spark, tables_dir, "topics"))
        first = topics.table.where(F.col("topic_ord") == 0).select("label").first()
        label = first["label"] if first else ""
    return T.headlines_for_topic_year(headlines, label, year)


def run_repair_headline_labels(spark: SparkSession, headlines_path: str, topics_path: str,
                               output_dir: str) -> DataFrame:
    """Write the headlines with repaired labels as a table that the trend report can read."""
    repaired = T.repair_headline_labels(read_parquet(spark, headlines_path, "labelled_headlines"),
                                        topic_set(read_parquet(spark, topics_path, "topics")))
    repaired.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def repair_headline_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that name a topic in another spelling, written the way reports expect them."""
    return run_repair_headline_labels(spark, table_path(tables_dir, "labelled_headlines"),
                                      table_path(tables_dir, "topics"), work_path(spark, "repaired-headlines"))


def unmatched_trend_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.unmatched_trend_labels(*_inputs(spark, tables_dir))


def headline_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.headline_label_conflicts(read_table(spark, tables_dir, "labelled_headlines"))


def year_over_year_topic_change(spark: SparkSession, tables_dir: str,
                                from_year: int = 2016, to_year: int = 2017) -> DataFrame:
    return T.year_over_year_topic_change(*_inputs(spark, tables_dir), from_year, to_year)


def top_topics_per_year(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return T.top_topics_per_year(*_inputs(spark, tables_dir), k=k)


# ---------------------------------------------------------------- over labelled articles

def _labelled_articles(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, TopicSet]:
    topics = topic_set(read_table(spark, tables_dir, "topics"))
    features = materialize(corpus_features(read_table(spark, tables_dir, "articles"), topics))
    return features, A.labels_in_context(features, topics), topics


def attach_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, labels, _ = _labelled_articles(spark, tables_dir)
    return A.attach_year(labels)


def run_label_and_trend_report(spark: SparkSession, articles_path: str, topics_path: str,
                               output_dir: str, years: Sequence[int] = T.DEFAULT_YEARS) -> DataFrame:
    """Label current articles, write them with their year, then write the trend report.

    Fails before writing anything if ``output_dir`` exists.
    """
    if exists(spark, output_dir):
        raise FileExistsError(f"output folder exists: {output_dir}")
    topics = topic_set(read_parquet(spark, topics_path, "topics"))
    return write_labels_and_trends(read_parquet(spark, articles_path, "articles"), topics, output_dir, years)


def write_labels_and_trends(articles: DataFrame, topics: TopicSet, output_dir: str,
                            years: Sequence[int] = T.DEFAULT_YEARS) -> DataFrame:
    """Write ``labelled_articles`` and ``trend_report`` below ``output_dir``; returns the report."""
    spark = articles.sparkSession
    features = materialize(corpus_features(articles, topics))
    A.attach_year(A.labels_in_context(features, topics), "topic_id") \
        .write.mode("errorifexists").parquet(f"{output_dir}/labelled_articles")
    labelled = spark.read.parquet(f"{output_dir}/labelled_articles")
    A.article_trend_report(labelled, topics, years) \
        .write.mode("errorifexists").parquet(f"{output_dir}/trend_report")
    return spark.read.parquet(f"{output_dir}/trend_report")


def label_and_trend_report(spark: SparkSession, tables_dir: str,
                           years: Sequence[int] = T.DEFAULT_YEARS) -> DataFrame:
    return run_label_and_trend_report(spark, table_path(tables_dir, "articles"),
                                      table_path(tables_dir, "topics"),
                                      work_path(spark, "label-trends"), years)


def monthly_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, labels, _ = _labelled_articles(spark, tables_dir)
    return A.monthly_topic_counts(labels)


def topic_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic's share of the articles won per month, to see topics rise and fade."""
    _, labels, topics = _labelled_articles(spark, tables_dir)
    return A.topic_drift_by_month(labels, topics)


def topic_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which a topic's share of the news moves to a new level."""
    return H.topic_change_points(topic_drift_by_month(spark, tables_dir))


def topic_trend_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles by section, month and topic with all subtotals."""
    _, labels, _ = _labelled_articles(spark, tables_dir)
    return H.topic_trend_cube(labels)


def topic_share_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, labels, _ = _labelled_articles(spark, tables_dir)
    return A.topic_share_by_section(labels)


def topic_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, labels, topics = _labelled_articles(spark, tables_dir)
    return A.topic_coverage(features, labels, topics)


def unlabelled_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, labels, _ = _labelled_articles(spark, tables_dir)
    return A.unlabelled_articles(labels)


def title_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, labels, _ = _labelled_articles(spark, tables_dir)
    return A.title_label_conflicts(labels)
