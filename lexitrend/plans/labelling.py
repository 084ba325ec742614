"""Labelling jobs: score the current articles against the topic table and label them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.operators import history as H
from lexitrend.operators import labelling as L
from lexitrend.operators import scoring as S
from lexitrend.operators.topics import TopicSet, topic_set
from lexitrend.settings import COMPAT, STANDARD, exists, materialize, work_path
from lexitrend.sources import csv_files
from lexitrend.sources.tables import read_parquet, read_table, table_path

REPORT_DATES = tuple(dt.date(year, 1, 1) for year in range(2016, 2020))


def _topics(spark: SparkSession, tables_dir: str) -> TopicSet:
    return topic_set(read_table(spark, tables_dir, "topics"))


def _features(spark: SparkSession, tables_dir: str, substring: bool = False,
              checkpoint: bool = True) -> tuple[DataFrame, TopicSet]:
    topics = _topics(spark, tables_dir)
    features = S.corpus_features(read_table(spark, tables_dir, "articles"), topics,
                                 substring_terms=substring)
    return (materialize(features) if checkpoint else features), topics


def _weights(features: DataFrame, topics: TopicSet, substring: bool = False,
             n_docs: int | None = None) -> DataFrame:
    doc_freq = S.document_frequency(features, topics, substring=substring)
    idf = S.smoothed_idf(doc_freq, n_docs)
    return S.topic_weights(topics, idf)


# ---------------------------------------------------------------- end-to-end jobs

def run_label_articles(spark: SparkSession, articles_path: str, topics_path: str,
                       output_dir: str) -> DataFrame:
    """Label the current articles (standard mode) and write the results.

    Writes ``output_dir/labels`` (Parquet: article_id, title, topic_id, label, score) and
    ``output_dir/labels_csv`` (header-less CSV of title, label). Fails before writing
    anything if ``output_dir`` exists. Returns the Parquet result read back.
    """
    if exists(spark, output_dir):
        raise FileExistsError(f"output folder exists: {output_dir}")
    articles = read_parquet(spark, articles_path, "articles")
    topics = topic_set(read_parquet(spark, topics_path, "topics"))
    labels = L.label_documents(articles, topics, STANDARD)
    labels.write.mode("errorifexists").parquet(f"{output_dir}/labels")
    result = spark.read.parquet(f"{output_dir}/labels")
    csv_files.write_labels_csv(result, f"{output_dir}/labels_csv")
    return result


def label_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current article's best topic by TF-IDF cosine score (standard mode)."""
    return run_label_articles(spark, table_path(tables_dir, "articles"),
                              table_path(tables_dir, "topics"), work_path(spark, "labels"))


def run_label_articles_compat(spark: SparkSession, articles_path: str, topics_path: str,
                              output_dir: str, n_docs: int = 30) -> DataFrame:
    """Label with the legacy arithmetic; write title, most_similar_topic as CSV."""
    if exists(spark, output_dir):
        raise FileExistsError(f"output folder exists: {output_dir}")
    articles = read_parquet(spark, articles_path, "articles")
    topics = topic_set(read_parquet(spark, topics_path, "topics"))
    labels = L.label_documents_compat(articles, topics, n_docs=n_docs)
    labels.write.mode("errorifexists").parquet(f"{output_dir}/labels")
    result = spark.read.parquet(f"{output_dir}/labels")
    csv_files.write_labels_csv(result.select("title", F.col("most_similar_topic").alias("label")),
                     f"{output_dir}/labels_csv")
    return result


def label_articles_compat(spark: SparkSession, tables_dir: str, n_docs: int = 30) -> DataFrame:
    """Labels as the legacy labelling job computed them (see ``LabelOptions``/``COMPAT``)."""
    return run_label_articles_compat(spark, table_path(tables_dir, "articles"),
                                     table_path(tables_dir, "topics"),
                                     work_path(spark, "labels-compat"), n_docs=n_docs)


def labels_as_of(spark: SparkSession, tables_dir: str, dates: Sequence[dt.date] = REPORT_DATES) -> DataFrame:
    """Every article's label as it stood on past dates, so that old reports can be reproduced."""
    return H.labels_as_of(read_table(spark, tables_dir, "articles"), _topics(spark, tables_dir), dates)


def write_labels_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write standard labels as header-less CSV into a new folder and read them back."""
    labels = label_articles(spark, tables_dir)
    out = work_path(spark, "labels-csv")
    csv_files.write_labels_csv(labels, out)
    return csv_files.read_labels_csv(spark, out)


# ---------------------------------------------------------------- scoring steps

def article_topic_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, topics = _features(spark, tables_dir, checkpoint=False)
    return S.article_topic_pairs(features, topics)


def exact_term_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, _ = _features(spark, tables_dir, checkpoint=False)
    return S.exact_term_matches(features)


def substring_term_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, _ = _features(spark, tables_dir, substring=True, checkpoint=False)
    return S.substring_term_matches(features)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, _ = _features(spark, tables_dir, checkpoint=False)
    return S.term_counts(features)


def sublinear_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, _ = _features(spark, tables_dir, checkpoint=False)
    return S.sublinear_tf(S.term_counts(features))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, topics = _features(spark, tables_dir)
    return S.document_frequency(features, topics)


def document_frequency_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, topics = _features(spark, tables_dir, substring=True, checkpoint=False)
    return S.document_frequency(features, topics, substring=True).select("term", "df")


def smoothed_idf(spark: SparkSession, tables_dir: str, n_docs: int | None = None) -> DataFrame:
    features, topics = _features(spark, tables_dir)
    return S.smoothed_idf(S.document_frequency(features, topics), n_docs)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, topics = _features(spark, tables_dir)
    return S.tfidf_weights(S.term_counts(features), _weights(features, topics))


def normalized_doc_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, topics = _features(spark, tables_dir)
    return S.normalized_doc_vectors(S.term_counts(features), _weights(features, topics))


def normalized_topic_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, topics = _features(spark, tables_dir)
    return S.normalized_topic_vectors(_weights(features, topics))


def cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, topics = _features(spark, tables_dir)
    return (L.score_corpus(features, topics, STANDARD, repartition=True)
            .select("article_id", "topic_id", "score"))


def cosine_scores_compat(spark: SparkSession, tables_dir: str, n_docs: int = 30) -> DataFrame:
    features, topics = _features(spark, tables_dir, substring=True)
    return (L.score_corpus(features, topics, COMPAT.with_n_docs(n_docs), repartition=True)
            .select("article_id", "topic_id", "score"))


def best_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, topics = _features(spark, tables_dir)
    return L.best_topic(L.score_corpus(features, topics, STANDARD, repartition=True)).select(
        "article_id", F.col("topic_id").cast("int").alias("topic_id"), "score")


def winner_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, topics = _features(spark, tables_dir)
    best = L.best_topic(L.score_corpus(features, topics, STANDARD, repartition=True))
    return L.winner_label(features, best, topics)


def winner_label_shifted(spark: SparkSession, tables_dir: str, n_docs: int = 30) -> DataFrame:
    features, topics = _features(spark, tables_dir, substring=True)
    best = L.best_topic_compat(features, topics, COMPAT.with_n_docs(n_docs), repartition=True)
    return L.winner_label_shifted(features, best, topics, unlabelled="")


def title_keyed_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard labels, with every article sharing a title given the last one's result."""
    labels = label_articles(spark, tables_dir)
    return L.title_keyed_update(labels.select("article_id", "title", "topic_id", "label"),
                                ["topic_id", "label"])


def label_mode_agreement(spark: SparkSession, tables_dir: str, n_docs: int = 30) -> DataFrame:
    """Per standard label, the share of its articles that legacy labelling labels alike."""
    features, topics = _features(spark, tables_dir, substring=True)
    standard = L.labels_from_features(features, topics, repartition=True)
    legacy = L.compat_labels_from_features(features, topics, n_docs)
    return L.label_mode_agreement(standard, legacy)


def label_quality_report(spark: SparkSession, tables_dir: str, n_docs: int = 30) -> DataFrame:
    """Per topic, how often standard and legacy labelling agree: the effect of switching modes."""
    features, topics = _features(spark, tables_dir, substring=True)
    return L.label_quality_report(L.labels_from_features(features, topics, repartition=True),
                                  L.compat_labels_from_features(features, topics, n_docs), topics)
