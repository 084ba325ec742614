"""Nothing is cut: rare words, large topic tables, empty articles and killed merges."""

import json

import pytest
from pyspark.sql import functions as F
from lexitrend.operators.corpus import ARTICLE_COLUMNS
from lexitrend.operators.scoring import corpus_features
from lexitrend.operators.topics import topic_set
from lexitrend.operators.trends import year_over_year_topic_change
from lexitrend.plans.corpus import validate_articles
from lexitrend.sources.tables import ARTICLES_SCHEMA, LABELLED_HEADLINES_SCHEMA, TOPICS_SCHEMA, read_table
from lexitrend.streaming.sinks import read_batches
from lexitrend.streaming.upsert import merge_deliveries, newest_commit, read_current
from tests.conftest import sf_dir


def topic_rows(spark, n):
    return spark.createDataFrame([(i, json.dumps([f"term{i}"]), "[1.0]") for i in range(n)], TOPICS_SCHEMA)


def test_a_topic_table_of_any_size_is_accepted(spark):
    topics = topic_set(topic_rows(spark, 12_000), max_terms=11_000)
    assert topics.n_topics == 12_000 and topics.vocabulary is None
    assert topics.broadcast().count() == topics.terms().count() == 12_000


def test_texts_are_not_shuffled_to_find_the_latest_version(spark):
    folder = sf_dir("sf0.001")
    features = corpus_features(read_table(spark, folder, "articles"), topic_set(read_table(spark, folder, "topics")))
    plan = features._jdf.queryExecution().sparkPlan().toString()
    above_window = plan[:plan.index("Window")]
    assert "content" not in above_window


def test_same_year_twice_counts_once(spark):
    topics = topic_set(topic_rows(spark, 1))
    headlines = spark.createDataFrame([("a", "term0", 2016)] * 3, LABELLED_HEADLINES_SCHEMA)
    row = year_over_year_topic_change(headlines, topics, 2016, 2016).first()
    assert (row.n_from, row.n_to, row.change) == (3, 3, 0)


def test_validation_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], ARTICLES_SCHEMA).write.parquet(str(tmp_path / "articles.parquet"))
    assert validate_articles(spark, str(tmp_path)).count() == 0


def test_merges_touch_few_parts_and_survive_failures(spark, tmp_path):
    table = str(tmp_path / "table")
    articles = read_table(spark, sf_dir("sf0.001"), "articles").select(*ARTICLE_COLUMNS)
    merge_deliveries(spark, table, articles)
    _, before = newest_commit(spark, table)
    one = articles.limit(1).withColumn("title", F.lit("new")).withColumn("ingested_at", F.lit("2030-01-01").cast("timestamp"))
    (tmp_path / "table" / "data" / "left-by-a-killed-merge").mkdir()
    merge_deliveries(spark, table, one)
    version, after = newest_commit(spark, table)
    assert version == 2 and sum(before[b] != after[b] for b in before) == 1
    assert read_current(spark, table).where("title = 'new'").count() == 1
    assert read_current(spark, table).count() == articles.select("article_id").distinct().count()
    for file in (tmp_path / "table" / "commits").glob("*.parquet"):
        file.write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        merge_deliveries(spark, table, one)


def test_damaged_batches_raise(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), "n int").count() == 0
    (tmp_path / "batch_id=0").mkdir()
    (tmp_path / "batch_id=0" / "part.parquet").write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        read_batches(spark, str(tmp_path), "n int").collect()
