"""Streaming jobs over invented deliveries, stopped and restarted between them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexitrend.operators.labelling import label_documents
from lexitrend.operators.topics import topic_set
from lexitrend.operators.trends import topic_year_table
from lexitrend.sources.tables import ARTICLES_SCHEMA, LABELLED_HEADLINES_SCHEMA
from lexitrend.streaming.counts import document_frequency_stream, topic_year_counts_stream
from lexitrend.streaming.ingest import ingest_articles
from lexitrend.streaming.labelling import label_articles_stream, snapshot_weights
from lexitrend.streaming.upsert import merge_deliveries, read_current
from tests.builders import topics

T = dt.datetime(2017, 1, 1)


def _versions(spark):
    rows = [
        (1, "a", "apple apple kiwi", "x", T, T),
        (2, "b", "kiwi", "x", T, T + dt.timedelta(hours=1)),
        (3, "c", "fig", None, None, T + dt.timedelta(hours=2)),
        (1, "a2", "kiwi kiwi", "x", T, T + dt.timedelta(days=1)),
        (2, "b", None, "x", T, T + dt.timedelta(days=2)),
        (4, "d", "apple", "y", T, T + dt.timedelta(days=2)),
        (4, "d", "apple", "y", T, T + dt.timedelta(days=2)),
        (5, "e", "plum pear", "y", T, T + dt.timedelta(days=3)),
    ]
    return spark.createDataFrame(rows, ARTICLES_SCHEMA)


def _deliver(df, landing, parts):
    for lo, hi in parts:
        yield df.where((F.col("ingested_at") >= F.lit(lo)) & (F.col("ingested_at") < F.lit(hi)))


PARTS = [(T, T + dt.timedelta(days=1)), (T + dt.timedelta(days=1), T + dt.timedelta(days=10))]


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    df = _versions(spark)
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    for part in _deliver(df, landing, PARTS):
        part.write.mode("append").parquet(landing)
        out = ingest_articles(spark, landing, table, ckpt)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    again = ingest_articles(spark, landing, table, ckpt)
    assert again.count() == df.count()


@pytest.mark.parametrize("max_terms", [100, 1])
@pytest.mark.parametrize("parts", [PARTS, PARTS[::-1]], ids=["in order", "older versions last"])
def test_document_frequency_stream_equals_batch(spark, tmp_path, max_terms, parts):
    df = _versions(spark)
    tops = topic_set(topics(spark, [["apple", "kiwi"], ["plum", "fig"], ["unseen"]]), max_terms=max_terms)
    landing, versions, ckpt = (str(tmp_path / n) for n in ("landing", "versions", "ckpt"))
    for part in _deliver(df, landing, parts):
        part.write.mode("append").parquet(landing)
        out = document_frequency_stream(spark, landing, tops, versions, ckpt)
    # Current articles: 1 "kiwi kiwi", 3 "fig", 4 "apple" and 5 "plum pear"; 2 was removed.
    assert sorted(map(tuple, out.collect())) == [
        ("apple", 1, 4), ("fig", 1, 4), ("kiwi", 1, 4), ("plum", 1, 4), ("unseen", 0, 4)]


def test_label_stream_equals_batch_labels(spark, tmp_path):
    df = _versions(spark)
    tops = topic_set(topics(spark, [["apple", "kiwi"], ["plum", "fig"]]))
    weights = snapshot_weights(df, tops)
    landing, labels, ckpt = (str(tmp_path / n) for n in ("landing", "labels", "ckpt"))
    for part in _deliver(df, landing, PARTS):
        part.write.mode("append").parquet(landing)
        out = label_articles_stream(spark, landing, weights, tops, labels, ckpt)
    expected = label_documents(df, tops, checkpoint=False)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_headline_counts_stream_equals_batch(spark, tmp_path):
    rows = [("h1", "apple,kiwi,", 2016), ("h2", "apple,kiwi", 2016), ("h3", "plum,fig,", 2017),
            ("h3", "plum,fig,", 2017), ("h4", None, 2017), ("h5", "apple,kiwi,", None),
            ("h6", "nope", 2016)]
    heads = spark.createDataFrame(rows, LABELLED_HEADLINES_SCHEMA)
    tops = topic_set(topics(spark, [["apple", "kiwi"], ["plum", "fig"], ["apple", "kiwi"]]))
    landing, counts, ckpt = (str(tmp_path / n) for n in ("landing", "counts", "ckpt"))
    for bucket in range(3):
        heads.where(F.pmod(F.xxhash64("headline"), F.lit(3)) == bucket).write.mode("append").parquet(landing)
        out = topic_year_counts_stream(spark, landing, tops, counts, ckpt)
    expected = topic_year_table(heads, tops).where("pub_year is not null")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))


def test_upsert_latest_wins_and_is_idempotent(spark, tmp_path):
    df = _versions(spark)
    table = str(tmp_path / "current")
    parts = list(_deliver(df, None, PARTS))
    for part in parts:
        merge_deliveries(spark, table, part)
    first = sorted(map(tuple, read_current(spark, table).collect()), key=str)
    merge_deliveries(spark, table, parts[-1])
    assert sorted(map(tuple, read_current(spark, table).collect()), key=str) == first
    got = {r[0]: r for r in first}
    assert len(got) == 5 and got[1][1] == "a2" and got[2][2] is None
