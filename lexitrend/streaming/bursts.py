"""Alerts for topics that suddenly rise in the arriving news.

Each micro-batch labels the versions that arrived and keeps them as compact rows (week, topic and
key). Once a row of a later week arrives, the weeks before it are over: their topics are counted
and compared with the four weeks before, and the alerts appended. Everything a batch writes lies in
folders of its own number, which a replay after a failure overwrites, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitrend.functions.time import utc_date
from lexitrend.operators.corpus import VERSION_KEY
from lexitrend.operators.labelling import labels_from_features
from lexitrend.operators.scoring import article_features
from lexitrend.operators.topics import TopicSet
from lexitrend.settings import STANDARD
from lexitrend.sources.tables import ARTICLES_SCHEMA
from lexitrend.streaming.sinks import read_batches, run_until_done

EARLIER_WEEKS = 4
_LABELLED = "week date, topic_id int, article_id bigint, ingested_at timestamp"
_PROGRESS = "first_week date, last_week date"
_ALERTS = "topic_id int, week date, n bigint, before double"


def weekly_bursts(labelled: DataFrame, min_n: int = 3, factor: float = 2.0) -> DataFrame:
    """Weeks in which a topic has at least ``min_n`` rows and ``factor`` times its earlier weekly mean.

    labelled: week, topic_id, article_id, ingested_at; repeats count once. Returns topic_id, week,
    n and before (the mean of the ``EARLIER_WEEKS`` weeks before, in which missing weeks are 0).
    """
    counts = (labelled.dropDuplicates(["week", "topic_id", *VERSION_KEY])
              .groupBy("topic_id", "week").agg(F.count("*").alias("n")))
    earlier = (Window.partitionBy("topic_id").orderBy(F.unix_date("week"))
               .rangeBetween(-7 * EARLIER_WEEKS, -1))
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)) / F.lit(float(EARLIER_WEEKS))
    return (counts.withColumn("before", before)
            .where((F.col("n") >= min_n) & (F.col("n") >= factor * F.col("before")))
            .select("topic_id", "week", "n", "before"))


def _handle_batch(topics: TopicSet, weights: DataFrame, alerts_dir: str, state_dir: str, min_n: int, factor: float):
    week = F.trunc(utc_date("ingested_at"), "week").alias("week")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write = lambda df, folder: df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        # Every version is labelled for itself, so its whole key stands in for the article's.
        versions = batch.dropDuplicates(VERSION_KEY).withColumn("article_id", F.struct(*VERSION_KEY))
        labels = labels_from_features(article_features(versions, topics), topics, STANDARD, weights)
        write(labels.where("topic_id is not null").select(F.col("article_id.*"), "topic_id")
              .select(week, "topic_id", *VERSION_KEY), f"{state_dir}/labelled")
        write(batch.select(week).agg(F.min("week").alias("first_week"), F.max("week").alias("last_week")),
              f"{state_dir}/progress")

        progress = read_batches(spark, f"{state_dir}/progress", _PROGRESS).where(F.col("batch_id") <= batch_id)
        seen = progress.agg(F.min("first_week").alias("first"), F.max("last_week").alias("open"), F.max(
            F.when(F.col("batch_id") < batch_id, F.col("last_week"))).alias("was_open")).first()
        if seen["open"] is None:
            return
        judged_from = F.lit(seen["was_open"] or seen["first"])
        labelled = read_batches(spark, f"{state_dir}/labelled", _LABELLED).where(
            (F.col("batch_id") <= batch_id) & (F.col("week") < F.lit(seen["open"]))
            & (F.col("week") >= F.date_sub(judged_from, 7 * EARLIER_WEEKS)))
        judged = (F.col("week") >= judged_from) & (F.col("week") >= F.date_add(F.lit(seen["first"]), 7 * EARLIER_WEEKS))
        write(weekly_bursts(labelled, min_n, factor).where(judged), alerts_dir)
    return handle


def topic_bursts_stream(spark: SparkSession, source_path: str, weights: DataFrame, topics: TopicSet,
                        alerts_dir: str, state_dir: str, checkpoint_dir: str, min_n: int = 3,
                        factor: float = 2.0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for each topic that rose in a week that is over; returns the table of alerts.

    Files must arrive in the order of ingested_at. The first week and the ``EARLIER_WEEKS`` - 1 after
    it give no alerts, as they have too little to compare with. A feed that falls silent keeps its
    last week open; a heartbeat, which is a row with a later ingested_at and no content, closes it.
    """
    reader = spark.readStream.schema(ARTICLES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_path).writeStream
             .foreachBatch(_handle_batch(topics, weights, alerts_dir, state_dir, min_n, factor))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_done(query)
    return read_batches(spark, alerts_dir, _ALERTS).drop("batch_id")
