"""Label articles as they arrive, against corpus statistics from a fixed snapshot.

The snapshot (N and df per topic term) is computed once from a batch read of the corpus
and checkpointed; it is bounded by the topic vocabulary. Each micro-batch keeps the
newest version per article in the batch, labels those with content, and marks those
without content as removed. Results go to the batch's own folder; the label table is,
per article_id, the newest result that is not a removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.operators.corpus import latest_versions
from lexitrend.operators.labelling import corpus_weights, labels_from_features
from lexitrend.operators.scoring import article_features, corpus_features
from lexitrend.operators.topics import TopicSet
from lexitrend.settings import STANDARD, materialize
from lexitrend.sources.tables import ARTICLES_SCHEMA
from lexitrend.streaming.sinks import latest_by_key, read_batches, run_until_done

_RESULT_SCHEMA = ("article_id bigint, ingested_at timestamp, removed boolean, title string, "
                  "topic_id int, label string, score double")


def snapshot_weights(snapshot: DataFrame, topics: TopicSet) -> DataFrame:
    """idf per topic term and S per topic from a corpus snapshot, computed once."""
    features = materialize(corpus_features(snapshot, topics))
    return materialize(corpus_weights(features, topics, STANDARD))


def _label_batch(topics: TopicSet, weights: DataFrame, labels_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        keep = ("ingested_at", "removed")
        rows = batch.withColumn("removed", F.col("content").isNull())
        if topics.vocabulary is None:  # matching by joins needs one row per article
            features = article_features(latest_versions(rows), topics, keep=keep)
        else:
            features = latest_versions(article_features(rows, topics, keep=keep))
        out = (labels_from_features(features, topics, STANDARD, weights, carry=keep)
               .select("article_id", "ingested_at", "removed", "title", "topic_id", "label", "score"))
        out.write.mode("overwrite").parquet(f"{labels_dir}/batch_id={batch_id}")
    return handle


def label_articles_stream(spark: SparkSession, source_path: str, weights: DataFrame,
                          topics: TopicSet, labels_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Label every arrived article version and return the current label table."""
    reader = spark.readStream.schema(ARTICLES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_path).writeStream
             .foreachBatch(_label_batch(topics, weights, labels_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_until_done(query)
    return read_label_table(spark, labels_dir)


def read_label_table(spark: SparkSession, labels_dir: str) -> DataFrame:
    """Per article_id the newest result (by ingested_at, then batch), removals dropped."""
    rows = read_batches(spark, labels_dir, _RESULT_SCHEMA)
    newest = latest_by_key(rows, ["article_id"], [F.col("ingested_at").desc(), F.col("batch_id").desc()])
    return (newest.where(~F.col("removed"))
            .select("article_id", "title", F.col("topic_id").cast("int").alias("topic_id"),
                    "label", "score"))
