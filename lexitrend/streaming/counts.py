"""Running counts over streams: headline counts per topic and year, and topic-term
document frequencies maintained with the newest version of each article as state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.functions.arrays import explode_present
from lexitrend.functions.text import clean_tokens
from lexitrend.functions.topic_terms import without_trailing_comma
from lexitrend.operators.topics import TopicSet
from lexitrend.sources.tables import ARTICLES_SCHEMA, LABELLED_HEADLINES_SCHEMA
from lexitrend.streaming.sinks import batch_writer, latest_by_key, read_batches, run_until_done


def topic_year_counts_stream(spark: SparkSession, source_path: str, topics: TopicSet,
                             counts_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep matching-headline counts per (topic_id, pub_year) while files arrive.

    The streaming aggregate keeps the running counts in the state store (checkpointed);
    each micro-batch writes the keys it changed to its own batch folder. The current
    table is, per key, the value from the latest batch.
    """
    reader = spark.readStream.schema(LABELLED_HEADLINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    keys = topics.broadcast().select(F.col("label").alias("_key"), "topic_id")
    counts = (stream.select(without_trailing_comma("label").alias("_key"), "pub_year")
              .where(F.col("pub_year").isNotNull())
              .join(keys, "_key")
              .groupBy("topic_id", "pub_year").agg(F.count(F.lit(1)).alias("n")))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(batch_writer(counts_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_until_done(query)
    return read_topic_year_counts(spark, counts_dir)


def read_topic_year_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    rows = read_batches(spark, counts_dir, "topic_id int, pub_year int, n bigint")
    latest = latest_by_key(rows, ["topic_id", "pub_year"], [F.col("batch_id").desc()])
    return latest.select("topic_id", "pub_year", F.col("n").cast("bigint").alias("n"))


def document_frequency_stream(spark: SparkSession, source_path: str, topics: TopicSet,
                              versions_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each topic term's document frequency while article versions arrive.

    The streaming aggregate holds, per article_id, its newest version as a compact row: whether
    it has content, and its distinct topic terms (all its distinct tokens, when there are too
    many topic terms to send to every task). Each batch writes the articles it changed to its
    own batch folder; the frequencies are counted over the newest row of each article.
    """
    reader = spark.readStream.schema(ARTICLES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    tokens = clean_tokens("content")
    if topics.vocabulary is not None:
        tokens = F.filter(tokens, lambda t: t.isin(list(topics.vocabulary)))
    versions = reader.parquet(source_path).select(
        "article_id", "ingested_at",
        F.struct(F.col("content").isNotNull().alias("present"),
                 F.array_distinct(tokens).alias("terms")).alias("version"))
    query = (_newest(versions).writeStream.outputMode("update")
             .foreachBatch(batch_writer(versions_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_until_done(query)
    return read_document_frequency(spark, versions_dir, topics)


def _newest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("article_id").agg(
        F.max("ingested_at").alias("ingested_at"), F.max_by("version", "ingested_at").alias("version"))


def read_document_frequency(spark: SparkSession, versions_dir: str, topics: TopicSet) -> DataFrame:
    """(term, df, n_docs) for every topic term, over the articles whose newest version has content."""
    rows = read_batches(spark, versions_dir, "article_id bigint, ingested_at timestamp, "
                                             "version struct<present: boolean, terms: array<string>>")
    current = _newest(rows).where("version.present").select("version.terms")
    counts = explode_present(current, "terms", "term").groupBy("term").agg(F.count("*").alias("df"))
    vocabulary = topics.table.select(F.explode("distinct_terms").alias("term")).distinct()
    return (vocabulary.join(counts, "term", "left")
            .select("term", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"),
                    current.select(F.count("*")).scalar().alias("n_docs")))
