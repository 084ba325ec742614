"""Jobs over the topic table alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.functions.vectors import to_array, to_vector
from lexitrend.operators import topics as TP
from lexitrend.settings import work_path
from lexitrend.sources.tables import read_table


def _topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topics")


def load_topic_table(spark: SparkSession, tables_dir: str,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Parsed topic rows; rows that fail to parse are written to a quarantine table."""
    raw = _topics(spark, tables_dir)
    out = quarantine_dir or work_path(spark, "topic-quarantine")
    TP.quarantined_topics(raw).write.mode("errorifexists").parquet(out)
    return TP.load_topic_table(raw)


def topic_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_ordinals(TP.load_topic_table(_topics(spark, tables_dir)))


def topic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_labels(TP.load_topic_table(_topics(spark, tables_dir)))


def topic_term_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_term_overlap(TP.load_topic_table(_topics(spark, tables_dir)))


def vector_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic weights -> dense ML vectors -> arrays, with the vector size."""
    table = TP.load_topic_table(_topics(spark, tables_dir))
    vectors = table.select("topic_id", to_vector("weights").alias("vec"))
    return vectors.select("topic_id", to_array("vec").alias("weights"),
                          F.size(to_array("vec")).cast("int").alias("dim"))
