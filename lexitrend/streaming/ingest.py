"""Append arriving article files to an articles table, exactly once.

The file source records which files each micro-batch read in the checkpoint, and the
Parquet file sink commits each batch's files in its own log; together they give
exactly-once appends across stops and restarts. Nothing is de-duplicated: repeated rows
are separate deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitrend.sources.tables import ARTICLES_SCHEMA
from lexitrend.streaming.sinks import run_until_done


def ingest_articles(spark: SparkSession, landing_path: str, table_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived in ``landing_path`` and return the table."""
    reader = spark.readStream.schema(ARTICLES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_path)
    query = (stream.writeStream.format("parquet")
             .option("path", table_dir)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    run_until_done(query)
    return spark.read.schema(ARTICLES_SCHEMA).parquet(table_dir)
