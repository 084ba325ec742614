"""Alerts for articles that reach the feed long after their publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitrend.operators.corpus import VERSION_KEY, is_late, late_columns
from lexitrend.sources.tables import ARTICLES_SCHEMA
from lexitrend.streaming.sinks import run_until_done


def late_arrivals_stream(spark: SparkSession, source_path: str, alerts_dir: str, checkpoint_dir: str,
                         max_delay_hours: float = 48.0, disorder: str = "7 days") -> DataFrame:
    """Append an alert for each late delivery as it arrives; returns the table of alerts.

    The watermark follows the time of arrival, in whose order the feed is read. However old
    an article is, its delivery is thus above the watermark. Keys of reported deliveries are
    kept until the feed is ``disorder`` past them, so that repeats raise no second alert.
    """
    deliveries = spark.readStream.schema(ARTICLES_SCHEMA).parquet(source_path)
    alerts = late_columns(deliveries.withWatermark("ingested_at", disorder)
                          .where(is_late(max_delay_hours)).dropDuplicates(VERSION_KEY))
    query = (alerts.writeStream.format("parquet").option("path", alerts_dir)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_done(query)
    return spark.read.schema(alerts.schema).parquet(alerts_dir)
