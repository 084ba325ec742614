"""Batch-id keyed outputs for foreachBatch sinks, and reading them back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitrend.settings import exists


def batch_writer(table_dir: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each micro-batch to ``table_dir/batch_id=<id>``.

    Overwriting the batch's own folder makes a replay after a failure idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batch folders as one table with a ``batch_id`` column (empty if none yet)."""
    if not exists(spark, table_dir):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.schema(f"{schema}, batch_id int").parquet(table_dir)


def latest_by_key(rows: DataFrame, key: list[str], order: list[F.Column]) -> DataFrame:
    """One row per key: the first by ``order`` (a top-1 window per key)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r"))


def run_until_done(query) -> None:
    """Wait for an available-now query to finish and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
