"""Merge article deliveries into a current-articles table, one row per article_id.

The table is dealt into ``BUCKETS`` parts by a hash of article_id. A merge rewrites only the
parts that the batch touches, each into a fresh folder under ``<table>/data``, and then commits
by adding one small file to ``<table>/commits`` that names the folder of every part. Readers
follow the newest commit, so they never see a merge that failed half-way, and folders left by a
killed merge are in nobody's way. Merging the same batch again gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.operators.corpus import ARTICLE_COLUMNS, latest_versions
from lexitrend.settings import exists
from lexitrend.sources.tables import ARTICLES_SCHEMA

BUCKETS = 64
_COMMIT = "version int, bucket int, path string"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("article_id"), F.lit(BUCKETS)).cast("int")


def newest_commit(spark: SparkSession, table_dir: str) -> tuple[int, dict[int, str]]:
    """The newest version number and the folder of each part; (0, {}) for a table not begun."""
    folder = f"{table_dir}/commits"
    if not exists(spark, folder):
        return 0, {}
    rows = spark.read.schema(_COMMIT).parquet(folder)
    newest = rows.where(F.col("version") == rows.select(F.max("version")).scalar()).collect()
    return (newest[0].version if newest else 0), {r.bucket: r.path for r in newest}


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], ARTICLES_SCHEMA)
    return spark.read.schema(ARTICLES_SCHEMA).parquet(*paths)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of its newest commit (empty if none)."""
    _, parts = newest_commit(spark, table_dir)
    return _read(spark, list(parts.values())).select(*ARTICLE_COLUMNS)


def merge_deliveries(spark: SparkSession, table_dir: str, batch: DataFrame) -> int:
    """Merge one batch of deliveries; returns the version number committed.

    One merge may run at a time. A read error is raised, never taken for an empty table.
    """
    version, parts = newest_commit(spark, table_dir)
    touched = [r.bucket for r in batch.select(_bucket().alias("bucket")).distinct().collect()]
    current = _read(spark, [parts[b] for b in touched if b in parts])
    merged = latest_versions(current.select(*ARTICLE_COLUMNS).unionByName(batch.select(*ARTICLE_COLUMNS)))
    folder = f"{table_dir}/data/{uuid.uuid4().hex}"
    merged.withColumn("bucket", _bucket()).write.partitionBy("bucket").parquet(folder)
    parts |= {b: f"{folder}/bucket={b}" for b in touched}
    if parts:
        rows = [(version + 1, bucket, path) for bucket, path in sorted(parts.items())]
        spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")
    return version + 1
