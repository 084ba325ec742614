"""Joins that stay balanced when one key holds a large share of the rows.

``join_per_key`` attaches a one-row-per-key result back to many rows per key. A key with
more than ``hot_rows`` rows is spread over ceil(rows / hot_rows) salt buckets (at most
``max_buckets``): the big side gets a deterministic salt from a hash of its row id
(stable when a task is re-run after an executor loss), and only the hot keys' results are
replicated, once per bucket. Cold keys take salt 0 and join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, row_id: Sequence[str],
                 key_counts: DataFrame, hot_rows: int = 100_000,
                 max_buckets: int = 4096) -> DataFrame:
    """Left-join ``per_key`` (one row per key) onto ``rows`` on ``key``.

    key_counts: (key, n) with the number of rows per key. Hot keys number at most
    total_rows / hot_rows, which bounds the broadcast list of hot keys.
    """
    buckets = F.least(F.ceil(F.col("n") / F.lit(hot_rows)), F.lit(max_buckets)).cast("bigint")
    hot = F.broadcast(key_counts.where(F.col("n") > hot_rows)
                      .select(key, buckets.alias("_buckets")))
    salted_rows = (rows.join(hot, key, "left")
                   .withColumn("_salt", F.coalesce(
                       F.pmod(F.xxhash64(*row_id), F.col("_buckets")), F.lit(0).cast("bigint")))
                   .drop("_buckets"))
    salts = F.when(F.col("_buckets").isNotNull(),
                   F.sequence(F.lit(0).cast("bigint"), F.col("_buckets") - 1)) \
             .otherwise(F.array(F.lit(0).cast("bigint")))
    salted_keys = (per_key.join(hot, key, "left")
                   .withColumn("_salt", F.explode(salts))
                   .drop("_buckets"))
    return salted_rows.join(salted_keys, [key, "_salt"], "left").drop("_salt")
