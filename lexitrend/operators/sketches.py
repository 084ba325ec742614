"""Approximate statistics with stated error bounds, from Spark's mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile summary
(``percentile_approx``) are partial aggregates: each task builds a fixed-size sketch and
only sketches are shuffled, whatever the number of rows or how skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitrend.functions.time import utc_year

# Relative standard deviation of the distinct-count sketches. With rsd 0.01 an error of
# 5% is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_tokens(tokens: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct tokens per section (as given, null its own group); 0 for no tokens."""
    exploded = tokens.select("section", F.explode_outer(F.array_distinct("tokens")).alias("token"))
    return (exploded.groupBy("section")
            .agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("approx_tokens")))


def approx_length_quantiles(lengths: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles of n_tokens within rank error N/accuracy, non-decreasing in q."""
    qs = [float(q) for q in quantiles]
    values = lengths.agg(F.percentile_approx("n_tokens", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return (values.select(F.inline(pairs))
            .select(F.col("quantile").cast("double").alias("quantile"),
                    F.col("value").cast("bigint").alias("value")))


def approx_distinct_titles(articles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct titles per UTC publication year (rows with a title and a date)."""
    rows = articles.where(F.col("title").isNotNull() & F.col("published_at").isNotNull())
    return (rows.groupBy(utc_year("published_at").alias("pub_year"))
            .agg(F.approx_count_distinct("title", rsd).cast("bigint").alias("approx_titles")))
