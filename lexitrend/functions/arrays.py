"""Array helpers that keep computed arrays from being evaluated twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def occurrences(df: DataFrame, array_col: str, alias: str, total: str, rows: str) -> DataFrame:
    """Per element of ``array_col``: how often it occurs in ``total``, and in how many ``rows``.

    Elements are summed where the arrays lie, without a list of the elements of each row.
    """
    once = F.transform(F.array_distinct(array_col), lambda e: F.struct(e.alias("e"), F.lit(0).alias("n"), F.lit(1).alias("first")))
    each = F.transform(array_col, lambda e: F.struct(e.alias("e"), F.lit(1).alias("n"), F.lit(0).alias("first")))
    found = df.select(F.explode_outer(F.concat(once, each)).alias("found")).where("found is not null")
    return (found.groupBy(F.col("found.e").alias(alias))
            .agg(F.sum("found.n").alias(total), F.sum("found.first").alias(rows)))


def explode_present(df: DataFrame, array_col: str, alias: str, *keep: str | Column) -> DataFrame:
    """One row per element of ``array_col`` with the ``keep`` columns; empty or null arrays give none.

    Written as explode_outer followed by a null test rather than explode: for explode Spark
    infers a ``size(array) > 0`` filter on the input and pushes it below the projection that
    computes the array, so an expensive array (tokenising a whole article, testing every topic
    term) is evaluated once in the filter and again in the projection. The arrays exploded here
    hold no null elements, so the null test drops exactly the empty and null arrays.
    """
    return (df.select(*keep, F.explode_outer(array_col).alias(alias))
            .where(F.col(alias).isNotNull()))
