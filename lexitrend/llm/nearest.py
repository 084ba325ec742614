"""Nearest neighbours by collision-counting hashing.

Vectors are projected onto many random lines and each line is kept as a sorted array. Around a
query's own place on every line a window opens and widens (virtual rehashing); vectors that fall
into the window on enough lines are near in space too, and only those are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitrend.settings import stored

LINES = 80
COLLISIONS = 0.6  # share of the lines on which a vector must meet the query
VERIFIED = 0.2  # widen the windows until this share of a block has met it
GROWTH = 1.15
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 1_024


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of the ``k`` nearest vectors met in one block, per query."""
    lines = np.random.default_rng(17).standard_normal((vectors.shape[1], LINES)) / math.sqrt(vectors.shape[1])
    placed, asked = vectors @ lines, queries @ lines
    order = np.argsort(placed, axis=0, kind="stable").astype(np.int32)
    arrays = [(placed[order[:, i], i], order[:, i]) for i in range(LINES)]
    wanted = min(len(ids), k + 1 + int(VERIFIED * len(ids)))
    start = max(float(np.median(np.abs(placed - np.median(placed, axis=0)))), 1e-300) * 0.75
    found: list[tuple[int, int, float]] = []
    for query, query_id, at in zip(queries, query_ids, asked):
        counts, half = np.zeros(len(ids), np.int32), start
        before = [(i, i) for i in (int(np.searchsorted(a, p)) for (a, _), p in zip(arrays, at))]
        while True:
            fresh, after = [], []
            for (values, rows), place, (low, high) in zip(arrays, at, before):
                left, right = np.searchsorted(values, (place - half, place + half))
                left, right = min(int(left), low), max(int(right), high)
                fresh += [rows[left:low], rows[high:right]]
                after.append((left, right))
            counts += np.bincount(np.concatenate(fresh), minlength=len(ids)).astype(np.int32)
            before = after
            met = np.flatnonzero(counts >= COLLISIONS * LINES)
            if len(met) >= wanted or all(pair == (0, len(ids)) for pair in before):
                break
            half *= GROWTH
        met = met[ids[met] != query_id]
        distance = np.sqrt(((vectors[met] - query) ** 2).sum(axis=1))
        for i in np.lexsort((ids[met], distance))[:k]:
            found.append((int(query_id), int(ids[met[i]]), float(distance[i])))
    return found


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Distinct (vec_id, vector) rows whose vectors are finite and not zero, in double precision."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select("vec_id", vector.alias("vector")).where("vec_id is not null and size(vector) > 0")
            .where(finite & F.exists("vector", lambda x: x != 0)).distinct())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables hold vec_id and embedding; other columns are ignored. The score is the Euclidean
    distance; ties go to the smaller vec_id, and a query never finds its own id. Vectors that are
    null, empty or zero, or hold null or non-finite numbers, take no part; vectors of another
    length than the query's are not compared. Repeated rows count once. Queries meet all vectors
    block by block: a task holds one block of each.
    """
    own = stored(usable_vectors(vectors), "vectors")
    asked = stored(usable_vectors(queries), "queries")
    blocks = {name: max(1, math.ceil(table.count() / size)) for name, table, size in (
        ("v", own, VECTOR_BLOCK), ("q", asked, QUERY_BLOCK))}

    def dealt(table: DataFrame, mine: str, other: str) -> DataFrame:
        return table.select(F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks[mine])).alias(mine),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks[other] - 1).cast("bigint"))).alias(other),
                            "vec_id", "vector")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = search_block(left.vec_id.to_numpy(), np.stack(left.vector.to_list()),
                            right.vec_id.to_numpy(), np.stack(right.vector.to_list()), k) if len(left) and len(right) else []
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["length", "v", "q"]
    found = dealt(own, "v", "q").groupBy(keys).cogroup(dealt(asked, "q", "v").groupBy(keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """Neighbours of each vector whose id is divisible by ``every``, among all vectors."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(rows, rows.where(F.col("vec_id") % every == 0), k)
