"""Related stories: for each article, the others closest to it in wording.

Comparing every article with every other one does not scale. Articles are put in order several
times instead, each time by a few of their tokens, drawn at random in favour of heavy ones but alike
for all articles, so that similar ones tend to stand close together. A window slides along each
order, and the articles in it are compared exactly.

How many orders that takes depends on the corpus. A sample of articles is therefore compared with
all others, and orders are added until the scores found for the sample reach ``SHARE`` of the best.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.functions.arrays import explode_present
from lexitrend.operators.skew import join_per_key
from lexitrend.settings import stored

ORDERS = 4  # at first; each further round doubles their number
DRAWN = 4  # tokens behind each order
SAMPLE = 256
SHARE = 0.95
WINDOW = 2_048
PARTITION_ROWS = 8_192
TOKENS_AT_ONCE = 4_096
FEW_ROWS = 64  # tokens of so many articles in a window are compared pair by pair
ENTRIES_AT_ONCE = 32_768


def article_vectors(tokens: DataFrame) -> DataFrame:
    """One row per article with tokens: hashed tokens, and weights of length 1.

    tokens: article_id, tokens; articles without tokens count towards the size of the corpus. A
    token found c times weighs (1 + ln c) * ln((N + 1) / (df + 1)).
    """
    tokens = stored(tokens.select("article_id", "tokens"), "related-tokens")
    n_docs = tokens.count()
    counts = stored(explode_present(tokens, "tokens", "token", "article_id")
                    .groupBy("article_id", F.xxhash64("token").alias("token"))
                    .agg(F.count("*").alias("c")), "related-counts")
    frequencies = counts.groupBy("token").agg(F.count("*").alias("n"))
    idf = frequencies.select("token", F.log(F.lit(n_docs + 1) / (F.col("n") + 1)).alias("idf"))
    weighted = (join_per_key(counts, idf, "token", ["article_id"], frequencies)
                .select("article_id", "token", ((1 + F.log("c")) * F.col("idf")).alias("weight"))
                .where("weight > 0"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    return (weighted.groupBy("article_id")
            .agg(F.collect_list(F.struct("token", "weight")).alias("parts"), length)
            .select("article_id", F.col("parts.token").alias("tokens"),
                    F.transform("parts.weight", lambda w: w / F.col("length")).alias("weights")))


def drawn_tokens(order: int) -> Column:
    """The first tokens of an article in a race that a token of weight w wins with a chance of w squared.

    A token has the same luck in all articles, so two articles often share their winners if they
    share much of their weight.
    """
    def run(token: Column, weight: Column) -> Column:
        luck = F.xxhash64(token, F.lit(order))
        chance = (F.shiftrightunsigned(luck, 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(chance) / (weight * weight)).alias("at"), luck.alias("luck"))

    return F.slice(F.sort_array(F.zip_with("tokens", "weights", run)), 1, DRAWN)["luck"]


def with_orders(vectors: DataFrame, orders: range) -> DataFrame:
    """The vectors and their drawn tokens, written down: dealing articles into ranges reads an order twice."""
    drawn = {f"drawn_{order}": drawn_tokens(order) for order in orders}
    return stored(vectors.select("article_id", "tokens", "weights").withColumns(drawn), "related-vectors")


def entries(vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row number, token and weight of every entry."""
    return (np.repeat(np.arange(len(vectors)), vectors.tokens.str.len()),
            np.concatenate(vectors.tokens.to_list()), np.concatenate(vectors.weights.to_list()))


def cosines(vectors: pd.DataFrame) -> np.ndarray:
    """The cosine of each pair of different rows; what stands on the diagonal has no meaning.

    Tokens of few rows are added pair by pair, the others by products of dense matrices.
    """
    n = len(vectors)
    rows, tokens, weights = entries(vectors)
    columns, sizes = np.unique(tokens, return_inverse=True, return_counts=True)[1:]
    by_size = np.argsort(sizes, kind="stable")
    sizes, columns = sizes[by_size], np.argsort(by_size)[columns]
    order = np.argsort(columns, kind="stable")
    rows, columns, weights = rows[order], columns[order], weights[order]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    alone, few = np.searchsorted(sizes, (1, FEW_ROWS), side="right")
    scores = np.zeros((n, n))
    for first in range(starts[alone], starts[few], ENTRIES_AT_ONCE):
        at = np.arange(first, min(first + ENTRIES_AT_ONCE, starts[few]))
        partners = sizes[columns[at]]
        left = np.repeat(at, partners)
        right = np.arange(len(left)) + np.repeat(starts[columns[at]] - np.cumsum(partners) + partners, partners)
        np.add.at(scores.reshape(-1), rows[left] * n + rows[right], weights[left] * weights[right])
    for first in range(few, len(sizes), TOKENS_AT_ONCE):
        last = min(first + TOKENS_AT_ONCE, len(sizes))
        part = slice(starts[first], starts[last])
        dense = np.zeros((n, last - first))
        dense[rows[part], columns[part] - first] = weights[part]
        scores += dense @ dense.T
    return np.minimum(scores, 1.0)


def cosines_with(sample: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """The cosine of each row of ``sample`` with each row of ``others``."""
    def dense(vectors: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, part: np.ndarray) -> np.ndarray:
        rows, tokens, weights = vectors
        columns = np.minimum(np.searchsorted(part, tokens), len(part) - 1)
        held = part[columns] == tokens
        matrix = np.zeros((n, len(part)))
        matrix[rows[held], columns[held]] = weights[held]
        return matrix

    left, right = entries(sample), entries(others)
    shared = np.intersect1d(left[1], right[1])
    scores = np.zeros((len(sample), len(others)))
    for first in range(0, len(shared), TOKENS_AT_ONCE):
        part = shared[first:first + TOKENS_AT_ONCE]
        scores += dense(left, len(sample), part) @ dense(right, len(others), part).T
    return np.minimum(scores, 1.0)


def closest_in_windows(batches: Iterator[pd.DataFrame], k: int, window: int) -> Iterator[pd.DataFrame]:
    """The ``k`` closest of each article in each window; windows overlap by half."""
    def compare(vectors: pd.DataFrame) -> pd.DataFrame:
        ids, scores = vectors.article_id.to_numpy(), cosines(vectors)
        np.fill_diagonal(scores, 0.0)
        best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
        found = pd.DataFrame({"article_id": np.repeat(ids, best.shape[1]), "related_id": ids[best].ravel(),
                              "score": np.take_along_axis(scores, best, axis=1).ravel()})
        return found[found.score > 0]

    held, compared = pd.DataFrame(), True
    for batch in batches:
        while len(batch):
            room = window - len(held)
            held, batch = pd.concat([held, batch[:room]], ignore_index=True), batch[room:]
            compared = len(held) == window
            if compared:
                yield compare(held)
                held = held[window // 2:]
    if not compared:
        yield compare(held)


def best_sum(vectors: DataFrame, sample: pd.DataFrame, k: int, window: int) -> float:
    """The sum of the ``k`` highest scores of each sampled article, over all other articles."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), window):
                others = batch[first:first + window]
                scores = cosines_with(sample, others)
                scores[sample.article_id.to_numpy()[:, None] == others.article_id.to_numpy()] = 0.0
                best = -np.sort(-scores, axis=1)[:, :k]
                yield pd.DataFrame({"article_id": np.repeat(sample.article_id.to_numpy(), best.shape[1]),
                                    "score": best.ravel()})

    scores = vectors.select("article_id", "tokens", "weights").mapInPandas(compare, "article_id bigint, score double")
    best = Window.partitionBy("article_id").orderBy(F.col("score").desc())
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .agg(F.sum("score")).first()[0])


def related_articles(tokens: DataFrame, k: int = 5, window: int = WINDOW) -> DataFrame:
    """(article_id, rank, related_id, score): up to ``k`` other articles by descending cosine.

    tokens: one row per article, with article_id and tokens. Every score is exact for its pair and
    above 0. All pairs are compared when the corpus fits into one window; otherwise some neighbours
    may be missed, at any size of the corpus about 5% of the sum of scores at most.
    """
    vectors = with_orders(article_vectors(tokens), range(ORDERS))
    n_vectors = vectors.count()
    partitions = max(1, n_vectors // PARTITION_ROWS)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return closest_in_windows(batches, k, window)

    def in_order(order: int) -> DataFrame:
        drawn = F.col(f"drawn_{order}").alias("drawn")
        return (vectors.select("article_id", "tokens", "weights", drawn).repartitionByRange(partitions, "drawn", "article_id")
                .sortWithinPartitions("drawn", "article_id").select("article_id", "tokens", "weights")
                .mapInPandas(search, "article_id bigint, related_id bigint, score double"))

    def closest(found: list[DataFrame]) -> DataFrame:
        pairs = reduce(DataFrame.unionAll, found).groupBy("article_id", "related_id").agg(F.max("score").alias("score"))
        best = Window.partitionBy("article_id").orderBy(F.col("score").desc(), "related_id")
        return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .select("article_id", "rank", "related_id", "score"))

    if n_vectors <= window:
        return closest([in_order(0)])
    sample = vectors.select("article_id", "tokens", "weights").orderBy(F.xxhash64("article_id")).limit(SAMPLE).toPandas()
    sampled = F.col("article_id").isin(sample.article_id.to_list())
    wanted = SHARE * best_sum(vectors, sample, k, window)
    orders, found = ORDERS, stored(closest([in_order(o) for o in range(ORDERS)]), "related")
    while (found.where(sampled).agg(F.sum("score")).first()[0] or 0.0) < wanted:
        vectors = with_orders(vectors, range(orders, 2 * orders))
        more = [in_order(o) for o in range(orders, 2 * orders)]
        orders, found = 2 * orders, stored(closest([found.drop("rank"), *more]), "related")
    return found


# Tasks get the functions above with the job, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
