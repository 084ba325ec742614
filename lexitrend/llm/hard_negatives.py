"""Hard negatives: for an anchor and a like vector, the vectors of other labels almost as like.

Vectors are whole numbers here, so inner products are exact. One more coordinate gives all vectors
the same length; a higher inner product then is a shorter distance, and a range of scores is a
ring around the anchor. The vectors are kept in a tree in the manner of GNAT: a node has several
split points, every vector goes to the nearest one, and each split point knows the least and the
greatest distance to the vectors below each of its siblings. A part of the tree is left out when
one of those ranges does not meet the ring. Every vector in the remaining leaves is compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.settings import stored

FAN = 8
LEAF_ROWS = 1_024
SAMPLE = 8_192  # rows that the split points are chosen from; at most an eighth as many leaves
VECTOR_BLOCK = 8_192
QUERY_BLOCK = 2_048
FOUND = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    square = (points ** 2).sum(axis=1)[:, None] + (others ** 2).sum(axis=1) - 2 * points @ others.T
    return np.sqrt(np.maximum(square, 0))


@dataclass
class Tree:
    """Split points of all nodes, and for each what lies below: a node, or a leaf as -1 - number."""

    width: int
    length: float  # of all vectors, with the coordinate added
    splits: list[np.ndarray] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    ranges: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def matrix(self, vectors: list | pd.Series) -> np.ndarray:
        """Vectors as rows, the shorter ones filled up with zeros."""
        rows = np.zeros((len(vectors), self.width))
        for row, vector in zip(rows, vectors):
            row[:len(vector)] = vector
        return rows

    def raised(self, rows: np.ndarray) -> np.ndarray:
        """With the coordinate that gives each row the common length."""
        rest = np.sqrt(np.maximum(self.length ** 2 - (rows ** 2).sum(axis=1), 0))
        return np.column_stack([rows, rest])

    def grow(self, points: np.ndarray, leaves: int) -> int:
        """Split points that lie far apart, and below each as many leaves as its share of the points."""
        chosen, far = [], np.full(len(points), np.inf)
        while leaves > 1 and len(chosen) < min(FAN, leaves) and far.max(initial=0) > 0:
            chosen.append(int(far.argmax()))
            far = np.minimum(far, distances(points, points[chosen[-1:]])[:, 0])
            far[chosen] = 0
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        number, near = len(self.splits), distances(points, points[chosen]).argmin(axis=1)
        self.splits.append(points[chosen])
        self.below.append([])
        self.below[number] = [self.grow(points[near == i], round(leaves * (near == i).mean())) for i in range(len(chosen))]
        return number

    def place(self, points: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, list[float], list[float]]]]:
        """The leaf of each point, and each split point's range to what these points are placed below."""
        leaf, seen, left = np.zeros(len(points), np.int32), [], [(0, np.arange(len(points)))] if self.splits else []
        while left:
            node, rows = left.pop()
            away = distances(points[rows], self.splits[node])
            for i, below in enumerate(self.below[node]):
                own = away.argmin(axis=1) == i
                if own.any():
                    seen.append((node, i, away[own].min(axis=0).tolist(), away[own].max(axis=0).tolist()))
                    if below < 0:
                        leaf[rows[own]] = -1 - below
                    else:
                        left.append((below, rows[own]))
        return leaf, seen

    def met(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """(anchors, leaf) for the leaves that may hold scores from ``low`` to ``high`` of each anchor."""
        square, slack = (anchors ** 2).sum(axis=1) + self.length ** 2, 1e-6 * (self.length + 1)
        inner = np.sqrt(np.maximum(square - 2 * high, 0)) - slack
        outer = np.sqrt(np.maximum(square - 2 * low, 0)) + slack
        points = np.column_stack([anchors, np.zeros(len(anchors))])
        left = [(0 if self.splits else -1, np.arange(len(anchors)))]
        while left:
            node, rows = left.pop()
            if node < 0:
                yield rows, -1 - node
                continue
            away = distances(points[rows], self.splits[node])
            nearest = np.maximum(inner[rows, None] - away, away - outer[rows, None])
            for i, below in enumerate(self.below[node]):
                if (node, i) in self.ranges:
                    least, most = self.ranges[node, i]
                    out = ((most < nearest - slack) | (least > away + outer[rows, None] + slack)).any(axis=1)
                    if not out.all():
                        left.append((below, rows[~out]))


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, if they fit into 64 bits."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def highest(values: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed values, the first of equal ones first."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        places = places[values[places] >= np.partition(values[places], -k)[-k]]
    return places[np.argsort(-values[places], kind="stable")][:k]


def usable_rows(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector): one row for each id, with whole numbers floor(scale * x)."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall("numbers", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select("vec_id", "label", numbers.alias("numbers"))
            .where("vec_id is not null and label is not null and numbers is not null").where(finite)
            .select("vec_id", "label", F.transform("numbers", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("one"))
            .select("vec_id", F.col("one.label").cast("string").alias("label"), "one.vector"))


def in_tree(rows: DataFrame) -> tuple[DataFrame, Tree]:
    """``rows`` with the leaf of each, and the tree with the ranges of its split points."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, width, length = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(F.sqrt(square))).first()
    tree = Tree(width or 0, length or 0.0)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas().vector
    tree.grow(tree.raised(tree.matrix(sample)), min(math.ceil(count / LEAF_ROWS), SAMPLE // 8))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.place(tree.raised(tree.matrix(batch.vector)))[0])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(tree.place(tree.raised(tree.matrix(batch.vector)))[1], columns=["node", "i", "least", "most"])

    placed = stored(rows.mapInPandas(place, "vec_id bigint, label string, vector array<double>, leaf int"), "tree-leaves")
    ranges = (placed.select("vector").mapInPandas(measure, "node int, i int, least array<double>, most array<double>")
              .select("node", "i", F.posexplode(F.arrays_zip("least", "most")))
              .groupBy("node", "i", "pos").agg(F.min("col.least").alias("least"), F.max("col.most").alias("most")))
    for row in ranges.groupBy("node", "i").agg(F.array_sort(F.collect_list(F.struct("pos", "least", "most"))).alias("all")).collect():
        tree.ranges[row.node, row.i] = tuple(np.array([[r.least, r.most] for r in row["all"]]).T)
    return placed, tree


def routed(queries: DataFrame, tree: Tree) -> DataFrame:
    """``queries`` once for each leaf that may hold scores from ``low`` to ``high``; null is no bound."""
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low, high = batch.low.fillna(-np.inf).to_numpy(float), batch.high.fillna(np.inf).to_numpy(float)
            for rows, leaf in tree.met(tree.matrix(batch.vector), low, high):
                yield batch.iloc[rows].assign(leaf=leaf)

    fields = ", ".join(f"{name} {kind}" for name, kind in queries.dtypes)
    return stored(queries.mapInPandas(route, f"{fields}, leaf int"), "tree-queries")


def compared(vectors: DataFrame, queries: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
             schema: str) -> DataFrame:
    """``compare`` for the vectors and queries of each leaf; large leaves are cut into blocks of both."""
    def blocks(rows: DataFrame, name: str, size: int) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    cells = blocks(vectors, "v_blocks", VECTOR_BLOCK).join(blocks(queries, "q_blocks", QUERY_BLOCK), "leaf")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(F.broadcast(cells), "leaf")  # one row for each leaf, at most SAMPLE / 8
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), f"{own}_blocks"))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_blocks") - F.lit(1).cast("bigint"))))
                .drop("v_blocks", "q_blocks").groupBy("leaf", "v", "q"))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return compare(left.sort_values("vec_id"), right)

    return dealt(vectors, "v", "q").cogroup(dealt(queries, "q", "v")).applyInPandas(run, schema)


def first_per(rows: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest scores for each key, lower ids first on ties, as ``rank`` from 1."""
    best = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows that meet the condition ``anchors``.

    rows: vec_id, label, embedding; further columns are ignored. The score of two vectors is the
    inner product of their numbers floor(scale * x). An anchor's positives are its ``positives``
    best rows of the same label. For each, the first ``negatives`` rows of other labels are
    returned that score from ``percent`` per cent of the positive's score up to that score:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Ties go to the
    lower vec_id. Rows with a null id, label or vector, or a number that is null or not finite,
    take no part; of rows with one id, that of the least label and vector counts. Shorter vectors
    are filled up with zeros. The result is exact.
    """
    vectors, tree = in_tree(stored(usable_rows(rows, scale), "tree-vectors"))

    def alike(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found, ids, labels = [], left.vec_id.to_numpy(), left.label.to_numpy()
        values = scores(tree.matrix(right.vector), tree.matrix(left.vector)) if len(left) and len(right) else []
        for own, label, row in zip(right.vec_id, right.label, values):
            places = highest(row, (labels == label) & (ids != own), positives)
            found += [(own, i, s) for i, s in zip(ids[places], row[places])]
        return pd.DataFrame(found, columns=["vec_id", "positive_id", "score"])

    def other(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found, ids, labels = [], left.vec_id.to_numpy(), left.label.to_numpy()
        values = scores(tree.matrix(right.vector), tree.matrix(left.vector)) if len(left) and len(right) else []
        for own, label, pairs, row in zip(right.vec_id, right.label, right.pairs, values):
            for pair in pairs:
                top = pair["score"]
                places = highest(row, (labels != label) & (100 * row >= percent * top) & (row <= top), negatives)
                found += [(own, pair["positive_id"], i, top, s) for i, s in zip(ids[places], row[places])]
        return pd.DataFrame(found, columns=FOUND.replace(" bigint", "").split(", "))

    same = "vec_id bigint, positive_id bigint, score bigint"
    asked = stored(vectors.where(anchors), "tree-anchors")
    # The anchor's own leaf gives a bound for the search of all others.
    near = first_per(compared(vectors, asked, alike, same), ["vec_id"], "score", "positive_id", positives)
    bound = near.where(F.col("rank") == positives).select("vec_id", F.col("score").cast("double").alias("low"))
    asked = stored(asked.drop("leaf").join(bound, "vec_id", "left"), "tree-anchors")
    found = compared(vectors, routed(asked.withColumn("high", F.lit(None).cast("double")), tree), alike, same)
    pairs = (first_per(found, ["vec_id"], "score", "positive_id", positives).where("score >= 0")
             .groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("pairs"))
             .withColumns({"low": F.array_min("pairs.score") * (percent / 100), "high": F.array_max("pairs.score").cast("double")}))
    found = compared(vectors, routed(asked.drop("low").join(pairs, "vec_id"), tree), other, FOUND)
    return first_per(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
