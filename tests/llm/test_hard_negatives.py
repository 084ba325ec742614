"""Hard negatives against a plain search, on small made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from lexitrend.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<double>, label int, leaf string, score string"


def plain(rows, every):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, own) in rows.items():
        if a % every:
            continue
        ranked = sorted((-sum(int(x) * int(y) for x, y in zip(own, v)), i, other == label)
                        for i, (other, v) in rows.items() if i != a)
        for top, positive, _ in [r for r in ranked if r[2]][:5]:
            near = [(s, i) for s, i, same in ranked if not same and 80 * -top <= 100 * -s <= 100 * -top]
            found |= {(a, positive, n + 1, i, -top, -s) for n, (s, i) in enumerate(near[:5])}
    return found


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(H, "LEAF_ROWS", 20)
    monkeypatch.setattr(H, "VECTOR_BLOCK", 50)
    monkeypatch.setattr(H, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 6))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=6) * 0.2], int(rng.integers(4))) for i in range(500)]
    rows += [(i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0], i % 3) for i in range(500, 680)]  # a vector that many rows share
    rows += [(700, None, 1), (710, [1.0, None], 1), (720, [math.nan] * 6, 1), (None, [1.0] * 6, 1), (730, [1.0] * 6, None),
             (740, [], 1), (750, [2.0, 1.0], 1), (760, [0.0] * 6, 2), (770, [1e9] * 6, 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + rows[:9]], SCHEMA).repartition(3)
    found = [tuple(r) for r in H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, 10)
    assert H.hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_tree_leaves_parts_out():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 8)) * 100
    rows = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(size=(2000, 8)) * 4)
    tree = H.Tree(8, float(np.sqrt((rows ** 2).sum(axis=1)).max()))
    points = tree.raised(rows)
    tree.grow(points, 40)
    leaf, ranges = tree.place(points)
    tree.ranges = {(node, i): (np.array(low), np.array(high)) for node, i, low, high in ranges}
    compared = 0
    for own, row in zip(rows[::100], rows[::100] @ rows.T):
        low = np.sort(row)[-20]
        leaves = [number for _, number in tree.met(own[None], np.array([low]), np.array([np.inf]))]
        assert set(leaf[row >= low]) <= set(leaves)
        compared += np.isin(leaf, leaves).sum()
    assert compared < 0.5 * 20 * len(rows)
