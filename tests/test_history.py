"""Levels of short series against a trial of all cuts, and topics without change."""

import datetime as dt
import math
import random
from itertools import combinations

from lexitrend.operators.history import level_segments, topic_change_points


def best_cost(shares):
    n = len(shares)
    price = math.log(n) * sum((b - a) ** 2 for a, b in zip(shares, shares[1:])) / max(1, n - 1)

    def cost(starts):
        parts = [shares[a:b] for a, b in zip(starts, (*starts[1:], n))]
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + price for p in parts)

    every = [(cost((0, *cut)), (0, *cut)) for k in range(n) for cut in combinations(range(1, n), k)]
    least = min(c for c, _ in every)
    return min((s for c, s in every if c - least < 1e-12), key=lambda s: (len(s), s))


def test_segments_are_the_cheapest():
    rng = random.Random(3)
    series = [[rng.choice((0.1, 0.5)) + rng.random() * rng.choice((0, 0.1)) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    for shares in [*series, [0.2] * 8, [0.0, 0.0, 1.0, 1.0], [0.1, 0.1, 0.1, 0.9, 0.9, 0.9, 0.1, 0.1]]:
        assert tuple(a for a, _ in level_segments(shares)) == best_cost(shares)


def test_levels_of_topics(spark):
    months = [dt.date(2016, m, 1) for m in range(1, 11)]
    rows = [(1, m, 0.2 if m.month < 6 else 0.6) for m in months] + [(2, m, 0.3) for m in months]
    rows = topic_change_points(spark.createDataFrame(rows, "topic_id int, month date, share double")).collect()
    found = {(r.topic_id, r.first_month.month, r.last_month.month): (round(r.mean_share, 9), r.change) for r in rows}
    assert set(found) == {(1, 1, 5), (1, 6, 10), (2, 1, 10)}
    assert found[1, 1, 5] == (0.2, None) and found[2, 1, 10] == (0.3, None) and abs(found[1, 6, 10][1] - 0.4) < 1e-9
