"""Burst alerts of a stream that is stopped and restarted, against plain counting."""

import datetime as dt
import random
from collections import defaultdict

from lexitrend.operators.topics import topic_set
from lexitrend.settings import work_path
from lexitrend.streaming.bursts import topic_bursts_stream
from lexitrend.streaming.labelling import snapshot_weights
from tests.builders import articles, topics

MONDAY = dt.date(2017, 1, 2)


def test_bursts_equal_plain_counting_across_restarts(spark):
    # Texts made up for the test: each names the one topic it belongs to, or none.
    draw = random.Random(5)
    words = {1: "rain", 2: "goal", None: "nothing"}
    start = dt.datetime(2017, 1, 4, 23, 59)
    rows, seen = [], defaultdict(int)
    for i in range(150):
        arrived = start + dt.timedelta(hours=i * 10 + (400 if i > 100 else 0))
        topic = draw.choice([1, 1, 2, None] if i % 60 < 40 else [2, 2, 2, 1])
        content = None if i % 11 == 0 else words[topic]
        rows.append((i % 90, "t", content, None, None, arrived))
        if content and topic:
            seen[topic, arrived.date() - dt.timedelta(days=arrived.weekday())] += 1
    last = (rows[-1][5] + dt.timedelta(days=7))
    expected = {}
    for (topic, week), n in seen.items():
        before = sum(seen.get((topic, week - dt.timedelta(days=7 * w)), 0) for w in range(1, 5)) / 4
        if week >= MONDAY + dt.timedelta(days=28) and n >= 3 and n >= 1.2 * before:
            expected[topic, week] = (n, before)

    table = topic_set(topics(spark, [["rain", "storm"], ["goal", "match"]]))
    weights = snapshot_weights(articles(spark, rows), table)
    landing, *folders = (work_path(spark, n) for n in ("landing", "alerts", "state", "ckpt"))
    for part in (rows[:70] + rows[60:70], rows[69:120], rows[120:] + rows[-3:], [(None, None, None, None, None, last)]):
        articles(spark, part).coalesce(1).write.mode("append").parquet(landing)
        alerts = topic_bursts_stream(spark, landing, weights, table, *folders, factor=1.2)
    found = alerts.collect()
    assert {(r.topic_id, r.week): (r.n, r.before) for r in found} == expected
    assert len(found) == len(expected) > 2
