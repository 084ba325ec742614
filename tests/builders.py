"""Small invented inputs for unit tests."""

from __future__ import annotations

import datetime as dt
import json

from lexitrend.sources.tables import ARTICLES_SCHEMA, TOPICS_SCHEMA

T0 = dt.datetime(2016, 3, 1, 12, 0, 0)


def articles(spark, rows):
    """rows: (article_id, title, content) or full six-tuples."""
    full = []
    for r in rows:
        if len(r) == 3:
            full.append((r[0], r[1], r[2], "world", T0, T0 + dt.timedelta(hours=1)))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, ARTICLES_SCHEMA)


def topics(spark, term_lists):
    rows = []
    for i, terms in enumerate(term_lists, start=1):
        weights = [round(0.5 / (j + 1), 4) for j in range(len(terms))]
        rows.append((i, json.dumps(terms), json.dumps(weights)))
    return spark.createDataFrame(rows, TOPICS_SCHEMA)
