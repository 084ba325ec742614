"""Labels and topic levels over time: labels as they stood on past dates, counts with all subtotals, and
months in which a topic moves to a new level."""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.functions.text import trim_whitespace
from lexitrend.functions.time import utc_month
from lexitrend.operators.labelling import labels_from_features
from lexitrend.operators.scoring import article_features, corpus_features
from lexitrend.operators.topics import TopicSet
from lexitrend.settings import stored


def labels_as_of(articles: DataFrame, topics: TopicSet, dates: Sequence[dt.date]) -> DataFrame:
    """(as_of, article_id, topic_id, label, score): what labelling gave at midnight UTC of each date.

    Only rows that had arrived before then count. Each version is known from its arrival to that of
    the next one; all versions are tokenised once, and each date takes those known at its time.
    """
    def midnight(day: dt.date) -> F.Column:
        return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86_400))

    if topics.vocabulary is None:
        def known(day: dt.date) -> DataFrame:
            return stored(corpus_features(articles.where(F.col("ingested_at") < midnight(day)), topics), "features-as-of")
    else:
        following = F.lead("ingested_at").over(Window.partitionBy("article_id").orderBy("ingested_at"))
        versions = stored(article_features(articles.withColumn("filled", F.col("content").isNotNull()), topics,
                                           keep=("ingested_at", "filled"))
                          .dropDuplicates(["article_id", "ingested_at"]).withColumn("until", following), "versions")

        def known(day: dt.date) -> DataFrame:
            return versions.where((F.col("ingested_at") < midnight(day)) & F.col("filled")
                                  & (F.col("until").isNull() | (F.col("until") >= midnight(day))))

    return reduce(DataFrame.unionAll, [
        labels_from_features(known(day), topics, repartition=True)
        .select(F.lit(day).alias("as_of"), "article_id", "topic_id", "label", "score") for day in sorted(set(dates))])


def topic_trend_cube(labels: DataFrame) -> DataFrame:
    """Articles by section, month and topic, with the totals over every subset of the three.

    labels: section, published_at, topic_id. Articles are counted once in full detail; the totals
    are sums of those counts. by_section, by_month and by_topic tell a total from a null value.
    """
    levels = {"by_section": "section", "by_month": "month", "by_topic": "topic_id"}
    detail = (labels.select(F.lower(trim_whitespace("section")).alias("section"), utc_month("published_at").alias("month"), "topic_id")
              .groupBy(*levels.values()).agg(F.count("*").alias("articles")))
    return (detail.cube(*levels.values())
            .agg(F.sum("articles").alias("n"), *[(F.grouping(c) == 0).alias(name) for name, c in levels.items()])
            .select(*levels, *levels.values(), "n"))


def level_segments(shares: Sequence[float]) -> list[tuple[int, int]]:
    """Cut a series into (first, last) stretches of one level each, at the least total cost.

    A stretch costs its squared distances from its mean, and the logarithm of the series' length
    times the mean squared step between successive values. Among equal costs, fewer stretches are
    better, then earlier starts.
    """
    n = len(shares)
    steps = [(b - a) ** 2 for a, b in zip(shares, shares[1:])]
    price = math.log(n) * sum(steps) / len(steps) if steps else 0.0
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for end in range(1, n + 1):
        mean, spread, options = 0.0, 0.0, []
        for start in range(end - 1, -1, -1):
            step = shares[start] - mean
            mean += step / (end - start)
            spread += step * (shares[start] - mean)
            options.append((best[start][0] + spread + price, (*best[start][1], start)))
        least = min(cost for cost, _ in options)
        best.append(min((o for o in options if o[0] - least < 1e-12), key=lambda o: (len(o[1]), o[1])))
    starts = best[n][1]
    return [(a, b - 1) for a, b in zip(starts, (*starts[1:], n))]


def topic_change_points(drift: DataFrame) -> DataFrame:
    """(topic_id, first_month, last_month, mean_share, change): the levels of each topic's share.

    drift: topic_id, month, share. A topic has one row for each month, so its whole series is short.
    """
    def segments(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        shares, months = series.share.tolist(), series.month.tolist()
        rows = [(series.topic_id.iloc[0], months[a], months[b], sum(shares[a:b + 1]) / (b + 1 - a)) for a, b in level_segments(shares)]
        out = pd.DataFrame(rows, columns=["topic_id", "first_month", "last_month", "mean_share"])
        return out.assign(change=out.mean_share.diff())

    levels = drift.select("topic_id", "month", "share").groupBy("topic_id").applyInPandas(
        segments, "topic_id int, first_month date, last_month date, mean_share double, change double")
    return levels.withColumn("change", F.when(~F.isnan("change"), F.col("change")))


# Tasks get the functions above with the job, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
