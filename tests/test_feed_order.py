"""The latest version is picked alike whether few or many tasks read the feed."""

import datetime as dt

from lexitrend.operators.scoring import corpus_features
from lexitrend.operators.topics import topic_set
from tests.builders import T0, articles, topics


def test_features_do_not_depend_on_the_number_of_tasks(spark):
    rows = [(i, f"t{i}", None if (i + version) % 5 == 0 else f"rain {'snow ' * (i + version)}", "world", T0,
             T0 + dt.timedelta(hours=version)) for i in range(40) for version in range(1 + i % 3)]
    feed, table = articles(spark, rows + rows[:5]), topic_set(topics(spark, [["rain", "snow"], ["wind"]]))
    few, many = (corpus_features(feed.repartition(n), table).select("article_id", "n_tokens", "matched")
                 for n in (1, 2 * spark.sparkContext.defaultParallelism))
    assert sorted(few.collect()) == sorted(many.collect()) and few.count() == sum((i + i % 3) % 5 > 0 for i in range(40))
