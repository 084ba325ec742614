"""Calendar parts are UTC whatever the session time zone."""

from lexitrend.operators.corpus import section_daily_counts
from lexitrend.operators.sketches import approx_distinct_titles
from tests.builders import articles


def test_days_and_years_are_utc(spark):
    # 2016-12-31 23:30 UTC is 2017-01-01 in Tokyo and 15:30 the same day in Los Angeles
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ts = spark.sql("select timestamp_micros(1483227000000000) as t").first().t
            arts = articles(spark, [(1, "a", "x", "s", ts, ts)])
            days = [(r.section, str(r.day)) for r in section_daily_counts(arts).collect()]
            assert days == [("s", "2016-12-31")], zone
            years = [r.pub_year for r in approx_distinct_titles(arts).collect()]
            assert years == [2016], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
