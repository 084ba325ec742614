"""Finds the article behind a quoted headline, despite typing errors.

Headlines and titles are compared as folded texts: words of ASCII letters, digits and underscore, in lower case,
with one space between. At most a tenth of a headline may be mistyped. A title is therefore cut into
one piece more than the errors it can meet, so one piece at least stands unharmed in the headline,
moved by no more places than there are errors. Headlines and titles that share a piece in this way
are compared letter by letter; no others can match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.functions.text import strip_sequences, words
from lexitrend.operators.skew import join_per_key
from lexitrend.settings import stored


def folded(text: str) -> Column:
    return F.array_join(words(strip_sequences(text)), " ")


def similar_texts(headlines: DataFrame, titles: DataFrame) -> DataFrame:
    """(headline, title, distance) of distinct, not empty texts that differ in a tenth of the headline at most."""
    start, end = "place * size div (size div 9 + 1)", "(place + 1) * size div (size div 9 + 1)"
    pieces = (titles.select("title", F.length("title").alias("size"))
              .select("title", "size", F.explode(F.expr("sequence(0, size div 9)")).alias("place"))
              .withColumn("piece", F.expr(f"substring(title, {start} + 1, {end} - {start})")))
    moved = (headlines.select("headline", F.length("headline").alias("length"), F.expr("length(headline) div 10").alias("errors"))
             .withColumn("longer", F.explode(F.expr("sequence(-errors, errors)")))  # than the title
             .withColumn("size", F.col("length") - F.col("longer")).where("size > 0")
             .withColumn("place", F.explode(F.expr("sequence(0, size div 9)")))
             .withColumn("shift", F.explode(F.expr("filter(sequence(-errors, errors), s -> abs(s) + abs(longer - s) <= errors)")))
             .where(f"{start} + shift >= 0 and {end} + shift <= length")
             .withColumn("piece", F.expr(f"substring(headline, {start} + shift + 1, {end} - {start})")))
    # Spark takes the exploded rows for as few as their texts, and would broadcast any number of them.
    return (moved.hint("merge").join(pieces, ["size", "place", "piece"])
            .select("headline", "title", F.expr("levenshtein(headline, title, errors)").alias("distance"))
            .where("distance >= 0").distinct())


def latest_before(asked: DataFrame, rows: DataFrame) -> DataFrame:
    """``asked`` (key, at and others) with ``latest``: the greatest of the key's ``latest`` in ``rows`` up to ``at``.

    Days are summed up first, and only the rows of one day are put in order, so that a key with a
    large share of all rows is spread over its days.
    """
    day = F.floor(F.unix_micros("at") / 86_400_000_000).alias("day")
    events = (rows.select("key", "at", "latest", F.lit(0).alias("asks"))
              .unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True).withColumn("day", day))
    so_far = Window.partitionBy("key", "day").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("key", "day").agg(F.max("latest").alias("of_day"))
            .select("key", "day", F.max("of_day").over(earlier).alias("before")))
    return (events.withColumn("latest", F.max("latest").over(so_far)).where("asks = 1").join(days, ["key", "day"])
            .select(*asked.columns, F.coalesce("latest", "before").alias("latest")))


def match_headlines(quotes: DataFrame, articles: DataFrame) -> DataFrame:
    """(quote_id, headline, article_id, distance): the delivered article closest to each quote.

    quotes: quote_id, headline, quoted_at; rows that repeat a quote_id count once. articles: every
    delivered version with article_id, title and ingested_at. Only versions that had arrived when
    the headline was quoted count. Among the closest, the latest version wins, then the lowest
    article_id. article_id and distance are null where nothing is close enough.
    """
    quotes = stored(quotes.dropDuplicates(["quote_id"]).select("quote_id", "headline", "quoted_at", folded("headline").alias("text")), "quotes")
    titles = stored(articles.select(folded("title").alias("title"), "article_id", "ingested_at").where("title != ''"), "titles")
    texts = quotes.where("text != ''").groupBy("text").agg(F.count("*").alias("n"))
    known = stored(titles.groupBy("title").agg(F.min("ingested_at").alias("first")), "known-titles")
    near = (similar_texts(texts.select(F.col("text").alias("headline")), known.select("title")).join(known, "title")
            .groupBy(F.col("headline").alias("text")).agg(F.collect_list(F.struct("title", "distance", "first")).alias("near")))
    closest = Window.partitionBy("quote_id").orderBy("near.distance")
    asked = (join_per_key(quotes.where("text != ''"), near, "text", ["quote_id"], texts)
             .select("quote_id", "quoted_at", F.explode("near").alias("near")).where("near.first <= quoted_at")
             .withColumn("place", F.rank().over(closest)).where("place = 1")
             .select("quote_id", "near.distance", F.col("near.title").alias("key"), F.col("quoted_at").alias("at")))
    versions = titles.select(F.col("title").alias("key"), F.col("ingested_at").alias("at"),
                             F.struct("ingested_at", (-F.col("article_id")).alias("id")).alias("latest"))
    asked = stored(asked, "quoted-titles")
    versions = versions.join(asked.select("key").distinct(), "key", "left_semi")
    found = latest_before(asked, versions).groupBy("quote_id").agg(F.max("latest").alias("latest"), F.min("distance").alias("distance"))
    return quotes.join(found, "quote_id", "left").select("quote_id", "headline", (-F.col("latest.id")).alias("article_id"), "distance")
