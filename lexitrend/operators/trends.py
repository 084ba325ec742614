"""Topic trends: match labelled headlines to topics and count them by topic and year.

A headline row matches a topic when its label, after dropping one trailing ',', equals
the topic's terms joined by ',' (case and spaces matter; null matches nothing). In the
legacy (compat) match the label must equal the joined terms plus one ','. Identical
topics both match a row, and every row counts, repeats included.

Shape at scale: headlines are joined to the broadcast topic labels (a bounded table) and
aggregated by (topic_id, pub_year) with a partial aggregate, so each task sends at most
one row per topic and year; everything after that works on a table of topics x years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.functions.topic_terms import label_key, without_trailing_comma
from lexitrend.operators.topics import TopicSet

DEFAULT_YEARS = (2016, 2017)


def _topic_keys(topics: TopicSet, compat: bool) -> DataFrame:
    label = F.concat("label", F.lit(",")) if compat else F.col("label")
    return topics.broadcast().select("topic_id", "topic_ord", label.alias("label"),
                                     label.alias("_match_key"))


def _row_key(compat: bool) -> F.Column:
    return F.col("label") if compat else without_trailing_comma("label")


def topic_label_join(headlines: DataFrame, topics: TopicSet, compat: bool = False) -> DataFrame:
    """Topics with the headline rows carrying their label; unmatched topics once, with nulls."""
    keys = _topic_keys(topics, compat)
    rows = headlines.select(_row_key(compat).alias("_match_key"), "headline", "pub_year")
    matched = rows.join(keys, "_match_key").select("topic_id", "label", "headline", "pub_year")
    unmatched = (keys.join(matched.select("topic_id").distinct(), "topic_id", "left_anti")
                 .select("topic_id", "label", F.lit(None).cast("string").alias("headline"),
                         F.lit(None).cast("int").alias("pub_year")))
    return matched.unionByName(unmatched)


def repair_headline_labels(headlines: DataFrame, topics: TopicSet) -> DataFrame:
    """Every headline row with its label rewritten to the topic that it means.

    Labels and topics are compared as sets of terms, so case, order, repeated terms, outer
    spaces and the trailing ',' do not matter; the lowest topic_id wins. The label becomes the
    topic's own with a trailing ','. Other labels stay as given, with a null topic_id.
    """
    keys = topics.broadcast().select(label_key("label").alias("_key"), F.struct(
        "topic_id", F.concat("label", F.lit(",")).alias("label")).alias("_topic")).where("_key is not null")
    meant = keys.groupBy("_key").agg(F.min("_topic").alias("_topic"))
    return (headlines.withColumn("_key", label_key("label")).join(meant, "_key", "left")
            .select("headline", F.coalesce("_topic.label", "label").alias("label"), "pub_year", "_topic.topic_id"))


def topic_year_table(headlines: DataFrame, topics: TopicSet, compat: bool = False) -> DataFrame:
    """Matching rows per (topic_id, pub_year), pub_year null included; topics without rows absent."""
    keys = _topic_keys(topics, compat).select("_match_key", "topic_id")
    rows = headlines.select(_row_key(compat).alias("_match_key"), "pub_year")
    return (rows.join(keys, "_match_key")
            .groupBy("topic_id", "pub_year").agg(F.count(F.lit(1)).alias("n")))


def topic_counts(headlines: DataFrame, topics: TopicSet, compat: bool = False) -> DataFrame:
    """Matching rows per topic over all years (null year included), zeros included."""
    per_year = topic_year_table(headlines, topics, compat)
    totals = per_year.groupBy("topic_id").agg(F.sum("n").alias("n"))
    return (_topic_keys(topics, compat).select("topic_id", "label")
            .join(totals, "topic_id", "left")
            .select("topic_id", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _years_frame(topics: TopicSet, years: Sequence[int]) -> DataFrame:
    year_list = F.array(*[F.lit(int(y)) for y in years]) if years else F.array().cast("array<int>")
    return topics.broadcast().select("topic_id", "topic_ord", "label",
                                     F.explode(year_list).alias("pub_year"))


def topic_year_counts(headlines: DataFrame, topics: TopicSet,
                      years: Sequence[int] = DEFAULT_YEARS, compat: bool = False) -> DataFrame:
    """Matching rows per topic and listed year, 0 when none."""
    per_year = topic_year_table(headlines, topics, compat)
    return (_years_frame(topics, years).join(per_year, ["topic_id", "pub_year"], "left")
            .select("topic_id", "pub_year", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def topic_year_pivot(headlines: DataFrame, topics: TopicSet,
                     years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """One row per topic, one count column per listed year."""
    counts = topic_year_counts(headlines, topics, years)
    wide = counts.groupBy("topic_id").pivot("pub_year", list(years)).agg(F.sum("n"))
    out = topics.broadcast().select("topic_id", "label").join(wide, "topic_id", "left")
    return out.select("topic_id", "label",
                      *[F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(str(y))
                        for y in years])


def trend_series(headlines: DataFrame, topics: TopicSet,
                 years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Plotted values: n_plus_one = n + 1 and y = n + 1 + k + 5.0, k the topic ordinal."""
    counts = topic_year_counts(headlines, topics, years)
    ords = topics.broadcast().select("topic_id", "topic_ord")
    return (counts.join(ords, "topic_id")
            .select("topic_id", "pub_year", (F.col("n") + 1).alias("n_plus_one"),
                    (F.col("n") + 1 + F.col("topic_ord") + F.lit(5.0)).alias("y")))


def trend_report_from_counts(per_year: DataFrame, topics: TopicSet,
                             years: Sequence[int], compat: bool = False) -> DataFrame:
    """Totals, yearly counts and plotted values from a (topic_id, pub_year, n) table."""
    totals = per_year.groupBy("topic_id").agg(F.sum("n").alias("total"))
    label = F.concat("label", F.lit(",")) if compat else F.col("label")
    grid = _years_frame(topics, years).withColumn("label", label)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (grid.join(per_year, ["topic_id", "pub_year"], "left")
            .join(totals, "topic_id", "left")
            .select("topic_id", "label",
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    "pub_year", n.alias("n"), (n + 1).alias("n_plus_one"),
                    (n + 1 + F.col("topic_ord") + F.lit(5.0)).alias("y")))


def topic_trend_report(headlines: DataFrame, topics: TopicSet,
                       years: Sequence[int] = DEFAULT_YEARS, compat: bool = False) -> DataFrame:
    """Totals and yearly series per topic from a single aggregation of the headlines."""
    per_year = topic_year_table(headlines, topics, compat)
    return trend_report_from_counts(per_year, topics, years, compat)


def headlines_for_topic_year(headlines: DataFrame, label: str, year: int | None = None) -> DataFrame:
    """Rows whose label (minus one trailing ',') equals ``label`` (minus the same)."""
    wanted = label[:-1] if label.endswith(",") else label
    cond = without_trailing_comma("label") == F.lit(wanted)
    if year is not None:
        cond = cond & (F.col("pub_year") == F.lit(int(year)))
    return headlines.where(cond).select("headline", "label", "pub_year")


def unmatched_trend_labels(headlines: DataFrame, topics: TopicSet) -> DataFrame:
    """Distinct labels (null as its own row) whose rows match no topic, with row counts."""
    keys = _topic_keys(topics, compat=False).select("_match_key").distinct()
    rows = headlines.select("label", _row_key(False).alias("_match_key"))
    return (rows.join(keys, "_match_key", "left_anti")
            .groupBy("label").agg(F.count(F.lit(1)).alias("n_rows")))


def headline_label_conflicts(headlines: DataFrame) -> DataFrame:
    """Headlines carrying two or more distinct non-null labels.

    Pre-aggregated by (headline, label) first, so the per-headline step sees one row per
    distinct label rather than every repeated row.
    """
    pairs = headlines.groupBy("headline", "label").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy("headline")
            .agg(F.sort_array(F.collect_list("label")).alias("labels"),
                 F.sum("_n").alias("n_rows"))
            .where(F.size("labels") >= 2)
            .select("headline", "labels", F.col("n_rows").cast("bigint").alias("n_rows")))


def year_over_year_topic_change(headlines: DataFrame, topics: TopicSet,
                                from_year: int = 2016, to_year: int = 2017) -> DataFrame:
    counts = topic_year_counts(headlines, topics, sorted({from_year, to_year}))
    wide = counts.groupBy("topic_id").agg(
        F.sum(F.when(F.col("pub_year") == from_year, F.col("n")).otherwise(0)).alias("n_from"),
        F.sum(F.when(F.col("pub_year") == to_year, F.col("n")).otherwise(0)).alias("n_to"))
    return wide.select(
        "topic_id", F.col("n_from").cast("bigint").alias("n_from"),
        F.col("n_to").cast("bigint").alias("n_to"),
        (F.col("n_to") - F.col("n_from")).cast("bigint").alias("change"),
        F.when(F.col("n_from") > 0, F.col("n_to") / F.col("n_from")).alias("ratio"))


def top_topics_per_year(headlines: DataFrame, topics: TopicSet, k: int = 3) -> DataFrame:
    """Per non-null year, topics with n > 0 ranked by n (ties share a rank), rank <= k."""
    per_year = topic_year_table(headlines, topics).where(F.col("pub_year").isNotNull())
    w = Window.partitionBy("pub_year").orderBy(F.col("n").desc())
    return (per_year.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("pub_year", "topic_id", F.col("n").cast("bigint").alias("n"), "rank"))
