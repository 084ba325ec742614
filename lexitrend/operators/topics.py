"""The topic table: parsing, validation, ordinals, labels and term overlap.

A topic table is a small dimension (tens to thousands of rows). It is parsed once;
its size decides whether it is broadcast and its terms shipped to tasks as a literal set, or
whether both are joined by shuffling, so nothing unbounded is ever sent whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.functions.topic_terms import label_of, parse_number_list
from lexitrend.settings import BROADCAST_TOPICS, LITERAL_TOPIC_TERMS

_NUMERIC_ARRAY = r"^ARRAY<(DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT|VOID)>$"
_STRING_ARRAY = r"^ARRAY<(STRING|VOID)>$"


def parse_topic_rows(topics: DataFrame) -> DataFrame:
    """Parse the JSON term and weight lists and flag rows that fail the checks.

    A row is bad when either list is not a JSON array of the right element type (strings
    for terms, numbers for weights), holds a null, or the two lengths differ.
    """
    terms_kind = F.schema_of_variant(F.try_parse_json("terms"))
    weights_kind = F.schema_of_variant(F.try_parse_json("term_weights"))
    parsed = topics.select(
        "topic_id", "terms", "term_weights",
        F.from_json("terms", "array<string>").alias("_terms"),
        F.from_json("term_weights", "array<double>").alias("_weights"),
        terms_kind.alias("_terms_kind"), weights_kind.alias("_weights_kind"),
    )
    ok = (F.coalesce(F.col("_terms_kind").rlike(_STRING_ARRAY), F.lit(False))
          & F.coalesce(F.col("_weights_kind").rlike(_NUMERIC_ARRAY), F.lit(False))
          & F.col("_terms").isNotNull() & F.col("_weights").isNotNull()
          & ~F.exists("_terms", lambda x: x.isNull())
          & ~F.exists("_weights", lambda x: x.isNull())
          & (F.size("_terms") == F.size("_weights"))
          & F.col("topic_id").isNotNull())
    reason = (F.when(F.col("topic_id").isNull(), F.lit("null_topic_id"))
              .when(~F.coalesce(F.col("_terms_kind").rlike(_STRING_ARRAY), F.lit(False))
                    | F.exists("_terms", lambda x: x.isNull()), F.lit("bad_terms"))
              .when(~F.coalesce(F.col("_weights_kind").rlike(_NUMERIC_ARRAY), F.lit(False))
                    | F.exists("_weights", lambda x: x.isNull()), F.lit("bad_weights"))
              .otherwise(F.lit("length_mismatch")))
    return parsed.withColumn("_ok", ok).withColumn("reason", F.when(~F.col("_ok"), reason))


def load_topic_table(topics: DataFrame) -> DataFrame:
    """Good topic rows with terms, weights, ordinal, label and de-duplicated terms.

    ``topic_ord`` is the 0-based position by topic_id among good rows. The window has no
    partition key, which is safe only because the topic table is a bounded dimension.
    """
    good = parse_topic_rows(topics).where("_ok")
    w = Window.orderBy("topic_id")
    return good.select(
        "topic_id",
        (F.row_number().over(w) - 1).cast("int").alias("topic_ord"),
        F.col("_terms").alias("terms"),
        F.col("_weights").alias("weights"),
        label_of("_terms").alias("label"),
        F.array_distinct("_terms").alias("distinct_terms"),
    )


def quarantined_topics(topics: DataFrame) -> DataFrame:
    """Topic rows that fail to parse, as given, with the reason."""
    return (parse_topic_rows(topics).where(~F.col("_ok"))
            .select("topic_id", "terms", "term_weights", "reason"))


def parse_weight_strings(weight_text: DataFrame) -> DataFrame:
    """(topic_id, weights_text of comma-joined numbers) -> (topic_id, weights array<double>)."""
    return weight_text.select("topic_id", parse_number_list("weights_text").alias("weights"))


def topic_ordinals(table: DataFrame) -> DataFrame:
    return table.select("topic_id", "topic_ord")


def topic_labels(table: DataFrame) -> DataFrame:
    """Both label styles: terms joined by ',' and the same with a trailing ','."""
    return table.select("topic_id", "label", F.concat("label", F.lit(",")).alias("label_compat"))


def topic_terms(table: DataFrame) -> DataFrame:
    """Long form: one row per topic and distinct term."""
    return table.select("topic_id", "topic_ord",
                        F.posexplode("distinct_terms").alias("term_pos", "term"))


def shifted_labels(table: DataFrame) -> DataFrame:
    """The label the legacy labelling job wrote for each winning ordinal k.

    k = 0 writes its own label; 0 < k < last writes the label of ordinal k + 1; the last
    ordinal writes 'none'. Labels carry the trailing ','.
    """
    w = Window.orderBy("topic_ord")
    own = F.concat("label", F.lit(","))
    nxt = F.lead(own, 1).over(w)
    last = F.max("topic_ord").over(Window.partitionBy())
    return table.select(
        "topic_id", "topic_ord",
        F.when(F.col("topic_ord") == 0, own)
         .when(F.col("topic_ord") == last, F.lit("none"))
         .otherwise(nxt).alias("shifted_label"),
    )


def topic_term_overlap(table: DataFrame) -> DataFrame:
    """Pairs of topics (a < b) that share terms, with the shared terms and identity flag.

    Joined on term, so only topics that actually share a term are paired.
    """
    terms = table.select("topic_id", F.explode("distinct_terms").alias("term"))
    sizes = table.select("topic_id", F.size("distinct_terms").alias("n_terms"))
    a = terms.select(F.col("topic_id").alias("topic_a"), "term")
    b = terms.select(F.col("topic_id").alias("topic_b"), "term")
    pairs = (a.join(b, "term").where(F.col("topic_a") < F.col("topic_b"))
             .groupBy("topic_a", "topic_b")
             .agg(F.sort_array(F.collect_list("term")).alias("shared")))
    sa = sizes.select(F.col("topic_id").alias("topic_a"), F.col("n_terms").alias("n_a"))
    sb = sizes.select(F.col("topic_id").alias("topic_b"), F.col("n_terms").alias("n_b"))
    return (pairs.join(F.broadcast(sa), "topic_a").join(F.broadcast(sb), "topic_b")
            .select("topic_a", "topic_b", "shared",
                    ((F.size("shared") == F.col("n_a")) & (F.size("shared") == F.col("n_b")))
                    .alias("identical")))


@dataclass(frozen=True)
class TopicSet:
    """A parsed topic table whose size has been checked.

    table       good rows (topic_id, topic_ord, terms, weights, label, distinct_terms)
    vocabulary  distinct terms over all topics, sorted; None when there are more than
                fit in a literal set, in which case terms are matched by a join
    n_topics    number of good rows
    """

    table: DataFrame
    vocabulary: tuple[str, ...] | None
    n_topics: int

    def broadcast(self) -> DataFrame:
        """The topic table, hinted for broadcast when it is small enough."""
        return F.broadcast(self.table) if self.n_topics <= BROADCAST_TOPICS else self.table

    def per_term(self, rows: DataFrame) -> DataFrame:
        """A table with a row per topic term, hinted for broadcast when there are few enough."""
        return F.broadcast(rows) if self.vocabulary is not None else rows

    def terms(self) -> DataFrame:
        """One row per topic and term, hinted for broadcast when there are few enough."""
        return self.per_term(topic_terms(self.table))


def topic_set(topics: DataFrame, max_terms: int = LITERAL_TOPIC_TERMS) -> TopicSet:
    """Parse the topic table and measure it, so that jobs can choose how to join it.

    At most ``max_terms`` distinct terms are read to the driver.
    """
    table = load_topic_table(topics)
    distinct = table.select(F.explode("distinct_terms").alias("term")).distinct()
    terms = [r.term for r in distinct.limit(max_terms + 1).collect()]
    return TopicSet(table=table, vocabulary=tuple(sorted(terms)) if len(terms) <= max_terms else None,
                    n_topics=table.count())
