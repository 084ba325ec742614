"""From scores to labels: top-1 per article, label strings, and the title-keyed update.

Standard labelling gives each current article the topic with the highest score above 0
(lowest topic_id on ties) and that topic's own label. The legacy arithmetic is kept
available: absent terms count as one occurrence, N is fixed, document frequency matches
substrings, the written label is shifted by one position, and articles sharing a title
all take the result of the last of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.operators.scoring import (
    absent_scores, corpus_features, corpus_size, cosine, cosine_scores, cosine_scores_all_pairs,
    document_frequency, hit_sums, smoothed_idf, term_counts, topic_weights,
)
from lexitrend.operators.skew import join_per_key
from lexitrend.operators.topics import TopicSet, shifted_labels
from lexitrend.settings import COMPAT, STANDARD, LabelOptions, materialize, stored


def best_topic(scores: DataFrame) -> DataFrame:
    """One row per article with a score above 0: the best topic and its score.

    A top-1 window on article_id; the scores are already clustered on article_id, so
    this adds a sort but no shuffle.
    """
    w = Window.partitionBy("article_id").orderBy(F.col("score").desc(), F.col("topic_ord").asc())
    return (scores.where(F.col("score") > 0)
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select("article_id", "topic_id", "topic_ord", "score"))


def best_topic_compat(features: DataFrame, topics: TopicSet, options: LabelOptions = COMPAT,
                      repartition: bool = False) -> DataFrame:
    """The winner among all topics when absent terms count as one occurrence.

    A topic that an article shares no term with scores exactly 1, the highest score there is.
    So the winner is the first such topic, unless a topic with hits scores 1 too and comes
    before it. Only topics with hits are scored; the first free one is looked up per article.
    """
    weights = corpus_weights(features, topics, options)
    by_article = features.repartition("article_id") if repartition else features
    own = (hit_sums(term_counts(by_article), weights)
           .withColumn("score", absent_scores(options.absent_tf, options.round_places))
           .groupBy("article_id")
           .agg(F.collect_list("topic_ord").alias("hits"),
                F.min(F.when(F.col("score") > 0, F.struct((-F.col("score")).alias("rank"), "topic_ord"))).alias("best")))
    scoring = (weights.where("s > 0").select(F.array_sort(F.collect_set("topic_ord"))).scalar())
    free = F.array_except(scoring, F.coalesce("hits", F.array().cast("array<int>")))
    first_free = F.when(F.size(free) > 0, F.struct(F.lit(-1.0).alias("rank"), free[0].alias("topic_ord")))
    winner = (by_article.select("article_id").join(own, "article_id", "left")
              .select("article_id", F.least("best", first_free).alias("winner")).where("winner is not null"))
    return winner.select("article_id", "winner.topic_ord", (-F.col("winner.rank")).alias("score"))


def winner_label(features: DataFrame, best: DataFrame, topics: TopicSet) -> DataFrame:
    """Every current article with its winner's label (no trailing ','), null without one."""
    labels = topics.broadcast().select("topic_id", F.col("label").alias("most_similar_topic"))
    return (features.select("article_id")
            .join(best.select("article_id", "topic_id"), "article_id", "left")
            .join(labels, "topic_id", "left")
            .select("article_id", "most_similar_topic"))


def winner_label_shifted(features: DataFrame, best: DataFrame, topics: TopicSet,
                         unlabelled: str = "") -> DataFrame:
    """The label the legacy labelling job wrote: shifted by one ordinal, 'none' for the last."""
    shifted = shifted_labels(topics.broadcast()).select("topic_ord", "shifted_label")
    return (features.select("article_id")
            .join(best.select("article_id", "topic_ord"), "article_id", "left")
            .join(shifted, "topic_ord", "left")
            .select("article_id", F.col("topic_ord").cast("int").alias("topic_ord"),
                    F.when(F.col("topic_ord").isNull(), F.lit(unlabelled))
                     .otherwise(F.col("shifted_label")).alias("most_similar_topic")))


def title_keyed_update(labels: DataFrame, value_cols: list[str], hot_rows: int = 100_000) -> DataFrame:
    """Rows sharing a non-null title all take ``value_cols`` of the highest article_id.

    The per-title winner is a partial aggregate (max_by), so a title carried by a third
    of all rows is combined on the map side. Joining it back goes through
    ``join_per_key``, which salts hot titles. Null titles keep their own values.
    """
    keyed = labels.where(F.col("title").isNotNull())
    per_title = (keyed.groupBy("title")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.max_by(F.struct(*value_cols), F.col("article_id")).alias("_v")))
    counts = per_title.select("title", "n")
    winners = per_title.select("title", *[F.col(f"_v.{c}").alias(f"_new_{c}") for c in value_cols])
    others = [c for c in labels.columns if c not in value_cols]
    joined = join_per_key(keyed.select(*others), winners, "title", ["article_id"], counts,
                          hot_rows=hot_rows)
    updated = joined.select(*others, *[F.col(f"_new_{c}").alias(c) for c in value_cols])
    return updated.unionByName(labels.where(F.col("title").isNull()))


def corpus_weights(features: DataFrame, topics: TopicSet, options: LabelOptions) -> DataFrame:
    """Per topic term: idf and the topic's S, from the corpus statistics under ``options``."""
    doc_freq = document_frequency(features, topics, substring=options.substring_df)
    n_docs = options.n_docs if options.n_docs is not None else corpus_size(features)
    return topic_weights(topics, smoothed_idf(doc_freq, n_docs))


def score_corpus(features: DataFrame, topics: TopicSet, options: LabelOptions,
                 weights: DataFrame | None = None, repartition: bool = False) -> DataFrame:
    """Scores per (article, topic) under ``options``: sparse for standard, all pairs otherwise.

    ``weights`` fixes the corpus statistics (for example from a snapshot); by default they
    are computed from ``features``. ``repartition`` hashes the per-article rows by
    article_id once (for checkpointed features, which forget their partitioning), so the
    counts, sums and any per-article window after them need no further shuffle.
    """
    if weights is None:
        weights = corpus_weights(features, topics, options)
    by_article = features.repartition("article_id") if repartition else features
    counts = term_counts(by_article)
    if options.absent_tf == 0.0:
        return cosine_scores(counts, weights, options.round_places)
    return cosine_scores_all_pairs(by_article, counts, weights, topics,
                                   absent_tf=options.absent_tf, places=options.round_places)


def label_documents(articles: DataFrame, topics: TopicSet, options: LabelOptions = STANDARD,
                    checkpoint: bool = True) -> DataFrame:
    """Standard labelling of the current corpus.

    Output: article_id, title, topic_id, label, score (null without a winner).
    The compact per-article features are checkpointed once, because N, the document
    frequencies and the scores all read them; the feed is shuffled and tokenised once.
    """
    features = corpus_features(articles, topics, substring_terms=options.substring_df)
    if checkpoint:
        features = materialize(features)
    return labels_from_features(features, topics, options, repartition=checkpoint)


def labels_from_features(features: DataFrame, topics: TopicSet,
                         options: LabelOptions = STANDARD,
                         weights: DataFrame | None = None,
                         repartition: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Standard labels (article_id, title, topic_id, label, score) from compact features.

    One chain per article, with no join back to the corpus: matched terms are exploded
    with ``explode_outer`` (an article without hits keeps one row with a null term),
    counted, joined to the broadcast topic weights, summed per (article, topic) and cut
    to the top row per article. Every step is clustered on article_id, so the chain costs
    at most one shuffle of the compact features (``repartition`` after a checkpoint,
    which forgets the partitioning) and none when the features come straight from the
    per-article window. ``carry`` names per-article columns passed through to the output.
    """
    if weights is None:
        weights = corpus_weights(features, topics, options)
    keys = ["article_id", "title", *carry]
    rows = features.select(*keys, "matched")
    if repartition:
        rows = rows.repartition("article_id")
    counts = (rows.select(*keys, F.explode_outer("matched").alias("term"))
              .groupBy(*keys, "term").agg(F.count("term").alias("c")))
    w = topics.per_term(weights.select("term", "topic_id", "topic_ord", "idf", "s"))
    tf = 1.0 + F.log(F.col("c").cast("double"))
    idf2 = F.col("idf") * F.col("idf")
    sums = (counts.join(w, "term", "left")
            .groupBy(*keys, "topic_id", "topic_ord")
            .agg(F.sum(tf * idf2).alias("num"), F.sum(tf * tf * idf2).alias("dsq"),
                 F.first("s").alias("s")))
    scored = sums.withColumn("score", F.coalesce(
        cosine(F.col("num"), F.col("dsq"), F.col("s"), options.round_places), F.lit(0.0)))
    order = Window.partitionBy("article_id").orderBy(F.col("score").desc(), F.col("topic_ord").asc())
    top = scored.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
    won = F.col("score") > 0
    labels = topics.broadcast().select(F.col("topic_id").alias("_tid"), "label")
    return (top.select(*keys,
                       F.when(won, F.col("topic_id")).cast("int").alias("topic_id"),
                       F.when(won, F.col("score")).alias("score"))
            .join(labels, F.col("topic_id") == F.col("_tid"), "left")
            .select("article_id", "title", "topic_id", "label", "score", *carry))


def label_documents_compat(articles: DataFrame, topics: TopicSet, n_docs: int = 30,
                           checkpoint: bool = True, hot_rows: int = 100_000) -> DataFrame:
    """Labelling with the legacy arithmetic.

    Output: article_id, title, most_similar_topic.
    """
    features = corpus_features(articles, topics, substring_terms=True)
    if checkpoint:
        features = materialize(features)
    return compat_labels_from_features(features, topics, n_docs, checkpoint, hot_rows)


def compat_labels_from_features(features: DataFrame, topics: TopicSet, n_docs: int = 30,
                                checkpoint: bool = True, hot_rows: int = 100_000) -> DataFrame:
    """Legacy labels from compact features that carry ``sub_terms``."""
    options = COMPAT.with_n_docs(n_docs)
    best = best_topic_compat(features, topics, options, repartition=checkpoint)
    shifted = winner_label_shifted(features, best, topics, unlabelled=options.unlabelled or "")
    labelled = (features.select("article_id", "title")
                .join(shifted.select("article_id", "most_similar_topic"), "article_id"))
    if checkpoint:
        # the title-keyed update reads the labels twice (per-title winners and the rows)
        labelled = materialize(labelled)
    return title_keyed_update(labelled, ["most_similar_topic"], hot_rows=hot_rows)


def label_mode_agreement(standard: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per standard label (null: no winner), how many articles the legacy labelling agrees on.

    The legacy label agrees when, without its trailing ',', it names the same terms; its
    placeholders ('' and 'none') count as no label. One join on article_id and one
    aggregate over the (bounded) set of labels.
    """
    legacy_label = F.col("most_similar_topic")
    normalised = (F.when(legacy_label.isin("", "none"), F.lit(None).cast("string"))
                  .otherwise(F.regexp_replace(legacy_label, ",$", "")))
    pairs = (standard.select("article_id", "label")
             .join(legacy.select("article_id", normalised.alias("legacy_label")), "article_id"))
    agree = F.col("label").eqNullSafe(F.col("legacy_label"))
    return (pairs.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_articles"), F.count_if(agree).alias("n_agree"))
            .withColumn("agreement", F.col("n_agree") / F.col("n_articles")))


def label_quality_report(standard: DataFrame, legacy: DataFrame, topics: TopicSet) -> DataFrame:
    """Per topic, how many articles each way of labelling gives it, and how many both do.

    standard: article_id, topic_id; legacy: article_id, most_similar_topic. Articles are first
    counted by the pair of results, which leaves at most one row per pair of labels. Topics
    with equal labels share their legacy articles.
    """
    pairs = stored(standard.select("article_id", "topic_id")
                   .join(legacy.select("article_id", "most_similar_topic"), "article_id")
                   .groupBy("topic_id", "most_similar_topic").agg(F.count(F.lit(1)).alias("n")), "label-pairs")
    table = topics.table.select("topic_id", "label", F.concat("label", F.lit(",")).alias("most_similar_topic"))
    by_standard = pairs.groupBy("topic_id").agg(F.sum("n").alias("n_standard"))
    by_legacy = pairs.groupBy("most_similar_topic").agg(F.sum("n").alias("n_original"))
    both = pairs.withColumnRenamed("n", "n_agree")
    count = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_standard", "n_original", "n_agree")}
    return (table.join(by_standard, "topic_id", "left").join(by_legacy, "most_similar_topic", "left")
            .join(both, ["topic_id", "most_similar_topic"], "left")
            .select("topic_id", "label", *[c.alias(name) for name, c in count.items()],
                    F.when(count["n_standard"] > 0, count["n_agree"] / count["n_standard"]).alias("agreement")))
