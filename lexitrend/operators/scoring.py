"""TF-IDF cosine scoring of articles against topics, in long (sparse) form.

For an article d and a topic with distinct terms t_1..t_m:

    c_j   = occurrences of t_j among d's tokens
    tf_j  = 1 + ln(c_j) if c_j > 0, else b       (b = absent_tf: 0 standard, 1 legacy)
    idf_j = ln((N + 1) / (df_j + 1))
    score = sum tf_j idf_j^2 / (sqrt(sum (tf_j idf_j)^2) * sqrt(sum idf_j^2)), 0 if a root is 0

With S = sum idf_j^2 over the whole topic and H the set of hit terms, the sums need only
the hits: sum tf idf^2 = b (S - S_H) + sum_H tf idf^2, and likewise for the squares. So no
article x vocabulary grid is ever built; only matched tokens are exploded and counted.

Physical shape: the corpus is shuffled once by article_id (latest version); everything
per article (counts, sums, top-1) is then clustered on article_id and needs no further
shuffle of article rows. Document frequencies are a partial aggregate per term (one row
per topic term at most), broadcast back.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.functions.arrays import explode_present
from lexitrend.functions.text import clean_tokens, strip_sequences
from lexitrend.operators.corpus import current_articles, latest_versions
from lexitrend.operators.topics import TopicSet


def _matched_by_join(tokens_df: DataFrame, topics: TopicSet) -> DataFrame:
    """Tokens that are topic terms, found with a join when the vocabulary is large."""
    terms = topics.table.select(F.explode("distinct_terms").alias("_tok")).distinct()
    # posexplode_outer and a null test: see explode_present for why not posexplode.
    exploded = (tokens_df.select("article_id", F.posexplode_outer("tokens").alias("_pos", "_tok"))
                .where(F.col("_tok").isNotNull()))
    hits = exploded.join(terms, "_tok")
    matched = (hits.groupBy("article_id")
               .agg(F.sort_array(F.collect_list(F.struct("_pos", "_tok"))).alias("_m"))
               .select("article_id", F.col("_m._tok").alias("matched")))
    return (tokens_df.join(matched, "article_id", "left")
            .withColumn("matched", F.coalesce("matched", F.array().cast("array<string>"))))


def corpus_features(articles: DataFrame, topics: TopicSet, substring_terms: bool = False) -> DataFrame:
    """One compact row per current article, the input of all scoring.

    Columns: article_id, title (sequences deleted), section, published_at, n_tokens,
    matched (its tokens that equal a topic term, in order, repeats kept) and, when asked,
    sub_terms (distinct topic terms found as substrings of the ','-joined tokens).

    The topic vocabulary is a checked, bounded set shipped to tasks as literals, so
    matching is a hash probe per token inside generated code. It runs on every delivered
    version, so that only compact rows, not texts, are shuffled to pick the latest version. A feed
    read by fewer tasks than there are cores is first spread over all of them, by article.
    """
    cores = articles.sparkSession.sparkContext.defaultParallelism
    if topics.vocabulary is None:
        return article_features(current_articles(articles), topics, substring_terms)
    if articles.rdd.getNumPartitions() < cores:
        articles = articles.repartition("article_id")
    compact = article_features(articles.withColumn("_current", F.col("content").isNotNull()), topics,
                               substring_terms, keep=("ingested_at", "_current"))
    return latest_versions(compact).where("_current").drop("ingested_at", "_current")


def article_features(rows: DataFrame, topics: TopicSet, substring_terms: bool = False,
                     keep: Sequence[str] = ()) -> DataFrame:
    """``corpus_features`` for each row as it is; ``keep`` names columns to carry along."""
    cur = rows.select(
        "article_id", *keep,
        strip_sequences("title").alias("title"),
        "section", "published_at",
        clean_tokens("content").alias("tokens"),
    )
    if topics.vocabulary is not None:
        vocab = list(topics.vocabulary)
        cur = cur.withColumn("matched", F.filter("tokens", lambda t: t.isin(vocab)))
    else:
        cur = _matched_by_join(cur, topics)
    cols = ["article_id", *keep, "title", "section", "published_at",
            F.size("tokens").cast("bigint").alias("n_tokens"), "matched"]
    if substring_terms:
        if topics.vocabulary is not None:
            # A term without ',' is a substring of the ','-joined tokens exactly when it is
            # a substring of one token, so the distinct tokens are searched instead.
            if any("," in t for t in topics.vocabulary):
                joined = F.array_join("tokens", ",")
            else:
                joined = F.array_join(F.array_distinct("tokens"), ",")
            # The terms are one literal, so the plan does not grow with them. The outer lambda
            # binds the joined string, which is thus built once per row and not per term.
            terms = F.from_json(F.lit(json.dumps(topics.vocabulary)), "array<string>")
            cols.append(F.transform(F.array(joined), lambda text: F.filter(terms, lambda t: text.contains(t)))[0]
                        .alias("sub_terms"))
        else:
            cur = _substring_terms_by_join(cur, topics)
            cols.append("sub_terms")
    return cur.select(*cols)


def _substring_terms_by_join(tokens_df: DataFrame, topics: TopicSet) -> DataFrame:
    """Distinct terms found in the ','-joined tokens, for large vocabularies.

    The joined tokens are cut at every place into pieces of the lengths that terms have, and
    the pieces are joined to the terms by equality.
    """
    terms = topics.table.select(F.explode("distinct_terms").alias("_term")).distinct()
    lengths = [r.n for r in terms.select(F.char_length("_term").alias("n")).distinct().collect()]
    places = (tokens_df.select("article_id", F.array_join("tokens", ",").alias("_joined"))
              .select("article_id", "_joined", F.explode_outer(
                  F.sequence(F.lit(1), F.greatest(F.char_length("_joined"), F.lit(1)))).alias("_at")))
    pieces = places.select("article_id", F.explode(F.array(
        *[F.substring("_joined", F.col("_at"), F.lit(n)) for n in sorted(lengths)])).alias("_term")).distinct()
    found = (pieces.join(terms, "_term")
             .groupBy("article_id").agg(F.array_sort(F.collect_list("_term")).alias("sub_terms")))
    return (tokens_df.join(found, "article_id", "left")
            .withColumn("sub_terms", F.coalesce("sub_terms", F.array().cast("array<string>"))))


def corpus_size(features: DataFrame) -> Column:
    """N, the number of current articles, as a scalar subquery."""
    return features.select(F.count(F.lit(1))).scalar()


def exact_term_matches(features: DataFrame) -> DataFrame:
    """One row per token occurrence that equals a topic term."""
    return explode_present(features, "matched", "term", "article_id")


def substring_term_matches(features: DataFrame) -> DataFrame:
    """One row per article and distinct term found in its ','-joined tokens."""
    return explode_present(features, "sub_terms", "term", "article_id")


def term_counts(features: DataFrame) -> DataFrame:
    """c per article and distinct topic term present; clustered on article_id."""
    return (exact_term_matches(features).groupBy("article_id", "term")
            .agg(F.count(F.lit(1)).alias("c")))


def sublinear_tf(counts: DataFrame) -> DataFrame:
    return counts.select("article_id", "term", (1.0 + F.log(F.col("c").cast("double"))).alias("tf"))


def _vocabulary(topics: TopicSet) -> DataFrame:
    return topics.table.select(F.explode("distinct_terms").alias("term")).distinct()


def document_frequency(features: DataFrame, topics: TopicSet, substring: bool = False) -> DataFrame:
    """df per distinct topic term (0 included) and n_docs = N.

    A partial aggregate by term: each task sends at most one row per topic term, so a
    term found in a third of the corpus costs no more than a rare one.
    """
    if substring:
        present = explode_present(features, "sub_terms", "term")
    else:
        present = features.select(F.explode(F.array_distinct("matched")).alias("term"))
    counted = present.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (_vocabulary(topics).join(counted, "term", "left")
            .select("term", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"),
                    corpus_size(features).cast("bigint").alias("n_docs")))


def smoothed_idf(doc_freq: DataFrame, n_docs: int | Column | None = None) -> DataFrame:
    """idf = ln((n_docs + 1) / (df + 1)); n_docs defaults to the counted corpus size."""
    n = F.col("n_docs") if n_docs is None else (n_docs if isinstance(n_docs, Column) else F.lit(n_docs))
    idf = F.log((n.cast("double") + 1.0) / (F.col("df").cast("double") + 1.0))
    return doc_freq.select("term", "df", idf.alias("idf"))


def topic_weights(topics: TopicSet, idf: DataFrame) -> DataFrame:
    """Per topic and distinct term: idf, and the topic's S = sum of idf^2 over its terms.

    One row per topic term; hinted for broadcast when the vocabulary is small enough.
    """
    w = Window.partitionBy("topic_id")
    return topics.per_term(
        topics.table.select("topic_id", "topic_ord", F.explode("distinct_terms").alias("term"))
        .join(topics.per_term(idf.select("term", "idf")), "term")
        .withColumn("s", F.sum(F.col("idf") * F.col("idf")).over(w)))


def tfidf_weights(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """w = tf * idf per article, topic and present term."""
    return (counts.join(weights, "term")
            .select("article_id", "topic_id", "term",
                    ((1.0 + F.log(F.col("c").cast("double"))) * F.col("idf")).alias("w")))


def normalized_doc_vectors(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """unit_w = w / ||w|| over the topic's terms (absent terms are 0); 0 for a zero vector."""
    tw = tfidf_weights(counts, weights)
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("article_id", "topic_id")))
    return tw.select("article_id", "topic_id", "term",
                     F.when(norm > 0, F.col("w") / norm).otherwise(F.lit(0.0)).alias("unit_w"))


def normalized_topic_vectors(weights: DataFrame) -> DataFrame:
    """unit_idf = idf / sqrt(S); 0 when S is 0."""
    return weights.select("topic_id", "term",
                          F.when(F.col("s") > 0, F.col("idf") / F.sqrt("s"))
                          .otherwise(F.lit(0.0)).alias("unit_idf"))


def hit_sums(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Per article and topic with a hit: the three sums over hit terms.

    counts is clustered on article_id. Where weights is small enough to be broadcast, the
    aggregate by (article_id, topic_id) runs where the counts are, without a shuffle.
    """
    tf = 1.0 + F.log(F.col("c").cast("double"))
    idf2 = F.col("idf") * F.col("idf")
    return (counts.join(weights, "term")
            .groupBy("article_id", "topic_id", "topic_ord")
            .agg(F.sum(idf2).alias("hit_s"),
                 F.sum(tf * idf2).alias("sum_tf_idf2"),
                 F.sum(tf * tf * idf2).alias("sum_tf2_idf2"),
                 F.first("s").alias("s")))


def cosine(num: Column, dsq: Column, s: Column, places: int) -> Column:
    """num / (sqrt(dsq) sqrt(s)), 0 when a root is 0, rounded."""
    value = F.when((dsq > 0) & (s > 0), num / (F.sqrt(dsq) * F.sqrt(s))).otherwise(F.lit(0.0))
    return F.round(value, places)


def cosine_scores(counts: DataFrame, weights: DataFrame, places: int = 9) -> DataFrame:
    """Standard mode: one row per article and topic sharing a term; absent terms are 0."""
    sums = hit_sums(counts, weights)
    score = cosine(F.col("sum_tf_idf2"), F.col("sum_tf2_idf2"), F.col("s"), places)
    return sums.select("article_id", "topic_id", "topic_ord", score.alias("score"))


def absent_scores(absent_tf: float, places: int) -> Column:
    """The score from hit sums when the topic's other terms count as ``absent_tf``."""
    b = float(absent_tf)
    absent = F.col("s") - F.col("hit_s")
    return cosine(F.lit(b) * absent + F.col("sum_tf_idf2"), F.lit(b * b) * absent + F.col("sum_tf2_idf2"),
                  F.col("s"), places)


def cosine_scores_all_pairs(features: DataFrame, counts: DataFrame, weights: DataFrame,
                            topics: TopicSet, absent_tf: float = 1.0, places: int = 9) -> DataFrame:
    """Every article against every topic, absent terms scoring ``absent_tf``.

    An article's hit sums are gathered in one row, on which it already is clustered, and
    looked up while the row is expanded into one row per topic. No pair is ever shuffled.
    """
    names = ["hit_s", "sum_tf_idf2", "sum_tf2_idf2"]
    own = (hit_sums(counts, weights).groupBy("article_id")
           .agg(F.map_from_entries(F.collect_list(F.struct("topic_id", F.struct(*names)))).alias("_hits")))
    per_topic = (topics.table.select("topic_id", "topic_ord")
                 .join(weights.select("topic_id", "s").distinct(), "topic_id", "left")
                 .select(F.sort_array(F.collect_list(F.struct("topic_ord", "topic_id", "s")))).scalar())
    pairs = (features.select("article_id").join(own, "article_id", "left")
             .select("article_id", "_hits", F.explode(per_topic).alias("_t"))
             .select("article_id", "_t.topic_id", "_t.topic_ord", "_t.s",
                     F.col("_hits")[F.col("_t.topic_id")].alias("_own")))
    sums = pairs.select("article_id", "topic_id", "topic_ord", F.coalesce("s", F.lit(0.0)).alias("s"),
                        *[F.coalesce(f"_own.{c}", F.lit(0.0)).alias(c) for c in names])
    return sums.select("article_id", "topic_id", "topic_ord", absent_scores(absent_tf, places).alias("score"))


def article_topic_pairs(features: DataFrame, topics: TopicSet) -> DataFrame:
    """Every current article with every topic: article_id, topic_id, topic_ord, label."""
    topic_list = topics.table.select(F.sort_array(F.collect_list(
        F.struct("topic_ord", "topic_id", "label")))).scalar()
    return (features.select("article_id", F.explode(topic_list).alias("_t"))
            .select("article_id", "_t.topic_id", "_t.topic_ord", "_t.label"))
