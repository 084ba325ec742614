"""Edge cases of scoring, labelling and tokenising."""

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from lexitrend.functions.text import STOP_WORDS_EN, clean_tokens, strip_sequences, words
from lexitrend.operators.labelling import label_documents, label_documents_compat, score_corpus
from lexitrend.operators.scoring import corpus_features, document_frequency, term_counts
from lexitrend.operators.topics import topic_set
from lexitrend.settings import STANDARD
from tests.builders import articles, topics


def test_stop_words_are_sparks_default_list(spark):
    assert list(STOP_WORDS_EN) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenizer_examples(spark):
    df = spark.createDataFrame([("Café 2016 don't",), ("",), ("the and of",), ("x y",)], "t string")
    out = [r[0] for r in df.select(words("t")).collect()]
    assert out == [["caf", "2016", "don", "t"], [], ["the", "and", "of"], ["x", "y"]]
    toks = [r[0] for r in df.select(clean_tokens("t")).collect()]
    assert toks == [["caf", "2016"], [], [], ["x", "y"]]


def test_tokens_match_mllib_stages(spark):
    # made-up text for the test
    text = "Über-fast trains, rain & SNOW; the storm's 2nd day... don't_panic 42"
    df = spark.createDataFrame([(text,)], "t string")
    ours = df.select(clean_tokens("t", sequences=()).alias("x")).first().x
    lowered = df.select(F.lower("t").alias("t"))
    tok = RegexTokenizer(inputCol="t", outputCol="w", pattern="[A-Za-z0-9_]+", gaps=False, toLowercase=False)
    rem = StopWordsRemover(inputCol="w", outputCol="x")
    theirs = rem.transform(tok.transform(lowered)).first().x
    assert ours == theirs


def test_strip_sequences_single_pass(spark):
    df = spark.createDataFrame([("aÄöb",), ("ÄÄöö",), (None,), ("",), ("‚x",)], "t string")
    assert [r[0] for r in df.select(strip_sequences("t")).collect()] == ["ab", "Äö", None, "", "‚x"]


def test_last_topic_wins(spark):
    arts = articles(spark, [(1, "a", "zebra zebra"), (2, "b", "apple"), (3, "c", "nothing")])
    tops = topic_set(topics(spark, [["apple"], ["pear"], ["zebra"]]))
    std = {r.article_id: r.label for r in label_documents(arts, tops, checkpoint=False).collect()}
    assert std[1] == "zebra"
    compat = {r.article_id: r.most_similar_topic
              for r in label_documents_compat(arts, tops, checkpoint=False).collect()}
    # article 1 hits topic 3 only: topics 1 and 2 score 1 in compat and topic 1 wins
    assert compat[1] == "apple,"


def test_compat_last_ordinal_writes_none(spark):
    # repeated terms make topics 1 and 2 score below 1; topic 3 is absent and scores 1
    arts = articles(spark, [(1, "a", "apple apple kiwi kiwi")])
    tops = topic_set(topics(spark, [["apple", "pear"], ["kiwi", "plum"], ["zebra"]]))
    compat = label_documents_compat(arts, tops, checkpoint=False).collect()
    assert compat[0].most_similar_topic == "none"


def test_compat_middle_ordinal_writes_next_label(spark):
    arts = articles(spark, [(1, "a", "apple apple kiwi")])
    tops = topic_set(topics(spark, [["apple", "pear"], ["kiwi"], ["zebra", "fig"]]))
    compat = label_documents_compat(arts, tops, checkpoint=False).collect()
    assert compat[0].most_similar_topic == "zebra,fig,"


def test_shared_title_compat_and_standard(spark):
    arts = articles(spark, [(1, "same", "apple"), (2, "same", "zebra"), (3, None, "apple"),
                            (4, None, "zebra")])
    tops = topic_set(topics(spark, [["apple"], ["zebra"], ["kiwi"]]))
    std = {r.article_id: r.label for r in label_documents(arts, tops, checkpoint=False).collect()}
    assert std == {1: "apple", 2: "zebra", 3: "apple", 4: "zebra"}
    compat = {r.article_id: r.most_similar_topic
              for r in label_documents_compat(arts, tops, checkpoint=False).collect()}
    assert compat[1] == compat[2]
    assert len(compat) == 4


def test_every_term_in_every_document(spark):
    arts = articles(spark, [(1, "a", "apple kiwi"), (2, "b", "apple kiwi kiwi")])
    tops = topic_set(topics(spark, [["apple", "kiwi"]]))
    rows = label_documents(arts, tops, checkpoint=False).collect()
    assert all(r.label is None and r.score is None for r in rows)
    features = corpus_features(arts, tops)
    scores = score_corpus(features, tops, STANDARD).collect()
    assert all(r.score == 0.0 for r in scores)


def test_shared_term_counts_once(spark):
    arts = articles(spark, [(1, "a", "apple apple pear"), (2, "b", "pear")])
    tops = topic_set(topics(spark, [["apple", "pear"], ["pear", "plum"]]))
    features = corpus_features(arts, tops)
    counts = {(r.article_id, r.term): r.c for r in term_counts(features).collect()}
    assert counts == {(1, "apple"): 2, (1, "pear"): 1, (2, "pear"): 1}
    df = {r.term: r.df for r in document_frequency(features, tops).collect()}
    assert df == {"apple": 1, "pear": 2, "plum": 0}


def test_identical_topics_first_wins(spark):
    arts = articles(spark, [(1, "a", "apple"), (2, "b", "fig")])
    tops = topic_set(topics(spark, [["kiwi"], ["apple"], ["apple"]]))
    rows = {r.article_id: r for r in label_documents(arts, tops, checkpoint=False).collect()}
    assert rows[1].topic_id == 2


def test_empty_and_stop_word_content_counts_in_n(spark):
    arts = articles(spark, [(1, "a", "apple"), (2, "b", ""), (3, "c", "the of and"), (4, "d", None)])
    tops = topic_set(topics(spark, [["apple"]]))
    features = corpus_features(arts, tops)
    df = document_frequency(features, tops).collect()
    assert df[0].n_docs == 3 and df[0].df == 1


def test_latest_version_with_null_content_removes_article(spark):
    import datetime as dt
    t = dt.datetime(2016, 1, 1)
    arts = articles(spark, [
        (1, "old", "apple", "world", t, t),
        (1, "new", None, "world", t, t + dt.timedelta(days=1)),
        (2, "v1", "kiwi", "world", t, t),
        (2, "v2", "apple", "world", t, t + dt.timedelta(days=1)),
        (2, "v2", "apple", "world", t, t + dt.timedelta(days=1)),
        (3, "x", "pear", "world", t, t),
    ])
    tops = topic_set(topics(spark, [["apple"], ["kiwi"]]))
    rows = label_documents(arts, tops, checkpoint=False).collect()
    got = sorted((r.article_id, r.title, r.label) for r in rows)
    assert got == [(2, "v2", "apple"), (3, "x", None)]


def test_scores_in_unit_interval_and_partition_independent(spark):
    from tests.conftest import sf_dir
    from lexitrend.sources.tables import read_table
    arts = read_table(spark, sf_dir("sf0.01"), "articles")
    tops = topic_set(read_table(spark, sf_dir("sf0.01"), "topics"))
    a = score_corpus(corpus_features(arts, tops), tops, STANDARD)
    b = score_corpus(corpus_features(arts.repartition(7), tops), tops, STANDARD)
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert ra == rb
    assert all(0.0 <= r[3] <= 1.0 for r in ra)


def test_explode_present_drops_only_empty_and_null_arrays(spark):
    from lexitrend.functions.arrays import explode_present
    df = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, None), (4, ["a", "a"])],
                               "id int, xs array<string>")
    out = sorted(tuple(r) for r in explode_present(df, "xs", "x", "id").collect())
    assert out == [(1, "a"), (1, "b"), (4, "a"), (4, "a")]


def test_term_matches_tokenise_each_article_once(spark):
    from lexitrend.operators.scoring import exact_term_matches, substring_term_matches
    # made-up articles for the test
    arts = articles(spark, [(1, "t", "War and rain"), (2, "t", "trains"), (3, "t", "")])
    tops = topic_set(topics(spark, [["war", "rain"], ["train", "army"]]))
    for feats, fn in [(corpus_features(arts, tops), exact_term_matches),
                      (corpus_features(arts, tops, substring_terms=True), substring_term_matches)]:
        plan = fn(feats)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") == 1
    subs = substring_term_matches(corpus_features(arts, tops, substring_terms=True))
    assert sorted(tuple(r) for r in subs.collect()) == [(1, "rain"), (1, "war"), (2, "rain"), (2, "train")]
