"""The worked example: three topics, five documents, both scoring modes."""

import pytest

from lexitrend.operators.labelling import label_documents, label_documents_compat, score_corpus
from lexitrend.operators.scoring import corpus_features
from lexitrend.operators.topics import topic_set
from lexitrend.settings import COMPAT, STANDARD
from tests.builders import articles, topics

DOCS = [
    (1, "t1", "War, war, WAR and the army."),
    (2, "t2", "Health care: care for lawyers"),
    (3, "t3", "Software award"),
    (4, "t4", None),
    (5, "t5", "The court, the court and the law; health, health"),
]
TOPICS = [["war", "army"], ["health", "care"], ["court", "law"]]


@pytest.fixture(scope="module")
def inputs(spark):
    return articles(spark, DOCS), topic_set(topics(spark, TOPICS))


def _scores(spark, inputs, options):
    arts, tops = inputs
    features = corpus_features(arts, tops, substring_terms=options.substring_df)
    rows = score_corpus(features, tops, options).collect()
    return {(r.article_id, r.topic_id): r.score for r in rows}


def test_standard_scores(spark, inputs):
    s = _scores(spark, inputs, STANDARD)
    assert s[(1, 1)] == pytest.approx(0.942514, abs=1e-6)
    assert s[(2, 2)] == pytest.approx(0.981911, abs=1e-6)
    assert s[(5, 2)] == pytest.approx(0.486935, abs=1e-6)
    assert s[(5, 3)] == pytest.approx(0.968439, abs=1e-6)
    # pairs without a shared term have no row (score 0)
    assert (3, 1) not in s and (1, 2) not in s


def test_standard_labels(spark, inputs):
    arts, tops = inputs
    rows = {r.article_id: r for r in label_documents(arts, tops, checkpoint=False).collect()}
    assert set(rows) == {1, 2, 3, 5}
    assert rows[1].label == "war,army"
    assert rows[2].label == "health,care"
    assert rows[3].label is None and rows[3].topic_id is None and rows[3].score is None
    assert rows[5].label == "court,law"


def test_compat_scores(spark, inputs):
    s = _scores(spark, inputs, COMPAT)
    assert s[(1, 1)] == pytest.approx(0.937578, abs=1e-6)
    assert s[(1, 2)] == 1.0 and s[(1, 3)] == 1.0
    assert s[(2, 2)] == pytest.approx(0.971468, abs=1e-6)
    assert s[(3, 1)] == 1.0 and s[(3, 2)] == 1.0 and s[(3, 3)] == 1.0
    assert s[(5, 2)] == pytest.approx(0.966650, abs=1e-6)
    assert s[(5, 3)] == pytest.approx(0.971468, abs=1e-6)
    assert len(s) == 12


def test_compat_labels_are_shifted(spark, inputs):
    arts, tops = inputs
    rows = {r.article_id: r.most_similar_topic
            for r in label_documents_compat(arts, tops, checkpoint=False).collect()}
    assert rows == {1: "court,law,", 2: "war,army,", 3: "war,army,", 5: "war,army,"}


def test_label_mode_agreement(spark, inputs):
    from lexitrend.operators.labelling import label_mode_agreement
    arts, tops = inputs
    std = label_documents(arts, tops, checkpoint=False)
    legacy = label_documents_compat(arts, tops, checkpoint=False)
    rows = {r.label: (r.n_articles, r.n_agree) for r in label_mode_agreement(std, legacy).collect()}
    # legacy labels, normalised: court,law / war,army / war,army / war,army
    assert rows == {"war,army": (1, 0), "health,care": (1, 0), None: (1, 0), "court,law": (1, 0)}


def test_label_mode_agreement_counts_agreeing_rows(spark):
    from lexitrend.operators.labelling import label_mode_agreement
    std = spark.createDataFrame([(1, "a,b"), (2, "a,b"), (3, None), (4, "c")], "article_id long, label string")
    legacy = spark.createDataFrame([(1, "a,b,"), (2, "c,"), (3, ""), (4, "none")],
                                   "article_id long, most_similar_topic string")
    rows = {r.label: (r.n_articles, r.n_agree, r.agreement) for r in label_mode_agreement(std, legacy).collect()}
    assert rows == {"a,b": (2, 1, 0.5), None: (1, 1, 1.0), "c": (1, 0, 0.0)}
