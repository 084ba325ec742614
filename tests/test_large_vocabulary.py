"""Join-based term matching (for vocabularies too large for a literal set) equals the literal path."""

from lexitrend.operators.labelling import label_documents
from lexitrend.operators.scoring import corpus_features
from lexitrend.operators.topics import topic_set
from lexitrend.sources.tables import read_table
from tests.conftest import sf_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_join_matching_equals_literal_matching(spark):
    folder = sf_dir("odd")
    arts = read_table(spark, folder, "articles")
    raw_topics = read_table(spark, folder, "topics")
    small = topic_set(raw_topics)
    large = topic_set(raw_topics, max_terms=1)
    assert small.vocabulary is not None and large.vocabulary is None
    a = corpus_features(arts, small, substring_terms=True).select("article_id", "matched", "sub_terms")
    b = corpus_features(arts, large, substring_terms=True).select("article_id", "matched", "sub_terms")
    norm = lambda rows: sorted((r[0], list(r[1]), sorted(r[2])) for r in rows)
    assert norm(a.collect()) == norm(b.collect())
    assert _rows(label_documents(arts, small, checkpoint=False)) == \
        _rows(label_documents(arts, large, checkpoint=False))
