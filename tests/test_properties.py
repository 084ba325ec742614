"""Random small corpora: Spark scores and winners equal a brute-force dense computation."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexitrend.functions.text import STOP_WORDS_EN
from lexitrend.operators.labelling import best_topic, score_corpus
from lexitrend.operators.scoring import corpus_features
from lexitrend.operators.topics import topic_set
from lexitrend.settings import COMPAT, STANDARD
from tests.builders import articles, topics

VOCAB = ["war", "army", "software", "rain", "train", "law", "lawyer", "the", "of", "x1"]
STOP = set(STOP_WORDS_EN)


def tokens(text):
    return [w for w in re.findall(r"[A-Za-z0-9_]+", text.lower()) if w not in STOP]


def dense_scores(docs, term_lists, options):
    toks = {i: tokens(t) for i, t in docs.items() if t is not None}
    n = options.n_docs if options.n_docs is not None else len(toks)
    out = {}
    for k, terms in enumerate(term_lists, start=1):
        distinct = list(dict.fromkeys(terms))
        idf = {}
        for t in distinct:
            if options.substring_df:
                df = sum(1 for ws in toks.values() if t in ",".join(ws))
            else:
                df = sum(1 for ws in toks.values() if t in ws)
            idf[t] = math.log((n + 1) / (df + 1))
        for i, ws in toks.items():
            tf = {t: (1 + math.log(ws.count(t))) if ws.count(t) else options.absent_tf for t in distinct}
            num = sum(tf[t] * idf[t] ** 2 for t in distinct)
            a = math.sqrt(sum((tf[t] * idf[t]) ** 2 for t in distinct))
            b = math.sqrt(sum(idf[t] ** 2 for t in distinct))
            out[(i, k)] = round(num / (a * b), 9) if a > 0 and b > 0 else 0.0
    return out


corpora = st.dictionaries(
    st.integers(1, 40),
    st.one_of(st.none(), st.lists(st.sampled_from(VOCAB + ["War", "Äöarmy", "rain,"]), max_size=8)
              .map(" ".join)),
    min_size=1, max_size=6)
topic_lists = st.lists(st.lists(st.sampled_from(VOCAB), min_size=1, max_size=3), min_size=1, max_size=3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=corpora, term_lists=topic_lists)
def test_scores_equal_dense_brute_force(spark, docs, term_lists):
    arts = articles(spark, [(i, f"t{i}", t) for i, t in docs.items()])
    tops = topic_set(topics(spark, term_lists))
    for options in (STANDARD, COMPAT):
        # brute force works on the text after the mis-decoded sequence is deleted
        cleaned = {i: (t.replace("Äö", "") if t is not None else None) for i, t in docs.items()}
        expected = dense_scores(cleaned, term_lists, options)
        features = corpus_features(arts, tops, substring_terms=options.substring_df)
        scores = score_corpus(features, tops, options)
        got = {(r.article_id, r.topic_id): r.score for r in scores.collect()}
        if options.absent_tf == 0.0:
            expected_sparse = {k: v for k, v in expected.items()
                               if any(t in tokens(cleaned[k[0]]) for t in term_lists[k[1] - 1])}
            assert got.keys() == expected_sparse.keys()
            for k, v in expected_sparse.items():
                assert abs(got[k] - v) < 1e-9
        else:
            assert got.keys() == expected.keys()
            for k, v in expected.items():
                assert abs(got[k] - v) < 1e-9
        winners = {r.article_id: r.topic_id for r in best_topic(scores).collect()}
        for i in {k[0] for k in expected}:
            row = [(expected[(i, k)], -k) for k in range(1, len(term_lists) + 1)]
            best = max(row)
            if best[0] > 0:
                assert winners.get(i) == -best[1]
            else:
                assert i not in winners
