"""Related stories against a comparison of all pairs."""

import math
import random
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lexitrend.operators.corpus import article_tokens
from lexitrend.operators import related
from lexitrend.operators.related import related_articles
from lexitrend.plans import corpus
from lexitrend.sources.tables import read_table
from tests import builders
from tests.conftest import sf_dir


def all_cosines(tokens: dict[int, list[str]]) -> dict[int, dict[int, float]]:
    """Every positive score, by article and related article."""
    df = Counter(t for words in tokens.values() for t in set(words))
    vectors = {}
    for article, words in tokens.items():
        weights = {t: (1 + math.log(c)) * math.log((len(tokens) + 1) / (df[t] + 1)) for t, c in Counter(words).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        vectors[article] = {t: w / length for t, w in weights.items() if w > 0}
    return {a: {b: s for b, y in vectors.items() if b != a
                and (s := sum(w * y[t] for t, w in x.items() if t in y)) > 0} for a, x in vectors.items()}


def check(found, expected, k, share):
    by_article = {}
    for r in sorted(found, key=lambda r: (r.article_id, r["rank"])):
        by_article.setdefault(r.article_id, []).append(r)
        assert r.score == pytest.approx(expected[r.article_id][r.related_id], abs=1e-9)
    for rows in by_article.values():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= k
        assert len({r.related_id for r in rows}) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    best = sum(sum(sorted(scores.values(), reverse=True)[:k]) for scores in expected.values())
    assert sum(r.score for r in found) >= share * best - 1e-6


@pytest.mark.parametrize("folder,window,share", [("odd", 2048, 1.0), ("sf0.001", 2048, 1.0), ("sf0.01", 128, 0.9)])
def test_scores_are_right_and_few_neighbours_are_missed(spark, folder, window, share):
    tokens = article_tokens(read_table(spark, sf_dir(folder), "articles"))
    expected = all_cosines({r.article_id: r.tokens for r in tokens.collect()})
    check(related_articles(tokens, 5, window).collect(), expected, 5, share)


def test_single_neighbours_are_found_in_a_corpus_of_many_windows(spark):
    rng = random.Random(6)
    rows = []
    for pair in range(400):
        shared = [f"w{rng.randrange(20_000)}" for _ in range(21)]
        rows += [(2 * pair + i, shared + [f"w{rng.randrange(20_000)}" for _ in range(9)]) for i in (0, 1)]
    rng.shuffle(rows)
    tokens = spark.createDataFrame([(i, words) for i, (_, words) in enumerate(rows)], "article_id bigint, tokens array<string>")
    check(related_articles(tokens, 1, 16).collect(), all_cosines({i: words for i, (_, words) in enumerate(rows)}), 1, 0.9)


def random_vectors(n, length, n_tokens):
    rng = np.random.default_rng(3)
    tokens = [rng.choice(n_tokens, length, replace=False) for _ in range(n)]
    return pd.DataFrame({"article_id": range(n), "tokens": tokens, "weights": [rng.random(length) / length for _ in tokens]})


@pytest.mark.parametrize("few", [1, 5, 1000])
def test_cosines_of_rare_and_frequent_tokens(monkeypatch, few):
    monkeypatch.setattr(related, "FEW_ROWS", few)
    monkeypatch.setattr(related, "ENTRIES_AT_ONCE", 7)
    monkeypatch.setattr(related, "TOKENS_AT_ONCE", 4)
    vectors = random_vectors(30, 6, 50)
    dense = np.zeros((30, 50))
    for row, (tokens, weights) in enumerate(zip(vectors.tokens, vectors.weights)):
        dense[row, tokens] = weights
    others = ~np.eye(30, dtype=bool)
    assert related.cosines(vectors)[others] == pytest.approx((dense @ dense.T)[others])
    assert related.cosines_with(vectors[:8], vectors[8:]) == pytest.approx(dense[:8] @ dense[8:].T)


def test_rare_tokens_cost_no_comparison_of_all_pairs():
    vectors = random_vectors(2_000, 150, 150_000)
    begun = time.process_time()
    related.cosines(vectors)
    assert time.process_time() - begun < 4


def test_small_and_odd_articles(spark, tmp_path):
    rows = [(1, "a", "apple kiwi plum"), (2, "b", "apple kiwi plum"), (3, "c", "apple fig"), (4, None, ""),
            (5, "e", None), (6, "f", "the and of"), (7, "g", "walnut"), (8, "h", "date " * 30_000 + "fig")]
    builders.articles(spark, rows).write.parquet(str(tmp_path / "articles.parquet"))
    found = {(r.article_id, r["rank"]): (r.related_id, round(r.score, 6))
             for r in corpus.related_articles(spark, str(tmp_path), 1).collect()}
    assert found[1, 1] == (2, 1.0) and found[2, 1] == (1, 1.0)
    assert found[3, 1][0] in (1, 2, 8) and found[8, 1][0] == 3
    assert {article for article, _ in found} == {1, 2, 3, 8}


def test_empty_corpus(spark):
    assert related_articles(article_tokens(builders.articles(spark, [])), 5).count() == 0
