"""Phrases against plain counting over small invented texts and a whole table."""

import math
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from lexitrend.functions.text import MOJIBAKE_SEQUENCES, STOP_WORDS_EN
from lexitrend.operators import phrases
from lexitrend.operators.corpus import article_tokens
from lexitrend.operators.phrases import corpus_phrases
from lexitrend.operators.vocabulary import corpus_document_frequencies
from lexitrend.plans import corpus
from tests import builders
from tests.conftest import sf_dir

TEXTS = [
    "Prime minister, prime  minister! The prime minister of prime minister",
    "interest rate cut\n\ninterest rate rise; interest-rate cut",
    "prime minister interest rate cut and prime minister interest rate cut",
    "x", "", None, "the and of", "rate cut rate cut rate cut rate cut",
]


def plain_phrases(texts, max_words, min_n):
    """texts: {article: text}. Counts every chain in dictionaries."""
    counts, where = Counter(), defaultdict(set)
    for article, text in texts.items():
        text = re.sub("|".join(map(re.escape, MOJIBAKE_SEQUENCES)), "", text or "").lower()
        for run in re.split(r"[^a-z0-9_\s]+", text):
            words = run.split()
            for m in range(2, max_words + 1):
                for i in range(len(words) - m + 1):
                    chain = tuple(words[i:i + m])
                    if not set(chain) & set(STOP_WORDS_EN):
                        counts[chain] += 1
                        where[chain].add(article)
    rows, columns, totals = Counter(), Counter(), Counter()
    for chain, n in counts.items():
        rows[chain[:-1]] += n
        columns[len(chain), chain[-1]] += n
        totals[len(chain)] += n
    found = {}
    for chain, n in counts.items():
        r, c, t = rows[chain[:-1]], columns[len(chain), chain[-1]], totals[len(chain)]
        table = [(n, r * c), (r - n, r * (t - c)), (c - n, (t - r) * c), (t - r - c + n, (t - r) * (t - c))]
        g = 2 * sum(o * math.log(o * t / e) for o, e in table if o)
        if n >= min_n and n * t > r * c and g >= 10.83:
            found[" ".join(chain)] = (len(chain), n, len(where[chain]), pytest.approx(g))
    return found


def rows_of(phrases):
    return {r.phrase: (r.n_words, r.n, r.n_articles, r.g) for r in phrases.collect()}


@pytest.mark.parametrize("max_words, min_n", [(2, 1), (4, 2), (3, 5)])
def test_phrases_equal_plain_counting(spark, max_words, min_n):
    texts = dict(enumerate(TEXTS * 3))
    articles = spark.createDataFrame(list(texts.items()), "article_id bigint, content string")
    expected = plain_phrases(texts, max_words, min_n)
    assert rows_of(corpus_phrases(articles, max_words, min_n)) == expected and expected


def test_empty_corpus_has_no_phrases(spark):
    assert corpus_phrases(spark.createDataFrame([], "article_id bigint, content string")).count() == 0


def test_phrases_of_the_whole_corpus(spark):
    folder = sf_dir("sf0.001")
    texts = dict(duckdb.sql(f"""SELECT article_id, arg_max(coalesce(content, ''), ingested_at)
                                FROM '{folder}/articles.parquet' GROUP BY ALL""").fetchall())
    expected = plain_phrases(texts, 4, 5)
    assert rows_of(corpus.corpus_phrases(spark, folder)) == expected and expected


def test_words_and_phrases_are_counted_without_a_list_for_each_article(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(phrases, "stored", lambda df, name: plans.append(df) or df)
    articles = builders.articles(spark, [(1, "t", "big red dog, big red dog"), (2, "t", "red dog"), (3, "t", "")])
    phrases.corpus_phrases(articles, 2, 1)
    words = corpus_document_frequencies(article_tokens(articles))
    assert {tuple(r) for r in words.collect()} == {("big", 1, 2), ("red", 2, 3), ("dog", 2, 3)}
    assert {(r.phrase, r.n, r.n_articles) for r in plans[0].collect()} == {("big red", 2, 1), ("red dog", 3, 2)}
    for df in (words, *plans):
        assert "keys=[article_id" not in df._jdf.queryExecution().executedPlan().toString()
