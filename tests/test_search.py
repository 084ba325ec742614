"""Word search from a small index, and headlines with typing errors, against plain comparisons."""

import math
import random

from lexitrend.operators import quotes


def scores(articles, query):
    """(score, article_id) of each article with a word of the query, best first."""
    n, mean, found = len(articles), sum(map(len, articles.values())) / len(articles), {}
    for word in set(query.split()):
        df = sum(word in tokens for tokens in articles.values())
        for i, tokens in articles.items():
            if c := tokens.count(word):
                gain = 2.2 * c / (c + 1.2 * (0.25 + 0.75 * len(tokens) / mean))
                found[i] = found.get(i, 0.0) + math.log(1 + (n - df + 0.5) / (df + 0.5)) * gain
    return sorted((-round(s, 9), i) for i, s in found.items())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_texts_within_a_tenth_are_all_found(spark):
    rng = random.Random(10)

    def typed(text):
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "a", "b", " c"]) + text[at + rng.randint(0, 1):]
        return text or "a"

    titles = {"".join(rng.choice("ab c") for _ in range(rng.randint(1, 70))) or "a" for _ in range(60)} | {"a" * 40}
    headlines = {typed(t) for t in titles for _ in range(5)} | {"a" * 44, "b"}
    expected = {(h, t, distance(h, t)) for h in headlines for t in titles if 10 * distance(h, t) <= len(h)}
    found = quotes.similar_texts(spark.createDataFrame([(h,) for h in headlines], "headline string"),
                                 spark.createDataFrame([(t,) for t in titles], "title string")).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 100
