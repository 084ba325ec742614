"""Multi-word terms: words that follow one another more often than their own frequencies explain.

A *chain* is a run of successive words with only white space between them and no stop word
among them. A phrase of m words is judged among all chains of m words, by whether they begin
with its first m - 1 words and whether they end with its last: the log-likelihood ratio of that
two-by-two table says how surely the words belong together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrend.functions.arrays import occurrences
from lexitrend.functions.text import MOJIBAKE_SEQUENCES, STOP_WORDS_EN, strip_sequences
from lexitrend.settings import stored

# The chi-squared value with one degree of freedom that chance exceeds once in a thousand times.
SURE = 10.83

TASK_ARTICLES = 4_000  # whose chains one task counts

# A word, or whatever else stands between two words and is not white space.
_WORD_OR_BREAK = r"(?U)[a-z0-9_]+|[^a-z0-9_\s]+"


def chains(content: Column | str, max_words: int, sequences: Sequence[str] = MOJIBAKE_SEQUENCES,
           stop_words: Sequence[str] = STOP_WORDS_EN) -> Column:
    """All chains of 2 to ``max_words`` words of a text, words joined by one space, repeats kept."""
    parts = F.regexp_extract_all(F.lower(strip_sequences(content, sequences)), F.lit(_WORD_OR_BREAK), 0)
    is_word = lambda part: part.rlike("^[a-z0-9_]") & ~part.isin(list(stop_words))
    # Breaks and stop words become null, and so does every chain with one of them or beyond the end.
    words = F.transform(parts, lambda part: F.when(is_word(part), part))

    def of_length(words: Column, m: int) -> Column:
        spaced = lambda i: [x for j in range(1, m) for x in (F.lit(" "), F.get(words, i + j))]
        return F.transform(words, lambda word, i: F.concat(word, *spaced(i)))

    # The outer lambda binds the words, which are thus found once per text and not once per chain.
    found = F.transform(F.array(words), lambda w: F.array_compact(
        F.concat(*[of_length(w, m) for m in range(2, max_words + 1)])))
    return found[0]


def _likelihood_ratio(n: Column, row: Column, column: Column, total: Column) -> Column:
    """2 * sum of o * ln(o / e) over the two-by-two table with these margins; empty cells add nothing."""
    cells = [(n, row, column), (row - n, row, total - column), (column - n, total - row, column),
             (total - row - column + n, total - row, total - column)]
    terms = [F.when(o > 0, o * F.log(o * total / (r * c))).otherwise(0.0) for o, r, c in cells]
    return 2 * sum(terms[1:], terms[0])


def corpus_phrases(articles: DataFrame, max_words: int = 4, min_n: int = 5) -> DataFrame:
    """Phrases of 2 to ``max_words`` words that occur at least ``min_n`` times and belong together.

    articles: article_id, content; one row per article. Returns phrase, n_words, n (occurrences),
    n_articles and g (the log-likelihood ratio, at least ``SURE``).

    Chains are combined before they are shuffled, so a phrase found everywhere costs as little as a
    rare one. The margins need every chain, also
    rare ones; they are summed from the stored counts, and only phrases frequent enough look them up.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    found = articles.select(chains("content", max_words).alias("chains"))
    last = F.substring_index("phrase", " ", -1)
    counts = stored(
        occurrences(found, "chains", "phrase", "n", "n_articles")
        .select("phrase", (F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1).alias("n_words"),
                F.expr("left(phrase, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)").alias("first_words"),
                last.alias("last_word"), "n", "n_articles"), "chains")
    total = lambda name, *keys: counts.groupBy("n_words", *keys).agg(F.sum("n").cast("double").alias(name))
    frequent = counts.where(F.col("n") >= min_n)
    judged = (frequent.join(total("starting", "first_words"), ["n_words", "first_words"])
              .join(total("ending", "last_word"), ["n_words", "last_word"])
              .join(F.broadcast(total("all_chains")), "n_words"))  # max_words - 1 rows
    margins = [F.col(c) for c in ("starting", "ending", "all_chains")]
    expected = F.col("starting") * F.col("ending") / F.col("all_chains")
    return (judged.where(F.col("n") > expected)
            .withColumn("g", _likelihood_ratio(F.col("n").cast("double"), *margins))
            .where(F.col("g") >= SURE)
            .select("phrase", F.col("n_words").cast("int").alias("n_words"), "n", "n_articles", "g"))
