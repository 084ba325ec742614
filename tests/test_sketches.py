"""Approximate statistics stay within their stated error of the exact values."""

from pyspark.sql import functions as F

from lexitrend.plans import corpus
from lexitrend.operators.corpus import article_lengths, current_articles
from lexitrend.functions.text import clean_tokens
from lexitrend.sources.tables import read_table
from tests.conftest import sf_dir


def test_distinct_tokens_within_five_percent(spark):
    for scale in ("sf0.01", "odd"):
        folder = sf_dir(scale)
        approx = {r.section: r.approx_tokens for r in corpus.approx_distinct_tokens(spark, folder).collect()}
        cur = current_articles(read_table(spark, folder, "articles"))
        exact_rows = (cur.select("section", F.explode_outer(clean_tokens("content")).alias("t"))
                      .groupBy("section").agg(F.countDistinct("t").alias("n")).collect())
        exact = {r.section: r.n for r in exact_rows}
        assert set(approx) == set(exact)
        for k, n in exact.items():
            assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_length_quantiles_within_rank_error(spark):
    folder = sf_dir("sf0.01")
    rows = corpus.approx_article_length_quantiles(spark, folder).collect()
    lengths = sorted(r.n_tokens for r in article_lengths(read_table(spark, folder, "articles")).collect())
    n = len(lengths)
    values = [r.value for r in rows]
    assert values == sorted(values)
    for r in rows:
        lo = sum(1 for x in lengths if x < r.value)
        hi = sum(1 for x in lengths if x <= r.value)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_titles_within_five_percent(spark):
    folder = sf_dir("sf0.01")
    approx = {r.pub_year: r.approx_titles for r in corpus.approx_distinct_titles(spark, folder).collect()}
    arts = read_table(spark, folder, "articles").where("title is not null and published_at is not null")
    exact = {r.y: r.n for r in arts.groupBy(F.year("published_at").alias("y"))
             .agg(F.countDistinct("title").alias("n")).collect()}
    assert set(approx) == set(exact)
    for y, n in exact.items():
        assert abs(approx[y] - n) <= 0.05 * n
