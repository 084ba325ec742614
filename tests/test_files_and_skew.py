"""CSV round trips, the salted per-key join, and plan shape of the labelling job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexitrend.operators.labelling import title_keyed_update
from lexitrend.operators.skew import join_per_key


def test_salted_join_matches_plain_join(spark):
    rows = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"t{i % 7}") for i in range(300)] + [(1000, None)],
        "article_id long, title string")
    counts = rows.where("title is not null").groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    per_key = rows.where("title is not null").groupBy("title").agg(F.max("article_id").alias("last_id"))
    salted = join_per_key(rows.where("title is not null"), per_key, "title", ["article_id"], counts,
                          hot_rows=50)
    plain = rows.where("title is not null").join(per_key, "title", "left")
    assert sorted(map(tuple, salted.select("article_id", "title", "last_id").collect())) == \
        sorted(map(tuple, plain.select("article_id", "title", "last_id").collect()))


def test_title_keyed_update_with_hot_title(spark):
    labels = spark.createDataFrame(
        [(i, "Daily Briefing" if i < 200 else f"t{i}", i % 5, f"l{i % 5}") for i in range(260)]
        + [(900, None, 1, "x"), (901, None, 2, "y")],
        "article_id long, title string, topic_id int, label string")
    out = {r.article_id: r for r in title_keyed_update(labels, ["topic_id", "label"],
                                                       hot_rows=20).collect()}
    assert len(out) == 262
    assert {(out[i].topic_id, out[i].label) for i in range(200)} == {(199 % 5, f"l{199 % 5}")}
    assert out[900].label == "x" and out[901].label == "y"
    assert out[230].label == f"l{230 % 5}"


def test_labelling_plan_has_no_python_or_cartesian(spark):
    from tests.conftest import sf_dir
    from lexitrend.operators.labelling import label_documents
    from lexitrend.operators.topics import topic_set
    from lexitrend.sources.tables import read_table
    folder = sf_dir("sf0.001")
    labels = label_documents(read_table(spark, folder, "articles"),
                             topic_set(read_table(spark, folder, "topics")), checkpoint=False)
    plan = labels._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_label_job_refuses_existing_output(spark, tmp_path):
    from lexitrend.plans.labelling import run_label_articles
    from tests.conftest import sf_dir
    out = tmp_path / "out"
    out.mkdir()
    (out / "keep.txt").write_text("x")
    folder = sf_dir("sf0.001")
    with pytest.raises(FileExistsError):
        run_label_articles(spark, f"{folder}/articles.parquet", f"{folder}/topics.parquet", str(out))
    assert sorted(p.name for p in out.iterdir()) == ["keep.txt"]
