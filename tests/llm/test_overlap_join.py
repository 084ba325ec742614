"""Groups of overlapping documents against a comparison of all pairs, on small made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from lexitrend.llm import overlap_join as J
from tests.llm.builders import documents, odd_texts, sentence
from tests.llm.test_copies import edited, shingles, smallest_reachable


def expected(texts, percent=80):
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    return sets, smallest_reachable(range(len(texts)), links)


def check(spark, texts):
    sets, groups = expected(texts)
    rows = J.overlap_groups(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(own), groups[i]) for i, own in enumerate(sets)}
    return groups


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(J, "GROUP_SETS", 8)  # so that families need several groups
    rng = random.Random(21)
    licence = sentence(rng, 40)  # a passage that many texts share
    bases = [sentence(rng, rng.choice((30, 150, 260))) for _ in range(8)]
    texts = odd_texts() + [edited(rng, base, rng.randint(0, 7)) for base in bases for _ in range(25)]
    texts += [sentence(rng, rng.randint(3, 60)) + " " + licence for _ in range(60)]
    texts += [" ".join(bases[7].split()[:n]) for n in range(60, 260, 8)]
    rng.shuffle(texts)
    groups = check(spark, texts)
    assert len(set(groups.values())) < len(texts) - 100


def test_overlap_at_the_threshold_counts(spark):
    words = [f"w{i}" for i in range(200)]
    # 80 of 100 shingles shared, then 79 of 100.
    check(spark, [" ".join(words[:94]), " ".join(words[10:104]), " ".join(["x", *words[110:193]]), " ".join([*words[110:194], "y"])])
    texts = [" ".join(words[:84]), " ".join(words[:104])]
    assert check(spark, texts)[1] == 0
    assert check(spark, [" ".join(words[:83]), texts[1]])[1] == 1


def test_derived_overlaps_equal_direct_ones():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 400, 120)
    sets = [np.unique(np.where(rng.random(120) < rng.choice([0.02, 0.2]), rng.integers(0, 400, 120), base)) for _ in range(60)]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
    found = list(J.links_in_group(range(60), range(60), sets, 80))
    assert set(found) | {(b, a) for a, b in found} <= set(links) | {(b, a) for a, b in links}
    assert smallest_reachable(range(60), found) == smallest_reachable(range(60), links)


def test_rows_without_id_and_empty_table(spark):
    text = "a text that two rows share word for word"
    rows = J.overlap_groups(documents(spark, [text, text, None], [None, 7, None])).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(7, 7), (None, 7), (None, None)}
    assert J.overlap_groups(documents(spark, [text]).where("false")).count() == 0


def test_texts_that_are_not_wanted_are_dropped_where_they_are_read(spark):
    key = F.struct(F.col("id").alias("doc_id"), F.xxhash64("id").alias("text_hash")).alias("text_key")
    texts = spark.range(20_000).select(key, F.col("id").cast("string").alias("text"))
    wanted = texts.where("text_key.doc_id % 10 = 3").select("text_key")
    kept = J.probably_wanted(texts, wanted)
    ids = {int(r.text) for r in kept.collect()}
    assert set(range(3, 20_000, 10)) <= ids and len(ids) < 2_100
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
