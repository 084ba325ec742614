"""The manifest against a plain tree, on small made-up documents."""

import hashlib
import random

from pyspark.sql import functions as F

from lexitrend.llm.manifest import manifest
from tests.llm.builders import documents, odd_texts, sentence


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The top hash, and each leaf's (left, right) siblings, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            run = own // 3 * 3
            paths[i].append(("".join(nodes[run:own]), "".join(nodes[own + 1:run + 3])))
            at[i] = own // 3
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        sources.setdefault(row.source, []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: tree([leaf(r, r.text) for r in sources[s]]) for s in names}
    root, upper = tree([subtrees[s][0] for s in names])
    found = {}
    for name, above in zip(names, upper):
        top, paths = subtrees[name]
        for row, path in zip(sources[name], paths):
            now = leaf(row, row.received)
            for left, right in path + above:
                now = sha(left, now, right)
            proof = sha(*[part for step in path + above for part in step])
            found[row.doc_id] = (leaf(row, row.text), top, root, proof, now, now == root)
    return found


def check(docs):
    rows = docs.collect()
    found = {r.doc_id: tuple(r)[1:] for r in manifest(docs, "received").drop("path").collect()}
    assert len(found) == len(rows) and found == expected(rows)
    return found


def test_equals_a_plain_tree(spark):
    rng = random.Random(5)
    texts = odd_texts() + [sentence(rng, 5) + "\n" + sentence(rng, 3) for _ in range(120)]
    docs = documents(spark, texts, [None, *rng.sample(range(1000), len(texts) - 1)])
    # Made-up sources: one large, some of a single row, one null, one empty.
    source = F.when(F.col("doc_id") % 3 == 0, "big").when(F.col("doc_id") % 10 == 1, F.concat(F.lit("é"), "doc_id"))
    docs = docs.withColumn("source", source.when(F.col("doc_id") % 7 == 1, "")).withColumn("tree", F.lit("x"))
    damaged = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = check(docs.withColumn("received", damaged))
    assert {row[-1] for row in found.values()} == {True, False}


def test_single_rows_repeated_rows_and_empty_table(spark):
    one = documents(spark, ["only"]).withColumn("received", F.col("text"))
    assert check(one)[0][-1]
    twice = manifest(one.union(one).union(one)).collect()
    assert len(twice) == 3 and all(r.verified for r in twice) and len({r.root for r in twice}) == 1
    assert manifest(one.where("false")).count() == 0
