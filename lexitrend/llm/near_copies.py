"""Near copies among documents, by an inverted join over MinHash coordinates.

1. Every text becomes its set of word shingles and a signature of ``COORDINATES`` MinHash
   values. Texts with equal sets form one class, which one text stands for.
2. Classes are posted under each coordinate-value pair. Two signatures that agree on at least
   m coordinates share one of the ``COORDINATES - m + 1`` rarest pairs of either, so only that
   prefix is joined, and passages that many documents share cost nothing. Pairs that nobody
   else has are skipped at once.
3. Classes met through a posting, directly or by way of others, form a family. Within blocks
   of a family, collisions are counted, pairs below m are skipped, and the others are
   confirmed on the full shingle sets unless they are already known to be connected.

``least_matches`` gives the m of a threshold: a pair right at it falls short of m with a chance
below 1 in 100,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.llm.components import connected
from lexitrend.settings import stored

COORDINATES = 48
MISS_CHANCE = 1e-5
BLOCK_ROWS = 256
BLOCK_BYTES = 4 << 20
_ODD = np.random.default_rng(11).integers(1, 1 << 63, (2, COORDINATES), dtype=np.uint64) * 2 + 1


def least_matches(percent: int) -> int:
    """How many coordinates agree, but for ``MISS_CHANCE``, when sets share ``percent`` of their union."""
    share, below = percent / 100, 0.0
    for matches in range(COORDINATES):
        below += comb(COORDINATES, matches) * share ** matches * (1 - share) ** (COORDINATES - matches)
        if below >= MISS_CHANCE:
            return max(1, matches)
    return COORDINATES


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lowered and words end at ASCII white space. A text of fewer words is one shingle;
    a null text or one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``COORDINATES`` hash functions over a shingle set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096, None] * _ODD[0] + _ODD[1]
        least = np.minimum(least, part.min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signed(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_hash, signature); the last two null without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, values = [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                            if len(shingles) else None)
                values.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(values, pa.list_(pa.int32()))],
                names=["doc_id", "text_hash", "n_shingles", "set_hash", "signature"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(sign, "doc_id bigint, text_hash bigint, n_shingles bigint, "
                                 "set_hash binary, signature array<int>")


def families(classes: DataFrame, least: int) -> DataFrame:
    """(node, component): classes that may agree on ``least`` coordinates, grouped by shared rare postings."""
    posts = classes.select("node", F.posexplode("signature").alias("at", "value"))
    shared = posts.groupBy("at", "value").agg(F.count("*").alias("n")).where("n > 1")
    # Spark takes exploded rows for few and would send them all to the driver to broadcast them.
    prefix = (posts.hint("merge").join(shared, ["at", "value"])
              .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "at", "value"))).alias("own"))
              .where(F.size("own") >= least)
              .select("node", F.explode(F.slice("own", F.lit(1), F.size("own") - least + 1)).alias("post"))
              .select("node", "post.at", "post.value"))
    prefix = stored(prefix, "postings")
    first = prefix.groupBy("at", "value").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return connected(prefix.join(first, ["at", "value"]).select(F.col("node").alias("a"), "b"))


def links_in_block(nodes: list[int], texts: list[str], signatures: np.ndarray,
                   percent: int) -> Iterator[tuple[int, int]]:
    """Links that join what is linked in a block: at most one fewer than it has rows."""
    least = least_matches(percent)
    sets = [shingle_set(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    group, present = np.arange(len(nodes)), np.zeros(codes.max() + 1, bool)
    for i in range(len(nodes) - 1):
        matches = (signatures[i + 1:] == signatures[i]).sum(axis=1)
        near = i + 1 + np.flatnonzero((matches >= least) & (group[i + 1:] != group[i]))
        if not len(near):
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        present[own] = True
        for j in near:
            if group[i] != group[j]:
                both = int(np.count_nonzero(present[codes[starts[j]:starts[j] + sizes[j]]]))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    group[group == group[j]] = group[i]
                    yield nodes[i], nodes[j]
        present[own] = False


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def confirmed_links(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """(a, b) between classes whose sets agree, enough of them to connect all that are linked.

    members: node, component, doc_id, text_hash, signature, bytes. A large family is dealt into
    parts of bounded rows and bytes, and each pair of parts is compared in a task of its own.
    """
    parts = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("parts"),
        F.count("*").alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1),
                      lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    placed = (members.join(parts, "component").withColumn("part", part)
              .withColumn("other", F.explode(others))
              .select("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                      "node", "signature", "doc_id", "text_hash"))
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    blocks = (placed.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
              .select("component", "i", "j", "node", "signature", "text")
              .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), key=lambda row: row[:3]):
            own = list({row[3]: row for row in rows}.values())
            found = list(links_in_block([r[3] for r in own], [r[5] for r in own],
                                        np.array([r[4] for r in own], np.int32), percent))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return blocks.mapInArrow(confirm, "a bigint, b bigint")


def near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal wording.

    Two documents are linked when the intersection of their shingle sets is at least
    ``percent`` of the union. Returns one row for each row of ``docs``: doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (true for the row with that id).
    Texts that are null or have no words are linked with nothing and kept. A row without
    doc_id joins its group, and is kept only if no row there has an id. Other columns are
    ignored.
    """
    rows = stored(signed(docs), "signatures")
    classes = stored(
        rows.where("set_hash is not null").groupBy("set_hash")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("one"),
             F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
        .select("set_hash", "one.doc_id", "one.text_hash", "signature",
                (F.col("n_shingles") * 8).alias("bytes"), F.monotonically_increasing_id().alias("node")),
        "classes")
    found = stored(families(classes.select("node", "signature"), least_matches(percent)), "families")
    members = classes.drop("set_hash").join(found, "node")
    groups = connected(confirmed_links(members, docs, percent))
    placed = (classes.select("set_hash", "doc_id", "node").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    known = placed.join(least, "component").select("set_hash", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (rows.select("doc_id", "n_shingles", "set_hash").join(known, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, and the one document of each to keep."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
