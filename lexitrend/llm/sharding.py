"""Shards of nearly equal bytes, by a k-d tree over document metadata.

The tree splits all documents at the byte-weighted median of the dimension in which they spread
widest, then each half again, until every leaf holds one shard's bytes. Documents of one shard
thus resemble each other in size, language, source and age. Equal texts share their metadata
and so their shard, unless there are so many of them that they must be divided.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitrend.operators.skew import join_per_key
from lexitrend.settings import stored

DIMENSIONS = ["by_size", "by_lang", "by_source", "by_age"]
BINS = 1024
TOLERANCE = 0.002
LARGE_GROUP = 0.1  # of a shard: larger groups of equal texts may be divided
SLOT_BLOCK = 20_000


@dataclass
class Node:
    """A part of the tree: its leaves, and once split, the dimension and the place of the cut."""

    first: int
    leaves: int
    dimension: str = ""
    cut: float = 0.0


def _share(*columns: str | Column) -> Column:
    """A fixed place in [0, 1) for some values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def with_metadata(docs: DataFrame, shards: int) -> DataFrame:
    """One narrow row for each document, with its place in every dimension, each in [0, 1)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
                  .withColumn("row", F.monotonically_increasing_id()), "shard-rows")
    total = rows.agg(F.sum("size"), F.max("doc_id"), F.min("doc_id")).first()
    limit = (total[0] or 0) / shards * LARGE_GROUP
    span = max(1, (total[1] or 0) - (total[2] or 0) + 1)
    groups = stored(rows.groupBy("text_hash").agg(
        F.count("*").alias("n"), F.sum("size").alias("group_bytes"),
        *[F.min(c).alias(f"group_{c}") for c in ("lang", "source", "doc_id")]), "shard-groups")
    large = F.col("group_bytes") > limit
    own = {c: F.when(large, F.col(c)).otherwise(F.col(f"group_{c}")) for c in ("lang", "source", "doc_id")}
    tie = _share(F.col("text_hash"), F.when(large, F.col("row"))) * 1e-6
    places = {"by_size": F.log2("size") / 40, "by_lang": _share(own["lang"]), "by_source": _share(own["source"]),
              "by_age": (F.coalesce(own["doc_id"], F.lit(total[2])) - F.lit(total[2] or 0)) / float(span)}
    return stored(join_per_key(rows, groups.drop("n"), "text_hash", ["row"], groups.select("text_hash", "n"))
                  .select("doc_id", "size", "text_crc32", "row",
                          *[(F.coalesce(c, F.lit(0.0)) * (1 - 1e-5) + tie).alias(name) for name, c in places.items()]),
                  "shard-metadata")


def _leaf(nodes: dict[int, Node]) -> Column:
    """The number of the node that a row has reached, by the cuts made so far."""
    def below(number: int) -> Column:
        node = nodes[number]
        if not node.dimension:
            return F.lit(number)
        return F.when(F.col(node.dimension) < node.cut, below(2 * number)).otherwise(below(2 * number + 1))

    return below(1)


def grow_tree(rows: DataFrame, shards: int) -> dict[int, Node]:
    """Split until each leaf is one shard; only sums for each bin of each node reach the driver."""
    nodes = {1: Node(0, shards)}
    while open_nodes := {i: n for i, n in nodes.items() if not n.dimension and n.leaves > 1}:
        placed = rows.withColumn("node", _leaf(nodes))
        spread = {r.node: r for r in placed.where(F.col("node").isin(*open_nodes)).groupBy("node").agg(
            F.sum("size").alias("size"), *[f(d).alias(f"{n}_{d}") for d in DIMENSIONS
                                           for n, f in (("min", F.min), ("max", F.max))]).collect()}
        search = {}
        for i, node in open_nodes.items():
            widest = max(DIMENSIONS, key=lambda d: spread[i][f"max_{d}"] - spread[i][f"min_{d}"]) if i in spread else DIMENSIONS[0]
            low, high = (spread[i][f"min_{widest}"], spread[i][f"max_{widest}"]) if i in spread else (0.0, 0.0)
            size = spread[i]["size"] if i in spread else 0
            # (dimension, lower and upper end of the cut, bytes still wanted, tolerance)
            search[i] = (widest, low, math.nextafter(high, 2), size * (node.leaves // 2) / node.leaves, size * TOLERANCE)
        done = {i: s[2] for i, s in search.items() if i not in spread}
        while left := {i: s for i, s in search.items() if i not in done}:
            place, ends = F.lit(None).cast("double"), F.lit(False)
            for i, (dimension, low, high, _, _) in left.items():
                inside = (F.col("node") == i) & (F.col(dimension) >= low) & (F.col(dimension) < high)
                place = F.when(inside, (F.col(dimension) - low) / (high - low) * BINS).otherwise(place)
                ends = ends | inside
            bins = placed.where(ends).groupBy("node", F.least(F.floor(place), F.lit(BINS - 1)).alias("bin")).agg(
                F.sum("size").alias("size")).collect()
            for i, (dimension, low, high, wanted, tolerance) in left.items():
                sizes = {b.bin: b["size"] for b in bins if b.node == i}
                at = 0
                while at < BINS - 1 and wanted >= sizes.get(at, 0):
                    wanted -= sizes.get(at, 0)
                    at += 1
                step = (high - low) / BINS
                cut, end = low + at * step, low + (at + 1) * step
                if min(wanted, sizes.get(at, 0) - wanted) <= tolerance or not low < end < high:
                    done[i] = cut if 2 * wanted <= sizes.get(at, 0) else end
                else:
                    search[i] = (dimension, cut, end, wanted, tolerance)
        for i, node in open_nodes.items():
            node.dimension, node.cut = search[i][0], done[i]
            half = node.leaves // 2
            nodes[2 * i], nodes[2 * i + 1] = Node(node.first, half), Node(node.first + half, node.leaves - half)
    return nodes


def shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes and number the rows of each.

    docs: doc_id, text, lang, source; other columns are ignored. Returns one row for each row:
    doc_id, size (UTF-8 bytes and 1), text_crc32, shard and slot, gapless from 0 in each shard.
    Null texts count as empty, and null metadata as a value of its own. Shard sizes differ by
    what the tolerance leaves and by at most one document or undivided group at each cut.
    """
    rows = with_metadata(docs, shards)
    nodes = grow_tree(rows, shards)
    number = F.create_map(*[F.lit(x) for i, n in nodes.items() if n.leaves == 1 for x in (i, n.first)])
    blocks = max(1, rows.count() // (shards * SLOT_BLOCK) + 1) * 8
    placed = stored(rows.select("doc_id", "size", "text_crc32", "row", number[_leaf(nodes)].alias("shard"),
                                F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")), "shards")
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inner = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "row")) - 1
    return (placed.withColumn("inner", inner).join(starts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inner")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, balanced by bytes."""
    return shard(spark.read.parquet(f"{tables_dir}/documents.parquet"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
