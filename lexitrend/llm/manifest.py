"""A Merkle manifest of a document table: one hash for all rows, and a proof for each row.

The rows of a source are leaves in the order of their ids. Every ``FAN`` successive nodes become
one node above them, until one is left for each source; those nodes are joined in the same way
into the root. A node is labelled with the interval of leaf ranks that it covers, so tree
relations are interval relations: a node above another contains its interval, and what the node
above has besides that interval are the siblings. Hashes are lower-case hexadecimal SHA-256.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitrend.settings import stored

FAN = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """The hash of some texts, one behind the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read alike; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` as leaves: ``low``, the rank in the own ``tree``, ``high``, and ``n``, the tree's leaves.

    The rows are sorted across all tasks. Their ranks follow from the number of rows that each
    task holds of a tree, so a tree of any size is spread over many tasks.
    """
    placed = stored(rows.withColumn("row", F.monotonically_increasing_id())
                    .repartitionByRange("tree", *order, "row").sortWithinPartitions("tree", *order, "row")
                    .withColumn("task", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
                    .drop("row"), "manifest-leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("own"))
              .select("tree", "task", (F.coalesce(F.sum("own").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("own").over(tree).alias("n")))
    low = F.col("place") + F.col("shift")
    return placed.join(starts, ["tree", "task"]).select(
        *[c for c in rows.columns], low.alias("low"), (low + 1).alias("high"), "n")


def levels_above(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees, leaves first; a tree takes part until one node of it is left.

    leaves: tree, low, high, n, digest and columns of their own. Nodes above also have ``parts``,
    the labels and hashes of the nodes below them.
    """
    leaves = stored(leaves, "manifest-level")
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("n")).first()[0] or 0
    while width < largest:
        width *= FAN
        parts = F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("parts")
        above = (levels[-1].where(F.col("n") > width // FAN).groupBy("tree", F.expr(f"low div {width}").alias("bucket"))
                 .agg(parts, F.min("low").alias("low"), F.max("high").alias("high"), F.first("n").alias("n")))
        levels.append(stored(above.withColumn("digest", F.sha2(F.array_join("parts.digest", ""), 256)).drop("bucket"),
                             "manifest-level"))
    return levels


def with_paths(levels: list[DataFrame], crown: DataFrame) -> DataFrame:
    """The leaves with ``top``, the hash of their tree, and ``path``, the siblings on each level up.

    crown: one row for each tree, with ``path``, what follows above the tree, and columns that
    all its leaves get. From the top down, the nodes of each level meet the node that contains
    them in buckets of its width.
    """
    given = [c for c in crown.columns if c not in ("tree", "path")]
    found = None
    for level in reversed(range(len(levels))):
        width, nodes = FAN ** level, levels[level]
        tops = nodes.where(F.col("n") <= width).join(crown, "tree").withColumn("top", F.col("digest"))
        if found is not None:
            above = found.select("tree", F.expr(f"low div {width * FAN}").alias("bucket"), F.col("low").alias("from"),
                                 F.col("high").alias("to"), "parts", "path", "top", *given)
            own = nodes.where(F.col("n") > width).withColumn("bucket", F.expr(f"low div {width * FAN}"))
            if "parts" in own.columns:
                own = own.withColumnRenamed("parts", "below")
            left = F.filter("parts", lambda part: part["high"] <= F.col("low"))
            right = F.filter("parts", lambda part: part["low"] >= F.col("high"))
            step = F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))
            inner = (own.join(above, ["tree", "bucket"]).where("low >= from and high <= to")
                     .withColumn("path", F.concat(F.array(step), "path")).drop("parts", "bucket", "from", "to"))
            tops = tops.unionByName(inner.withColumnRenamed("below", "parts"))
        found = tops
    return found


def proof(path: Column) -> Column:
    """The hash of all siblings of a path, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash leads to by the siblings on its path."""
    return F.aggregate(path, leaf, lambda own, step: digest(step["left"], own, step["right"]))


def manifest(docs: DataFrame, received: str = "text") -> DataFrame:
    """The manifest of ``docs``, and whether the texts in column ``received`` still match it.

    docs: doc_id, source, lang, n_chars and text; further columns are ignored. Returns for each
    row doc_id, leaf, subroot (the hash of its source), root, path, proof_sha256, folded_root (the
    root by the received text) and verified. Nulls are values of their own and come first in
    every order; rows that share an id are leaves each, in any order.
    """
    def leaf(text: str) -> Column:
        return digest(*[field(F.col(text if name == "text" else name)) for name in FIELDS])

    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    levels = levels_above(ranked(docs.select(tree, "doc_id", leaf("text").alias("digest"), leaf(received).alias("now")),
                                 "doc_id", "digest"))
    tops = reduce(DataFrame.unionByName, [nodes.where(f"n > {FAN ** (i - 1) if i else 0} and n <= {FAN ** i}")
                                          .select("tree", "digest") for i, nodes in enumerate(levels)])
    sources = levels_above(ranked(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest"), "name"))
    start = docs.sparkSession.range(1).select(F.col("id").cast("int").alias("tree"), F.array().cast(PATH).alias("path"))
    crown = stored(with_paths(sources, start).select(F.col("name").alias("tree"), "path", F.col("top").alias("root")),
                   "manifest-sources")
    rows = with_paths(levels, crown).withColumn("folded_root", folded(F.col("now"), F.col("path")))
    return rows.select("doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "path",
                       proof(F.col("path")).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
