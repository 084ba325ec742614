"""Exact join of documents whose word shingles overlap, by relations between the shingle sets.

1. Texts with equal sets form one class. Two sets can only be linked if each shares ``percent`` of
   its shingles, so a set that has too many shingles to itself is done. An evenly drawn share of
   the shingles shows that for most sets.
2. The others are listed under their rarest shingles, as many as it takes for linked sets to meet
   in a list. The position of a shingle in a set bounds the size of the sets it can be linked with
   there. Lists are read by size and cut into blocks where no set reaches the next size; a block
   is skipped by all sets of other blocks.
3. Sets that meet form a family and are compared in groups of bounded size. There a set's overlaps
   with all others are derived from those of the set before it, by the few shingles in which the
   two differ. Large families are dealt into groups in two ways first; only what is still in
   different components after that is compared group by group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitrend.llm.components import connected
from lexitrend.llm.near_copies import shingle_set
from lexitrend.operators.skew import join_per_key
from lexitrend.settings import stored

DRAWN = 0.3  # of all possible shingles: those that show which sets are alone
GROUP_SETS = 256
GROUP_SHINGLES = 500_000
CELL = ["component", "width", "i", "j"]
MARKS = 1 << 26  # bits that tell which texts may be wanted; 8 MB at most


def _sets(docs: DataFrame, keys: str, make: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """One row per text with its keys and what ``make`` returns for its shingle set."""
    types = [pa.binary() if kind == "binary" else pa.int64() if kind == "bigint" else pa.list_(pa.int64())
             for kind in (part.split()[1] for part in schema.split(", "))]
    names = [part.split()[0] for part in (keys + ", " + schema).split(", ")]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [make(shingle_set(text.as_py())) for text in batch.column(batch.num_columns - 1)]
            columns = [pa.array([row[i] for row in made], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + columns, names=names)

    return docs.mapInArrow(convert, f"{keys}, {schema}")


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_hash, drawn) of each row; set_hash is null without words."""
    limit = np.uint64(int(DRAWN * 2 ** 64))

    def make(own: np.ndarray) -> tuple:
        if not len(own):
            return 0, None, None
        return len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), own[own < limit].view(np.int64)

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return _sets(rows, "doc_id bigint, text_hash bigint", make, "n_shingles bigint, set_hash binary, drawn array<bigint>")


def may_link(rows: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The classes that do not have too many of their drawn shingles to themselves.

    Sets are told apart by a short hash here; those that share it with another set all stay.
    """
    key = F.xxhash64("set_hash").alias("key")
    alone = (rows.select(key, F.explode("drawn").alias("shingle")).groupBy("shingle")
             .agg(F.min("key").alias("key"), F.max("key").alias("last")).where("key = last")
             .groupBy("key").agg(F.count("*").alias("alone")))
    classes = classes.withColumn("key", key)
    alone = alone.join(classes.groupBy("key").count().where("count > 1"), "key", "left_anti")
    least = F.expr(f"n_shingles - (n_shingles * {percent} + 99) div 100")
    return classes.join(alone, "key", "left").where(F.coalesce("alone", F.lit(0)) <= least).select("node", "text_key")


def probably_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``text_key`` is in ``wanted``, and few others.

    Each wanted text sets one of ``MARKS`` bits. Every task gets these, so that the other texts are
    dropped where they are read, however many texts are wanted.
    """
    mark = F.pmod(F.col("text_key.text_hash"), F.lit(MARKS)) + 1
    place = F.bitmap_bit_position(mark)
    marks = (wanted.groupBy(F.bitmap_bucket_number(mark).alias("bucket"))
             .agg(F.bitmap_construct_agg(place).alias("marks")))
    byte = F.conv(F.hex(F.substring("marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return (texts.withColumn("bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(marks), "bucket")
            .where(is_set).select(*texts.columns))


def listed(sets: DataFrame, percent: int) -> DataFrame:
    """(node, shingle, size, reach): each set under its rarest shingles.

    ``reach`` is the size of the largest set that it can be linked to if this is the first shingle
    they share.
    """
    posts = sets.select("node", F.explode("shingles").alias("shingle"))
    counts = stored(posts.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "overlap-counts")
    shared = join_per_key(posts, counts.withColumnRenamed("n", "sets"), "shingle", ["node"], counts).where("sets is not null")
    own = (shared.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("own"))
           .join(sets.select("node", F.size("shingles").alias("size")), "node")
           .withColumn("alone", F.col("size") - F.size("own"))
           .withColumn("take", F.expr(f"size - (size * {percent} + 99) div 100 + 1 - alone")).where("take > 0"))
    room = F.col("size") - F.col("alone") - F.col("at")
    return (own.select("node", "size", "alone", F.posexplode(F.slice("own", F.lit(1), F.col("take"))).alias("at", "post"))
            .select("node", "size", "post.shingle", F.floor(room * 100 / percent).alias("reach")))


def families(posts: DataFrame) -> DataFrame:
    """(node, component): sets that meet in a block of some list, directly or through others."""
    posts = stored(posts, "overlap-lists")
    sizes = posts.groupBy("shingle", "size").agg(F.max("reach").alias("reach"), F.min("node").alias("first"), F.count("*").alias("n"))
    by_size = Window.partitionBy("shingle").orderBy("size")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    cut = F.coalesce(F.max("reach").over(before) < F.col("size"), F.lit(True)).cast("int")
    block = Window.partitionBy("shingle", "block")
    sizes = (sizes.withColumn("cut", cut).withColumn("block", F.sum("cut").over(by_size))
             .withColumns({"b": F.min("first").over(block), "all": F.sum("n").over(block)}).where("all > 1"))
    return connected(posts.join(sizes.select("shingle", "size", "b"), ["shingle", "size"])
                     .select(F.col("node").alias("a"), "b"))


def links_in_group(nodes: list[int], components: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of different components, enough of them to join all that are linked."""
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i].min()), len(sets[i])))
    sizes = np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    own = [np.sort(part[counts[part] > 1]) for part in np.split(codes, np.cumsum(sizes)[:-1])]
    holders = owner[np.argsort(codes, kind="stable")]  # of the first shingle, then of the second ...
    starts = np.cumsum(counts) - counts
    group = np.unique(components, return_inverse=True)[1]

    def overlaps(shingles: np.ndarray) -> np.ndarray:
        lengths = counts[shingles]
        places = np.repeat(starts[shingles] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(holders[places], minlength=len(sets))

    before, both = np.empty(0, codes.dtype), np.zeros(len(sets), np.int64)
    for i in order:
        fresh = np.setdiff1d(own[i], before, assume_unique=True)
        gone = np.setdiff1d(before, own[i], assume_unique=True)
        both = both + overlaps(fresh) - overlaps(gone) if len(fresh) + len(gone) < len(own[i]) else overlaps(own[i])
        before = own[i]
        for j in np.flatnonzero((100 * both >= percent * (sizes + sizes[i] - both)) & (group != group[i])):
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield nodes[i], nodes[j]


def links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) found within each cell; cells: ``CELL``, node and the component known so far, ``known``."""
    rows = (cells.join(sets.select("node", "shingles"), "node").select(*CELL, "node", "known", "shingles")
            .repartition(*CELL).sortWithinPartitions(*CELL))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns[:-1]]
            yield from zip(*columns, (s.values.to_numpy() for s in batch.columns[-1]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(members(batches), key=lambda row: row[:4]):
            _, _, _, _, nodes, known, own = zip(*group)
            if found := list(links_in_group(nodes, known, own, percent)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return stored(rows.mapInArrow(compare, "a bigint, b bigint"), "overlap-links")


def all_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) that join all linked sets of each family. members: node, component, size.

    A family is cut by size, in doublings; sets whose partners may be in the next part are in both.
    """
    bits = [F.length(F.bin(n)) for n in (F.col("size"), F.floor(F.col("size") * 100 / percent))]
    members = stored(members.withColumn("width", F.explode(F.sequence(*bits))), "overlap-members")
    family, groups = ["component", "width"], F.greatest(F.ceil(F.count("*") / GROUP_SETS), F.ceil(F.sum("size") / GROUP_SHINGLES))
    parts = stored(members.groupBy(*family).agg(groups.cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1"),
                   "overlap-families").drop("n")
    dealt = members.join(parts, family)
    twice = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))))
    cells = (dealt.withColumn("i", twice).withColumn("j", F.pmod(F.xxhash64("node", "i"), F.col("parts")).cast("int"))
             .withColumn("known", F.col("node")))
    found = links(cells, sets, percent)
    known = connected(found)
    dealt = (dealt.where("parts > 1").join(known.withColumnRenamed("component", "known"), "node", "left")
             .withColumn("known", F.coalesce("known", "node")))
    still_open = dealt.groupBy(*family).agg(F.min("known").alias("one"), F.max("known").alias("other")).where("one < other")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = (dealt.join(still_open.select(*family), family).withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("own != other")
             .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}))
    return found.union(links(cells, sets, percent))


def overlap_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap in at least ``percent`` of their union; exact.

    Returns one row for each row of ``docs``: doc_id, n_shingles and component_id, the smallest
    doc_id reachable by links. A text of fewer than five words is one shingle. Texts that are null
    or have no words are linked with nothing. A row without doc_id joins its group. Columns other
    than doc_id and text are ignored.
    """
    rows = stored(described(docs), "overlap-rows")
    text_key = F.struct("doc_id", "text_hash")
    classes = stored(
        rows.where("set_hash is not null").groupBy("set_hash")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), text_key.alias("text_key"))).alias("one"),
             F.first("n_shingles").alias("n_shingles"))
        .select("set_hash", "one.text_key", "n_shingles", F.monotonically_increasing_id().alias("node")), "overlap-classes")
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("text_key"), F.col("text").cast("string"))
    wanted = stored(may_link(rows, classes, percent), "overlap-wanted")
    found = (wanted.join(probably_wanted(texts, wanted), "text_key")
             .dropDuplicates(["text_key"]).select("node", "text"))
    sets = stored(_sets(found, "node bigint", lambda own: (own.view(np.int64),), "shingles array<bigint>"), "overlap-sets")
    members = families(listed(sets, percent)).join(sets.select("node", F.size("shingles").alias("size")), "node")
    groups = connected(all_links(members, sets, percent))
    placed = (classes.select("set_hash", "text_key.doc_id", "node").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    known = placed.join(placed.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
    return (rows.select("doc_id", "n_shingles", "set_hash").join(known.select("set_hash", "component_id"), "set_hash", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_overlap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups among all documents that share at least four fifths of their word shingles."""
    return overlap_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
