"""Benchmark passages inside training texts, found even where single words were replaced.

Fixed masks pick five words of a short stretch and ignore the words between them, so a replaced
word spoils only the seeds that look at it. Seeds of benchmark items and texts that meet give an
alignment, which is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.llm.spans import let
from lexitrend.settings import stored

# Word offsets that each mask looks at.
MASKS = [(0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7)]
SIMILARITY = 0.8
PASSAGE_WORDS = 25
SHORTEST = 5  # words of an item; fewer are found in any text
# A larger seed table is joined by shuffling instead of being sent to every task.
BROADCAST_SEEDS = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits, as hashes."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def seed_rows(words: DataFrame, *keys: str) -> DataFrame:
    """(keys, at, seed) for every mask and every position of the ``words`` column.

    Each position is laid out with the words after it, so that the hashes are computed row by
    row in generated code. A mask that reaches beyond the end of the text gives no seed there.
    """
    reach = 1 + max(max(mask) for mask in MASKS)
    ahead = [F.slice("words", 1 + at, F.size("words")).alias(f"word_{at}") for at in range(reach)]
    places = words.select(*keys, F.posexplode(F.arrays_zip(*ahead)).alias("at", "next"))
    own = [F.when(F.col(f"next.word_{mask[-1]}").isNotNull(), F.xxhash64(F.lit(m), *[F.col(f"next.word_{at}") for at in mask]))
           for m, mask in enumerate(MASKS)]
    return places.select(*keys, "at", F.explode(F.array(*own)).alias("seed")).where("seed is not null")


def passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    docs: doc_id, text; benchmark: item_id, text; other columns are ignored. Returns doc_id,
    item_id, at (the word of the document where the item would begin), matched and needed. An
    item counts as held when four fifths of its words agree, or of some ``PASSAGE_WORDS`` successive
    ones in longer items, of which a part may have leaked; ``matched`` is the number that agree in the best
    such stretch. Items of fewer than five words, and null or empty texts, are never held. A repeated
    row is reported once.
    """
    items = stored(benchmark.select("item_id", words_of(F.col("text")).alias("words"))
                   .where(F.size("words") >= SHORTEST).distinct(), "benchmark")
    wanted = stored(seed_rows(items, "item_id")
                    .withColumnRenamed("at", "item_at").distinct(), "benchmark-seeds")
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    seeds = seed_rows(docs.select(key, words_of(F.col("text")).alias("words")), "key")
    hits = stored(seeds.join(wanted, "seed")
                  .select("key", "item_id", (F.col("at") - F.col("item_at")).alias("at")).distinct(), "seed-hits")
    texts = docs.select(key, words_of(F.col("text")).alias("text_words")).join(
        hits.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    size = F.size("words")
    from_item, from_text = F.greatest(-F.col("at"), F.lit(0)), F.greatest("at", F.lit(0))
    agree = F.zip_with(F.slice("words", from_item + 1, size), F.slice("text_words", from_text + 1, size),
                       lambda a, b: F.coalesce(a == b, F.lit(False)))
    places = F.filter(F.transform(agree, lambda same, i: F.when(same, i)), lambda place: place.isNotNull())
    matched = let(places, lambda own: F.array_max(F.transform(own, lambda place, i: F.size(F.filter(
        F.slice(own, i + 1, PASSAGE_WORDS), lambda other: other < place + PASSAGE_WORDS)))))
    needed = F.ceil(F.least(size, F.lit(PASSAGE_WORDS)) * SIMILARITY).cast("int")
    return (hits.join(texts, "key").join(items, "item_id")
            .select("key.doc_id", "item_id", "at", matched.alias("matched"), needed.alias("needed"))
            .where("matched >= needed")
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("matched", "at", "needed")).alias("best"))
            .select("doc_id", "item_id", "best.at", "best.matched", "best.needed"))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without doc_id stay."""
    return docs.join(passages(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return passages(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                    spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
