"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir), works on all that the
step before kept, and returns a table that is written and read again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.llm.decontamination import without_passages
from lexitrend.llm.near_copies import near_copies
from lexitrend.llm.packing import pack
from lexitrend.llm.personal_data import mask_personal_data
from lexitrend.llm.quality import fit_on_tables, quality_scores
from lexitrend.settings import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier holds to be bad."""
    scores = quality_scores(docs, fit_on_tables(spark, docs, tables_dir))
    return docs.join(scores.where("score < 0.5").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, linked from a similarity of 0.8.

    Of rows that repeat both id and text, one stays.
    """
    copies = near_copies(docs, percent=80).where(~F.col("kept")).select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").withColumn("same text", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "same text"]).select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and correct the texts' lengths."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, laid out in sequences of 2,048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark passages", drop_benchmark),
    ("personal data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
