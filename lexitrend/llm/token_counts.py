"""Token counts of whole texts by a public tokenizer."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.llm.encoding import TextEncoder, by_bytes, ship


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row, in Arrow batches that return lengths only.

    Each batch is encoded in runs of about a megabyte, so long texts do not pile up, and a
    long text is split at places that no token crosses. Null and empty texts count 0 bytes
    and 0 tokens; repeated rows are counted once each; other columns are ignored.
    """
    name = ship(docs.sparkSession, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(name)
        for batch in batches:
            for start, texts, sizes in by_bytes(batch.column(1)):
                lengths = np.array([len(ids) for ids in encode(texts)], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(sizes), pa.array(lengths)],
                    names=[id_col, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str, max_tokens: int = 1024,
                          tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``max_tokens``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_counts(docs, path).withColumn("over_limit", F.col("n_tokens") > max_tokens)
