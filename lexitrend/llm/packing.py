"""Packing documents into training sequences, with similar documents side by side.

Each document's token ids are hashed into a count vector, which a fixed random projection
takes to three dimensions. The Hilbert key of that point puts documents of similar wording
next to each other on one line. The line is sorted by range, the documents' tokens are laid
out along it without gaps, and the line is cut every ``length`` tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitrend.llm.encoding import TextEncoder, by_bytes, ship
from lexitrend.settings import stored

BUCKETS = 256
DIMENSIONS = 3
BITS = 16


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions of integer points (n, d), each in [0, 2**bits), along the Hilbert curve.

    The curve is walked from the coarsest cell to the finest: at each level the wanted half
    of every axis is read in the cell's own orientation, which is then turned for the next
    level (reflect the first axis, or swap it with the axis at hand). The bits read, as a
    Gray code, give the position.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(dims):
            upper = (x[axis] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swapped)
            x[axis] ^= swapped
    key = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            key = key << 1 | (x[axis] >> level & 1)
    shift = 1
    while shift < dims * bits:  # from Gray code to number
        key ^= key >> shift
        shift <<= 1
    return key


def document_points(ids: list[np.ndarray]) -> np.ndarray:
    """Hashed token counts of each document, projected to a few dimensions of small integers."""
    rng = np.random.default_rng(7)
    projection = rng.standard_normal((BUCKETS, DIMENSIONS))
    counts = np.stack([np.bincount(own * np.uint32(2654435761) >> np.uint32(24), minlength=BUCKETS)
                       for own in ids]).astype(float)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)
    scaled = (np.tanh(counts @ projection / 2) + 1) / 2  # the whole line into (0, 1)
    return np.minimum((scaled * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, curve_key, doc_tokens, ids): ids end with ``end_id``, two or four bytes each."""
    name = ship(docs.sparkSession, tokenizer)

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(name)
        for batch in batches:
            for start, texts, _ in by_bytes(batch.column(1)):
                ids = [np.append(own, np.uint32(end_id)) for own in encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)),
                     pa.array(hilbert_keys(document_points(ids))),
                     pa.array([len(own) for own in ids], pa.int64()),
                     pa.array([_narrow(own) for own in ids], pa.binary())],
                    names=["doc_id", "curve_key", "doc_tokens", "ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        encode_rows, "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary")


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes an id where all ids fit, else four; the first byte says which."""
    small = ids.max() < 1 << 16
    return (b"\x02" if small else b"\x04") + ids.astype("<u2" if small else "<u4").tobytes()


def _wide(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<u2" if packed[0] == 2 else "<u4", offset=1).astype("<u4")


def curve_starts(rows: DataFrame) -> DataFrame:
    """Where each row's tokens begin on the one line of all tokens, in curve order.

    The rows (row, curve_key, doc_tokens) are sorted by range; running sums within each range
    and the totals of the ranges before it give the start. Only the totals, one row for each
    range, come together in one task.
    """
    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            ends = at + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(sizes), part)), pa.array(ends - sizes), pa.array(ends)],
                names=["row", "part", "inner", "inner_end"])
            at = int(ends[-1]) if len(ends) else at

    line = (rows.repartitionByRange("curve_key", "row").sortWithinPartitions("curve_key", "row")
            .select("row", "doc_tokens")
            .mapInArrow(running, "row bigint, part bigint, inner bigint, inner_end bigint"))
    line = stored(line, "curve")
    totals = line.groupBy("part").agg(F.max("inner_end").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total"))
                           .alias("before"))
    return line.join(before, "part").select("row", (F.col("before") + F.col("inner")).alias("line_start"))


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
         keep_ids: bool = True) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    docs: doc_id and text; other columns are ignored. Every document, a null or empty text
    too, ends with ``end_id``. Returns one row per piece: doc_id, start (the document's ids
    before it), length, ids_crc32 (of the ids as 4-byte little-endian numbers), doc_tokens,
    sequence_id, offset and, unless ``keep_ids`` is false, the piece's ids. Only the last
    sequence is short. Repeated rows are packed once each; a table without rows gives none.
    """
    tokens = stored(encoded(docs, tokenizer, end_id)
                    .withColumn("row", F.monotonically_increasing_id()), "tokens")
    starts = curve_starts(tokens.select("row", "curve_key", "doc_tokens"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, size, packed, at in zip(*(c.to_pylist() for c in batch.columns)):
                ids, start = _wide(packed), 0
                while start < size:
                    end = min(size, start + length - (at + start) % length)
                    piece = ids[start:end]
                    out.append((doc, start, end - start, zlib.crc32(piece.tobytes()), size,
                                (at + start) // length, (at + start) % length,
                                piece.astype(np.int32) if keep_ids else None))
                    start = end
            columns = list(zip(*out)) if out else [[]] * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:7]]
                + ([pa.array(columns[7], pa.list_(pa.int32()))] if keep_ids else []),
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                       "offset"] + ["ids"] * keep_ids)

    schema = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint") + ", ids array<int>" * keep_ids
    return (tokens.join(starts, "row").select("doc_id", "doc_tokens", "ids", "line_start")
            .mapInArrow(cut, schema))


def packed_documents(spark: SparkSession, tables_dir: str, length: int = 2048,
                     tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents, laid along the curve into sequences of ``length`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(docs, path, length, keep_ids=False)
