"""Text quality scores from random-indexing word vectors and a small neural network.

Every word, and the shape of its spelling, has a fixed sparse random index vector. A word's
vector is the sum of the index vectors that stand around it in a sample of labelled texts. The
vectors are pooled over a whole text, and a two-layer network turns the result into a
probability, calibrated by a temperature on texts that did not train it.

Only the fit uses a sample: at most ``max_labelled`` labelled rows, those with the smallest hash
of their id. Every text is scored whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitrend.settings import stored

BUCKETS = 1 << 15
WIDTH = 32
REACH = 2
FEATURES = 4 * WIDTH + 4
_RUNS = [(re.compile(p), r) for p, r in ((r"[^\W\d_a-zß-öø-ÿ]+", "X"), (r"[^\W\d_X]+", "x"),
                                         (r"\d+", "9"), (r"(.)\1+", r"\1\1"))]
_WORD = re.compile(r"\S{1,64}")  # longer words, as in texts without white space, are cut into pieces


class WordIds(dict):
    """Buckets of a word and of its shape, kept for words seen before."""

    def __missing__(self, word: str) -> int:
        shape = word
        for runs, mark in _RUNS:
            shape = runs.sub(mark, shape)
        if len(self) > 400_000:
            self.clear()
        name = zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) % BUCKETS
        self[word] = ids = name << 32 | zlib.crc32(b"shape " + shape.encode("utf-8", "surrogatepass")) % BUCKETS
        return ids


def index_vectors() -> np.ndarray:
    """One sparse vector of -1, 0 and 1 for each bucket, the same in every process."""
    return np.random.default_rng(5).choice(np.array([-1, 0, 1], np.float32), (BUCKETS, WIDTH), p=[.1, .8, .1])


def _words(text: str | None, ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    words = _WORD.findall(text or "")
    both = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    return both >> 32, both & 0xFFFFFFFF


def context_sums(texts: Iterator[str | None], index: np.ndarray) -> np.ndarray:
    """Sums of the index vectors around each bucket's occurrences in some texts."""
    sums, ids = np.zeros((BUCKETS, WIDTH), np.float32), WordIds()
    for text in texts:
        words, shapes = _words(text, ids)
        own = index[words] + index[shapes]
        around = np.zeros_like(own)
        for step in range(1, min(REACH, len(own) - 1) + 1):
            around[step:] += own[:-step]
            around[:-step] += own[step:]
        np.add.at(sums, words, around)
        np.add.at(sums, shapes, around)
    return sums


def pooled(text: str | None, vectors: np.ndarray, index: np.ndarray, ids: WordIds) -> np.ndarray:
    """Means and spreads of the vectors of a text's words and shapes, and how much words repeat."""
    words, shapes = _words(text, ids)
    if not len(words):
        return np.zeros(FEATURES, np.float32)
    parts, repeats = [], []
    for own in (words, shapes):
        found, counts = np.unique(own, return_counts=True)
        share = (counts / len(own)).astype(np.float32)
        mean = share @ vectors[found]
        parts += [mean, np.sqrt(np.maximum(share @ vectors[found] ** 2 - mean ** 2, 0))]
        repeats.append(np.linalg.norm(share @ index[found]))
    stutter = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0
    return np.concatenate([*parts, repeats, [stutter, np.log1p(len(words))]]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, feature scales, two layers of weights and the temperature."""

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(_logits((features - self.center) / self.scale, self.layers)[0] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _logits(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return (hidden @ layers[2] + layers[3])[:, 0], hidden


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40) -> tuple[np.ndarray, ...]:
    """Two layers fitted to 0/1 labels by Adam on mini-batches, with weight decay."""
    rng = np.random.default_rng(3)
    layers = [rng.standard_normal((x.shape[1], hidden)) * (2 / x.shape[1]) ** 0.5, np.zeros(hidden),
              rng.standard_normal((hidden, 1)) * (1 / hidden) ** 0.5, np.zeros(1)]
    first, second, step = [0 * w for w in layers], [0 * w for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            logit, active = _logits(x[rows], tuple(layers))
            error = ((_sigmoid(logit) - y[rows]) / len(rows))[:, None]
            back = (error @ layers[2].T) * (active > 0)
            slopes = [x[rows].T @ back + 1e-3 * layers[0], back.sum(0), active.T @ error + 1e-3 * layers[2], error.sum(0)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                layers[i] = layers[i] - 0.003 * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def calibrated(logit: np.ndarray, y: np.ndarray) -> float:
    """The temperature that makes held-back labels likeliest."""
    choices = np.geomspace(0.25, 8, 60)
    if not len(y):
        return 1.0
    return float(min(choices, key=lambda t: np.mean(np.logaddexp(0, np.where(y == 1, -1, 1) * logit / t))))


def fit_quality(labelled: DataFrame, max_labelled: int = 20_000) -> QualityModel:
    """Learn from (doc_id, text, label), label 1 for good texts and 0 for bad.

    Rows without a label or id are left out. With no rows at all, every score is 0.5.
    """
    usable = labelled.where("label in (0, 1) and doc_id is not null")
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = stored(usable.join(F.broadcast(chosen), "doc_id", "left_semi")
                  .select("text", F.col("label").cast("int")).repartition(8), "labelled")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = context_sums((t.as_py() for b in batches for t in b.column(0)), index_vectors())
        seen = np.flatnonzero(np.abs(total).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(list(total[seen]), pa.list_(pa.float32()))],
                                         names=["bucket", "total"])

    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    for row in rows.mapInArrow(sums, "bucket bigint, total array<float>").toLocalIterator():
        vectors[row.bucket] += row.total
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    shared = rows.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, ids = index_vectors(), WordIds()
        for b in batches:
            found = [pooled(t.as_py(), shared.value, own, ids) for t in b.column(0)]
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array(found, pa.list_(pa.float32()))],
                                             names=["label", "features"])

    table = rows.mapInArrow(features, "label int, features array<float>").toPandas()
    x = np.stack(table.features.to_list()).astype(float) if len(table) else np.zeros((0, FEATURES))
    y = table.label.to_numpy(float)
    center, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(FEATURES), np.ones(FEATURES))
    if not len(x):
        return QualityModel(vectors, center, scale, (np.zeros((FEATURES, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)), 1.0)
    back = np.arange(len(x)) % 5 == 0
    layers = fit_network((x[~back] - center) / scale, y[~back]) if len(x) > 1 else fit_network(x * 0, y)
    return QualityModel(vectors, center, scale, layers, calibrated(_logits((x[back] - center) / scale, layers)[0], y[back]))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row: the probability that the text is good.

    Null and empty texts are scored as texts without words; repeated rows are scored each;
    columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, index, ids = QualityModel(**shared.value), index_vectors(), WordIds()
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                x = np.stack([pooled(t.as_py(), fitted.vectors, index, ids) for t in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fitted.scores(x))],
                                                 names=["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(score, "doc_id bigint, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows that never train a model, a third of all, chosen by their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def fit_on_tables(spark: SparkSession, docs: DataFrame, tables_dir: str) -> QualityModel:
    """A model from the documents that ``labels`` marks, apart from those held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return fit_quality(docs.select("doc_id", "text").join(labels.where(~held_out()).dropDuplicates(), "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was kept from the model."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = quality_scores(docs, fit_on_tables(spark, docs, tables_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
