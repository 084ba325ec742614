"""Scoring options and shared locations.

``LabelOptions`` fixes every choice that separates the corrected (``STANDARD``) arithmetic
from the legacy one (``COMPAT``). ``work_path`` hands out fresh folders under the
cluster's shared checkpoint folder for tables, models and stream checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class LabelOptions:
    """How documents are scored and labelled.

    absent_tf       term frequency of a topic term missing from a document
    substring_df    count document frequency by substring of the comma-joined tokens
    n_docs          fixed corpus size for idf; None counts the corpus
    shift_labels    write the label of the next topic, as the legacy labelling job did
    key_by_title    documents sharing a title all take the result of the highest id
    trailing_comma  labels end with ','
    unlabelled      label given when no topic scores above 0 (None or '')
    round_places    scores are rounded to this many places before ranking
    """

    absent_tf: float = 0.0
    substring_df: bool = False
    n_docs: int | None = None
    shift_labels: bool = False
    key_by_title: bool = False
    trailing_comma: bool = False
    unlabelled: str | None = None
    round_places: int = 9

    def with_n_docs(self, n_docs: int | None) -> "LabelOptions":
        return replace(self, n_docs=n_docs)


STANDARD = LabelOptions()
COMPAT = LabelOptions(
    absent_tf=1.0,
    substring_df=True,
    n_docs=30,
    shift_labels=True,
    key_by_title=True,
    trailing_comma=True,
    unlabelled="",
)

# Up to these sizes the topic table and its terms are sent whole to every task; larger ones are
# joined by shuffling, with the same results.
BROADCAST_TOPICS = 10_000
LITERAL_TOPIC_TERMS = 50_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh local folder, registered as the checkpoint
    folder. On a cluster the setting is required: executors cannot see each other's disks.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                             "executors share")
        root = tempfile.mkdtemp(prefix="lexitrend-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared root, unique per call."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/lexitrend/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one expensive intermediate feeds several branches of a plan. A reliable
    checkpoint survives the loss of executors, unlike a cache.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared root and read it back.

    Like ``materialize`` this cuts the lineage and survives the loss of executors, but each
    later branch reads only the columns it uses, and the planner knows the table's size.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts_for(df: DataFrame, rows: int) -> int:
    """How many parts of about ``rows`` rows ``df`` makes, at least one for each core.

    Dealt into so many parts, a larger table gives more tasks and not larger ones.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows + 1)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark itself would write it to."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
