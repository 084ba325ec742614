"""Secrets in texts: certain ones by their form, weak ones when complementary parts meet.

An access identifier, a secret and an endpoint are worth little apart. Strings that are only
possibly one of them are reported when at most ``SCOPE`` characters separate them from a part of
another role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitrend.llm.spans import apart, count_kind, find_spans, span_list
from lexitrend.settings import stored

SCOPE = 200

ASSIGNMENT = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?"
              r"([A-Za-z0-9+/_.=-]++)")
# Certain forms: (kind, pattern).
CERTAIN = [
    ("assign", ASSIGNMENT),
    ("access", r"AKIA[A-Z0-9]{16,}+"),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
]
# Possible parts of a credential: (kind, pattern). A part that overlaps an earlier one is left out, so
# a long word inside an address is no key.
WEAK = [
    ("endpoint", r"\b(?:https?|jdbc:[a-z]{2,12}|postgres|postgresql|mysql|mongodb|redis|amqp|s3)"
                 r"://[^\s\"'<>]++"),
    ("identifier", r"(?i)\b(?:user|username|login|client_id|account|access_key_id)[\"']?\x20*+[:=]"
                   r"\x20*+[\"']?[A-Za-z0-9._@-]{3,}+"),
    ("key_text", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]{32,}+={0,2}"),
]
ROLES = {"assign": "secret", "hex": "secret", "key_text": "secret", "access": "identifier",
         "identifier": "identifier", "endpoint": "endpoint"}


def certain_secrets(text: Column) -> Column:
    """Spans that are secrets by their form alone."""
    found = F.concat(*[find_spans(text, kind, i, p) for i, (kind, p) in enumerate(CERTAIN)])
    return F.filter(found, lambda s: (s["kind"] != "assign")
                    | (F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 6))


def linked_parts(rows: DataFrame) -> DataFrame:
    """(doc_id, text_hash, weak): possible parts with a part of another role within reach.

    The interval join runs as two windows over positions, which carry the furthest end of each
    role before a part and the nearest start after it: parts with the same role never pair up,
    and the work stays linear in the number of parts.
    """
    parts = (rows.where(F.size("weak") > 0).dropDuplicates(["doc_id", "text_hash"])
             .select("doc_id", "text_hash", F.explode(F.concat("certain", "weak")).alias("span"))
             .withColumn("role", F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("span.kind")]))
    text, others = Window.partitionBy("doc_id", "text_hash"), (Window.unboundedPreceding, -1)
    before = text.orderBy("span.start", "span.rank").rowsBetween(*others)
    after = text.orderBy(F.desc("span.start"), F.desc("span.rank")).rowsBetween(*others)

    def met(role: str) -> Column:
        end = F.max(F.when(F.col("role") == role, F.col("span.end"))).over(before)
        start = F.min(F.when(F.col("role") == role, F.col("span.start"))).over(after)
        return (F.coalesce(F.col("span.start") - end <= SCOPE, F.lit(False))
                | F.coalesce(start - F.col("span.end") <= SCOPE, F.lit(False)))

    meets = {role: met(role) for role in ("secret", "identifier", "endpoint")}
    linked = F.when(F.col("role") == "secret", meets["identifier"] | meets["endpoint"]).otherwise(meets["secret"])
    return (parts.withColumn("linked", linked)
            .where(F.col("linked") & (F.col("span.rank") >= len(CERTAIN)))
            .groupBy("doc_id", "text_hash").agg(F.collect_list("span").alias("linked")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, certain, linked) for every row of ``docs``: arrays of spans.

    Null and empty texts have no spans, repeated rows are reported each, and columns other
    than doc_id and text are ignored. A weak part that overlaps a certain secret is left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), certain_secrets(text).alias("certain"), *[
        find_spans(text, kind, len(CERTAIN) + i, p).alias(kind) for i, (kind, p) in enumerate(WEAK)]), "secrets")
    for i, (kind, _) in enumerate(WEAK):
        rows = rows.withColumn(kind, apart(F.col(kind), F.concat("certain", *[k for k, _ in WEAK[:i]])))
    rows = rows.select("doc_id", "text_hash", "certain", F.concat(*[kind for kind, _ in WEAK]).alias("weak"))
    linked = linked_parts(rows).withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    return (rows.join(linked, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select("doc_id", "certain", F.coalesce("linked", F.filter("weak", lambda s: F.lit(False))).alias("linked")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id", *[count_kind(F.col("certain"), kind).alias(f"n_{kind}") for kind, _ in CERTAIN],
        F.sha2(span_list(F.col("certain")), 256).alias("base_sha256"),
        span_list(F.concat("certain", "linked")).alias("spans"))
